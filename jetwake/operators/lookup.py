"""Skew-aware joins between a large DataFrame and a per-key lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from jetwake.functions import exprs
from jetwake.sources.scratch import materialize, get_materialized_size

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 1_000_000
MAX_SALTED_KEYS = 100_000


def broadcast_if_small(rows: DataFrame, row_count_upper_bound: int) -> DataFrame:
    """Add a broadcast hint if the upper bound on the row count is within ``MAX_BROADCAST_ROWS``."""
    return broadcast(rows) if row_count_upper_bound <= MAX_BROADCAST_ROWS else rows


class Lookup:
    """A lookup table that is materialized and sized once, then reused across joins with large DataFrames.

    If its row count and size in bytes are both within the broadcast thresholds, it is broadcast to avoid shuffling
    the large side. Otherwise both sides are shuffled, with skewed keys salted in proportion to their row counts.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = materialize(table)
        self.size = get_materialized_size(self.table)

    def join(
        self,
        rows: DataFrame,
        spread_by: Sequence[str] = (),
        how: str = "inner",
        condition: str | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table on the join keys and an optional additional ``condition``.

        ``spread_by`` lists the columns hashed to compute the salt, which should vary within a join key. Omit it to
        skip salting when the keys are unique.
        """
        if (
            self.size.rows <= MAX_BROADCAST_ROWS
            and self.size.stored_bytes <= MAX_BROADCAST_BYTES
        ):
            return _join(rows, broadcast(self.table), self.keys, how, condition)
        if not spread_by:
            return _join(rows, self.table, self.keys, how, condition)

        salt_counts = rows.groupBy(*self.keys).agg(
            expr(f"ceil(count(*) / {ROWS_PER_SALT}) AS _salts")
        )
        # The limit caps the broadcast size. Skewed keys beyond the limit are still joined, but without salting.
        skewed_keys = broadcast(
            materialize(
                salt_counts.filter("_salts > 1")
                .orderBy(desc("_salts"))
                .limit(MAX_SALTED_KEYS)
            )
        )
        salted_rows = rows.join(skewed_keys, self.keys, "left").selectExpr(
            "* EXCEPT (_salts)",
            f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_salts, 1)) AS _salt",
        )
        replicated_lookup = self.table.join(skewed_keys, self.keys, "left").selectExpr(
            "* EXCEPT (_salts)",
            "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt",
        )
        return _join(
            salted_rows, replicated_lookup, [*self.keys, "_salt"], how, condition
        ).drop("_salt")


def _join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, condition: str | None
) -> DataFrame:
    if condition is None:
        return rows.join(table, keys, how)
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_conditions = exprs(
        *(f"{key} = {alias}" for key, alias in key_aliases.items()), condition
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
