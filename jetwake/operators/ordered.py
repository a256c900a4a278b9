"""Skew-aware window operations that avoid sorting all rows of a key in one task.

A plain window partitioned by airport or by a shared transponder address would send a third of the table to one task.
These operators split each key's rows into contiguous chunks of the sort order. Chunks are processed independently, and
only one or two boundary rows from each share a partition to propagate values between chunks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from jetwake.functions import exprs
from jetwake.functions.clock import HOUR, period_index
from jetwake.sources.scratch import materialize

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_COMBINE_TEMPLATES = {
    "sum": "(coalesce({}, 0) + coalesce({}, 0))",
    "max": "greatest({}, {})",
}


def with_adjacent_flights(flights: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous`` and ``next`` structs holding ``columns`` from the same aircraft's adjacent flights."""
    chunk_window = "(PARTITION BY icao24, _stretch ORDER BY firstseen, lastseen)"
    boundary_window = "(PARTITION BY icao24, if(_before IS NULL OR _after IS NULL, NULL, _stretch) ORDER BY firstseen, lastseen)"
    return (
        flights.selectExpr(
            "*",
            f"{period_index('firstseen', HOUR)} AS _stretch",
            f"struct({', '.join(columns)}) AS _own",
        )
        .selectExpr(
            "*",
            f"lag(_own) OVER {chunk_window} AS _before",
            f"lead(_own) OVER {chunk_window} AS _after",
        )
        .selectExpr(
            "* EXCEPT (_stretch, _own, _before, _after)",
            f"coalesce(_before, lag(_own) OVER {boundary_window}) AS previous",
            f"coalesce(_after, lead(_own) OVER {boundary_window}) AS next",
        )
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    stretch: str,
    totals: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add running aggregates over all rows of the same key that strictly precede the current row in ``order``.

    ``stretch`` defines the chunks as a coarser form of the sort order, such as the hour of a timestamp. ``totals``
    maps each new column to ``("sum", value)``, which starts at 0, or ``("max", value)``, which starts at null.
    """
    chunk_partition = f"PARTITION BY {', '.join([*keys, '_stretch'])}"
    boundary_partition = (
        f"PARTITION BY {', '.join([*keys, 'if(_last, NULL, _stretch)'])}"
    )
    local_exprs = []
    carry_exprs = []
    result_exprs = []
    for name, (agg_fn, value) in totals.items():
        combine = _COMBINE_TEMPLATES[agg_fn].format
        chunk_total = combine(f"_inside_{name}", value)
        prior_chunks_total = (
            f"max(if(_last, _carried_{name}, NULL)) OVER ({chunk_partition})"
        )
        local_exprs.append(
            f"{agg_fn}({value}) OVER ({chunk_partition} ORDER BY {order} {PRECEDING_ROWS_FRAME}) AS _inside_{name}"
        )
        carry_exprs.append(
            f"{agg_fn}({chunk_total}) OVER ({boundary_partition} ORDER BY _stretch {PRECEDING_ROWS_FRAME}) AS _carried_{name}"
        )
        result_exprs.append(
            f"{combine(f'_inside_{name}', prior_chunks_total)} AS {name}"
        )
    return (
        df.selectExpr("*", f"{stretch} AS _stretch")
        .selectExpr(
            "*",
            f"lead(_stretch) OVER ({chunk_partition} ORDER BY {order}) IS NULL AS _last",
            *local_exprs,
        )
        .selectExpr("*", *carry_exprs)
        .selectExpr(*df.columns, *result_exprs)
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the key's preceding rows, for a sort order with no natural chunks."""
    partitioned_df = (
        materialize(df)
        .repartitionByRange(*keys, *order)
        .selectExpr("*", "spark_partition_id() AS _range")
    )
    return with_preceding_aggregates(
        partitioned_df, keys, ", ".join(order), "_range", {"before": ("sum", value)}
    ).drop("_range")


def window_totals(
    events: DataFrame, probes: DataFrame, keys: Sequence[str], start_s: int, end_s: int
) -> DataFrame:
    """For each probe, aggregate its key's events from ``start_s`` to ``end_s`` seconds after it, both inclusive.

    Both DataFrames have the key columns and ``second``; events also have a ``weight``. The result has one row per key
    and probed second, with the number of ``probes`` at that second and the window's total ``events`` and ``weight``.

    To avoid a range join, each event is added to a running total when it enters the sliding window and subtracted
    when it leaves. Time is split into blocks of one window length and each event is added again at the start of the
    next block, so every block is summed independently and holds at most one row per second.
    """
    window_length = end_s - start_s + 1
    entry_time = f"CAST(second AS BIGINT) - ({end_s})"
    deltas = events.selectExpr(
        *keys,
        f"""stack(3, {entry_time}, 1, weight,
                     ({period_index(entry_time, window_length)} + 1) * {window_length}, 1, weight,
                     {entry_time} + {window_length}, -1, -weight) AS (second, events, weight)""",
        "0 AS probes",
    )
    block_window = f"(PARTITION BY {', '.join(keys)}, {period_index('second', window_length)} ORDER BY second)"
    return (
        deltas.unionByName(
            probes.selectExpr(
                *keys, "second", "0 AS events", "0 AS weight", "1 AS probes"
            )
        )
        .groupBy(*keys, "second")
        .agg(
            *exprs(
                "sum(events) AS events",
                "sum(weight) AS weight",
                "sum(probes) AS probes",
            )
        )
        .selectExpr(
            *keys,
            "second",
            "probes",
            f"sum(events) OVER {block_window} AS events",
            f"sum(weight) OVER {block_window} AS weight",
        )
        .filter("probes > 0")
    )
