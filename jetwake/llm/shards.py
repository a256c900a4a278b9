"""Globally sort a table into shards without moving all rows to a single partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from jetwake.llm.expressions import long_array
from jetwake.operators.ordered import with_running_total

SHARD_BYTES = 32 * 2**20

# Fixed overhead added to each row's content size, so the shard size limit also bounds the row count.
_ROW_BYTES = 128


def partition_into_shards(
    df: DataFrame, key_col: str, content_col: str, shard_bytes: int
) -> DataFrame:
    """Range-partition and sort by an integer key into shards of about ``shard_bytes``, adding a ``shard`` column.

    Boundaries come from exact cumulative sizes rather than sampling, so they are independent of file layout and cluster
    configuration. Only the first key of each shard is collected to the driver. Null keys sort first. Rows with equal
    keys go to the same shard and are ordered by the remaining columns.
    """
    row_sizes = df.selectExpr(
        key_col, f"nvl(octet_length({content_col}), 0) + {_ROW_BYTES}L AS size"
    )
    first_keys = (
        with_running_total(row_sizes, [], [key_col, "size"], "size")
        .groupBy(expr(f"before DIV {shard_bytes} AS stretch"))
        .agg(F.min(key_col).alias("first"))
        .filter("stretch > 0 AND first IS NOT NULL")
    )
    bounds = sorted({row.first for row in first_keys.collect()})
    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]
    binary_search_expr = f"""aggregate({long_array(steps)}, 0, (passed, step) ->
        int(if(get({long_array(bounds)}, int(passed + step - 1)) <= {key_col}, passed + step, passed)))"""
    return (
        df.withColumn("shard", expr(binary_search_expr))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions(
            key_col, *(column for column in df.columns if column != key_col)
        )
    )
