"""Exact quantiles and histograms for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.functions.numbers import clamp, double
from jetwake.sources.scratch import materialize_with_metrics

_CLIP_BUCKETS = 4096


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    bucket_width: float,
    weight: str = "1",
) -> DataFrame:
    """Compute the named quantiles of a non-null value per key, interpolating linearly at position q(n-1).

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This function instead counts
    values in buckets of ``bucket_width`` and sorts only the few buckets that contain a requested position.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    bucket_keys = [*keys, "_bucket"]
    positions = {
        name: f"({quantile}BD * (_total - 1))" for name, quantile in quantiles.items()
    }

    counts = (
        df.groupBy(*keys, expr(f"CAST({value} AS DOUBLE) AS _value"))
        .agg(expr(f"sum({weight}) AS _count"))
        .selectExpr(
            "*", f"coalesce(floor(_value / {double(bucket_width)}), 0) AS _bucket"
        )
    )
    target_buckets = (
        counts.groupBy(*bucket_keys)
        .agg(expr("sum(_count) AS _size"))
        .selectExpr(
            "*",
            f"sum(_size) OVER ({partition_clause} ORDER BY _bucket) - _size AS _below",
            f"sum(_size) OVER ({partition_clause}) AS _total",
        )
        .filter(
            " OR ".join(
                f"(ceil({pos}) >= _below AND floor({pos}) < _below + _size)"
                for pos in positions.values()
            )
        )
    )
    ranked_values = counts.join(target_buckets, bucket_keys).selectExpr(
        "*",
        f"_below + sum(_count) OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY _value) - _count AS _place",
    )

    def interpolate(pos: str) -> str:
        lower, upper = (
            f"max(if(_place <= {round_fn}({pos}), _value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({pos} - floor({pos}))"

    return ranked_values.groupBy(*keys).agg(
        *exprs(*(f"{interpolate(pos)} AS {name}" for name, pos in positions.items()))
    )


def histogram(
    df: DataFrame, value: str, bins: int, clip_quantile: float | None = None
) -> DataFrame:
    """Count rows as ``num_vuelos`` per equal-width ``bin`` from ``lo`` to ``hi``. Only the last bin includes ``hi``.

    The bins span the value range, extended by 0.5 on each side if all values are equal. If ``clip_quantile`` is set,
    larger values are clipped to that quantile so that a few outliers do not force the rest into one bin.
    """
    value_counts = df.groupBy(expr(f"CAST({value} AS DOUBLE) AS value")).agg(
        expr("count(*) AS occurrences")
    )
    counts, min_value, max_value = materialize_with_metrics(
        value_counts, "min(value)", "max(value)"
    )
    if min_value is None:
        return df.sparkSession.createDataFrame(
            [], "bin int, lo double, hi double, num_vuelos bigint"
        )
    if clip_quantile is not None and min_value < max_value:
        bucket_width = (max_value - min_value) / _CLIP_BUCKETS
        max_value = (
            exact_quantiles(
                counts,
                [],
                "value",
                {"clip": clip_quantile},
                bucket_width,
                "occurrences",
            )
            .first()
            .clip
        )

    low, span = (
        (min_value, max_value - min_value)
        if min_value < max_value
        else (min_value - 0.5, 1.0)
    )
    bin_index = f"floor((least(value, {double(max_value)}) - {double(low)}) * {bins} / {double(span)})"
    binned_counts = counts.selectExpr(
        f"CAST({clamp(bin_index, 0, bins - 1)} AS INT) AS bin", "occurrences"
    )
    empty_bins = df.sparkSession.range(0, bins, 1, 1).selectExpr(
        "CAST(id AS INT) AS bin", "0L AS occurrences"
    )
    return (
        binned_counts.unionByName(empty_bins)
        .groupBy("bin")
        .agg(
            *exprs(
                f"{double(low)} + {double(span)} * bin / {bins} AS lo",
                f"{double(low)} + {double(span)} * (bin + 1) / {bins} AS hi",
                "sum(occurrences) AS num_vuelos",
            )
        )
        .orderBy("bin")
    )
