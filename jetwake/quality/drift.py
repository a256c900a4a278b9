"""Measure distribution drift between a new delivery and historical data before the delivery affects any baseline."""

from pyspark.sql import DataFrame

from jetwake.functions import exprs
from jetwake.operators.lookup import Lookup
from jetwake.operators.ordered import with_running_total
from jetwake.sources.scratch import materialize
from jetwake.warehouse.staging import enrich

_NUMERIC_MEASURES = {
    "duracion_minutos": "duracion_minutos",
    "num_puntos_track": "num_puntos_track",
    "altitud_max_m": "altitud_max_m",
    "distancia_recorrida_km": "floor(distancia_recorrida_km)",
}
_CATEGORICAL_MEASURES = (
    "aeropuerto_origen",
    "aeropuerto_destino",
    "calidad_origen",
    "calidad_destino",
)
_DATASET_NAMES = ("history", "delivery")


def compute_delivery_drift(
    history_raw: DataFrame, delivery_raw: DataFrame
) -> DataFrame:
    """Return both datasets' non-null and null counts and a ``drift`` score from 0 to 1 for each flight ``measure``.

    Numeric measures use the Kolmogorov-Smirnov statistic (the largest gap between the cumulative distributions).
    Categorical measures use total variation distance (half the sum of absolute differences in proportion).
    Proportions are compared in integer arithmetic, so identical distributions score exactly 0. Drift is null if
    either dataset has no non-null values.
    """
    stack_args = [
        f"'{name}', double({value_expr}), string(NULL)"
        for name, value_expr in _NUMERIC_MEASURES.items()
    ]
    stack_args += [f"'{name}', double(NULL), {name}" for name in _CATEGORICAL_MEASURES]
    unpivot_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (measure, number, label)"
    )
    history, delivery = (
        enrich(raw).selectExpr(unpivot_expr, f"'{dataset}' AS side")
        for dataset, raw in zip(_DATASET_NAMES, (history_raw, delivery_raw))
    )
    value_counts = materialize(
        history.union(delivery)
        .groupBy("measure", "number", "label")
        .agg(
            *exprs(
                *(
                    f"count_if(side = '{dataset}') AS {dataset}"
                    for dataset in _DATASET_NAMES
                )
            )
        )
        .selectExpr("*", "number IS NOT NULL OR label IS NOT NULL AS present")
    )
    count_conditions = {"values": "present", "nulls": "NOT present"}
    totals = value_counts.groupBy("measure").agg(
        *exprs(
            *(
                f"sum(if({condition}, {dataset}, 0)) AS {dataset}_{suffix}"
                for dataset in _DATASET_NAMES
                for suffix, condition in count_conditions.items()
            )
        )
    )
    totals = Lookup(totals, ["measure"])

    # Scale the difference in proportions by both datasets' totals to keep the arithmetic exact.
    scaled_diff_expr = "CAST(history AS DECIMAL(18)) * delivery_values - CAST(delivery AS DECIMAL(18)) * history_values"
    scaled_diffs = totals.join(value_counts.filter("present")).selectExpr(
        "measure", "number", f"{scaled_diff_expr} AS excess"
    )
    cumulative_diffs = with_running_total(
        scaled_diffs.filter("number IS NOT NULL"), ["measure"], ["number"], "excess"
    )
    numeric_gaps = cumulative_diffs.groupBy("measure").agg(
        *exprs("double(max(abs(before + excess))) AS gap")
    )
    categorical_gaps = (
        scaled_diffs.filter("number IS NULL")
        .groupBy("measure")
        .agg(*exprs("double(sum(abs(excess))) / 2 AS gap"))
    )
    return (
        value_counts.sparkSession.sql(
            f"SELECT explode(array{(*_NUMERIC_MEASURES, *_CATEGORICAL_MEASURES)}) AS measure"
        )
        .join(totals.table, "measure", "left")
        .fillna(0)
        .join(numeric_gaps.union(categorical_gaps), "measure", "left")
        .selectExpr(
            "* EXCEPT (gap)",
            "try_divide(gap, double(history_values) * delivery_values) AS drift",
        )
    )
