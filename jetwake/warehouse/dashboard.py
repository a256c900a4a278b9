"""Dashboard datasets: one small materialized table per panel, all built from the same warehouse snapshot."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from jetwake.session import run_concurrently
from jetwake.sources.store import Store, Table
from jetwake.warehouse.kpis import run_kpi
from jetwake.warehouse.star import StoredStar

# Maps each panel's KPI name to the column that is summed for its control total.
PANELS = {
    "warehouse_totals": "vuelos",
    "top_airports": "total_operaciones",
    "top_routes": "num_vuelos",
    "hourly_demand": "num_despegues",
    "airport_hour_peaks": "num_despegues",
    "weekday_demand": "num_vuelos",
    "saturated_slots": "demanda",
    "delay_class_counts": "num_vuelos",
    "top_delays": "duracion_minutos",
}


def refresh_dashboard(
    spark: SparkSession, warehouse_dir: str, dashboard_dir: str
) -> DataFrame:
    """Compute and publish all panels in one commit. Return each ``panel`` with its ``row_count`` and ``total``."""
    star = StoredStar(spark, warehouse_dir)
    store = Store(spark, dashboard_dir)

    def write_panel(panel: str) -> DataFrame:
        kpi_df = run_kpi(panel, star)
        return store.replace(Table(panel, dict(kpi_df.dtypes)), kpi_df).selectExpr(
            f"'{panel}' AS panel",
            "count(*) AS row_count",
            f"double(coalesce(sum({PANELS[panel]}), 0)) AS total",
        )

    control_totals = run_concurrently(
        spark, *(partial(write_panel, panel) for panel in PANELS)
    )
    store.commit()
    return reduce(DataFrame.union, control_totals)


def read_panel(spark: SparkSession, dashboard_dir: str, panel: str) -> DataFrame:
    """Read a panel's rows as of the last refresh."""
    return spark.read.parquet(*Store(spark, dashboard_dir).folders(panel))
