"""Generate all profiling reports for a delivery directly from its export directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jetwake.functions import exprs, track
from jetwake.functions.clock import utc_timestamp
from jetwake.operators.cleaning import HAS_COMPLETE_KEY, clean_flights, first_per_key
from jetwake.operators.trajectory import compute_track_metrics
from jetwake.quality import audit, profile
from jetwake.schemas import DELIVERY_ORDER, FLIGHT_KEY
from jetwake.session import run_concurrently
from jetwake.settings import HIGH_CONFIDENCE
from jetwake.sources.export import read_export
from jetwake.sources.store import Store, Table
from jetwake.warehouse.staging import ORIGIN_CONFIDENCE

ALL_FILES = "*"

_FILE_AND_FOLDER = f"explode(array(source_file, '{ALL_FILES}')) AS archivo_origen"


def profile_export(
    spark: SparkSession, raw_dir: str, reports_dir: str
) -> dict[str, DataFrame]:
    """Profile the export files in ``raw_dir`` before and after cleaning, and return the stored reports by name.

    The source files are not modified. All reports are committed together to ``reports_dir``.
    """
    raw = read_export(spark, raw_dir, all_columns=True)
    source_data = raw.drop(*DELIVERY_ORDER)
    report_builders = {
        "columns": lambda: spark.createDataFrame(
            source_data.dtypes, "columna string, tipo string"
        ).coalesce(1),
        "files": lambda: compute_stats_by_file(raw),
        "raw_overview": lambda: profile.summarize_export(source_data),
        "null_profile": lambda: profile.count_nulls(source_data),
        "track_length_stats": lambda: profile.track_length_stats(raw),
        "track_length_histogram": lambda: profile.compute_track_length_histogram(raw),
        "example_trajectory": lambda: profile.get_example_trajectory(raw),
        "cleaning_audit": lambda: audit.cleaning_audit(raw),
        "enriched_preview": lambda: profile.preview_enriched_flights(raw),
        "airport_quality_counts": lambda: profile.count_flights_by_confidence(
            clean_flights(raw)
        ),
        "duration_histogram": lambda: profile.compute_duration_histogram(
            clean_flights(raw)
        ),
    }
    store = Store(spark, reports_dir)

    def write_report(name: str) -> DataFrame:
        report = report_builders[name]()
        return store.replace(Table(name, dict(report.dtypes)), report)

    stored_reports = run_concurrently(
        spark, *(partial(write_report, name) for name in report_builders)
    )
    store.commit()
    return dict(zip(report_builders, stored_reports))


def compute_stats_by_file(raw: DataFrame) -> DataFrame:
    """Compute profiling and cleaning statistics per source file, plus an overall row labelled ``*``.

    Deduplication runs across all files, and each duplicate is attributed to the file that contains it.
    """
    null_count_expr = " + ".join(
        f"int({profile.is_null(field)})" for field in raw.drop(*DELIVERY_ORDER).schema
    )
    row_stats = raw.selectExpr(
        "*", f"{null_count_expr} AS _nulls", f"{track.length()} AS _points"
    ).selectExpr("*", _FILE_AND_FOLDER)
    input_stats = row_stats.groupBy("archivo_origen").agg(
        *exprs(
            "count(*) AS filas",
            "sum(_nulls) AS nulos",
            f"{utc_timestamp('min(firstseen)')} AS desde",
            f"{utc_timestamp('max(firstseen)')} AS hasta",
            "percentile(_points, 0.5) AS puntos_mediana",
            f"count_if(NOT {HAS_COMPLETE_KEY}) AS claves_nulas",
        )
    )
    airport_counts = row_stats.groupBy("archivo_origen").agg(
        *exprs(
            "count(DISTINCT estdepartureairport) AS origenes",
            "count(DISTINCT estarrivalairport) AS destinos",
        )
    )
    cleaning_stats = (
        first_per_key(raw.filter(HAS_COMPLETE_KEY), FLIGHT_KEY, DELIVERY_ORDER)
        .join(compute_track_metrics(raw, altitudes=False), "row_id", "left")
        .selectExpr("*", _FILE_AND_FOLDER)
        .groupBy("archivo_origen")
        .agg(
            *exprs(
                "count_if(lastseen <= firstseen) AS duracion_invalida",
                "count_if(lastseen > firstseen) AS salida",
                "sum(distancia_recorrida_km) AS km",
                f"count_if(lastseen > firstseen AND {ORIGIN_CONFIDENCE} = '{HIGH_CONFIDENCE}') AS origen_alta",
            )
        )
    )
    file_stats = raw.sparkSession.sql(f"SELECT '{ALL_FILES}' AS archivo_origen")
    for stats in (input_stats, airport_counts, cleaning_stats):
        file_stats = file_stats.join(stats, "archivo_origen", "full")
    return file_stats.fillna(
        0, [name for name in file_stats.columns if name != "puntos_mediana"]
    ).selectExpr(
        "archivo_origen",
        "filas",
        "nulos",
        "desde",
        "hasta",
        "origenes",
        "destinos",
        "puntos_mediana",
        "claves_nulas",
        "filas - claves_nulas - duracion_invalida - salida AS duplicadas",
        "duracion_invalida",
        "salida",
        "km",
        "origen_alta",
    )
