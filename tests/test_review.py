"""Check that a directory of export files produces the same results as the consolidated table."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from jetwake import cli
from jetwake.crosscheck import load_sql_statements
from jetwake.quality.review import profile_export
from jetwake.sources.export import read_export
from jetwake.tracks.airspace import density_grid
from jetwake.tracks.behaviour import trajectory_metrics
from tests.comparison import assert_same_rows, run_duckdb_query

REPORTS = """raw_overview null_profile track_length_stats track_length_histogram example_trajectory cleaning_audit
    enriched_preview airport_quality_counts duration_histogram""".split()


@pytest.fixture(scope="module")
def table(data_dirs):
    return pq.read_table(f"{data_dirs['sf0.01']}/raw_flights.parquet").sort_by("row_id")


@pytest.fixture(scope="module")
def raw_dir(table, tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("export")
    for i, file_name in enumerate(table["source_file"].unique()):
        rows = table.filter(pc.equal(table["source_file"], file_name)).drop_columns(
            ["row_id", "source_file"]
        )
        column_names = [
            column.upper() if i % 2 else column for column in rows.column_names
        ]
        pq.write_table(
            rows.rename_columns(column_names), export_dir / file_name.as_py()
        )
    return str(export_dir)


@pytest.fixture(scope="module")
def reports(spark, raw_dir, tmp_path_factory):
    return profile_export(spark, raw_dir, str(tmp_path_factory.mktemp("reports")))


def assert_matches_sql_ignoring_ids(df, query_name: str, data_dirs) -> None:
    actual = df.drop("row_id").toArrow()
    assert_same_rows(
        actual,
        run_duckdb_query(load_sql_statements()[query_name], data_dirs["sf0.01"]).select(
            actual.column_names
        ),
    )


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("trajectory_metrics", trajectory_metrics),
        ("traffic_density_grid", density_grid),
    ],
)
def test_track_jobs_do_not_merge_rows_across_files(
    spark, raw_dir, name, job, data_dirs
):
    assert_matches_sql_ignoring_ids(job(read_export(spark, raw_dir)), name, data_dirs)


def test_per_file_metrics_sum_to_export_totals(reports, table):
    file_stats = reports["files"].toPandas().set_index("archivo_origen")
    metric_columns = [
        "filas",
        "nulos",
        "claves_nulas",
        "duplicadas",
        "duracion_invalida",
        "salida",
        "km",
        "origen_alta",
    ]
    assert file_stats.drop("*")[metric_columns].sum().tolist() == pytest.approx(
        file_stats.loc["*", metric_columns].tolist()
    )
    assert file_stats.duplicadas["*"] == reports["cleaning_audit"].first().duplicadas
    assert file_stats.nulos["*"] == sum(column.null_count for column in table.columns)
    assert reports["columns"].count() == table.num_columns - 2


def test_gather_command_creates_valid_data_dir(
    spark, raw_dir, plans, tmp_path, data_dirs
):
    cli.main(["gather", "raw_flights", raw_dir, str(tmp_path)])
    assert_matches_sql_ignoring_ids(
        plans["receiver_coverage"](spark, str(tmp_path)), "receiver_coverage", data_dirs
    )
