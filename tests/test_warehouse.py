"""Test warehouse loads, reloads, failure recovery and queries."""

import shutil
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from jetwake.cli import main
from jetwake.session import run_concurrently
from jetwake.sources.export import read_export
from jetwake.sources.store import Store
from jetwake.warehouse import corrections, dimensions, star
from jetwake.warehouse.constraints import IntegrityError, build_integrity_report
from jetwake.warehouse.dashboard import PANELS, read_panel, refresh_dashboard
from jetwake.warehouse.kpis import KPIS, run_kpi
from jetwake.warehouse.load import add_delivery, load_star, run_batch
from jetwake.warehouse.staging import read_staging
from jetwake.warehouse.star import DerivedStar, StoredStar, WarehouseNotBuiltError
from jetwake.warehouse.summaries import compute_totals_by_file, compute_totals_by_origin
from tests.comparison import assert_same_rows
from tests.rows import (
    DAY,
    HOUR,
    make_flight,
    to_dataframe,
    make_track_point,
    values,
    write_export_file,
)

HISTORICAL_FLIGHTS = [
    make_flight(
        f"a{i}",
        i * i * 97,
        3000 + 60 * (i % 7),
        track=[make_track_point(0, 1, 1), make_track_point(9, 2, 1)],
    )
    for i in range(40)
] + [
    make_flight("lost", origin=None),
    make_flight("a0", 0, 3000, origin="COPY"),
    make_flight(None),
]
INCREMENTAL_FLIGHTS = [
    make_flight("a0", 0, 3000, origin="CCCC"),
    make_flight("late", 60, track=[make_track_point(0, 42, 1)]),
    make_flight("next", 5 * DAY, origin="NEW1"),
]


class PipelineDirs(NamedTuple):
    raw: str
    staging: str
    warehouse: str


def make_pipeline_dirs(root: Path) -> PipelineDirs:
    return PipelineDirs(*(str(root / name) for name in PipelineDirs._fields))


@pytest.fixture(scope="module")
def loaded_once(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("loaded")
    write_export_file(root / "raw" / "day1.snappy.parquet", HISTORICAL_FLIGHTS)
    run_batch(spark, *make_pipeline_dirs(root))
    return root


@pytest.fixture
def loaded(loaded_once, tmp_path) -> PipelineDirs:
    """Return a per-test copy of the pipeline directories, preloaded with ``HISTORICAL_FLIGHTS``."""
    return make_pipeline_dirs(shutil.copytree(loaded_once, tmp_path / "own"))


def read_warehouse_tables(spark, warehouse_dir: str) -> dict[str, list]:
    return {
        name: values(df)
        for name, df in StoredStar(spark, warehouse_dir).tables().items()
    }


def fail(*_arguments, **_options):
    raise OSError("stopped midway")


def test_batch_load_deduplicates_flights(spark, loaded):
    stored_star = StoredStar(spark, loaded.warehouse)
    assert [len(df.columns) for df in stored_star.tables().values()] == [8, 5, 17]
    assert values(
        stored_star.airports, "codigo_icao", "latitud_aprox", "num_vuelos_observados"
    ) == [
        ("AAAA", 1, 40),
        ("BBBB", 2, 41),
        ("DESCONOCIDO", None, 1),
    ]
    assert values(
        compute_totals_by_origin(stored_star),
        "day(fecha)",
        "origen",
        "vuelos",
        "puntos",
        "round(km)",
    ) == [
        (24, "AAAA", 30, 60, 3336),
        (24, "DESCONOCIDO", 1, 0, 0),
        (25, "AAAA", 10, 20, 1112),
    ]
    assert "track" not in read_staging(spark, loaded.staging).columns


def test_reload_is_atomic_and_retry_matches_fresh_load(
    spark, loaded, tmp_path, monkeypatch
):
    before = read_warehouse_tables(spark, loaded.warehouse)
    write_export_file(Path(loaded.raw, "day2.snappy.parquet"), INCREMENTAL_FLIGHTS)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(star, "fact_rows", fail)
        run_batch(spark, *loaded)
    assert read_warehouse_tables(spark, loaded.warehouse) == before

    fresh_dirs = make_pipeline_dirs(tmp_path)._replace(raw=loaded.raw)
    run_concurrently(
        spark,
        partial(run_batch, spark, *loaded),
        partial(run_batch, spark, *fresh_dirs),
    )
    assert read_warehouse_tables(spark, loaded.warehouse) == read_warehouse_tables(
        spark, fresh_dirs.warehouse
    )
    assert values(
        compute_totals_by_file(StoredStar(spark, loaded.warehouse)),
        "left(archivo_origen, 4)",
        "vuelos",
    ) == [
        ("day1", 10),
        ("day1", 31),
        ("day2", 1),
        ("day2", 1),
    ]


def test_empty_input_produces_empty_tables_with_full_schema(spark, loaded, tmp_path):
    write_export_file(tmp_path / "blank" / "none.snappy.parquet", [])
    run_batch(spark, *loaded._replace(raw=str(tmp_path / "blank")))
    tables = StoredStar(spark, loaded.warehouse).tables().values()
    assert [(df.count(), len(df.columns)) for df in tables] == [(0, 8), (0, 5), (0, 17)]
    assert read_staging(spark, loaded.staging).count() == 0


def test_load_rejects_constraint_violations(spark, loaded):
    before = read_warehouse_tables(spark, loaded.warehouse)
    staged_df = read_staging(spark, loaded.staging).selectExpr(
        "* EXCEPT (icao24)", "nullif(icao24, 'a3') AS icao24"
    )
    with pytest.raises(IntegrityError, match=r"fact_vuelo.icao24.not_null \(1 rows\)"):
        load_star(staged_df, loaded.warehouse)
    assert read_warehouse_tables(spark, loaded.warehouse) == before


def test_integrity_report_detects_unique_and_foreign_key_violations(spark, loaded):
    tables = StoredStar(spark, loaded.warehouse).tables()
    tables["dim_aeropuerto"] = tables["dim_aeropuerto"].filter(
        "codigo_icao <> 'DESCONOCIDO'"
    )
    tables["dim_fecha"] = tables["dim_fecha"].selectExpr(
        "20250324L AS fecha_id", "* EXCEPT (fecha_id)"
    )
    tables["fact_vuelo"] = tables["fact_vuelo"].union(
        tables["fact_vuelo"].filter("icao24 = 'lost'")
    )
    assert dict(
        values(
            build_integrity_report(tables).filter("violations > 0"),
            "check_name",
            "violations",
        )
    ) == {
        "dim_fecha.fecha_id.unique": 1,
        "fact_vuelo.vuelo_id.unique": 1,
        "fact_vuelo.fecha_id.foreign_key": 10,
        "fact_vuelo.aeropuerto_origen_id.foreign_key": 2,
    }


def test_incremental_load_is_idempotent_and_preserves_existing_facts(
    spark, loaded, monkeypatch
):
    before = read_warehouse_tables(spark, loaded.warehouse)
    delivery_df = to_dataframe(spark, INCREMENTAL_FLIGHTS)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Store, "commit", fail)
        add_delivery(delivery_df, loaded.warehouse)
    assert [add_delivery(delivery_df, loaded.warehouse) for _ in range(2)] == [2, 0]

    after = read_warehouse_tables(spark, loaded.warehouse)
    stored_star = StoredStar(spark, loaded.warehouse)
    assert set(before["fact_vuelo"]) < set(after["fact_vuelo"]) and set(
        before["dim_fecha"]
    ) < set(after["dim_fecha"])
    assert values(
        stored_star.flights.filter("load_number = 2"), "icao24", "origin"
    ) == [("late", "AAAA"), ("next", "NEW1")]
    assert values(
        stored_star.airports.filter("codigo_icao = 'AAAA'"),
        "latitud_aprox",
        "num_vuelos_observados",
    ) == [(2, 41)]


def test_merge_airports_is_idempotent_and_matches_full_load(spark, loaded, tmp_path):
    dimensions.load_airports(
        to_dataframe(spark, HISTORICAL_FLIGHTS), tmp_path / "airports"
    )
    first_run, second_run = (
        values(
            dimensions.merge_airports(
                to_dataframe(spark, INCREMENTAL_FLIGHTS), tmp_path / "airports"
            )
        )
        for _ in range(2)
    )
    assert (
        first_run
        == second_run
        == values(
            dimensions.load_airports(
                to_dataframe(spark, HISTORICAL_FLIGHTS + INCREMENTAL_FLIGHTS),
                tmp_path / "airports",
            )
        )
    )
    with pytest.raises(ValueError, match="holds facts"):
        dimensions.load_dates(
            to_dataframe(spark, INCREMENTAL_FLIGHTS), loaded.warehouse
        )


def test_corrections_upsert_flights_idempotently(spark, loaded, monkeypatch):
    before = values(read_staging(spark, loaded.staging))
    corrections_df = to_dataframe(spark, INCREMENTAL_FLIGHTS)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Store, "commit", fail)
        corrections.apply_corrections(corrections_df, loaded.staging)
    assert values(read_staging(spark, loaded.staging)) == before

    first_run_df, second_run_df = (
        corrections.apply_corrections(corrections_df, loaded.staging) for _ in range(2)
    )
    assert values(first_run_df.filter("action <> 'kept'"), "action") == [
        "inserted",
        "inserted",
        "updated",
    ]
    assert (
        values(second_run_df.filter("action <> 'kept'"), "action") == ["confirmed"] * 3
    )
    assert values(first_run_df.drop("action")) == values(second_run_df.drop("action"))


def test_restate_demand_reassigns_flight_and_drops_empty_slot(spark, tmp_path):
    corrections.store_demand(
        to_dataframe(spark, [make_flight("moved"), make_flight("stays", HOUR)]),
        tmp_path,
    )
    corrections_df = to_dataframe(spark, [make_flight("moved", origin="CCCC")])
    changes_df = corrections.restate_demand(corrections_df, tmp_path)
    assert values(changes_df, "airport", "difference") == [("AAAA", -1), ("CCCC", 1)]
    assert corrections.restate_demand(corrections_df, tmp_path).count() == 0
    demand_df = corrections.read_demand(spark, tmp_path)
    assert values(demand_df, "airport", "hour(hour_start)", "demand") == [
        ("AAAA", 1, 1),
        ("CCCC", 0, 1),
    ]


def test_kpis_match_between_stored_and_derived_star_schemas(spark, loaded):
    stored_star = StoredStar(spark, loaded.warehouse)
    derived_star = DerivedStar(read_export(spark, loaded.raw))

    def assert_kpi_matches(name: str) -> None:
        stored_result = run_kpi(name, stored_star).toArrow()
        assert stored_result.num_rows, name
        assert_same_rows(stored_result, run_kpi(name, derived_star).toArrow())

    run_concurrently(spark, *(partial(assert_kpi_matches, name) for name in KPIS))
    with pytest.raises(ValueError, match="top_airports"):
        run_kpi("no_such_kpi", stored_star)


def test_dashboard_refresh_requires_warehouse_and_does_not_modify_it(
    spark, loaded, tmp_path
):
    with pytest.raises(WarehouseNotBuiltError):
        refresh_dashboard(spark, tmp_path / "nowhere", tmp_path / "panels")
    files_before = sorted(Path(loaded.warehouse).rglob("*"))
    totals = dict(
        values(
            refresh_dashboard(spark, loaded.warehouse, tmp_path / "panels"),
            "panel",
            "total",
        )
    )
    assert set(totals) == set(PANELS)
    assert (
        totals["warehouse_totals"]
        == totals["hourly_demand"]
        == totals["weekday_demand"]
        == 41
    )
    assert values(
        read_panel(spark, tmp_path / "panels", "top_airports"), "codigo_icao"
    ) == ["AAAA", "BBBB"]
    assert sorted(Path(loaded.warehouse).rglob("*")) == files_before


def test_cli_commands_produce_expected_output(
    spark, loaded, data_dirs, tmp_path, capsys
):
    write_export_file(tmp_path / "new" / "day2.snappy.parquet", INCREMENTAL_FLIGHTS)
    main(["add", str(tmp_path / "new"), loaded.warehouse])
    main(
        [
            "sql",
            loaded.warehouse,
            "SELECT 'facts: ' || count(*) FROM fact_vuelo JOIN dim_fecha USING (fecha_id)",
        ]
    )
    main(["run", "cleaning_audit", data_dirs["sf0.001"]])
    main(["superseded", loaded.warehouse])
    stdout = capsys.readouterr().out
    assert (
        "facts: 43" in stdout
        and "claves_nulas" in stdout
        and "dim_aeropuerto/load_number=1/attempt=" in stdout
    )

    main(
        [
            "--out",
            str(tmp_path / "answer"),
            "kpi",
            "top_airports",
            loaded.warehouse,
            "--top",
            "1",
        ]
    )
    assert pq.read_table(tmp_path / "answer")["codigo_icao"].to_pylist() == ["BBBB"]


def test_rebuild_loads_streamed_and_corrected_flights_from_staging(
    spark, loaded, tmp_path
):
    write_export_file(tmp_path / "new" / "day2.snappy.parquet", INCREMENTAL_FLIGHTS)
    main(["stream", "ingest", str(tmp_path / "new"), loaded.staging])
    assert values(
        read_staging(spark, loaded.staging).filter("icao24 = 'a0'"), "aeropuerto_origen"
    ) == ["AAAA"]
    main(["correct", str(tmp_path / "new"), loaded.staging])
    main(["rebuild", loaded.staging, loaded.warehouse])
    day2_flights_df = StoredStar(spark, loaded.warehouse).flights.filter(
        "archivo_origen LIKE 'day2%'"
    )
    assert values(day2_flights_df, "icao24", "origin") == [
        ("a0", "CCCC"),
        ("late", "AAAA"),
        ("next", "NEW1"),
    ]
