"""Test streaming jobs batch by batch, injecting failures both before and after a commit."""

from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jetwake.operators.spatial import SectorIndex
from jetwake.sources.store import Store
from jetwake.streaming import feeds, flights, positions, sessions
from jetwake.warehouse.staging import read_staging
from tests.rows import (
    DAY,
    HOUR,
    BASE_EPOCH_S,
    NAN,
    to_arrow_table,
    make_flight,
    to_dataframe,
    make_track_point,
    make_position_report,
    make_sector,
    values,
    write_export_file,
)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "tables")


@pytest.fixture
def feed(spark, tmp_path, folder):
    """Return a helper that writes each input batch and then runs a streaming job.

    The first batch fails before its commit and the second just after; the job is restarted each time.
    """
    input_dir = tmp_path / "inbox"
    original_commit = Store.commit
    input_dir.mkdir()

    def run_batches(job, *batches: list[dict]) -> None:
        for batch_index, batch in enumerate(batches):
            file = input_dir / f"wave{batch_index}.snappy.parquet"
            if "report_id" in batch[0]:
                pq.write_table(to_arrow_table(batch, "position_reports"), file)
                stream = feeds.position_reports(spark, input_dir)
            else:
                write_export_file(file, batch)
                stream = feeds.export_files(spark, input_dir)

            def inject_failure(
                store: Store, after_commit: bool = batch_index == 1
            ) -> None:
                if after_commit:
                    original_commit(store)
                raise OSError("stopped midway")

            if batch_index < 2:
                with mock.patch.object(Store, "commit", inject_failure), pytest.raises(
                    StreamingQueryException, match="midway"
                ):
                    job(stream, folder).awaitTermination()
            job(stream, folder).awaitTermination()

    return run_batches


def test_ingest_deduplicates_flights_keeping_first_occurrence(spark, feed, folder):
    feed(
        flights.ingest,
        [
            make_flight(
                "a", track=[make_track_point(0, 0, 0), make_track_point(1, 1, 0)]
            ),
            make_flight("a", origin="COPY"),
            make_flight(None),
        ],
        [make_flight("a", origin="LATE"), make_flight("b", -9 * DAY, origin=None)],
    )
    select_exprs = (
        "icao24",
        "aeropuerto_origen",
        "left(archivo_origen, 5)",
        "round(distancia_recorrida_km)",
    )
    staged = values(read_staging(spark, folder), *select_exprs)
    assert staged == [("a", "AAAA", "wave0", 111), ("b", "DESCONOCIDO", "wave1", None)]


def test_movements_count_late_flights_by_event_time_and_ignore_duplicates(
    spark, feed, folder
):
    feed(
        flights.count_movements,
        [make_flight("a"), make_flight("b", 6 * DAY, destination=None)],
        [
            make_flight("a", origin="COPY"),
            make_flight("late", 60, origin="AAAA", destination="AAAA"),
        ],
    )
    select_exprs = (
        "airport",
        "day(hour_start)",
        "hour(hour_start)",
        "departures",
        "arrivals",
    )
    assert values(flights.read_movements(spark, folder), *select_exprs) == [
        ("AAAA", 24, 0, 2, 0),
        ("AAAA", 24, 1, 0, 1),
        ("AAAA", 30, 0, 1, 0),
        ("BBBB", 24, 1, 0, 1),
    ]


def test_slot_alerts_once_when_demand_first_exceeds_capacity(spark, feed, folder):
    history = [make_flight("old", hour * HOUR) for hour in range(20)] + [
        make_flight("extra")
    ]
    flights.prepare_saturation_watch(to_dataframe(spark, history), folder)
    feed(
        flights.watch_saturation,
        [
            make_flight("a", 0),
            make_flight("a", HOUR),
            make_flight("old", 2 * HOUR),
            make_flight("a", 22 * HOUR),
        ],
        [
            make_flight("b", HOUR),
            make_flight("b", 22 * HOUR),
            make_flight("b", 0, origin="NEW1"),
        ],
    )
    assert values(
        flights.read_watched_slots(spark, folder),
        "hour(hour_start)",
        "streamed",
        "demand",
        "alert",
    ) == [
        (0, 1, 3, False),
        (1, 2, 3, True),
        (22, 2, 2, True),
    ]
    assert values(
        Store(spark, folder).read(flights.ALERTS), "hour(hour_start)", "demand"
    ) == [(1, 2), (22, 2)]


def test_incoming_flights_are_classified_against_fixed_baselines(spark, feed, folder):
    with pytest.raises(FileNotFoundError, match="prepare"):
        flights.score_delays(to_dataframe(spark, []), folder)
    history = [make_flight(leaves=i, lasts=3000 + 1200 * (i % 2)) for i in range(6)]
    flights.prepare_delay_scoring(to_dataframe(spark, history), folder)
    feed(
        flights.score_delays,
        [make_flight("edge", lasts=4200), make_flight("slow", lasts=4260)],
        [
            make_flight("slow", lasts=4260, origin="COPY"),
            make_flight("fast", lasts=60),
            make_flight("unknown", origin=None),
        ],
    )
    assert values(
        flights.read_scores(spark, folder),
        "icao24",
        "retraso_relativo_minutos",
        "clasificacion",
    ) == [
        ("edge", 10, "dentro_de_lo_normal"),
        ("fast", -59, "mas_rapido_que_lo_usual"),
        ("slow", 11, "mas_lento_que_lo_usual"),
        ("unknown", None, None),
    ]


def test_late_reports_merge_and_correct_sessions_across_midnight(spark, feed, folder):
    parked_reports = [
        make_position_report(1000 + i, 900 * i, icao24="parked") for i in range(300)
    ]
    feed(
        sessions.rebuild_flights,
        [
            make_position_report(10, DAY - 1000, 0),
            make_position_report(11, DAY + 800, 9),
            make_position_report(12, DAY + 1701, 5),
            *parked_reports[:250],
        ],
        [
            make_position_report(13, DAY - 100, 1, altitude=9000.0),
            make_position_report(14, 0, NAN),
        ],
        [
            make_position_report(5, DAY + 800, 2),
            make_position_report(15, DAY - 1000, 50),
            *parked_reports[250:],
        ],
    )
    time_offset_exprs = (f"firstseen - {BASE_EPOCH_S}", f"lastseen - {BASE_EPOCH_S}")
    select_exprs = (
        "icao24",
        *time_offset_exprs,
        "points",
        "round(travelled_km)",
        "max_altitude_m",
    )
    assert values(sessions.read_flights(spark, folder), *select_exprs) == [
        ("abc123", DAY - 1000, DAY + 800, 3, 222, 9000),
        ("abc123", DAY + 1701, DAY + 1701, 1, None, 5000),
        ("parked", 0, 299 * 900, 300, 0, 5000),
    ]


def test_out_of_order_report_does_not_overwrite_newer_state(spark, feed, folder):
    feed(
        positions.track_aircraft,
        [
            make_position_report(1, 50, 1, callsign="  "),
            make_position_report(2, 0, icao24="quiet"),
        ],
        [
            make_position_report(3, 10, 2, callsign="OLD1  "),
            make_position_report(4, 5, 3, callsign="OLDER"),
            make_position_report(5, 99, 127.5),
        ],
    )
    assert values(
        positions.read_aircraft(spark, folder),
        "icao24",
        "report_id",
        "latitude",
        "callsign",
    ) == [
        ("abc123", 1, 1, "OLD1"),
        ("quiet", 2, 10, None),
    ]


def test_sector_occupancy_counts_distinct_aircraft_per_window(spark, feed, folder):
    sectors = SectorIndex(
        to_dataframe(
            spark, [make_sector(1, [(9, 9), (9, 11), (11, 11), (11, 9)])], "sectors"
        )
    )
    feed(
        partial(positions.count_sector_occupancy, sectors=sectors),
        [
            make_position_report(1, 900),
            make_position_report(2, 900, 30, icao24="outside"),
            make_position_report(3, 900, icao24="parked", onground=True),
        ],
        [make_position_report(4, 1199), make_position_report(5, 1200, icao24="second")],
    )
    actual = values(
        positions.read_occupancy(spark, folder), "minute(window_start)", "aircraft"
    )
    assert actual == [(0, 1), (5, 2), (10, 2), (15, 2), (20, 1)]


def test_latency_monitor_deduplicates_reports_within_and_across_batches(
    spark, feed, folder
):
    on_time = make_position_report(1, 0, lag_s=60)
    feed(
        positions.monitor_latency,
        [on_time, on_time],
        [
            on_time,
            make_position_report(2, 0, lag_s=60.5),
            make_position_report(3, 0, seen=None),
        ],
    )
    select_exprs = ("reports", "late_reports", "incomplete_reports", "max_lag_s")
    assert values(positions.read_latency(spark, folder), *select_exprs) == [
        (3, 1, 1, 60.5)
    ]


@pytest.mark.parametrize("column", ["icao24", "track"])
def test_missing_required_column_fails_stream_before_commit(
    spark, tmp_path, folder, column
):
    write_export_file(tmp_path / "inbox" / "a.snappy.parquet", [make_flight("a")])
    write_export_file(
        tmp_path / "inbox" / "b ñ.snappy.parquet", [make_flight("b")], without=[column]
    )
    with pytest.raises(
        StreamingQueryException, match=f"MissingColumnsError: .* lacks .* {column}"
    ):
        flights.count_movements(
            feeds.export_files(spark, tmp_path / "inbox"), folder
        ).awaitTermination()
    assert Store(spark, folder).version == 0


@pytest.mark.parametrize("name", ["latency", "occupancy", "flights"])
def test_rows_scanned_per_batch_do_not_grow_with_history(spark, tmp_path, folder, name):
    sectors = SectorIndex(
        to_dataframe(
            spark, [make_sector(1, [(9, 9), (9, 11), (11, 11), (11, 9)])], "sectors"
        )
    )
    occupancy_job = partial(positions.count_sector_occupancy, sectors=sectors)
    job = {
        "latency": positions.monitor_latency,
        "occupancy": occupancy_job,
        "flights": sessions.rebuild_flights,
    }[name]
    input_dir = tmp_path / "inbox"
    original_scan = Store._scan
    input_dir.mkdir()

    def run_and_count_scanned_rows(hours: range) -> int:
        offsets_s = range(hours.start * HOUR, hours.stop * HOUR, 300)
        pq.write_table(
            to_arrow_table(
                [make_position_report(offset_s, offset_s) for offset_s in offsets_s],
                "position_reports",
            ),
            input_dir / f"{hours.start}.parquet",
        )
        scanned_dfs = []

        def record_scan(*args):
            scanned_dfs.append(original_scan(*args))
            return scanned_dfs[-1]

        with mock.patch.object(Store, "_scan", record_scan):
            job(feeds.position_reports(spark, input_dir), folder).awaitTermination()
        return sum(
            pq.read_metadata(file).num_rows
            for df in scanned_dfs
            for file in df.inputFiles()
        )

    _, third_hour_count, _, last_hour_count = map(
        run_and_count_scanned_rows, [range(2), range(2, 3), range(3, 23), range(23, 24)]
    )
    assert 0 < last_hour_count <= third_hour_count
