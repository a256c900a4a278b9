from datetime import date, datetime

import pytest

from jetwake.functions import clock, geo, labels, numbers, track
from tests.rows import (
    INF,
    BASE_EPOCH_S,
    NAN,
    make_flight,
    to_dataframe,
    make_track_point,
)


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(
        spark.sql(f"SELECT {', '.join(expressions)}").first()
    )


def test_haversine_distances(evaluate):
    one_degree_km, antimeridian_km, antipodal_km, *invalid_results = evaluate(
        geo.haversine_km("0D", "0D", "1D", "0D"),
        geo.haversine_km("0D", "179.5D", "0D", "-179.5D"),
        geo.haversine_km("12.3D", "0D", "-12.3D", "180D"),
        *(
            geo.haversine_km("0D", "0D", value, "0D")
            for value in ("double(NULL)", "double('nan')", "double('inf')")
        ),
    )
    assert [one_degree_km, antimeridian_km, antipodal_km] == pytest.approx(
        [111.19493, 111.19493, 20015.087]
    )
    assert invalid_results == [None] * 3


def test_angles(evaluate):
    assert evaluate(*map(geo.wrap_degrees, ("180", "-180", "179", "-181", "360"))) == [
        -180,
        -180,
        179,
        179,
        0,
    ]
    assert evaluate(
        geo.longitude_delta("179", "-179"), geo.longitude_delta("-90", "90")
    ) == [2, 180]
    assert evaluate(
        geo.bearing("0", "0", "1", "0"), geo.bearing("0", "179", "0", "-179")
    ) == pytest.approx([0, 90])


def test_confidence_thresholds_are_inclusive(evaluate):
    cases = {
        ("NULL", "0"): "sin_dato",
        ("5000", "1"): "alta",
        ("5000", "0"): "alta",
        ("5000", "2"): "media",
        ("5000", "NULL"): "media",
        ("5001", "1"): "media",
        ("15000", "9"): "media",
        ("15001", "0"): "baja",
    }
    assert evaluate(*(labels.airport_confidence(*case) for case in cases)) == list(
        cases.values()
    )


def test_operator_codes(evaluate):
    # The malformed callsigns are synthetic test data.
    callsigns = (
        "'abc1    '",
        "' ABC1X2Y3'",
        "'ABC123456'",
        "'AB12'",
        r"'ABC1\n'",
        "'ſſſ1'",
        "''",
        "string(NULL)",
    )
    assert (
        evaluate(*map(labels.operator_code, callsigns))
        == ["ABC", "ABC"] + ["OTHER"] * 6
    )


def test_half_up_rounding_treats_only_exact_halves_as_ties(evaluate):
    assert evaluate(
        numbers.round_half_up("1.005D", 2), numbers.round_half_up("0.25D", 1)
    ) == [1.0, 0.3]
    assert evaluate(
        numbers.rounded_ratio("201", "200", 2), numbers.rounded_ratio("1", "3", 1)
    ) == [1.01, 0.3]


@pytest.mark.parametrize(
    "zone", ["UTC", "America/Lima", "Asia/Kathmandu", "Europe/Madrid"]
)
def test_times_are_utc_regardless_of_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    timestamp_expr = clock.utc_timestamp("second")
    result_df = session.sql(
        f"""SELECT {timestamp_expr}, {clock.utc_date("second")}, {clock.hour_of_day("second")}, {clock.epoch_seconds(timestamp_expr)}
            FROM VALUES (-1), (1743301800) AS seconds(second)"""
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (datetime(1969, 12, 31, 23, 59, 59), date(1969, 12, 31), 23, -1),
        (datetime(2025, 3, 30, 2, 30), date(2025, 3, 30), 2, 1743301800),
    ]


def test_day_names(evaluate):
    saturday = "DATE '2025-03-29'"
    monday = "DATE '2025-03-31'"
    assert evaluate(clock.day_name(saturday), clock.day_name(monday, "en")) == [
        "Sábado",
        "Monday",
    ]
    assert evaluate(clock.is_weekend(saturday), clock.is_weekend(monday)) == [
        True,
        False,
    ]


def test_track_keeps_first_valid_point_per_timestamp_in_time_order(spark):
    invalid_points = [
        None,
        make_track_point(5, NAN, 0),
        make_track_point(None, 4, 0),
        make_track_point(7, 5, INF),
    ]
    raw_track = [
        make_track_point(9, 1, 0),
        *invalid_points,
        make_track_point(5, 3, 0),
        make_track_point(5, 2, 0),
    ]
    flights_df = to_dataframe(
        spark,
        [make_flight(track=raw_track), make_flight(track=[]), make_flight(track=None)],
    )
    result_df = flights_df.selectExpr(
        f"transform({track.valid_track_points()}, it -> struct(it.time - {BASE_EPOCH_S}, it.latitude))"
    )
    assert [row[0] for row in result_df.collect()] == [[(5, 3), (9, 1)], [], None]
