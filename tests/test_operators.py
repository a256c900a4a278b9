import random

import numpy as np
import pytest

from jetwake.crosscheck import load_sql_statements
from jetwake.operators import lookup
from jetwake.operators.cleaning import clean_flights
from jetwake.operators.delay import with_delay
from jetwake.operators.demand import demand_and_capacity
from jetwake.operators.distribution import exact_quantiles, histogram
from jetwake.operators.graph import connected_components
from jetwake.operators.ordered import (
    window_totals,
    with_adjacent_flights,
    with_preceding_aggregates,
)
from jetwake.operators.spatial import SectorIndex, with_nearby_airports
from jetwake.operators.trajectory import compute_track_metrics
from jetwake.tracks import encounters
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.rows import (
    HOUR,
    NAN,
    make_airport,
    make_flight,
    to_dataframe,
    make_track_point,
    make_sector,
    values,
)


def test_cleaning_keeps_first_ingested_duplicate_and_is_idempotent(spark):
    raw_df = to_dataframe(
        spark,
        [
            make_flight(row_id=1, source_file="b"),
            make_flight(row_id=9, source_file="a"),
            make_flight(row_id=5, source_file="a"),
            make_flight("ABC123", row_id=6),
            make_flight("", row_id=7, origin=None),
            make_flight(None, row_id=8),
            make_flight(row_id=2, lasts=0),
            make_flight(row_id=3, lasts=-1),
            make_flight(row_id=4, firstseen=None),
        ],
    ).repartition(3)
    assert values(clean_flights(raw_df), "row_id", "origin") == [
        (5, "AAAA"),
        (6, "AAAA"),
        (7, "DESCONOCIDO"),
    ]
    assert values(
        clean_flights(clean_flights(raw_df).select(raw_df.columns)), "row_id"
    ) == [5, 6, 7]
    assert values(clean_flights(raw_df, latest=True), "row_id") == [1, 6, 7]


def test_track_metrics_handle_short_and_malformed_tracks(spark):
    tracks = [
        None,
        [],
        [make_track_point(0, 1, 2, 300)],
        [
            make_track_point(0, 0, 0, 100),
            make_track_point(1, 1, 0, NAN),
            make_track_point(2, 2, 0, 200),
        ],
        [make_track_point(0, 0, 0, None), None, make_track_point(2, 2, 0, None)],
        [make_track_point(0, NAN, 0), make_track_point(1, NAN, 0)],
    ]
    metrics_df = compute_track_metrics(
        to_dataframe(spark, [make_flight(track=track) for track in tracks])
    )
    distance_exprs = ("round(distancia_recorrida_km)", "round(distancia_directa_km)")
    assert values(
        metrics_df,
        "row_id",
        "num_puntos_track",
        *distance_exprs,
        "altitud_promedio_m",
        "lat_destino",
    ) == [
        (0, 0, None, None, None, None),
        (1, 0, None, None, None, None),
        (2, 1, None, None, 300, 1),
        (3, 3, 222, 222, 150, 2),
        (4, 3, 0, 222, None, 2),
        (5, 2, 0, None, 5000, None),
    ]


def test_delay_is_normal_at_one_stddev_and_requires_five_flights_per_route(spark):
    rows = [
        make_flight(leaves=departure_s, lasts=4001 + 700 * (departure_s % 2))
        for departure_s in range(6)
    ]
    rows += [
        make_flight(leaves=departure_s, destination="RARE")
        for departure_s in range(10, 14)
    ]
    assert (
        values(with_delay(clean_flights(to_dataframe(spark, rows))), "regularity")
        == ["dentro_de_lo_normal"] * 6
    )


def test_capacity_is_exact_and_requires_ten_active_hours(spark):
    demand_by_airport = {"TEN": [1] * 9 + [11], "NINE": [1] * 9}
    rows = [
        make_flight(f"{code}{i}", hour * HOUR, origin=code)
        for code, hourly_demand in demand_by_airport.items()
        for hour, demand in enumerate(hourly_demand)
        for i in range(demand)
    ]
    assert set(
        values(
            demand_and_capacity(clean_flights(to_dataframe(spark, rows))),
            "airport",
            "capacity",
        )
    ) == {("TEN", 2.0)}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed rows and their DataFrame, with one hot key, duplicate timestamps and long time gaps."""
    rng = random.Random(2)
    rows = [
        (
            row_id,
            rng.choice("aaaaabc"),
            rng.choice([-9, 0, 0, 40]) * HOUR + 50 * rng.randrange(200),
            row_id % 17,
        )
        for row_id in range(600)
    ]
    return rows, spark.createDataFrame(
        rows, "id int, key string, second int, weight int"
    )


def test_adjacent_flights_match_lag_and_lead(lopsided):
    flights_df = lopsided[1].selectExpr(
        "key AS icao24", "second AS firstseen", "id AS lastseen"
    )
    window = "OVER (PARTITION BY icao24 ORDER BY firstseen, lastseen)"
    actual = values(
        with_adjacent_flights(flights_df, "lastseen"),
        "lastseen",
        "previous.lastseen",
        "next.lastseen",
    )
    assert actual == values(
        flights_df, "lastseen", f"lag(lastseen) {window}", f"lead(lastseen) {window}"
    )


def test_preceding_aggregates_match_window_functions(lopsided):
    aggregates = {"total": ("sum", "weight"), "highest": ("max", "id")}
    result_df = with_preceding_aggregates(
        lopsided[1], ["key"], "second, id", "floor(second / 1000)", aggregates
    )
    window = "OVER (PARTITION BY key ORDER BY second, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = values(
        lopsided[1], "id", f"coalesce(sum(weight) {window}, 0)", f"max(id) {window}"
    )
    assert values(result_df, "id", "total", "highest") == expected


@pytest.mark.parametrize(("first", "last"), [(0, 0), (-1000, -1), (150, 4000)])
def test_window_totals_match_brute_force(lopsided, first, last):
    rows, df = lopsided
    expected = {}
    for _, key, second, _ in rows:
        window_weights = [
            weight
            for _, other_key, other_second, weight in rows
            if other_key == key and first <= other_second - second <= last
        ]
        expected[key, second] = (key, second, len(window_weights), sum(window_weights))
    result_df = window_totals(df, df, ["key"], first, last)
    assert values(result_df, "key", "second", "events", "weight") == sorted(
        expected.values()
    )


@pytest.mark.parametrize("bucket_width", [0.5, 700, 1e9])
def test_quantiles_are_exact_for_any_bucket_width(lopsided, bucket_width):
    rows, df = lopsided
    probabilities = {"lowest": 0, "middle": 0.5, "high": 0.99, "highest": 1}
    actual = values(exact_quantiles(df, ["key"], "second", probabilities, bucket_width))
    assert [key for key, *_ in actual] == ["a", "b", "c"]
    for key, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(
                [row[2] for row in rows if row[1] == key], [*probabilities.values()]
            )
        )


def test_histogram_includes_upper_bound_and_widens_zero_width_range(spark):
    assert values(histogram(spark.range(5), "id", 2)) == [(0, 0, 2, 2), (1, 2, 4, 3)]
    assert values(histogram(spark.range(5), "7 + 0 * id", 2, 0.99)) == [
        (0, 6.5, 7, 0),
        (1, 7, 7.5, 5),
    ]


def test_connected_components_handle_long_chains_with_random_ids(spark):
    nodes = random.Random(4).sample(range(600), 600)
    chains = nodes[:500], nodes[500:599], [nodes[599]] * 2
    pairs = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges_df = spark.createDataFrame(pairs, "node int, neighbour int")
    assert dict(values(connected_components(edges_df))) == {
        node: min(chain) for chain in chains for node in chain
    }


def test_finds_nearby_airports_across_antimeridian_and_pole(spark):
    airports = [
        make_airport("DATE", 0, 179.99),
        make_airport("POLE", 89.97, 0),
        make_airport("FAR", 0, 179.9),
        make_airport("NAN", NAN, 0),
    ]
    coordinates = [(0.0, -179.99), (89.97, 180.0), (None, 0.0)]
    positions_df = spark.createDataFrame(
        coordinates, "latitude double, longitude double"
    )
    result_df = with_nearby_airports(
        positions_df, to_dataframe(spark, airports, "airports"), 10
    )
    assert values(result_df, "latitude", "nearby.airport_code") == [
        (0, ["DATE"]),
        (89.97, ["POLE"]),
        (None, []),
    ]


def test_sector_lookup_follows_even_odd_rule(spark):
    concave_polygon = [(0, 0), (0, 9), (9, 9), (9, 6), (3, 6), (3, 3), (9, 3), (9, 0)]
    self_intersecting_polygon = [(20, 0), (24, 4), (20, 4), (24, 0)]
    sectors = [
        make_sector(1, concave_polygon, 100, 200),
        make_sector(2, self_intersecting_polygon),
        make_sector(3, [*concave_polygon, None]),
    ]
    inside = [
        (5, 1, 100, 1),
        (5, 8, 199, 1),
        (1, 4, 150, 1),
        (21.5, 0.5, 0, 2),
        (22.5, 3.5, 0, 2),
    ]
    outside = [(5, 4, 150), (5, 1, 200), (5, 1, NAN), (21, 2, 0), (23, 2, 0)]
    positions_df = spark.createDataFrame(
        [tuple(map(float, row[:3])) for row in inside + outside],
        "latitude double, longitude double, altitude double",
    )
    assert values(
        SectorIndex(to_dataframe(spark, sectors, "sectors")).locate(
            positions_df, ["altitude"]
        )
    ) == sorted(inside)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_salts_hot_keys(
    spark, lopsided, monkeypatch, how
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(lookup, "MAX_SALTED_KEYS", 2)
    lookup_df = spark.createDataFrame(
        [("a", "crowded"), ("b", "quiet"), ("z", "absent")], "key string, name string"
    )
    result_df = lookup.Lookup(lookup_df, ["key"]).join(lopsided[1], ["id"], how)
    assert values(result_df) == values(lopsided[1].join(lookup_df, "key", how))


@pytest.mark.parametrize("crowded_from", [0, 6])
def test_encounters_in_dense_blocks_match_reference_sql(
    spark, data_dirs, plans, monkeypatch, crowded_from
):
    monkeypatch.setattr(encounters, "CROWDED_ENTRIES", crowded_from)
    expected = run_duckdb_query(
        load_sql_statements()["close_encounters"], data_dirs["awkward"]
    )
    assert_same_rows(
        plans["close_encounters"](spark, data_dirs["awkward"]).toArrow(), expected
    )


@pytest.mark.parametrize("crowded_from", [1, 1000])
def test_encounters_at_thresholds_and_dense_block_boundary(
    spark, monkeypatch, crowded_from
):
    monkeypatch.setattr(encounters, "CROWDED_ENTRIES", crowded_from)
    matching_points = [
        make_track_point(0, 0, 179.99),
        make_track_point(0, 0, 179.99),
        make_track_point(-1, 0, 179.99),
        make_track_point(30, 0, -179.93, 5299),
    ]
    non_matching_points = [
        make_track_point(61, 0, 179.99),
        make_track_point(0, 0, 179.99, 4700),
        make_track_point(0, 0.084, 179.99),
        make_track_point(0, 0, 179.99, 2999),
    ]
    rows = [
        make_flight(f"a{i}", track=[point])
        for i, point in enumerate(matching_points + non_matching_points)
    ]
    rows += [
        make_flight("alone", departure_s, track=[make_track_point(0, 5, 5)])
        for departure_s in (0, 1)
    ]
    assert values(encounters.close_encounters(to_dataframe(spark, rows)), "row_id") == [
        0,
        1,
        2,
        3,
    ]
