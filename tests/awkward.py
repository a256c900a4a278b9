"""Generate a small synthetic test dataset with a high rate of edge cases.

The data is heavily skewed towards one aircraft, one route and one group of duplicates. Timestamps are coarse-grained
to produce ties and exact boundary values, and some fall before 1970 or near the 32-bit limit. Positions cross the
antimeridian and reach a pole. The malformed callsigns and invalid coordinates are intentional.
"""

import math
import random
from itertools import product
from pathlib import Path

from tests.rows import (
    DAY,
    INF,
    BASE_EPOCH_S,
    NAN,
    make_airport,
    make_flight,
    make_track_point,
    make_position_report,
    make_sector,
    write_input_tables,
)

AIRPORTS = [
    make_airport("HUB1", 10.0, 178.0, elevation_m=10, time_zone="Europe/Madrid"),
    make_airport("EAST", 11.0, 179.98, elevation_m=-5, time_zone="Asia/Kathmandu"),
    make_airport("WEST", 11.0, -179.97, elevation_m=None, time_zone="Pacific/Auckland"),
    make_airport("TWIN", 11.0, -179.97, elevation_m=0, time_zone="Mars/Olympus"),
    make_airport("FAR1", 14.0, -176.0, elevation_m=2500, time_zone="+02:00"),
    make_airport("POLE", 89.97, 20.0, elevation_m=2**31 - 1, time_zone="UTC"),
    make_airport("LOST", None, 178.0, time_zone="America/Lima"),
    make_airport("VOID", NAN, INF, time_zone=None),
]
_STAR_POLYGON = [(1.3 if step % 2 else 0.4, step / 6.4) for step in range(40)]
SECTORS = [
    make_sector(
        1,
        [
            (8.03, 176.01),
            (8.11, 179.99),
            (12.57, 179.98),
            (10.21, 178.53),
            (12.43, 176.07),
        ],
        0,
        6000,
    ),
    make_sector(
        2,
        [(9.01, 177.03), (12.03, 179.91), (9.07, 179.93), (12.11, 177.09)],
        3000,
        12000,
    ),
    make_sector(
        3, [(9.01, -179.99), (15.03, -179.98), (15.03, -175.01), (9.01, -175.03)]
    ),
    make_sector(4, [(9.0, 177.0), (None, 179.0), (12.0, 179.0)]),
    make_sector(5, [(9.0, 177.0), (12.0, NAN), (12.0, 179.0), None]),
    make_sector(6, []),
    make_sector(
        7,
        [
            (10.5 + radius * math.cos(angle), 178.6 + radius * math.sin(angle))
            for radius, angle in _STAR_POLYGON
        ],
    ),
]

_AIRPORT_POSITIONS = {
    row["airport_code"]: (row["latitude"], row["longitude"]) for row in AIRPORTS[:6]
}
_AIRPORT_CODES = ["HUB1"] * 3 + [
    *_AIRPORT_POSITIONS,
    "LOST",
    "VOID",
    "hub1",
    "",
    "DESCONOCIDO",
    None,
    None,
    None,
]
_AIRCRAFT = ["000001"] * 4 + ["a1", "A1", "", "b2", "c3", "d4", "é5", "f6"]
_CALLSIGNS = ["ABC123  "] * 4 + [
    " abc123",
    "XYZ9",
    "XYZ9\n",
    "ABC123456",
    "ſſſ1",
    "N12AB",
    "",
    "    ",
    None,
]
_FILES = [
    "a.snappy.parquet",
    "B b+1.snappy.parquet",
    "ñ%20.snappy.parquet",
    "z.snappy.parquet",
]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    history = [_make_flight(rng) for _ in range(700)] + _make_broken_flights(rng)
    history += [
        _make_flight(rng, departure_s)
        for departure_s in (
            -BASE_EPOCH_S - 4000,
            -BASE_EPOCH_S - 300,
            2**31 - 1 - BASE_EPOCH_S - 100_000,
        )
    ]
    history += [_make_duplicate(rng, rng.choice(history)) for _ in range(60)]
    history += [_make_duplicate(rng, history[0]) for _ in range(300)]
    delivery = [_make_flight(rng) for _ in range(150)]
    delivery += [
        _make_duplicate(rng, rng.choice(history + delivery)) for _ in range(120)
    ]
    history += _make_regular_flights()
    for rows in (history, delivery):
        for row, row_id in zip(rows, rng.sample(range(-500, 5000), len(rows))):
            row["row_id"] = row_id
        rng.shuffle(rows)
    return write_input_tables(
        output_dir,
        raw_flights=history,
        new_flights=delivery,
        position_reports=_make_position_reports(rng),
        airports=AIRPORTS,
        sectors=SECTORS,
    )


def _make_regular_flights() -> list[dict]:
    """Generate eight daily flights around midnight with densely sampled descents, skipping the seventh day."""
    rows = []
    for day, flight_number in product(set(range(14)) - {6}, range(8)):
        departure_s = day * DAY + 60 * flight_number - 50 * (day % 3 == 0)
        altitudes = [3000, 2500, 2000, 2000 - 500 * (flight_number % 2), 1000, 500, 0]
        track = [
            make_track_point(
                departure_s + 90 * step, 14 + flight_number, -176.0, altitude
            )
            for step, altitude in enumerate(altitudes)
        ]
        columns = {
            "callsign": f"REG{flight_number}",
            "track": track,
            "source_file": _FILES[0],
        }
        rows.append(
            make_flight(
                f"r{flight_number}", departure_s, 600, "DAY1", "FAR1", **columns
            )
        )
    return rows


def _make_flight(rng: random.Random, departure_s: int | None = None) -> dict:
    if departure_s is None:
        day = rng.choice([0, 5, 6, 6, 7, 12, 13])
        departure_s = day * DAY + rng.randrange(-30, 60) * 300 + rng.choice([0, 0, 1])
    duration_s = rng.choice(
        [-60, 0, 1, 900, 2700, 2700, 3600, 3600, 3601, 4500, 5400, 10800, 90_000]
    )
    route = (
        ("HUB1", "WEST")
        if rng.random() < 0.3
        else (rng.choice(_AIRPORT_CODES), rng.choice(_AIRPORT_CODES))
    )
    row = make_flight(
        rng.choice(_AIRCRAFT),
        departure_s,
        duration_s,
        *route,
        source_file=rng.choice(_FILES),
        callsign=rng.choice(_CALLSIGNS),
        track=_make_track(rng, departure_s, *route),
        serials=rng.choice([None, [], [None], [7, 7], [7, None], [1, 2, 7], [-3]]),
    )
    for endpoint in ("departure", "arrival"):
        row[f"est{endpoint}airporthorizdistance"] = rng.choice(
            [None, 0, 5000, 5001, 15000, 15001, 2**31 - 1]
        )
        row[f"{endpoint}airportcandidatescount"] = rng.choice([None, 0, 1, 2])
        candidates = [
            dict(
                icao=rng.choice(_AIRPORT_CODES),
                horizdistance=rng.choice([None, 10000, 10001]),
            )
            for _ in range(3)
        ]
        row[f"other{endpoint}airportcandidates"] = rng.choice(
            [None, [], candidates, [None, *candidates]]
        )
    if rng.random() < 0.04:
        row[rng.choice(["icao24", "firstseen", "lastseen"])] = None
    return row


def _make_track(
    rng: random.Random, departure_s: int, origin: str, destination: str
) -> list | None:
    num_points = rng.choice([None, 0, 1, 2, 5, 12, 12, 25, 25, 60])
    if num_points is None:
        return None
    start, end = (
        _AIRPORT_POSITIONS.get(code, (12 + rng.random() / 2, 177 + rng.random() / 2))
        for code in (origin, destination)
    )
    longitude_delta = (end[1] - start[1] + 180) % 360 - 180
    track, time_s, heading = [], departure_s, 0
    heading_changes = rng.choice([[0, 5, -5], [90, 110, 180], [-110]])
    for index in range(num_points):
        progress = index / max(num_points - 1, 1)
        latitude = min(
            90, start[0] + progress * (end[0] - start[0]) + rng.gauss(0, 0.03)
        )
        longitude = (
            start[1] + progress * longitude_delta + rng.gauss(0, 0.03) + 180
        ) % 360 - 180
        altitude = rng.choice(
            [-10, 0, 999, 1000]
            if progress in (0, 1)
            else [3000, 3299, 3300, 6000, 21000]
        )
        point = make_track_point(
            time_s,
            latitude,
            longitude,
            altitude,
            heading % 360,
            rng.choice([False] * 6 + [True, True, None]),
        )
        if rng.random() < 0.03:
            invalid_value = rng.choice([None, NAN, INF, -INF])
            point[rng.choice(["latitude", "longitude", "altitude", "heading"])] = (
                invalid_value
            )
        if rng.random() < 0.03:
            point.update(
                rng.choice(
                    [
                        {"time": None},
                        {"latitude": 127.5},
                        {"longitude": 180.0},
                        {"heading": 360.0},
                    ]
                )
            )
        track.append(None if rng.random() < 0.01 else point)
        time_s += rng.choice(
            [-30, 0, 30, 31, 60, 60, 140, 140, 140, 300, 600, 601, 900, 901]
        )
        heading += rng.choice(heading_changes)
    return track


def _make_broken_flights(rng: random.Random) -> list[dict]:
    rows, departure_s = [], 2 * DAY
    for _ in range(40):
        route = [rng.choice([None] * 6 + ["DESCONOCIDO", "EAST"]) for _ in range(2)]
        callsign = rng.choice(["ABC1", "ABC1  "] * 6 + ["  ", None])
        rows.append(make_flight("000001", departure_s, 1500, *route, callsign=callsign))
        departure_s += 1500 + rng.choice([-1, 0, 0, 600, 2400, 2400, 2401])
    return rows


def _make_duplicate(rng: random.Random, original: dict) -> dict:
    duplicate = {**original, "source_file": rng.choice(_FILES)}
    if rng.random() < 0.5:
        duplicate.update(
            estdepartureairport=rng.choice(_AIRPORT_CODES),
            callsign=rng.choice(_CALLSIGNS),
        )
    return duplicate


def _make_position_reports(rng: random.Random) -> list[dict]:
    rows = []
    for report_id in range(1500):
        time_s = (
            rng.choice([6, 7]) * DAY
            + rng.randrange(-200, 200) * 300
            + rng.choice([0, 0, 1])
        )
        row = make_position_report(
            report_id,
            time_s,
            9 + 4 * rng.random(),
            (177 + 6 * rng.random() + 180) % 360 - 180,
            rng.choice([*_AIRCRAFT, "fffff0"]),
            rng.choice([-5, 0.25, 60, 60.5, DAY]),
            receiver_id=rng.choice([1, 1, 2, 777]),
            callsign=rng.choice(_CALLSIGNS),
            altitude=rng.choice([None, NAN, 0.0, 3000.0, 6000.0]),
            onground=rng.choice([False, False, True, None]),
        )
        if rng.random() < 0.1:
            row.update(
                rng.choice(
                    [
                        {"icao24": None},
                        {"seen": None},
                        {"latitude": NAN},
                        {"longitude": None},
                    ]
                )
            )
        rows.extend([row] * rng.choice([1, 1, 1, 2]))
    return rows
