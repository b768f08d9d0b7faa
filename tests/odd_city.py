"""A small city dataset that combines all the edge cases. All data, including the malformed text, is synthetic.

Zone vertices and many points lie on a 1/256-degree grid, so points fall exactly on zone boundaries and grid
cell edges. Timestamps fall exactly on period, night and allowed-lateness boundaries. The data is skewed: one
driver ID, one request and one rate history tick each account for a large share of their table.
"""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import (
    DAY,
    T0,
    make_arrow_table,
    make_attempt,
    box,
    to_geojson,
    epoch_to_datetime,
    to_csv_line,
    wkt,
)

HISTORY_END = 1745024400 + 3000
LIVE_NIGHT = T0 + 5 * DAY


def _place(x: float, y: float) -> tuple[float, float]:
    return x / 256, -38 + y / 256


def _make_ring(vertices: list) -> list:
    return [list(_place(x, y)) for x, y in vertices]


_SHAPES = {
    "West": [_make_ring(box(-8, 0, 0, 8))],
    "west": [_make_ring(box(0, 0, 8, 8)[::-1])],
    'Île, "vieille"': [_make_ring(box(8, 0, 16, 8)), _make_ring(box(12, 2, 14, 4))],
    "Notch ": [_make_ring([(0, 8), (16, 8), (16, 16), (8, 12), (0, 16), (0, 8)])],
    "Overlay": [_make_ring([(4, 4), (14, 4), (14, 14), (4, 4)])],
    "Bow tie": [_make_ring([(-8, 8), (0, 16), (0, 8), (-8, 16), (-8, 8)])],
    "Origin": [box(-0.01, -0.01, 0.01, 0.01)],
}
_INVALID_POLYGONS = [
    "POLYGON EMPTY",
    "POLYGON((0 0,1 0,1 1,0 1))",
    "POLYGON((0 0,1 1,0 0))",
    "POLYGON((0 0,1e999 0,1 1,0 0))",
    "POLYGON((0 0 0,1 0 0,1 1 0,0 0 0))",
    "MULTIPOLYGON(((0 0,1 0,1 1,0 0)))",
    "",
]
_EDGE_CASE_LINES = [
    "",
    "matching_id,request_id,request_latitude,request_longitude,driver_id,driver_latitude,driver_longitude,match,time",
    f"m,r,-37.99,0.01,d,-37.99,0.01,TRUE,+{LIVE_NIGHT},,",
    f",, -37.99 ,1e-2,,-37.99,.01,False,{LIVE_NIGHT}",
    "m,r,0,0,d,-0.0,0,true,-1",
    f"m,r,NaN,0.01,d,-37.99,0.01,true,{LIVE_NIGHT}",
    f"m,r,-37.99,0.01,d,-37.99,0.01,yes,{LIVE_NIGHT}",
    f"m,r,-37.99,0.01,d,-37.99,0.01,true,{LIVE_NIGHT}.0",
    f"m,r\rr,-37.99,0.01,d,-37.99,0.01,true,{LIVE_NIGHT}",
]
_EDGE_CASE_BODIES = [
    None,
    "",
    "{}",
    "null",
    '{"point": {}}',
    '{"point": null, "precision": 1}',
    '{"point": [0, 0]}',
    '{"point": {}, "precision": "3"}',
    '{"point": {}, "precision": 3.0}',
    '{"point": {}, "computeAt": 9223372036854775808}',
    '{"point": {"longitude": 0.01',
    '{"point": {}} and more',
    f'{{"POINT": {{"Longitude": 0.01, "latitude": -37.99}}, "precision": 9, "PRECISION": 2, "computeat": {T0 * 2}}}',
]


def build_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    zones = [(name, wkt(*rings)) for name, rings in _SHAPES.items()]
    zones += [
        zones[0],
        ("west", f" polygon {wkt(_make_ring(box(6, -4, 10, 2)))[7:]} "),
        ("Nowhere", _INVALID_POLYGONS[0]),
    ]
    lines = [
        to_csv_line(row)
        for row in _generate_attempts(rng, [LIVE_NIGHT + 4 * 3600 + 3000], 60)
    ] + _EDGE_CASE_LINES * 2
    return {
        "attempts": _corrupt_rows(
            rng,
            _generate_attempts(
                rng, [T0, T0 + 14100, T0 + 57300, T0 + DAY, T0 + 3 * DAY, -600], 45
            ),
        ),
        "zones": zones,
        "zone_file": list(enumerate(_build_zone_lines(zones), 1)),
        "landing_files": _files(rng, lines),
        "topic_records": _records(rng, lines),
        "rate_history": _generate_history(rng),
        "probes": [_generate_probe(rng, probe_id) for probe_id in range(-5, 200)],
        "lookup_calls": _calls(rng),
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write each table as one Parquet file."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def _random_point(rng: random.Random) -> tuple[float, float]:
    random_value = rng.random()
    if random_value < 0.04:
        return rng.choice([(0.0, 0.0), (-37.98, 0.02), (200.0, 95.0)])
    if random_value < 0.5:
        return _place(2 * rng.randint(-5, 9), 2 * rng.randint(-1, 9))
    return _place(rng.gauss(9, 5), rng.gauss(6, 4))


def _generate_attempts(
    rng: random.Random, start_times: list[int], n_runs: int
) -> list[tuple]:
    rows = []
    for start_time in start_times:
        pending_requests, computed_at = {"": _random_point(rng)}, start_time
        for run in range(n_runs):
            computed_at += rng.choice([0, 10, 10, 10, 20, 30, 60, 60, 300, 310])
            for _ in range(rng.randint(0, 3)):
                pending_requests[
                    f"{rng.choice('rRé ')}{start_time}-{len(rows)}-{len(pending_requests)}"
                ] = _random_point(rng)
            drivers = [
                "fleet",
                "fleet",
                "",
                *[f"d{i}" for i in range(rng.randint(3, 12))],
            ]
            driver_locations = [
                (driver, _random_point(rng))
                for driver in rng.sample(drivers, rng.randint(1, 4))
            ]
            for request, pickup in list(pending_requests.items()):
                delay = rng.choice(
                    [
                        0.5,
                        9,
                        60,
                        60.001,
                        900 - computed_at % 300,
                        900.001 - computed_at % 300,
                        9000,
                    ]
                )
                attempts = [
                    make_attempt(
                        request,
                        driver,
                        rng.random() < 0.09,
                        computed_at,
                        pickup,
                        location,
                        f"m{run}",
                        delay,
                    )
                    for driver, location in driver_locations
                ]
                rows += attempts
                if request and (any(row[7] for row in attempts) or rng.random() < 0.2):
                    del pending_requests[request]
    return rows


def _corrupt_rows(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    def sample_row_with_value(field_index: int, value) -> tuple:
        row = rng.choice(rows)
        return *row[:field_index], value, *row[field_index + 1 :]

    invalid_rows = [
        sample_row_with_value(field_index, None) for field_index in range(9)
    ]
    invalid_rows += [
        sample_row_with_value(field_index, value)
        for field_index in (2, 3, 5, 6)
        for value in (math.nan, math.inf, -math.inf)
    ]
    redelivered_rows = [
        sample_row_with_value(9, epoch_to_datetime(T0 + 4 * DAY)) for _ in range(30)
    ]
    all_rows = rows + invalid_rows * 2 + redelivered_rows + [rows[7]] * (len(rows) // 3)
    rng.shuffle(all_rows)
    return all_rows


def _build_zone_lines(zones: list[tuple[str, str]]) -> list[str]:
    tile_lines = [
        f"{wkt(_make_ring(box(x, y, x + 4, y + 4)))}|Tile {x} {y}"
        for x in range(0, 16, 4)
        for y in range(0, 12, 4)
    ]
    malformed_lines = [
        "polygon|name",
        "",
        "|",
        zones[0][1],
        f"{zones[0][1]}|",
        *[f"{text}|Bad" for text in _INVALID_POLYGONS],
    ]
    return [
        *tile_lines,
        *malformed_lines,
        *[f"{text}|{name}|ignored" for name, text in zones],
    ]


def _files(rng: random.Random, lines: list[str]) -> list[tuple]:
    keys = [
        f"data/{hour}/{prefix}tick {i}.csv"
        for hour in range(5)
        for prefix in ("", "_", ".")
        for i in range(4)
    ]
    keys += [
        "data.csv",
        "data-retry/é%20[1].csv",
        "archive/data/a.csv",
        "data/a.CSV",
        "data/a.csv.tmp",
        "Data/a.csv",
    ]
    files = [
        ("data/0/empty.csv", epoch_to_datetime(LIVE_NIGHT), ""),
        ("data/0/blank.csv", epoch_to_datetime(LIVE_NIGHT), "\r\n\n"),
    ]
    for key in keys:
        line_ending = rng.choice(["\n", "\n", "\r\n"])
        text = line_ending.join(rng.choices(lines, k=rng.randint(1, 20))) + rng.choice(
            [line_ending, line_ending, "", "\r"]
        )
        files.append(
            (key, epoch_to_datetime(LIVE_NIGHT + 3600 * rng.randint(4, 6)), text)
        )
    return [*files, ("data/copy.csv", *files[5][1:])]


def _records(rng: random.Random, lines: list[str]) -> list[tuple]:
    records = []
    for topic, partition in [
        ("matching-data", 0),
        ("matching-data", 1),
        ("matching-data-staging", 0),
    ]:
        offset = 2**14 - 100
        for payload in [*rng.choices(lines, k=250), *_EDGE_CASE_LINES, None]:
            offset += rng.choices([1, 3, 40_000], [60, 2, 1])[0]
            appended_at = epoch_to_datetime(
                LIVE_NIGHT
                + 5 * 3600
                + rng.choice([-4000, -60, -0.5, 0, 59.999, 60, 7200])
            )
            records += [(topic, partition, offset, appended_at, payload)] * rng.choices(
                [1, 2, 5], [20, 2, 1]
            )[0]
    rng.shuffle(records)
    return records


def _generate_history(rng: random.Random) -> list[tuple]:
    documents = [
        (
            "request",
            "Overlay",
            HISTORY_END - 6000,
            0.25,
            to_geojson(*_SHAPES["Overlay"]),
        )
    ] * 150
    for _ in range(600):
        zone_name = rng.choice(list(_SHAPES))
        computed_at = HISTORY_END - 300 * rng.randint(0, 60)
        boundary_changed = (
            zone_name == "west"
            and computed_at // 3000 % 2 == rng.choices([0, 1], [9, 1])[0]
        )
        rings = (
            [_make_ring(box(0, 0, 12, 8))] if boundary_changed else _SHAPES[zone_name]
        )
        rate = rng.choices([rng.uniform(0.1, 0.2), 0.0, 1.0], [20, 1, 1])[0]
        documents.append(
            (
                rng.choice(["request", "driver"]),
                zone_name,
                computed_at,
                rate,
                to_geojson(*rings),
            )
        )
    documents += [
        *rng.sample(documents, 40),
        ("driver", "Retired", 5, 1.0, to_geojson(_make_ring(box(2, 2, 6, 6)))),
    ]
    rng.shuffle(documents)
    return [(7 * i - 50, *document) for i, document in enumerate(documents)]


def _generate_probe(rng: random.Random, probe_id: int) -> tuple:
    point = rng.choices(
        [_random_point(rng), None, (None, None), (math.nan, -37.99)], [30, 1, 1, 1]
    )[0]
    as_of = rng.choice(
        [HISTORY_END, T0 + 3000, T0 + DAY + 3000, LIVE_NIGHT + 20_000]
    ) - 150 * rng.randint(0, 20)
    return (
        probe_id,
        rng.choice(["request", "driver"]),
        point,
        rng.choices([as_of, HISTORY_END - 6000, as_of * 1000, None], [20, 2, 1, 1])[0],
        rng.choice([1, 2, 3, 10, 70, -2, 0, 10_000, None]),
        rng.choice([0.1, 0.1, 0.5, 0.9, 0.0, 1.0, 1.25, -0.002, None]),
    )


def _calls(rng: random.Random) -> list[tuple]:
    bodies = list(_EDGE_CASE_BODIES)
    for _ in range(100):
        *_, as_of, precision, alpha = _generate_probe(rng, 0)
        point = dict(zip(("longitude", "latitude"), _random_point(rng)))
        bodies.append(
            json.dumps(
                {
                    "point": point,
                    "computeAt": as_of,
                    "precision": precision,
                    "smoothing": alpha,
                }
            )
        )
    routes = ["request"] * len(_EDGE_CASE_BODIES) + rng.choices(
        ["request", "driver", "Request", ""], [9, 9, 1, 1], k=100
    )
    return [
        (i, epoch_to_datetime(T0), route, body)
        for i, (route, body) in enumerate(zip(routes, bodies))
    ]
