"""Tests for decoding CSV lines and JSON bodies. The malformed inputs are synthetic."""

import json
import math
from functools import partial
import random

import pytest

from ridegauge.operators.calls import decode_calls
from ridegauge.operators.lines import (
    decode_lines,
    explode_file_lines,
    limit_files,
    filter_matcher_files,
    filter_valid_lines,
)
from tests.compare import assert_rows
from tests.rows import make_attempt, make_df, to_csv_line

INVALID_DECIMALS = ("", "NaN", "Infinity", "1e999", "1f", "0x1p3", "\t1", "１")
INVALID_JSON_NUMBERS = (".5", "5.", "NaN", "-Infinity", "1e999", "{}")
REJECTION_REASONS = {
    "m,r,1,2,d,3,4,true,5": None,
    ",,+1., -.2e+1 ,,3E0,-0,FaLsE,-005,,,": None,
    '"m",r ,1,2, d,3,4,TRUE,9223372036854775807': None,
    None: "no_payload",
    "": "field_count",
    "m,r,1,2,d,3,4,true": "field_count",
    "m,r,1,2,d,3,4,true,": "field_count",
    "m,r,1,2,d,3,4,true,5,6": "field_count",
    '"m,n",r,1,2,d,3,4,true,5': "field_count",
    **{f"m,r,1,2,d,3,{text},maybe,x": "coordinate" for text in INVALID_DECIMALS},
    **{
        f"m,r,1,2,d,3,4,{text},x": "flag"
        for text in ("1", "yes", "t", " true", "true\n", "falſe")
    },
    **{
        f"m,r,1,2,d,3,4,true,{text}": "time"
        for text in ("5.0", "5 ", "5\n", "1e3", "+", "9223372036854775808")
    },
}

BODY = '{"point": {"longitude": 0.041, "latitude": -37.977}, "computeAt": 1745024400, "precision": 3, "smoothing": 0.9}'
BODIES = [
    BODY,
    BODY.upper(),
    BODY.replace('"', "'"),
    f" \t\r\n{BODY}\n",
    f"{BODY} x",
    f"{BODY}, {BODY}",
    f"[{BODY}]",
    '{"point": {}}, {"end": 0}]}',
    '{"point": {}, "end": 1, "broken": 2, "~point": 3, "a\\"~POINT": 4}',
    '{"\\u0070oin\\u0054": {"\\u004Catitude": 1}}',
    '{"point": {"longitude": 1}, "POINT": {"latitude": 2}}',
    '{"point": {}, "point": null}',
    '{"point": {}, "precision": "x", "precision": 4}',
    '{"point": {"latitude": 1, "latitude": null}, "other": {"precision": "high", "point": 1, "a": [{"a": 1, "a": 2}]}}',
    *[
        f'{{"point": {first}, "point": {{}}}}'
        for first in ("null", "1", '"{}"', "[]", '{"latitude": true}', "{}")
    ],
    *[
        f'{{"point": {{}}, "computeAt": {n}, "COMPUTEAT": 1}}'
        for n in ("null", "1.0", '"1"', "{}", 2**63, 2**63 - 1)
    ],
    *[
        f'{{"point": {{"latitude": {n}, "latitude": 1}}}}'
        for n in ("1e999", "-1e999", "1e308", 10**400, "[1]", "-0")
    ],
    '{"point": {}, "smoothing": 1, "smoothing": 2, "note": "\\",\\"smoothing\\":\\"x", "latitude": "outside"}',
    '{"point": "{}"}',
    '{"point": {"longitude": "1"}}',
    '{"point": {"note": "a \\"quoted\\" \\\\", "longitude": 1}}',
    '{"point": {}, "note": "line\nbreak"}',
    '{"point": {}, "note": "\\q"}',
    '{"point": {}, "note": TRUE}',
    '{"point": {},}',
    '{"point": {} /* comment */}',
    '{"point": {}, "note": "' + "long " * 50_000 + '", "precision": 7}',
    *[
        f'{{"point": {{}}, "precision": {n}}}'
        for n in ("-0", "01", "+1", "1.0", "1e2", "[1]", "true", -(2**63), 2**63)
    ],
    *[
        f'{{"point": {{}}, "smoothing": {n}}}'
        for n in ("1", "1E-2", 10**30, *INVALID_JSON_NUMBERS)
    ],
    *["{}", "null", "1", '"text"', "", " ", None],
]


def decode_in_python(body: str | None) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_number(value, dtype: type):
        if value is None:
            return dtype(0)
        if type(value) not in (int, dtype) or not (
            -(2**63) <= value < 2**63 if dtype is int else math.isfinite(value)
        ):
            raise ValueError(value)
        return dtype(value)

    def parse_object(pairs: tuple, parsers: dict) -> dict:
        """Validate every occurrence of each known key and return the last value per key."""
        if type(pairs) is not tuple:
            raise ValueError(pairs)
        known_pairs = [
            (key.lower(), value) for key, value in pairs if key.lower() in parsers
        ]
        return {
            key: parsers[key](value)
            for key, value in [*dict.fromkeys(parsers).items(), *known_pairs]
        }

    def parse_point(pairs: tuple | None) -> dict | None:
        return (
            None
            if pairs is None
            else parse_object(
                pairs, {"longitude": parse_float, "latitude": parse_float}
            )
        )

    parse_float = partial(parse_number, dtype=float)
    parse_int = partial(parse_number, dtype=int)
    try:
        pairs = json.loads(
            body, parse_constant=reject_constant, object_pairs_hook=tuple
        )
        fields = parse_object(
            pairs,
            {
                "point": parse_point,
                "computeat": parse_int,
                "precision": parse_int,
                "smoothing": parse_float,
            },
        )
        values = [*(fields["point"] or {}).values(), *list(fields.values())[1:]]
    except (ValueError, TypeError, OverflowError):
        return "bad_body", *[None] * 6
    return (
        ("no_point", *[None] * 6)
        if fields.get("point") is None
        else (None, "request", *values)
    )


def test_invalid_lines_report_first_rejection_reason(spark):
    decoded_df = decode_lines(
        make_df(spark, "line_text", [(line,) for line in REJECTION_REASONS])
    )
    assert dict(decoded_df.select("line_text", "reason").collect()) == REJECTION_REASONS


def test_attempts_round_trip_through_csv(spark):
    rng = random.Random(4)
    points = [
        (rng.uniform(-180, 180), rng.gauss(0, 1) * 10 ** rng.randint(-300, 300))
        for _ in range(200)
    ]
    ids = ["", " r ", "é", '"d"']
    rows = [
        make_attempt(
            *rng.sample(ids, 2), rng.random() < 0.5, rng.randint(-9, 2**32), point
        )
        for point in points
    ]
    decoded_df = filter_valid_lines(
        decode_lines(make_df(spark, "line_text", [(to_csv_line(row),) for row in rows]))
    )
    assert sorted(decoded_df.drop("line_text").collect()) == sorted(
        row[:9] for row in rows
    )


def test_splits_lines_on_lf_and_strips_one_trailing_cr(spark):
    cases = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r": ["a"],
        "a\r\n\nb\r\r\n": ["a", "", "b\r"],
        "a\rb\n": ["a\rb"],
    }
    lines_df = explode_file_lines(
        make_df(spark, "key file_text", [(text, text) for text in cases])
    )
    assert_rows(
        lines_df,
        [
            (text, *numbered)
            for text, expected in cases.items()
            for numbered in enumerate(expected, 1)
        ],
    )


@pytest.mark.parametrize(("limit", "kept"), [(-1, 4), (0, 0), (2, 2), (9, 4)])
def test_file_limit_uses_code_point_order(spark, limit, kept):
    sorted_keys = ["data/file.csv", "data/file_2.csv", "data/￮.csv", "data/😀.csv"]
    keys = ["data/no.pdf", *sorted_keys[::-1], "data/no.txt", "other/file.csv"]
    limited_df = limit_files(
        filter_matcher_files(make_df(spark, "object_key", [(key,) for key in keys])),
        limit,
    )
    assert_rows(
        limited_df,
        [(key, file_no) for file_no, key in enumerate(sorted_keys[:kept], 1)],
    )


def test_body_decoding_matches_strict_json_parser(spark):
    rng = random.Random(5)
    bodies = list(BODIES)
    for _ in range(3000):
        body = rng.choice(BODIES[:17])
        pos = rng.randrange(len(body))
        bodies.append(
            body[:pos]
            + rng.choice(["", *'{}[]",:\\ -.e0~'])
            + body[pos + rng.choice([0, 1, 1, 999]) :]
        )
    decoded_df = decode_calls(
        make_df(
            spark,
            "call_id route body_json",
            [(i, "request", b) for i, b in enumerate(bodies)],
        )
    )
    assert [
        (bodies[i], row)
        for i, *row in decoded_df.collect()
        if tuple(row) != decode_in_python(bodies[i])
    ] == []
    assert decoded_df.count() == len(bodies)


def test_unknown_route_takes_precedence_over_invalid_body(spark):
    calls_df = make_df(
        spark,
        "call_id route body_json",
        [(1, "Driver", "{"), (2, "driver", BODY), (3, None, BODY)],
    )
    decoded_df = decode_calls(calls_df).select("call_id", "problem", "side")
    assert_rows(
        decoded_df,
        [(1, "bad_route", None), (2, None, "driver"), (3, "bad_route", None)],
    )
