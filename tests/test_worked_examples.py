"""Test named queries on small inputs against hand-calculated expected values."""

import math
from datetime import date

import pytest

from ridegauge.plans.catalog import get_named_queries
from tests.compare import assert_rows
from tests.rows import (
    DAY,
    T0,
    TWO_SQUARES,
    make_attempt,
    box,
    append_input_rows,
    to_geojson,
)

NIGHT = date(2025, 5, 5)
NEXT_NIGHT = date(2025, 5, 6)
EAST_POINT = (1.5, 0.5)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on the given rows of one table, with two square zones."""

    def run_query(query_name: str, rows: list[tuple], table_name: str = "attempts"):
        append_input_rows(tmp_path, "zones", TWO_SQUARES)
        append_input_rows(tmp_path, table_name, rows)
        return get_named_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_boundary_point_is_assigned_to_hexagon_with_lower_coordinates(ask):
    # Centres in a row lie `step` apart, and the next row is 0.0075 up and half a step to the right.
    step = 0.005 * math.sqrt(3)
    points = [
        (step / 2, 0.0),
        (-step / 2, 0.0),
        (0.0, 0.0075),
        (0.0, -0.0075),
        (0.0, 0.0049),
        (0.51 * step, 0.0),
    ]
    result_df = ask(
        "heatmap_hex",
        [make_attempt(at=T0 + 300 * i, pickup=point) for i, point in enumerate(points)],
    )
    hexagons_df = (
        result_df.filter("side = 'request'")
        .orderBy("period_start")
        .select("hex_q", "hex_r")
    )
    assert hexagons_df.collect() == [(0, 0), (-1, 0), (-1, 1), (0, -1), (0, 0), (1, 0)]


def test_nightly_running_rates_count_distinct_ids(ask):
    first_period_rows = [make_attempt("a", "x"), make_attempt("b", "x", True)]
    second_period_rows = [
        make_attempt("a", "y", True, T0 + 300),
        make_attempt("c", "y", at=T0 + 310),
        make_attempt("c", "z", at=T0 + 310),
    ]
    assert_rows(
        ask(
            "night_series",
            [
                *first_period_rows,
                *second_period_rows,
                make_attempt("a", "x", at=T0 + DAY),
            ],
        ),
        [
            (NIGHT, T0, 2, 0.5, 1, 1.0, 0.5, 1.0),
            (NIGHT, T0 + 300, 2, 0.5, 2, 0.5, 2 / 3, 2 / 3),
            (NEXT_NIGHT, T0 + DAY, 1, 0.0, 1, 0.0, 0.0, 0.0),
        ],
    )


def test_rollup_counts_distinct_ids_in_each_subtotal(ask):
    rows = [
        make_attempt("a"),
        make_attempt("b"),
        make_attempt("a", at=T0 + 3600),
        make_attempt("a", "d", True, T0 + 3600, EAST_POINT),
    ]
    assert_rows(
        ask("rate_rollup", rows).filter("side = 'request'").drop("side", "rate"),
        [
            ("zone_night_hour", "west", NIGHT, 20, 0, 2),
            ("zone_night_hour", "west", NIGHT, 21, 0, 1),
            ("zone_night_hour", "east", NIGHT, 21, 1, 1),
            ("zone_night", "west", NIGHT, None, 0, 2),
            ("zone_night", "east", NIGHT, None, 1, 1),
            ("zone", "west", None, None, 0, 2),
            ("zone", "east", None, None, 1, 1),
            ("night", None, NIGHT, None, 1, 2),
            ("all", None, None, None, 1, 2),
        ],
    )


def test_empty_periods_are_forward_filled_within_each_night(ask):
    rows = [
        make_attempt(match=True),
        make_attempt(),
        make_attempt(at=T0 + 910),
        make_attempt(match=True, at=T0 + DAY),
    ]
    assert_rows(
        ask("gap_filled_series", rows)
        .filter("side = 'driver'")
        .drop("side", "zone_name", "night"),
        [
            (T0, 2, 0.5, 0),
            (T0 + 300, 0, 0.5, 1),
            (T0 + 600, 0, 0.5, 2),
            (T0 + 900, 1, 0.0, 0),
            (T0 + DAY, 1, 1.0, 0),
        ],
    )


def test_censored_requests_do_not_lower_the_survival_curve(ask):
    request_outcomes = [
        ("a", 0, True),
        ("b", 10, False),
        ("c", 20, True),
        ("d", 20, False),
        ("e", 30, True),
    ]
    rows = [
        row
        for request_id, wait, match in request_outcomes
        for row in (
            make_attempt(request_id),
            make_attempt(request_id, match=match, at=T0 + wait),
        )
    ]
    assert_rows(
        ask("request_survival_curve", rows),
        [
            (20, 0, 5, 1, 0, 4 / 5),
            (20, 10, 4, 0, 1, 4 / 5),
            (20, 20, 3, 1, 1, 8 / 15),
            (20, 30, 1, 1, 0, 0.0),
        ],
    )


def test_gini_coefficient_for_drivers_with_zero_one_and_three_rides(ask):
    rows = [
        make_attempt("a", "x"),
        make_attempt("a", "y", True),
        *[make_attempt(request_id, "z", True) for request_id in "bcdd"],
    ]
    # The pairwise differences 1, 2 and 3 each count twice; their sum is divided by 2 * 3 drivers * 4 rides.
    assert_rows(ask("driver_match_concentration", rows), [(NIGHT, 3, 1, 4, 0.75, 0.5)])


def test_shrinkage_is_weak_when_cell_rates_differ_and_strong_when_equal(ask):
    rows = [
        make_attempt(str(i), str(i), match=i < 2, pickup=(i // 2, 0), car=(i % 2, 0))
        for i in range(4)
    ]
    # Request cells match 2 of 2 and 0 of 2, so the weakest prior maximizes the likelihood; both driver cells match 1 of 2.
    assert_rows(
        ask("shrunk_cell_rates", rows).drop("cell_y", "total"),
        [
            ("request", 0, 2, 1, 5 / 6),
            ("request", 128, 0, 1, 1 / 6),
            *[("driver", x, 1, 1024, 0.5) for x in (0, 128)],
        ],
    )


def test_smoothing_is_tuned_by_mean_squared_error(ask):
    rates = [(T0, 1.0), (T0 + 10, 0.0), (T0 + 10, 1.0), (T0 + 50, 0.5)]
    rows = [
        (i, "request", "west", *rate, to_geojson(box(0, 0, 1, 1)))
        for i, rate in enumerate(rates)
    ]
    result_df = ask("tune_smoothing", rows, "rate_history")
    # The series is 1, 0.5, 0.5. With alpha 0.5 the predictions are 0.5 and 0.25 for p = 1, or 0.5 and 0.5 for p >= 2.
    errors_df = result_df.filter("alpha IN (0.5, 0.9) AND p <= 3").select(
        "alpha", "p", "n_predictions", "mse"
    )
    assert_rows(
        errors_df,
        [
            (0.5, 1, 2, 0.03125),
            (0.5, 3, 2, 0.0),
            (0.9, 1, 2, 0.08125),
            (0.9, 3, 2, 0.0808),
        ],
    )
    assert_rows(result_df.filter("is_best").select("alpha", "mse"), [(0.5, 0.0)])


def test_lateness_is_measured_from_period_end(ask):
    rows = [
        make_attempt(match=True, delay=300),
        make_attempt(delay=300.5),
        make_attempt(delay=900),
        make_attempt(at=T0 + 300, delay=2101),
    ]
    assert_rows(
        ask("arrival_lateness", rows),
        [
            (0, 3, 0.75, 2, 2 / 3),
            (60, 2, 0.5, 2, 1 / 6),
            (300, 2, 0.5, 2, 1 / 6),
            (600, 1, 0.25, 1, 0.0),
            (1800, 1, 0.25, 1, 0.0),
            (7200, 0, 0.0, 0, 0.0),
        ],
    )
