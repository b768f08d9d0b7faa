"""Tests for model accuracy on the held-out night, label leakage, and fallback behaviour."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from ridegauge.models import predictions
from ridegauge.models.centres import demand_centres
from ridegauge.models.zone_design import design_zones
from ridegauge.operators.attempts import pickups, request_points
from ridegauge.operators.zones import parse_draft_zones, index_zones
from ridegauge.plans import models
from ridegauge.plans.inputs import Inputs
from tests.brute_force import area_under_curve
from tests.compare import assert_rows
from tests.rows import DAY, T0, make_attempt, box, make_df, table, wkt

# Train/test cutoffs: noon before the last night of the sample and edge-case datasets, respectively.
LAST_SAMPLE_NIGHT = T0 + 4 * DAY - 8 * 3600
LAST_ODD_NIGHT = T0 + 3 * DAY - 8 * 3600


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return f"{data_root}/sf0.01"


def test_match_probability_outperforms_base_rate(spark, sample):
    attempts = Inputs(spark, sample).attempts()
    rows = models.match_probability_model(spark, sample).collect()
    holdout_df = attempts.filter(F.col("computed_at") >= LAST_SAMPLE_NIGHT)
    assert_rows(
        holdout_df.groupBy(*rows[0].__fields__[:4]).agg(F.max("is_match")),
        [row[:5] for row in rows],
    )
    assert area_under_curve([row[4:] for row in rows]) >= 0.8
    base_rate = (
        attempts.filter(F.col("computed_at") < LAST_SAMPLE_NIGHT)
        .selectExpr("avg(int(is_match))")
        .first()[0]
    )
    brier_score = fmean((row.probability - row.is_match) ** 2 for row in rows)
    assert brier_score < fmean((base_rate - row.is_match) ** 2 for row in rows)


def test_request_failure_ranks_requests_and_is_calibrated(spark, sample):
    rows = models.request_failure_model(spark, sample).collect()
    assert len(rows) == len({row.request_id for row in rows}) > 500
    assert area_under_curve([(row.unserved, row.risk) for row in rows]) >= 0.65
    assert fmean(row.risk for row in rows) == pytest.approx(
        fmean(row.unserved for row in rows), abs=0.1
    )


def test_rate_forecast_outperforms_previous_rate_baseline(spark, sample):
    rows = models.rate_forecast(spark, sample).collect()
    assert all(
        0 <= row.forecast <= 1 and row.period_start >= LAST_SAMPLE_NIGHT for row in rows
    )
    assert fmean((r.forecast - r.rate) ** 2 for r in rows) <= 0.7 * fmean(
        (r.previous_rate - r.rate) ** 2 for r in rows
    )


@pytest.mark.parametrize(
    ("predict", "label"),
    [
        (predictions.match_probability, "is_match"),
        (predictions.request_failure, "unserved"),
    ],
)
def test_predictions_do_not_depend_on_holdout_labels(spark, odd_dir, predict, label):
    attempts = Inputs(spark, odd_dir).attempts()
    flipped = attempts.withColumn(
        "is_match", F.col("is_match") != (F.col("computed_at") >= LAST_ODD_NIGHT)
    )
    expected = predict(attempts).drop(label).collect()
    assert expected
    assert_rows(predict(flipped).drop(label), expected)


def test_forecast_does_not_depend_on_current_or_future_periods(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    cutoff = T0 + 3 * DAY + 1500
    located = inputs.located("request")
    flipped = located.withColumn(
        "is_match", F.col("is_match") != (F.col("computed_at") >= cutoff)
    )
    base, altered = (
        predictions.rate_forecast(df).filter(F.col("period_start") <= cutoff)
        for df in (located, flipped)
    )
    assert base.filter(F.col("period_start") == cutoff).count() > 0
    assert_rows(base.drop("rate"), altered.drop("rate").collect())


@pytest.mark.parametrize(
    ("earlier", "chance"),
    [([], 0.5), ([make_attempt()], 0.0), ([make_attempt(match=True)], 1.0)],
)
def test_prediction_is_constant_for_empty_or_single_class_training_data(
    spark, earlier, chance
):
    scored = predictions.match_probability(
        table(spark, "attempts", [*earlier, make_attempt(at=T0 + DAY)])
    )
    assert_rows(scored.select("probability"), [(chance,)])


def test_each_centre_is_the_mean_of_its_nearest_pickups(spark, sample):
    located = Inputs(spark, sample).located("request")
    points = [
        row[1:]
        for row in located.select("request_id", "longitude", "latitude")
        .distinct()
        .collect()
    ]
    centres = sorted(models.demand_centres(spark, sample).collect())
    assert [row.centre_no for row in centres] == list(range(1, 13))
    assert [row[1:3] for row in centres] == sorted({row[1:3] for row in centres})
    clusters = defaultdict(list)
    for point in points:
        clusters[min(centres, key=lambda centre: math.dist(centre[1:3], point))].append(
            point
        )
    for centre in centres:
        assert centre.n_pickups == len(clusters[centre])
        assert (
            math.dist(centre[1:3], list(map(fmean, zip(*clusters[centre])))) <= 0.0005
        )
    global_centroid = list(map(fmean, zip(*points)))
    inertia = sum(
        math.dist(centre[1:3], point) ** 2
        for centre, members in clusters.items()
        for point in members
    )
    assert inertia <= 0.2 * sum(
        math.dist(global_centroid, point) ** 2 for point in points
    )


@pytest.mark.parametrize("n_places", [1, 3])
def test_close_points_each_become_a_centre_when_fewer_than_k(spark, n_places):
    points = [(1e-7 * i, 0.0) for i in range(n_places)]
    centres = demand_centres(make_df(spark, "longitude latitude", points * 2))
    assert_rows(
        centres, [(centre_no, *point, 2) for centre_no, point in enumerate(points, 1)]
    )


@pytest.mark.parametrize("distant_pickups", [None, 0, 3])
def test_designed_zones_parse_as_zone_file_and_cover_all_demand_evenly(
    spark, sample, distant_pickups
):
    inputs = Inputs(spark, sample)
    current_zones = inputs.table("zones")
    attempts = inputs.attempts()
    if distant_pickups is not None:
        current_zones = current_zones.union(
            table(spark, "zones", [("distant", wkt(box(60, 10, 61, 11)))])
        )
        distant_attempts = [
            make_attempt(f"far {i}", pickup=(60.5, 10.1 + i / 10))
            for i in range(distant_pickups)
        ]
        attempts = attempts.union(table(spark, "attempts", distant_attempts))
    demand = pickups(attempts)
    design = design_zones(demand, index_zones(current_zones))
    zones = [zone for zone in design.collect() if zone.zone_name]
    assert len(zones) == (48 if distant_pickups is None else 49)
    assert all(0.6 < zone.demand_share * len(zones) < 1.4 for zone in zones)
    assert distant_pickups or all(zone.compactness > 0.4 for zone in zones)
    located = index_zones(parse_draft_zones(design.select("line_text"))).locate(
        demand, keep_uncovered=True
    )
    assert Counter(row.zone_name for row in located.collect()) == {
        row.zone_name: row.total for row in design.collect()
    }


def test_zone_design_separates_high_and_low_match_rate_areas(spark, two_squares):
    points = [(x / 10 + 0.05, y / 10 + 0.05) for x in range(20) for y in range(10)]
    rows = [
        make_attempt(str(point), match=point[0] % 1 < 0.5, pickup=point)
        for point in points
    ]
    design = design_zones(
        request_points(table(spark, "attempts", rows)), two_squares, n_zones=4
    )
    assert_rows(design.select("total", "rate"), [(50, 0.0), (50, 1.0)] * 2)
