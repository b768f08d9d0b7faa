"""Streaming jobs that track individual attempts, requests and drivers. Late data is never dropped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, night
from ridegauge.operators.attempts import (
    driver_points,
    latest_point,
    filter_valid_attempts,
)
from ridegauge.operators.fleet import SESSION_GAP, merge_intervals
from ridegauge.operators.requests import first_match_time
from ridegauge.operators.spatial import ShapeIndex
from ridegauge.sources.inputs import ATTEMPT_FIELDS, ATTEMPT_SCHEMA
from ridegauge.streaming.entity_rates import to_facts
from ridegauge.streaming.job import (
    StreamJob,
    make_latest_version_combiner,
    floor_to_time_bucket,
    upsert,
)

_FACT_SCHEMA = "driver_id string, computed_at bigint, is_match boolean"
_INTERVAL_SCHEMA = "driver_id string, start_at bigint, end_at bigint, n_ticks bigint, n_matched_ticks bigint"


class AttemptDeduplicator(StreamJob):
    """Deduplicate attempts, regardless of how late the duplicates arrive.

    The output table serves as the deduplication state. Duplicates share the same tick, so each batch is compared
    only with the hourly partitions that it touches, which avoids an unbounded state store.
    """

    def __init__(self, attempts: DataFrame, location: str):
        super().__init__(
            filter_valid_attempts(attempts).select(*ATTEMPT_FIELDS), location
        )
        self._clean = self.timed_table(
            "attempts", ATTEMPT_SCHEMA, "computed_at", SECONDS_PER_HOUR
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self._clean.append_unseen(
            batch, batch.columns, "computed_at", load_id, has_copies=True
        )

    def result(self) -> DataFrame:
        return self._clean.read().drop("slot")


class UnservedAlerts(StreamJob):
    """Maintain an alert for each request still unmatched and being attempted `timeout_seconds` after its start.

    An alert stays open until the request is matched. Late data can shift or retract it. State is keyed by request
    and night, which bounds the state of a frequently reused id. Each batch upserts the changed rows, with a null
    `alert_at` for retracted alerts, and a request's per-night rows are merged on read.
    """

    output_mode = "update"
    has_state = True

    def __init__(self, attempts: DataFrame, location: str, timeout_seconds: int = 60):
        # Ticks are whole seconds, so the alert is among the first `timeout_seconds` + 1, even if the start moves earlier.
        first_ticks = F.slice(
            F.sort_array(F.collect_set("computed_at")), 1, timeout_seconds + 1
        ).alias("ticks")
        by_request_night = filter_valid_attempts(attempts).groupBy(
            "request_id", night()
        )
        super().__init__(
            by_request_night.agg(first_ticks, first_match_time()), location
        )
        self._is_overdue = f"try_subtract(tick, first_at) >= {timeout_seconds} AND (matched_at IS NULL OR tick < matched_at)"
        self._alerts = self.table(
            "alerts",
            "request_id string, ticks array<bigint>, first_at bigint, alert_at bigint, matched_at bigint, "
            "version bigint, night date",
            combine=make_latest_version_combiner("request_id", "night"),
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        alert_at = F.expr(f"array_min(filter(ticks, tick -> {self._is_overdue}))")
        upsert(
            self._alerts,
            batch.withColumn("first_at", F.get("ticks", 0)).withColumn(
                "alert_at", alert_at
            ),
            load_id,
        )

    def result(self) -> DataFrame:
        request_window = Window.partitionBy("request_id")
        return (
            self._alerts.read()
            .withColumns(
                {
                    name: F.min(name).over(request_window)
                    for name in ("first_at", "matched_at")
                }
            )
            .withColumn("tick", F.explode("ticks"))
            .filter(self._is_overdue)
            .groupBy("request_id", "first_at")
            .agg(
                F.min("tick").alias("alert_at"), F.min("matched_at").alias("matched_at")
            )
            .withColumn("status", F.expr("if(matched_at IS NULL, 'open', 'closed')"))
        )


class DriverPositions(StreamJob):
    """Maintain the last known position, zone and match status per `driver_id`. State is one small row per id."""

    output_mode = "update"
    has_state = True

    def __init__(self, attempts: DataFrame, zones: ShapeIndex, location: str):
        last_tick = F.max(
            F.struct(
                F.col("computed_at").alias("last_at"),
                F.col("is_match").alias("is_matched"),
            )
        )
        points = driver_points(filter_valid_attempts(attempts))
        latest = points.groupBy("driver_id").agg(
            last_tick.alias("tick"), latest_point().alias("place")
        )
        super().__init__(latest.select("driver_id", "tick.*", "place.*"), location)
        self._zones = zones
        self._positions = self.table(
            "positions",
            "driver_id string, last_at bigint, longitude double, latitude double, is_matched boolean, "
            "zone_name string, version bigint",
            combine=make_latest_version_combiner("driver_id"),
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        with_zones = self._zones.locate(batch, keep_uncovered=True)
        updates = with_zones.groupBy(*batch.columns).agg(
            F.min("zone_name").alias("zone_name")
        )
        upsert(self._positions, updates, load_id)

    def result(self) -> DataFrame:
        return self._positions.read().drop("version")


class DriverSessions(StreamJob):
    """Sessionize ticks per `driver_id`, starting a new session after more than `gap` seconds of inactivity.

    Each batch appends the intervals covered by its new ticks. Intervals within the gap are merged on read, so a
    late tick can bridge two sessions.
    """

    def __init__(self, attempts: DataFrame, location: str, gap: int = SESSION_GAP):
        super().__init__(
            filter_valid_attempts(attempts).select(
                "driver_id", "computed_at", "is_match"
            ),
            location,
        )
        self._gap = gap
        self._facts = self.timed_table(
            "facts", _FACT_SCHEMA, "computed_at", SECONDS_PER_HOUR
        )
        self._spells = self.timed_table(
            "spells",
            _INTERVAL_SCHEMA,
            "start_at",
            SECONDS_PER_DAY,
            combine=self._join_within_days,
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        facts = to_facts(
            batch.groupBy("driver_id", "computed_at").agg(
                F.max("is_match").alias("is_match")
            )
        )
        tick_intervals = self._facts.append_unseen(
            facts, facts.columns, "computed_at", load_id
        ).selectExpr(
            "driver_id",
            "computed_at AS start_at",
            "computed_at AS end_at",
            "bigint(NOT is_match) AS n_ticks",
            "bigint(is_match) AS n_matched_ticks",
        )
        self._spells.append(
            self._join_within_days(
                tick_intervals.withColumn(
                    "slot", floor_to_time_bucket("start_at", SECONDS_PER_DAY)
                )
            ),
            load_id,
        )

    def result(self) -> DataFrame:
        return merge_intervals(self._spells.read(), ["driver_id"], self._gap)

    def _join_within_days(self, intervals: DataFrame) -> DataFrame:
        return merge_intervals(intervals, ["driver_id", "slot"], self._gap)
