"""Streaming jobs that maintain per-zone rates: finalized per period, over a sliding window, and smoothed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import smoothing
from ridegauge.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    PERIOD_SECONDS,
    period_start,
    received_later_than,
    ceil_epoch_seconds,
)
from ridegauge.operators import history
from ridegauge.operators.attempts import side_points, filter_valid_attempts
from ridegauge.operators.rates import (
    make_rate_merger,
    compute_attempt_rates,
    deduplicate_entities,
)
from ridegauge.operators.spatial import ShapeIndex
from ridegauge.sources.inputs import SCHEMAS
from ridegauge.sources.rate_store import RATE_SCHEMA
from ridegauge.streaming.entity_rates import EntityRates
from ridegauge.streaming.job import StreamJob, cached, partition_filter_since

_PERIOD_KEYS = ("side", "zone_name", "period_start")
_BELOW = "below."


class OutOfOrderError(RuntimeError):
    """Raised when an on-time attempt is delivered after its period has been finalized."""


class FinalPeriodRates(StreamJob):
    """Publish each period's attempt rates per side and zone exactly once. Published rates are immutable.

    An attempt is on time if it was received at most `allowed_lateness` seconds after its period ended. This
    depends only on the row, not on batching or delivery order. Late attempts are excluded and written to
    `set_aside`. Completeness cannot be inferred from the rows alone, so a period is published only when
    `complete_until` or `close` finalizes it.

    If the source is ordered by `received_at` to within `disorder` seconds, the job finalizes periods
    automatically. In either case, an on-time attempt for a published period raises `OutOfOrderError`.
    """

    def __init__(
        self,
        attempts: DataFrame,
        zones: ShapeIndex,
        location: str,
        period: int = PERIOD_SECONDS,
        allowed_lateness: int = 600,
        disorder: int | None = None,
    ):
        super().__init__(
            filter_valid_attempts(attempts).select("*", period_start(period)), location
        )
        self._zones = zones
        self._deadline = period + allowed_lateness
        self._disorder = disorder
        schema = f"side string, zone_name string, period_start bigint, {RATE_SCHEMA}"
        rate_merger = make_rate_merger(*_PERIOD_KEYS, "slot")
        self._counts = self.timed_table(
            "counts", schema, "period_start", SECONDS_PER_HOUR, combine=rate_merger
        )
        self._published = self.timed_table(
            "rates", schema, "period_start", SECONDS_PER_DAY
        )
        self.set_aside = self.table("set_aside", SCHEMAS["attempts"])

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        is_on_time = ~received_later_than(F.col("period_start"), self._deadline)
        with cached(
            batch_df.withColumn("is_timely", is_on_time.eqNullSafe(True))
        ) as flagged_df:
            on_time_period = F.when(F.col("is_timely"), F.col("period_start"))
            min_period, max_received_at = flagged_df.agg(
                F.min(on_time_period), F.max(ceil_epoch_seconds("received_at"))
            ).first()
            if (
                min_period is not None
                and min_period < self._published_below()
                and not self._counts.has_load(load_id)
            ):
                raise OutOfOrderError(
                    f"a timely attempt came for the period from {min_period}, which is published"
                )
            self.set_aside.append(flagged_df.filter("NOT is_timely"), load_id)
            located_df = self._zones.locate(side_points(flagged_df.filter("is_timely")))
            self._counts.append(
                compute_attempt_rates(located_df, *_PERIOD_KEYS), load_id
            )
        if self._disorder is not None and max_received_at is not None:
            self._publish_below(max_received_at - self._disorder - self._deadline)

    def complete_until(self, received_before: int) -> DataFrame:
        """Declare the input complete up to `received_before`, process the backlog and publish the completed periods."""
        self._process_available()
        self._publish_below(received_before - self._deadline)
        return self.result()

    def close(self) -> DataFrame:
        """Process the backlog and publish all periods that are still open."""
        self._process_available()
        max_period = self._unpublished().agg(F.max("period_start")).first()[0]
        if max_period is not None:
            self._publish_below(max_period + 1)
        return self.result()

    def result(self) -> DataFrame:
        return self._published.read().drop("slot")

    def _publish_below(self, watermark: int) -> None:
        if watermark > self._published_below():
            self._published.append(
                self._unpublished().filter(F.col("period_start") < watermark),
                f"{_BELOW}{watermark}",
            )

    def _published_below(self) -> int:
        """Return the publish watermark. It is encoded in the load ID, so rates and progress commit in a single write."""
        watermarks = [
            int(load_id.removeprefix(_BELOW))
            for load_id in self._published.load_ids()
            if load_id.startswith(_BELOW)
        ]
        return max(watermarks, default=-(2**63))

    def _unpublished(self) -> DataFrame:
        watermark = self._published_below()
        return self._counts.read(
            partition_filter_since(watermark, SECONDS_PER_HOUR)
        ).filter(F.col("period_start") >= watermark)


class SlidingRates(StreamJob):
    """Maintain per-zone entity rates over windows that span `window_periods` periods and slide by one period."""

    def __init__(
        self,
        attempts: DataFrame,
        zones: ShapeIndex,
        location: str,
        period: int = PERIOD_SECONDS,
        window_periods: int = 3,
    ):
        located_df = zones.locate(side_points(filter_valid_attempts(attempts)))
        super().__init__(
            located_df.select(
                "side", "zone_name", period_start(period), "entity_id", "is_match"
            ),
            location,
        )
        self._leads = [period * i for i in range(window_periods)]
        self._rates = EntityRates(
            self, "side string, zone_name string, window_start bigint", "window_start"
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        window_starts = F.array(
            *[F.try_subtract("period_start", F.lit(offset)) for offset in self._leads]
        )
        self._rates.add(
            deduplicate_entities(batch_df, *_PERIOD_KEYS).withColumn(
                "window_start", F.explode(window_starts)
            ),
            load_id,
        )

    def result(self) -> DataFrame:
        return self._rates.read()


class SmoothedRates(StreamJob):
    """Maintain the current smoothed rate per side and zone from a stream of rate documents.

    State holds only the latest `p` documents per key. Late documents are merged in by event time.
    """

    def __init__(
        self, documents: DataFrame, location: str, p: int = 3, alpha: float = 0.1
    ):
        super().__init__(documents.select(*history.DOCUMENT_COLUMNS), location)
        self._p, self._alpha = p, alpha
        self._current = self.table(
            "rates",
            "side string, zone_name string, n_seen bigint, n_rates bigint, newest_at bigint, result double, "
            "newest array<struct<age: bigint, doc_id: bigint, computed_at: bigint, rate: double>>",
            combine=self._combine,
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        document = F.struct(
            F.bitwise_not("computed_at").alias("age"), "doc_id", "computed_at", "rate"
        )
        latest_df = history.get_latest_per_key(
            batch_df, history.SERIES_KEYS, self._p
        ).withColumn("newest", F.array(document))
        counts_df = batch_df.groupBy(*history.SERIES_KEYS).agg(
            F.count("*").alias("n_seen")
        )
        self._current.append(
            self._combine(latest_df.unionByName(counts_df, allowMissingColumns=True)),
            load_id,
        )

    def result(self) -> DataFrame:
        return self._current.read().drop("newest")

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        latest_documents = F.slice(
            F.sort_array(F.flatten(F.collect_list("newest"))), 1, self._p
        )
        weighted_rates = F.transform(
            "newest.rate", lambda rate, lag: smoothing.weight(self._alpha, lag) * rate
        )
        return (
            partials_df.groupBy(*history.SERIES_KEYS)
            .agg(F.sum("n_seen").alias("n_seen"), latest_documents.alias("newest"))
            .withColumns(
                {
                    "n_rates": F.array_size("newest").cast("long"),
                    "newest_at": F.get("newest", 0)["computed_at"],
                    "result": F.aggregate(
                        weighted_rates, F.lit(0.0), lambda acc, x: acc + x
                    ),
                }
            )
        )
