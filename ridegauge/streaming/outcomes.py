"""Stream-stream join of lookups with attempts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.clock import SECONDS_PER_DAY, PERIOD_SECONDS, floor_to_interval
from ridegauge.functions.grids import (
    CELL_COLUMNS,
    MAP_ZOOM,
    has_valid_coordinates,
    square_cell,
)
from ridegauge.operators.attempts import side_points, filter_valid_attempts
from ridegauge.operators.lookups import flatten_probes
from ridegauge.operators.rates import (
    make_rate_merger,
    compute_attempt_rates,
    merge_rates,
)
from ridegauge.sources.inputs import BATCH_BYTES
from ridegauge.sources.rate_store import RATE_SCHEMA
from ridegauge.streaming.job import StreamJob

_CELL_KEYS = ("side", *CELL_COLUMNS)


class _TickCounts(StreamJob):
    """Append each batch's attempt counts per side, square cell and tick."""

    def __init__(self, attempts: DataFrame, location: str, zoom: int):
        points = side_points(filter_valid_attempts(attempts))
        super().__init__(
            points.select("side", *square_cell(zoom), "computed_at", "is_match"),
            location,
        )
        schema = "side string, cell_x bigint, cell_y bigint, computed_at bigint, matched bigint, total bigint"
        self.counts = self.table("counts", schema, max_loads=math.inf)

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self.counts.append(
            compute_attempt_rates(batch, *_CELL_KEYS, "computed_at"), load_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class LookupOutcomes(StreamJob):
    """Record the attempt match rate in each probe's square cell over the `horizon` seconds after the probe.

    Attempts are pre-aggregated per cell and tick, so the stream-stream join keeps counts in state instead of raw
    attempts. There is no watermark, because late data must be included. State writes dominate the cost, so each
    count is stored only once. The horizon is split into `num_buckets` time buckets that are part of the join
    key, which spreads a hot cell across tasks to reduce skew.
    """

    has_state = True
    # Tracking the row count would make the state store look up every key before writing it.
    state_settings = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
    }

    def __init__(
        self,
        probes: DataFrame,
        attempts: DataFrame,
        location: str,
        horizon: int = PERIOD_SECONDS,
        zoom: int = MAP_ZOOM,
        num_buckets: int = 4,
    ):
        tick_counts_job = _TickCounts(attempts, f"{location}/ticks", zoom)
        bucket_seconds = math.ceil(horizon / num_buckets)
        counts = tick_counts_job.counts.stream(maxBytesPerTrigger=BATCH_BYTES)
        bucketed_counts = counts.withColumn(
            "stretch", floor_to_interval("computed_at", bucket_seconds)
        )
        # Explode each probe into every time bucket that its horizon overlaps, turning the range join into an equi-join.
        flat_probes = flatten_probes(probes)
        first_bucket = floor_to_interval("as_of", bucket_seconds)
        buckets = [
            F.try_add(first_bucket, F.lit(offset))
            for offset in range(0, horizon + bucket_seconds, bucket_seconds)
        ]
        bucketed_probes = flat_probes.filter(has_valid_coordinates()).select(
            "probe_id",
            "as_of",
            "side",
            *square_cell(zoom),
            F.explode(F.array(*buckets)).alias("stretch"),
        )
        increments = bucketed_probes.join(bucketed_counts, [*_CELL_KEYS, "stretch"])
        increments = increments.filter(
            (F.col("computed_at") - F.col("as_of")).between(1, horizon)
        )
        zero_counts = flat_probes.selectExpr(
            "probe_id", "as_of", "0L AS matched", "0L AS total"
        )
        super().__init__(
            zero_counts.union(increments.select(*zero_counts.columns)),
            location,
            feeder=tick_counts_job,
        )
        schema = f"probe_id bigint, as_of bigint, {RATE_SCHEMA}"
        rate_merger = make_rate_merger("probe_id", "as_of", "slot")
        self._outcomes = self.timed_table(
            "outcomes", schema, "as_of", SECONDS_PER_DAY, combine=rate_merger
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self._outcomes.append(merge_rates(batch, "probe_id", "as_of"), load_id)

    def result(self) -> DataFrame:
        return self._outcomes.read().drop("as_of", "slot")
