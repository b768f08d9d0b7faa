"""Exact distinct counts, maintained incrementally across micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegauge.functions.clock import SECONDS_PER_HOUR
from ridegauge.operators.rates import make_rate_merger, deduplicate_entities, with_rate
from ridegauge.sources.rate_store import RATE_SCHEMA
from ridegauge.streaming.job import StreamJob


def to_facts(df: DataFrame) -> DataFrame:
    """Explode each row into a "seen" fact (`is_match` false) and, if it matched, a "matched" fact (true)."""
    return df.withColumn(
        "is_match", F.expr("explode(if(is_match, array(false, true), array(false)))")
    )


class EntityRates:
    """A job's table of entity rates, keyed by the columns of `key_schema`, which must include `time_col`.

    Each fact about an entity and key is stored only on its first occurrence. Counting only new facts
    makes distinct counts additive across batches.
    """

    def __init__(self, job: StreamJob, key_schema: str, time_col: str):
        self._keys = StructType.fromDDL(key_schema).names
        self._time = time_col
        self._facts = job.timed_table(
            "facts",
            f"{key_schema}, entity_id string, is_match boolean",
            time_col,
            SECONDS_PER_HOUR,
        )
        rate_merger = make_rate_merger(*self._keys, "slot")
        self._rates = job.timed_table(
            "rates",
            f"{key_schema}, {RATE_SCHEMA}",
            time_col,
            SECONDS_PER_HOUR,
            combine=rate_merger,
        )

    def add(self, points: DataFrame, load_id: str) -> None:
        """Update the counts from `points`, which must have the key columns, `entity_id` and `is_match`."""
        facts = to_facts(deduplicate_entities(points, *self._keys))
        increments = (
            self._facts.append_unseen(facts, facts.columns, self._time, load_id)
            .groupBy(*self._keys)
            .agg(
                F.count_if("is_match").alias("matched"),
                F.count_if(~F.col("is_match")).alias("total"),
            )
        )
        self._rates.append(with_rate(increments), load_id)

    def read(self) -> DataFrame:
        """Return the current rates."""
        return self._rates.read().drop("slot")
