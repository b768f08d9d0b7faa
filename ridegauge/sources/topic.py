"""The topic of attempt lines, backed by a Kafka broker or by a folder that emulates one.

Input messages have a `payload` and the `object_key` and `run_id` they came from. Output records also have
`topic_name`, `partition_id`, `record_offset` and `appended_at`.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.sources.folders import Folder
from ridegauge.sources.inputs import BATCH_BYTES, SCHEMAS, stream_table
from ridegauge.sources.stored import StoredTable

TOPIC = "matching-data"
RECORD_ID = ("partition_id", "record_offset")

_HEADERS = ("object_key", "run_id")
_BROKER_SCHEME = "kafka://"
# Kafka partition ids stay below this, so ids of records published here never collide with those a consumer wrote.
_FIRST_PARTITION = 2**32
_PARTITIONS_PER_LOAD = 1_000_000
_RECORDS_PER_BATCH = 500_000_000


class FolderTopic:
    """A topic stored as Parquet files. Publishing is idempotent per load id."""

    # The folder can also be populated by a consumer that writes duplicate records.
    redelivers = True

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str = TOPIC,
        batch_bytes: int = BATCH_BYTES,
    ):
        self._spark = spark
        self._location = location
        self._name = name
        self._batch_bytes = batch_bytes
        header_schema = ", ".join(f"{header} string" for header in _HEADERS)
        # Disable compaction: streams track individual files, so files must never be rewritten.
        self._records = StoredTable(
            spark,
            location,
            f"{SCHEMAS['topic_records']}, {header_schema}",
            max_loads=math.inf,
        )

    def publish(self, messages: DataFrame, load_id: str) -> None:
        """Append messages. Each task writes a new topic partition from offset 0, which avoids a shuffle."""
        first_partition = F.lit(
            _FIRST_PARTITION + len(self._records.load_ids()) * _PARTITIONS_PER_LOAD
        )
        records = messages.withColumns(
            {
                "topic_name": F.lit(self._name),
                "partition_id": first_partition + F.spark_partition_id(),
                "record_offset": F.monotonically_increasing_id() % 2**33,
                "appended_at": F.current_timestamp(),
            }
        )
        self._records.append(records, f"{self._name}.{load_id}")

    def read(self) -> DataFrame:
        """Return all current records, whether published here or written by a consumer."""
        if not Folder(self._spark, self._location).exists():
            return self._records.read()
        records = self._spark.read.schema(self._records.schema).parquet(
            self._location, recursiveFileLookup=True
        )
        return records.filter(F.col("topic_name") == self._name)

    def stream(self) -> DataFrame:
        """Stream all records, starting from the earliest."""
        records = stream_table(
            self._spark, "topic_records", self._location, self._batch_bytes
        )
        return records.filter(F.col("topic_name") == self._name)


class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's `spark-sql-kafka-0-10` package."""

    redelivers = False

    def __init__(self, spark: SparkSession, brokers: str, name: str = TOPIC):
        self._spark = spark
        connection_options = {"kafka.bootstrap.servers": brokers}
        self.write_options = {**connection_options, "topic": name, "kafka.acks": "all"}
        self.read_options = {
            **connection_options,
            "subscribe": name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(_RECORDS_PER_BATCH),
        }

    def publish(self, messages: DataFrame, load_id: str) -> None:
        """Send messages and wait for all in-sync replicas to acknowledge them. Kafka does not track `load_id`."""
        to_kafka(messages).write.format("kafka").options(**self.write_options).save()

    def read(self) -> DataFrame:
        """Return the records that the broker still retains."""
        return from_kafka(
            self._spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self) -> DataFrame:
        """Stream all records, starting from the earliest offsets."""
        return from_kafka(
            self._spark.readStream.format("kafka").options(**self.read_options).load()
        )


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, address: str, name: str = TOPIC) -> Topic:
    """Open a Kafka topic for `kafka://host:port[,host:port]`, or a folder topic for any other `address`."""
    if address.startswith(_BROKER_SCHEME):
        return KafkaTopic(spark, address.removeprefix(_BROKER_SCHEME), name)
    return FolderTopic(spark, address, name)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema. They have no key, so they are spread across partitions."""
    headers = [
        F.struct(F.lit(name).alias("key"), F.col(name).cast("binary").alias("value"))
        for name in _HEADERS
    ]
    return messages.select(
        F.col("payload").cast("binary").alias("value"),
        F.array(*headers).alias("headers"),
    )


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""
    return df.selectExpr(
        "topic AS topic_name",
        "bigint(partition) AS partition_id",
        "offset AS record_offset",
        "timestamp AS appended_at",
        "string(value) AS payload",
        *[
            f"string(get(filter(headers, h -> h.key = '{name}'), 0).value) AS {name}"
            for name in _HEADERS
        ],
    )
