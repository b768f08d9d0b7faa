"""Result tables that stay consistent when a job is stopped, retried or replayed.

Retrying a plain append duplicates rows, and an overwrite loses data if the job fails midway. Here every write
is a *load* with a unique id. Spark writes it to a staging folder, with metadata listing the partitions that it
appends to or replaces, and a single rename commits both. Loads that are already committed are skipped, and no
file is ever overwritten or deleted. A table supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegauge.operators.ranges import repartition_by_range
from ridegauge.sources.folders import Folder
from ridegauge.sources.scratch import materialize_with_count

MAX_LOADS = 64

_LOAD_METADATA_FILE = "_load.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Every Nth load's metadata includes a snapshot of the prior table state, so new readers can skip earlier metadata.
_SUMMARY_INTERVAL = 64

PartitionPredicate = Callable[[dict[str, str | None]], bool]


def new_load_id() -> str:
    """Generate a random id for a load that will not be retried."""
    return uuid4().hex


@dataclass(eq=False)
class StoredTable:
    """A table at `location`. `partition_by` maps its partition columns to their expressions.

    Updates are merge-on-read: `combine` merges the rows of several loads into one per key, so the cost of a
    write depends only on its own size. Each load must already be merged internally. A partition with `max_loads`
    loads is compacted if it has doubled in size since the last compaction, so compaction writes at most twice
    the appended bytes.
    """

    spark: SparkSession
    location: str
    schema: str | StructType
    partition_by: Mapping[str, Column] = field(default_factory=dict)
    combine: Callable[[DataFrame], DataFrame] | None = None
    max_loads: float = MAX_LOADS
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        self._folder = Folder(self.spark, self.location)
        self._loads: dict[str, str] = {}
        # Maps a partition path, such as "side=driver/rate_day=2025-05-06", to the size in bytes of each active load.
        self._contents: dict[str, dict[str, int]] = {}

    def read(self, predicate: PartitionPredicate = lambda _: True) -> DataFrame:
        """Return a snapshot of the partitions matching `predicate` (default: all). Later loads don't affect it."""
        self._refresh()
        return self._scan(
            {
                path: loads
                for path, loads in self._contents.items()
                if predicate(_parse_partition_values(path))
            }
        )

    def read_near(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return stored rows within the `time_col` range that `df` covers in each partition. Evaluates `df`."""
        self._refresh()
        if not self._contents:
            return self._scan({})
        partition_exprs = [expr.cast("string") for expr in self.partition_by.values()]
        ranges = {
            row[:-2]: row[-2:]
            for row in df.groupBy(*partition_exprs)
            .agg(F.min(time_col), F.max(time_col))
            .collect()
        }
        range_filters = [
            f"({time_col} >= {low} AND {time_col} <= {high})"
            for low, high in ranges.values()
            if low is not None
        ]
        matching = {
            path: loads
            for path, loads in self._contents.items()
            if tuple(_parse_partition_values(path).values()) in ranges
        }
        return self._scan(matching).filter(
            " OR ".join([f"{time_col} IS NULL", *range_filters])
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Return the rows written by the given load."""
        if not self.has_load(load_id):
            raise LookupError(f"{self._folder.location} has no load {load_id}")
        return self._scan(
            dict.fromkeys(
                self._note(self._loads[load_id])["adds"], [self._loads[load_id]]
            )
        )

    def stream(self, **options: int) -> DataFrame:
        """Stream all existing and future loads. Compaction re-emits rows as a new load unless `max_loads` is infinite."""
        self._folder.create()
        reader = self.spark.readStream.format(self.file_format).schema(self.schema)
        return reader.load(
            self._folder.location, recursiveFileLookup=True, **self.options, **options
        )

    def partitions(self) -> list[dict[str, str | None]]:
        """Return the partition column values of each partition."""
        self._refresh()
        return list(map(_parse_partition_values, self._contents))

    def load_ids(self) -> list[str]:
        """Return the ids of committed loads, oldest first."""
        self._refresh()
        return list(self._loads)

    def has_load(self, load_id: str) -> bool:
        """Return whether the load has been committed."""
        if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
            raise ValueError(
                f"a load id holds only letters, digits, '_', '.' and '-', got {load_id!r}"
            )
        return load_id in self._loads or load_id in self.load_ids()

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append `df` unless the load has already been committed."""
        if not self.has_load(load_id):
            self._publish(df, load_id)
            self._rewrite_scattered()

    def append_unseen(
        self,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        load_id: str,
        has_copies: bool = False,
    ) -> DataFrame:
        """Append and return the rows whose keys are not in the table yet. A replay returns the same rows.

        `df` must be unique on `keys` unless `has_copies` is set, in which case it is deduplicated. The keys must
        determine `time_col`, which must determine the partition. As in a join, null keys match no stored row.
        """
        if not self.has_load(load_id):
            if self._contents or has_copies:
                self._publish(
                    self._unseen(df, keys, time_col), load_id, is_gathered=True
                )
                self._rewrite_scattered()
            else:
                self.append(df, load_id)
        return self.read_load(load_id)

    def replace(
        self,
        df: DataFrame,
        load_id: str,
        predicate: PartitionPredicate = lambda _: True,
    ) -> None:
        """Replace the partitions matching `predicate` (default: all) with `df`."""
        if not self.has_load(load_id):
            self._publish(
                df,
                load_id,
                replaces=[
                    path
                    for path in self._contents
                    if predicate(_parse_partition_values(path))
                ],
            )

    def superseded(self) -> list[str]:
        """Return the folders whose data files are no longer referenced, for a retention job to clean up."""
        self._refresh()
        return [
            self._path(load, path)
            for load in self._loads.values()
            for path in self._note(load)["adds"]
            if load not in self._contents.get(path, ())
        ]

    def _unseen(self, df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
        """Return one row per key that is not in the table yet, range-partitioned by `time_col`.

        A single shuffle co-locates duplicates, incoming or stored, and clusters rows by partition for the write.
        """
        df, row_count = materialize_with_count(df)
        keys, keys_not_null = list(dict.fromkeys([time_col, *keys])), " AND ".join(
            f"{key} IS NOT NULL" for key in keys
        )
        stored_keys = (
            self.read_near(df, time_col)
            .filter(keys_not_null)
            .select(*keys, F.lit(True).alias("_is_stored"))
        )
        combined = df.withColumn("_is_stored", F.lit(False)).unionByName(
            stored_keys, allowMissingColumns=True
        )
        value_aggs = [
            F.first(name).alias(name) for name in df.columns if name not in keys
        ]
        return (
            repartition_by_range(combined, keys, row_count + stored_keys.count())
            .groupBy(*keys)
            .agg(F.max("_is_stored").alias("_is_stored"), *value_aggs)
            .filter("NOT _is_stored")
            .select(*df.columns)
        )

    def _rewrite_scattered(self) -> None:
        partitions_to_compact = {
            path: loads
            for path, loads in self._contents.items()
            if len(loads) >= self.max_loads
            and sum(loads.values()) >= 2 * next(iter(loads.values()))
        }
        if partitions_to_compact:
            self._publish(
                self._scan(partitions_to_compact),
                new_load_id(),
                replaces=partitions_to_compact,
            )

    def _publish(
        self,
        df: DataFrame,
        load_id: str,
        replaces: Iterable[str] = (),
        is_gathered: bool = False,
    ) -> None:
        df = df.withColumns(dict(self.partition_by)).select(*self.schema.names)
        if self.partition_by:
            if not is_gathered:
                # Rebalance to avoid small files while still splitting skewed partitions across tasks.
                df = df.hint("rebalance", *self.partition_by)
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        staging_dir = self._folder / f"_staging/{uuid4().hex}"
        load_number = len(self._loads) + 1
        df.write.save(
            staging_dir.location,
            self.file_format,
            partitionBy=list(self.partition_by),
            **self.options,
        )

        metadata = {"replaces": list(replaces), "adds": {}}
        for file, size in staging_dir.sizes(
            "".join(f"{name}=*/" for name in self.partition_by) + "part-*"
        ).items():
            path = file.rpartition("/")[0]
            metadata["adds"][path] = metadata["adds"].get(path, 0) + size
        staging_dir.write_text(
            _LOAD_METADATA_FILE,
            json.dumps(
                metadata
                | (
                    {}
                    if load_number % _SUMMARY_INTERVAL
                    else {"before": self._contents}
                )
            ),
        )
        load = f"load={load_number:09}-{load_id}"
        staging_dir.rename(self._folder / load)
        self._loads[load_id] = load
        self._take_in(load, metadata)

    def _refresh(self) -> None:
        new_loads = self._folder.find("load=*", skip=len(self._loads))
        self._loads |= {load.partition("-")[2]: load for load in new_loads}
        for load in new_loads[-_SUMMARY_INTERVAL:]:
            self._take_in(load, self._note(load))

    def _take_in(self, load: str, metadata: dict) -> None:
        self._contents = metadata.get("before", self._contents)
        for path in metadata["replaces"]:
            self._contents.pop(path, None)
        for path, size in metadata["adds"].items():
            self._contents.setdefault(path, {})[load] = size

    def _note(self, load: str) -> dict:
        return json.loads((self._folder / load).read_text(_LOAD_METADATA_FILE))

    def _scan(self, loads_by_partition: Mapping[str, Collection[str]]) -> DataFrame:
        paths = [
            self._path(load, path)
            for path, loads in loads_by_partition.items()
            for load in loads
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.options(basePath=self._folder.location, **self.options)
        df = reader.load(paths, self.file_format, self.schema)
        if self.combine and len(paths) > len(loads_by_partition):
            df = self.combine(df.select(*self.schema.names))
        return df.select(*self.schema.names)

    def _path(self, load: str, partition: str) -> str:
        return f"{self._folder.location}/{load}/{partition}".rstrip("/")


def _parse_partition_values(partition: str) -> dict[str, str | None]:
    parts = (part.split("=") for part in partition.split("/") if part)
    return {
        name: None if value == _NULL_PARTITION else unquote(value)
        for name, value in parts
    }
