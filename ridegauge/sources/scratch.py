"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from ridegauge.sources.folders import TemporaryFolder
from ridegauge.sources.outputs import write_new

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str = "step") -> str:
    """A new empty folder under `spark.checkpoint.dir`. It lasts as long as the application or the `scratch_scope`."""
    return _create_temp_folder(spark, label).location


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a scratch table and read it back, truncating its lineage.

    Unlike `checkpoint()`, a written table gives downstream steps column pruning and accurate size statistics.
    """
    return _store(df, _create_temp_folder(df.sparkSession, "step"))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate scratch tables it created."""
    folder = _create_temp_folder(spark, "step")
    with scratch_scope():
        return _store(build(), folder)


def materialize_with_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, Row]:
    """Materialize `df` and return it with the SQL aggregates observed during the write."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *[F.expr(sql).alias(name) for name, sql in aggregates.items()]
        )
    )
    return materialized, Row(**observation.get)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count."""
    materialized, metrics = materialize_with_metrics(df, rows_written="count(*)")
    return materialized, metrics.rows_written


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`, which must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if folder := _folders.pop(table, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def _store(df: DataFrame, folder: TemporaryFolder) -> DataFrame:
    materialized = write_new(df, f"{folder.location}/rows")
    _folders[materialized] = folder
    return materialized


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_scratch_root(spark), f"ridegauge-{label}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    # In local mode all tasks share the system temp folder, and each scratch folder in it is deleted on exit.
    return f"file:{tempfile.gettempdir()}"
