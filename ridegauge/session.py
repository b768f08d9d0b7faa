"""SparkSession factory with configuration tuned for this project's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results; the library also works with an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ridegauge",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def local_settings(shuffle_partitions: int) -> dict[str, str]:
    """Return extra settings for small local runs, where query planning and code generation dominate the runtime."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.openCostInBytes": str(512 << 10),
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.showConsoleProgress": "false",
    }
