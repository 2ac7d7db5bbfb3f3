"""SparkSession builders for the CLI. The jobs themselves run in any session the caller provides."""

import os

from pyspark.sql import SparkSession

_JOB_SETTINGS = {
    # Capturing each expression's Python call site takes several JVM calls, a noticeable overhead in small merges.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs use one session and no artifacts. Isolation would make tasks request classes from the driver during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark caches 100 generated classes by default, and every merge batch reruns dozens of plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
_LOCAL_DEFAULTS = _JOB_SETTINGS | {
    # Every sort and aggregation zeroes at least one memory page, which is tens of megabytes by default.
    "spark.buffer.pageSize": "2m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


def get_local_session(
    cores: int | str = "*", memory: str = "8g", **settings: str
) -> SparkSession:
    """Create a local session or return the active one. ``settings`` extend or override the default Spark config."""
    settings = _LOCAL_DEFAULTS | {"spark.driver.memory": memory} | settings
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("corate")
        .config(map=settings)
        .getOrCreate()
    )


def get_job_session() -> SparkSession:
    """Return the session configured by ``spark-submit``, or a local one if Python was started directly."""
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return get_local_session()
    return SparkSession.builder.config(map=_JOB_SETTINGS).getOrCreate()
