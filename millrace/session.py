"""SparkSession builders tuned for this library. All jobs also run in a user-provided session."""

import sys

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # At Spark's default of 64 MB, the Arrow batches passed to Python exhaust a task's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Tuned for a single JVM that plans and runs many short jobs: a throughput GC, space for generated classes, and
# cheap process spawning, because Hadoop runs chmod for every local file unless its native library is installed.
_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:NewSize=512m",
    "-XX:MaxNewSize=1g",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)


def session_builder(app_name: str = "millrace") -> SparkSession.Builder:
    """Return a builder that leaves the master and resource sizing to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS)


def local_session_builder(
    cores: int, app_name: str = "millrace", memory: str = "4g"
) -> SparkSession.Builder:
    """Return a local-mode builder with one shuffle partition per core."""
    settings = {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
    }
    return session_builder(app_name).master(f"local[{cores}]").config(map=settings)
