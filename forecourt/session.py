"""SparkSession factories for the CLI and for local mode.

The library works with any session. These settings only improve performance.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression costs more than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loading ICU case mappings delays the first ``lower`` call in each JVM by seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
    # One pipeline run exceeds the default of 100 cache entries, so repeated steps would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A long-running stream would otherwise keep the checkpoints of all its micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A single JVM caches the generated code for every query in a long-running session.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    # With one session and no Spark UI, isolated class loaders and full plan descriptions are unnecessary.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Listing local files on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def create_cluster_session(app_name: str = "forecourt") -> SparkSession:
    """Get or create a session whose master, resources and checkpoint directory come from ``spark-submit``."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name).config(map=_SETTINGS).getOrCreate()
    )


def create_local_session(
    cores: int, driver_memory: str = "4g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": driver_memory,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("forecourt")
    return builder.config(
        map=_SETTINGS | _LOCAL_SETTINGS | resource_settings | (settings or {})
    ).getOrCreate()
