"""Spark session setup with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With up to 8 partitions, the default factor of 5 won't split a hot key that has a third of all rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load uses a few hundred distinct generated classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Whole-stage codegen fuses pricing and the fact write into one method that the JVM is slow to compile.
    "spark.sql.codegen.hugeMethodLimit": "4000",
    # Capturing the Python call site adds several milliseconds to every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``local_cores`` local threads, or on the ``spark-submit`` master if None."""
    config = dict(DEFAULT_SPARK_CONF)
    if local_cores is not None:
        config["spark.master"] = f"local[{local_cores}]"
        config["spark.sql.shuffle.partitions"] = str(local_cores)
        # Listing local files on the driver is faster than launching a parallel listing job.
        config["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "1024"
    config.update(settings or {})
    return SparkSession.builder.appName("starmart").config(map=config).getOrCreate()
