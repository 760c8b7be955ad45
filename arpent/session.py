"""SparkSession setup for the CLI. Library functions work with any session and never reconfigure it."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Adaptive query execution splits skewed partitions in joins and writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of each column costs a dozen JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles more than the 100 classes that the codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_LOCAL_SETTINGS = {
    # Listing local directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # Use smaller partitions than on a cluster to keep all cores busy on data that fits on one machine.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local session with ``local_cores`` cores, or a session on the master passed to spark-submit."""
    builder = SparkSession.builder.appName("arpent").config(map=_SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
