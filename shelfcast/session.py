"""SparkSession builder tuned for this library's jobs. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "shelfcast",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and on the ``spark-submit`` master otherwise."""
    conf = {
        **DEFAULT_SPARK_CONF,
        **(_local_spark_conf(local_cores) if local_cores else {}),
        **(settings or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def _local_spark_conf(cores: int) -> dict[str, str]:
    """Return local-mode config: one shuffle or file listing task per core, and small splits to use all cores."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.files.openCostInBytes": str(64 * 1024),
    }
