"""SparkSession setup tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The feed's text compresses 10x in a shuffle, so a 1 MB minimum partition size is too large.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A load uses more generated classes than the default 100, so a stream would recompile them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Landed files are a few kilobytes each; the default of 4 MB would limit a task to 32 files.
    "spark.sql.files.openCostInBytes": "256k",
    # Long-running streams checkpoint intermediate data every micro-batch; let Spark clean up unused checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("stopflow").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
