"""Spark session configuration required by the library."""

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no column statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Adaptive execution splits oversized chunks on write and skewed meter keys in joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # JSON payloads may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Local mode has low task overhead and a fast file system: smaller partitions keep all cores busy,
# and listing a few hundred chunk directories on the driver is faster than launching a job.
LOCAL_DEFAULT_CONFIG = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
}

# These can only be set at session startup. A micro-batch uses more generated classes than the
# default codegen cache holds, and capturing call sites triples the cost of building a plan.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's configuration. Local-mode defaults never override user settings."""
    for key, value in SESSION_CONFIG.items():
        spark.conf.set(key, value)
    if is_local(spark):
        num_cores = spark.sparkContext.defaultParallelism
        shuffle_config = {"spark.sql.shuffle.partitions": str(2 * num_cores)}
        for key, value in (LOCAL_DEFAULT_CONFIG | shuffle_config).items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, `spark-submit` supplies it."""
    builder = SparkSession.builder.appName("wattline").config(map=STARTUP_CONFIG)
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=options or {}).getOrCreate())
