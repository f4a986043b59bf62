"""SparkSession factory tuned for these jobs. The settings only affect performance; any session will work."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs hundreds of small plans. Cache their generated classes, and compile them without the
    # per-session class loader, which does a remote lookup for every class name.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Local mode runs many small tasks, so memory reuse matters more than short GC pauses.
LOCAL_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=400m",
    "spark.buffer.pageSize": "4m",
    "spark.executorEnv.NUMPY_MADVISE_HUGEPAGE": "0",
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(
    cores: int | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `cores` is given, otherwise on the master set by spark-submit."""
    builder = SparkSession.builder.appName("ledgerlens").config(map=SPARK_CONF)
    if cores:
        builder = builder.master(f"local[{cores}]").config(map=LOCAL_SPARK_CONF)
        builder = builder.config("spark.sql.shuffle.partitions", cores)
    return builder.config(map=dict(extra_conf or {})).getOrCreate()
