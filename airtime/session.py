"""SparkSession builders for the CLI and local development. The library itself works with any session."""

from pyspark.sql import SparkSession

_COMMON_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the call site of every column expression costs more than planning the larger jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and streams rerun the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}
_CLUSTER_CONF = {
    # Streams that accept arbitrarily late data never evict keys, so store their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOCAL_CONF = {
    # Listing a local directory on the driver is faster than scheduling a task for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Share one class loader so that generated code is not recompiled for tasks.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m",
}


def create_cluster_session() -> SparkSession:
    """A session whose master, resources and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("airtime")
        .config(map=_COMMON_CONF | _CLUSTER_CONF)
        .getOrCreate()
    )


def create_local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    resource_conf = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("airtime")
    return builder.config(map=_COMMON_CONF | _LOCAL_CONF | resource_conf).getOrCreate()
