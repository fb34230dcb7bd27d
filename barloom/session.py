"""Spark session configuration tuned for the jobs. None of these settings is required for correctness."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs run many query plans. These settings reuse generated code and speed up plan construction.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use RocksDB to keep streaming state on executor disks rather than on the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Tasks are small in local mode: use all cores even for a few megabytes, and keep per-task overhead low.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.buffer.pageSize": "2m",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set, otherwise on the `spark-submit` master."""
    builder = SparkSession.builder.appName("barloom").config(map=SETTINGS)
    if local_cores:
        builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder.config("spark.sql.shuffle.partitions", local_cores)
        builder.config(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism", local_cores
        )
    else:
        builder.config(map=CLUSTER_SETTINGS)
    return builder.config(map=settings or {}).getOrCreate()
