"""Spark session builder with configuration tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet keeps statistics for this timestamp type, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state, such as the IDs used for deduplication, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each micro-batch's state changes instead of a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Inputs are small in local mode, and Spark's default partition sizes would leave most cores idle.
LOCAL_SPARK_CONF = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    local_cores: int | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is given, otherwise on the ``spark-submit`` master."""
    builder = SparkSession.builder.appName("modelyard").config(map=SPARK_CONF)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
        builder = builder.config(map=LOCAL_SPARK_CONF)
    return builder.config(map=dict(extra_conf or {})).getOrCreate()
