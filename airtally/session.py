"""SparkSession configuration tuned for this library. These settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job ships its own classes, and isolation forces each stream to recompile all its code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution would otherwise render the full, verbose plan after every stage.
    "spark.sql.ui.explainMode": "simple",
    # A micro-batch generates more classes than fit in the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and cluster size come from spark-submit."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("airtally").config(map=conf).getOrCreate()
