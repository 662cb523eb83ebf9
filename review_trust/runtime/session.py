"""Spark session defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Use a shuffled hash join when score partitions fit this limit, to avoid sorting the reviews.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let streaming queries reuse the session's Python workers and the models loaded in them.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CLUSTER_SETTINGS = {
    # Use RocksDB because per-product and per-review streaming state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Opening a local file is cheap, so even small inputs are worth splitting across all cores.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the `spark-submit` cluster, or locally if `local_cores` is set."""
    options = _SETTINGS | (_LOCAL_SETTINGS if local_cores else _CLUSTER_SETTINGS)
    if local_cores:
        options["spark.master"] = f"local[{local_cores}]"
        options["spark.sql.shuffle.partitions"] = str(local_cores)
    options |= settings or {}
    return (
        SparkSession.builder.appName("review-trust").config(map=options).getOrCreate()
    )
