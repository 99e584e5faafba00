"""Build a Spark session with the library's recommended settings. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    # Size estimates for compressed or exploded data are far too low, so automatic broadcasts are
    # based only on runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams accept arbitrarily late data, so their state is unbounded and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # One harvest generates more classes than the default cache size of 100, so a stream would
    # recompile them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default 10,000-row Arrow batch suits numeric data but reaches tens of MB with strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Omit `master` when running with spark-submit."""
    builder = SparkSession.builder.appName("tripframe").config(
        map=_SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
