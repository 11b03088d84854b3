"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

# Settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings applied unless already set by ``spark-submit`` or the cluster defaults.
DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of drivers and changes, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Get or create a session, adding `STARTUP_SETTINGS` and any unset `DEFAULTS` to the ``builder`` config."""
    spark = (
        (builder or SparkSession.builder.appName("deadhead"))
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    for name, value in DEFAULTS.items():
        if not spark.sparkContext.getConf().contains(name):
            spark.conf.set(name, value)
    return spark
