"""Spark session setup for the CLI. Every job can also run in a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles a few thousand generated classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Omit the codegen stage ID from class names and share one class loader, so identical classes compile only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Streaming state has a row per adviser and month, which could outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "tidebook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; `settings` override `DEFAULT_SETTINGS`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return `spark` if it already has `settings`, otherwise a new session with its config plus those overrides."""
    if all(spark.conf.get(name) == value for name, value in settings.items()):
        return spark
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(name) != value and (
            name not in inherited_conf or spark.conf.isModifiable(name)
        ):
            new_session.conf.set(name, value)
    return new_session
