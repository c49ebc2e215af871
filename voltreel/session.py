"""Spark session configuration. These settings affect performance only, not job results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# These can only be set when the session starts.
STARTUP_SETTINGS = {
    # Streaming and iterative jobs repeat the same stages, which should only be compiled once.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Applied only when neither the cluster nor the caller has set a value.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default assigns at least 4 MB of files per task. That can be a whole micro-batch of
    # compressed records, which would then run on a single core.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "voltreel",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(DEFAULTS)
    if is_local(spark):
        # Avoid launching one listing task per directory during partition discovery.
        num_cores = str(spark.sparkContext.defaultParallelism)
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = num_cores
    for key, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> dict[str, object]:
    """Return the defaults whose keys are not explicitly set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def with_settings(df: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Return an equivalent DataFrame that executes in a cloned session with ``settings``."""
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    for key, value in settings.items():
        cloned_session.conf().set(key, str(value))
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(cloned_session, df._jdf.queryExecution().analyzed()), spark
    )


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within the block. Affects all threads that share the session."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
