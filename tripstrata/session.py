"""SparkSession creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods above this size, which makes whole-stage codegen slower than the fallback.
WIDE_EXPRESSION_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Casting every field of a CSV record is faster in many small methods than in one whole-stage codegen method.
TEXT_CONVERSION_SETTINGS = {"spark.sql.codegen.wholeStage": "false"}

# Prevent Spark from running a union of single-partition inputs in a single task.
UNION_PARTITIONING_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}

# Only the V2 Parquet reader can push counts down to the footers. The default V1 reader emits an empty row per record.
COUNT_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

SESSION_DEFAULTS = {
    **WIDE_EXPRESSION_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above this many paths, every reader launches a file listing job. That only pays off well above the default of 32.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Unlike the INT96 default, this encoding has min/max statistics and is supported by all Parquet readers.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Static settings that can only be set at session startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression can take longer than a small job itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "tripstrata", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with ``settings``.

    Master and resources are left to ``spark-submit``, whose settings also take precedence over ``SESSION_DEFAULTS``.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    startup_conf = spark.sparkContext.getConf()
    for name, value in SESSION_DEFAULTS.items():
        if not startup_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply ``settings`` and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_fixed_splits(spark: SparkSession) -> AbstractContextManager:
    """Keep file splits consistent across scans within the context. By default they vary with the executor count."""
    config_key = "spark.sql.files.minPartitionNum"
    return session_settings(
        spark,
        {
            config_key: spark.conf.get(config_key, None)
            or spark.sparkContext.defaultParallelism
        },
    )


def disable_file_packing(spark: SparkSession) -> AbstractContextManager:
    """Limit each task to one file within the context. By default Spark bin-packs files by size, regardless of content."""
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return session_settings(
        spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
    )
