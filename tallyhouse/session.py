"""Spark session configuration tuned for the library's jobs, which also run in any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single load overflows the default codegen cache, which would force every load to recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default INT96, this type has row-group statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loading ICU case mappings takes several seconds per new JVM. Re-enable them if the JVM locale
    # has its own casing rules, such as Turkish.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Capturing the Python call site of every column expression dominates a load's planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under `spark-submit`, which supplies it."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SPARK_CONFIG, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
