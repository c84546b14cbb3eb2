"""Spark session configuration tuned for wide feature tables."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A build generates several hundred classes, which every fold reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods, which stages with 50 or more columns can generate.
    HUGE_METHOD_LIMIT_KEY: "8000",
    # Recording a Python call site costs several JVM calls for each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("caseloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_codegen_method_limit(spark: SparkSession) -> None:
    """Set the codegen method size limit on an externally created session, unless already configured.

    The setting is left on the session because Spark reads it only when a DataFrame is evaluated.
    """
    if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, SETTINGS[HUGE_METHOD_LIMIT_KEY])
