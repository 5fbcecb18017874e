"""Spark session configuration for turnmart jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from turnmart.runtime import WRITE_SETTINGS

SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session configured with ``SETTINGS`` and any ``overrides``.

    The master, shuffle partition count and ``spark.checkpoint.dir`` are cluster-specific and left
    to ``spark-submit``. Results do not depend on any of these settings.
    """
    builder = SparkSession.builder.appName("turnmart")
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()
