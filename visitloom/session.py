"""SparkSession factory with recommended settings. Job results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Disable the Spark UI because query plans can contain medical record numbers (MRNs).
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the recommended defaults."""
    conf = SparkConf().setAll(
        [*RECOMMENDED_SETTINGS.items(), *(settings or {}).items()]
    )
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
