"""Spark session setup for the CLI. The library itself works with any session."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    _FORCE_SKEW_JOIN_KEY: "true",
    # A complete run exceeds the default cache size of 100 generated classes, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # AQE regenerates the full plan description after every stage, even if it is never read.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("lapledger").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization, unless the session already configures it explicitly."""
    set_conf_if_unset(spark, _FORCE_SKEW_JOIN_KEY, "true")


def set_conf_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Override a Spark default, preserving any explicitly configured value."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def propagate_import_path(spark: SparkSession) -> None:
    """Extend ``PYTHONPATH`` so local Python workers can import the library without it being installed or shipped."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
