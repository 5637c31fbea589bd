"""SparkSession factory with settings tuned for the audit.

These settings only affect performance; results are the same on any session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied unless already set by the cluster or the caller.
_QUERY_DEFAULTS = {
    # Optimize skewed joins even if it adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when AQE finds every partition small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# These can only be set before the session starts.
_STARTUP_SETTINGS = {
    # Capturing Python call sites slows down construction of large query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full audit generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tieout")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in _QUERY_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark
