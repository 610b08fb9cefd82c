"""A Spark session configured for the report jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from measured
# sizes (broadcast when small, split skewed partitions otherwise) and
# coalesces small shuffle partitions; UTC keeps timestamps stable; checkpoint
# files of sorted reports are removed once nothing refers to them.
DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Measured at run time: per-code count tables up to this size are broadcast.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dxtally", **settings: str) -> SparkSession:
    """Create or reuse a session with the default settings plus ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_SETTINGS, **settings}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
