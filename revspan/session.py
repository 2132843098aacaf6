"""Session settings the jobs are designed around."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from runtime sizes:
# it broadcasts only sides measured below the threshold, coalesces small
# shuffle partitions and splits skewed join partitions. Timestamps are
# zoneless, so the session zone only matters for display; UTC keeps it fixed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "revspan", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
