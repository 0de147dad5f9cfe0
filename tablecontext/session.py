"""SparkSession builder with recommended settings. The library also works with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each table generates its own classes, which overflows the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The library ships no JARs, so codegen can skip class lookups in session-specific artifacts.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    name: str = "tablecontext", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one on the master from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName(name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
