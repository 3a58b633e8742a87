"""Spark session setup for the CLI. Library functions accept any session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("reelrank")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()
