"""Streaming aggregation of pushes to a package store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from speakerlake.operators.versions import summarize_packages
from speakerlake.sources.tables import BatchTable
from speakerlake.streaming.runner import Pace, start_table_sink

_PACKAGES_SCHEMA = """package string, n_pushes bigint, latest_hash string, latest_at timestamp,
    best_hash string, best_accuracy double"""


def follow_versions(
    pushes: DataFrame, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Track each package's latest and most accurate versions, using one state row per package."""
    packages = BatchTable(pushes.sparkSession, f"{output}/packages", _PACKAGES_SCHEMA)
    return start_table_sink(
        summarize_packages(pushes), output, packages, pace, ["package"]
    )


def read_packages(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest row written by `follow_versions` for each package."""
    return BatchTable(spark, f"{output}/packages", _PACKAGES_SCHEMA).latest("package")
