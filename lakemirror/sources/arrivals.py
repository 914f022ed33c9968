"""Streaming ingestion of newly arrived files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a file stream reader that overrides Spark's 7-day ``maxFileAge`` default so late files aren't skipped."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
