"""Partition, file and byte totals for each mirrored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lakemirror.mirror import Mirror
from lakemirror.schemas import TABLE_KEY


def with_content_totals(tables: DataFrame, mirror: Mirror) -> DataFrame:
    """Add each table's ``n_partitions``, ``n_files`` and ``n_bytes``, as registered in ``mirror``."""
    partition_counts = mirror.partitions.groupBy(*TABLE_KEY).agg(
        count("*").alias("n_partitions")
    )
    file_totals = mirror.files.groupBy(*TABLE_KEY).agg(
        count("*").alias("n_files"), F.sum("size").alias("n_bytes")
    )
    with_totals = tables.join(partition_counts, TABLE_KEY, "left").join(
        file_totals, TABLE_KEY, "left"
    )
    return with_totals.fillna(0, ["n_partitions", "n_files", "n_bytes"])
