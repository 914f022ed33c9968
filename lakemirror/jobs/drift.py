"""Jobs that detect drift between an exported mirror and its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lakemirror.operators.admission import vet_partitions
from lakemirror.operators.stale import (
    filter_stale_directories,
    find_uncovered_directories,
    with_directory,
)
from lakemirror.reports import drift
from lakemirror.sources.export import Export


def table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that are missing, extra or defined differently in the mirror."""
    export = Export(spark, data_dir)
    return drift.table_drift(export["catalog_tables"], export["mirror_tables"])


def partition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching, moved, missing and extra mirror partitions for each table."""
    export = Export(spark, data_dir)
    return drift.partition_drift(
        export["catalog_tables"],
        export["catalog_partitions"],
        export["mirror_partitions"],
    )


def manifest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered files that were deleted or overwritten, which would break queries or change their results."""
    export = Export(spark, data_dir)
    return drift.manifest_drift(export["mirror_files"], export["storage_objects"])


def misbound_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns in mirrored text-format tables that silently return another column's data."""
    export = Export(spark, data_dir)
    return drift.find_misbound_columns(
        export["mirror_tables"], export["catalog_tables"]
    )


def relativize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered file's path relative to its table's current location, and flag files outside it."""
    export = Export(spark, data_dir)
    return drift.relativize_files(export["mirror_files"], export["catalog_tables"])


def find_stale_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered directories that are no longer covered by any source partition."""
    export = Export(spark, data_dir)
    tables_df = export["catalog_tables"]
    files_df = export["mirror_files"].select("db", "tbl", "path", "size").distinct()
    agg_exprs = count("*").alias("n_files"), F.sum("size").alias("n_bytes")
    directories_df = (
        with_directory(files_df).groupBy("db", "tbl", "directory").agg(*agg_exprs)
    )
    uncovered_df = find_uncovered_directories(
        directories_df,
        tables_df,
        vet_partitions(export["catalog_partitions"], tables_df),
    )
    return filter_stale_directories(uncovered_df).select(
        "db", "tbl", "rel_dir", "n_files", "n_bytes"
    )
