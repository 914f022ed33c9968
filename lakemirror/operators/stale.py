"""Detect registered directories that no longer have a matching source partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, left, size

from lakemirror.functions.locations import (
    parent_directory,
    relative_location,
    trim_trailing_slashes,
)
from lakemirror.operators.keyed import skew_join, anti_join
from lakemirror.schemas import TABLE_KEY
from lakemirror.storage.scratch import materialize

_DIRECTORY_KEY = [*TABLE_KEY, "rel_dir"]


def with_directory(files: DataFrame) -> DataFrame:
    return files.withColumn("directory", parent_directory("path")).withColumn(
        "directory", trim_trailing_slashes("directory")
    )


def find_uncovered_directories(
    directories: DataFrame, tables: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Return the ``directories`` (db, tbl, directory) not covered by any of their table's validated ``partitions``.

    Adds ``rel_dir``, which is null for directories outside the table location, and ``has_moved``, which is set
    if the table has any such directory. Unpartitioned tables are skipped.

    A partition, valid or not, covers every directory that has its relative location as a string prefix,
    so ``b=1`` also covers ``b=10``. This errs on the side of keeping data registered.
    """
    table_locations = tables.filter(size("partition_keys") > 0).select(
        *TABLE_KEY, "location"
    )
    directories = skew_join(directories, table_locations, TABLE_KEY).select(
        *directories.columns,
        relative_location("location", "directory").alias("rel_dir"),
    )
    partition_prefixes = partitions.filter("rel_location is not null").select(
        *TABLE_KEY, col("rel_location").alias("cover")
    )

    # Most directories match a partition location exactly. Prefix-match the rest by truncating them to each
    # distinct length of their table's partition locations.
    unmatched = materialize(
        anti_join(
            directories,
            partition_prefixes.withColumnRenamed("cover", "rel_dir"),
            _DIRECTORY_KEY,
        )
    )
    prefix_lengths = partition_prefixes.selectExpr(
        *TABLE_KEY, "length(cover) length"
    ).distinct()
    directory_prefixes = (
        skew_join(unmatched, prefix_lengths, TABLE_KEY)
        .filter("length < length(rel_dir)")
        .select(*_DIRECTORY_KEY, left("rel_dir", "length").alias("cover"))
    )
    covered = skew_join(
        directory_prefixes, partition_prefixes.distinct(), [*TABLE_KEY, "cover"]
    )
    moved_tables = (
        filter_outside_directories(unmatched)
        .selectExpr(*TABLE_KEY, "true has_moved")
        .distinct()
    )
    return materialize(
        skew_join(
            anti_join(unmatched, covered, _DIRECTORY_KEY),
            moved_tables,
            TABLE_KEY,
            "left",
        )
    )


def filter_outside_directories(uncovered: DataFrame) -> DataFrame:
    return uncovered.filter("rel_dir is null")


def filter_stale_directories(uncovered: DataFrame) -> DataFrame:
    """Return the uncovered directories that are safe to drop.

    A file outside its table location suggests that the table has moved, so all of its directories are excluded.
    """
    return uncovered.filter("has_moved is null").drop("has_moved")
