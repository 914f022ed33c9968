"""The file manifest, which maps stored files to tables and partitions.

All operations use a storage listing (path, size, modified) and never open the files.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    length,
    lit,
    max_by,
    octet_length,
    size,
    spark_partition_id,
)

from lakemirror.functions.locations import folder, is_data_file, trim_trailing_slashes
from lakemirror.operators.keyed import (
    aggregate_min_max,
    max_per_key,
    skew_join,
    union_by_name,
    anti_join,
)
from lakemirror.operators.prefixes import join_enclosing
from lakemirror.schemas import LOCATION_KEY, TABLE_KEY
from lakemirror.storage.scratch import materialize

FILE_COLUMNS = [*LOCATION_KEY, "path", "size", "modified"]

# With more ranges than this, a filter would cost more to plan than it saves.
_MAX_RANGES = 32


def get_latest_objects(listing: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate merged listings by path and ``extra_keys``, keeping the latest row, then the largest on ties."""
    return max_per_key(listing, ["path", *extra_keys], "modified", "size")


def _get_data_files(listing: DataFrame, *extra_keys: str) -> DataFrame:
    return get_latest_objects(listing, *extra_keys).filter(
        is_data_file("path", col("size"))
    )


def _get_data_files_in_folders(listing: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the data files directly in each row's ``folder``. Only matching objects are deduplicated."""
    matched = skew_join(
        listing.withColumn("folder", folder("path")), folders, ["folder"]
    )
    return _get_data_files(matched, *folders.drop("folder").columns)


def compute_folder_totals(listing: DataFrame) -> DataFrame:
    """Compute ``n_files``, ``n_bytes`` and ``last_modified`` over the data files directly in each ``folder``."""
    totals = (
        count("*").alias("n_files"),
        F.sum("size").alias("n_bytes"),
        F.max("modified").alias("last_modified"),
    )
    return _get_data_files(listing).groupBy(folder("path").alias("folder")).agg(*totals)


def prune_listing(listing: DataFrame, locations: DataFrame) -> DataFrame:
    """Filter a listing to a few path ranges covering all files under ``locations``, using predicate pushdown.

    Inventories are sorted by path, so most of the data is skipped when there are few locations.
    """
    groups = (
        locations.select("place")
        .repartitionByRange(_MAX_RANGES, "place")
        .groupBy(spark_partition_id())
    )
    # "0" sorts immediately after "/", so appending it gives an exclusive upper bound.
    ranges = groups.agg(F.min("place"), F.max(concat("place", lit("0")))).collect()
    predicates = [
        (col("path") > lower) & (col("path") < upper) for _, lower, upper in ranges
    ]
    return listing.filter(reduce(or_, predicates, lit(False)))


def match_folders_to_locations(listing: DataFrame, locations: DataFrame) -> DataFrame:
    """Join each listed ``folder`` to all ``locations`` that contain it. There are far fewer folders than files."""
    return join_enclosing(
        listing.select(folder("path").alias("folder")).distinct(), "folder", locations
    )


def get_table_locations(tables: DataFrame) -> DataFrame:
    """Return the storage locations of unpartitioned tables, with a null ``rel_location``."""
    return tables.filter(size("partition_keys") == 0).select(
        *TABLE_KEY,
        lit(None).cast("string").alias("rel_location"),
        trim_trailing_slashes("location").alias("place"),
    )


def get_partition_locations(partitions: DataFrame) -> DataFrame:
    """Return the storage locations of event partitions, using the latest event if the table has moved."""
    latest_location = max_by(trim_trailing_slashes("location"), "seq").alias("place")
    return aggregate_min_max(
        partitions, LOCATION_KEY, latest_location, F.max("seq").alias("seq")
    )


def list_files(
    listing: DataFrame, locations: DataFrame, innermost: bool = True
) -> DataFrame:
    """Return manifest rows for the data files under ``locations``.

    If a table's locations are nested, a file is assigned to the deepest when ``innermost`` is set, otherwise to all.
    """
    matches = match_folders_to_locations(listing, locations)
    if innermost:
        matches = aggregate_min_max(
            matches, [*TABLE_KEY, "folder"], F.max("rel_location").alias("rel_location")
        )
    return _get_data_files_in_folders(
        listing, matches.select(*LOCATION_KEY, "folder")
    ).select(*FILE_COLUMNS)


def exclude_files_at_locations(files: DataFrame, locations: DataFrame) -> DataFrame:
    """Filter out files registered at ``locations``. A table-level location matches all of that table's files."""
    remaining = anti_join(
        files, locations.filter("rel_location is not null"), LOCATION_KEY, unique=True
    )
    return anti_join(
        remaining, locations.filter("rel_location is null"), TABLE_KEY, unique=True
    )


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate by table and path, preferring the longest ``rel_location``, then the highest ``seq``; nulls last."""
    with_length = files.withColumn("length", length("rel_location"))
    deduplicated = max_per_key(
        with_length,
        [*TABLE_KEY, "path"],
        "length",
        "seq",
        "rel_location",
        "modified",
        "size",
    )
    return deduplicated.select(*FILE_COLUMNS)


def relist_tables(
    files: DataFrame, listing: DataFrame, locations: DataFrame
) -> DataFrame:
    """Replace the files registered at each location from :func:`get_table_locations` with all files now under it."""
    return exclude_files_at_locations(files, locations).unionByName(
        list_files(listing, locations, innermost=False)
    )


def relist_partitions(
    files: DataFrame, listing: DataFrame, locations: DataFrame
) -> DataFrame:
    """Replace the files registered at each location from :func:`get_partition_locations` with its current files.

    These locations can overlap others, so :func:`deduplicate_files` assigns each file to one location per table.
    """
    listed = _get_data_files_in_folders(
        listing,
        match_folders_to_locations(listing, locations).select(
            *LOCATION_KEY, "seq", "folder"
        ),
    )
    return deduplicate_files(
        union_by_name(exclude_files_at_locations(files, locations), listed)
    )


def assign_files_to_partitions(partitions: DataFrame, listing: DataFrame) -> DataFrame:
    """Assign each data file to one partition per table by longest prefix match on location.

    ``partitions`` are validated catalog partitions. If several share a location, the highest id is used.
    ``n_holders`` counts all partitions of the table whose location contains the file.
    """
    locations = materialize(
        partitions.groupBy(
            "table_id", trim_trailing_slashes("location").alias("place")
        ).agg(
            F.max("partition_id").alias("partition_id"),
            count_distinct("partition_id").alias("n_holders"),
        )
    )
    innermost = max_by("partition_id", octet_length("place")).alias("partition_id")
    matches = match_folders_to_locations(listing, locations)
    assignments = matches.groupBy("table_id", "folder").agg(
        innermost, F.sum("n_holders").alias("n_holders")
    )
    return _get_data_files_in_folders(listing, assignments).select(
        "table_id", "path", "partition_id", "size", "n_holders"
    )
