"""Partition discovery: finding data in key=value directories that aren't registered in the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    forall,
    instr,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
    zip_with,
)

from lakemirror.functions.definitions import is_supported, definition_struct
from lakemirror.functions.locations import (
    absolute_location,
    path_under,
    trim_trailing_slashes,
)
from lakemirror.functions.partitions import default_marker_position
from lakemirror.operators.keyed import skew_join, anti_join
from lakemirror.operators.manifest import compute_folder_totals
from lakemirror.operators.prefixes import join_enclosing
from lakemirror.schemas import PARTITION_KEY, TABLE_KEY
from lakemirror.storage.scratch import materialize


def discover_partitions(
    tables: DataFrame, partitions: DataFrame, listing: DataFrame
) -> DataFrame:
    """Find directories that match all partition keys of a supported table and hold data outside its known partitions.

    Returns the table, ``rel_location``, ``location``, the decoded ``vals``, ``n_files``, ``n_bytes`` and a ``status``:
    ``default_value`` if a value represents null, ``elsewhere`` if the catalog has these values, and otherwise ``new``.
    """
    partitioned_tables = tables.filter(
        is_supported(definition_struct()) & (size("partition_keys") > 0)
    )
    location = trim_trailing_slashes("location").alias("place")
    table_locations = partitioned_tables.select(
        "table_id", *TABLE_KEY, col("partition_keys.name").alias("keys"), location
    )
    segments = F.slice(split(path_under("place", "folder"), "/"), 1, size("keys"))
    table_folders = join_enclosing(
        compute_folder_totals(listing), "folder", table_locations
    ).withColumn("segments", segments)
    matches_all_keys = forall(
        zip_with("segments", "keys", _matches_partition_key),
        lambda is_match: is_match.eqNullSafe(True),
    )
    candidates = materialize(table_folders.filter(matches_all_keys))

    partition_locations = partitions.select(
        struct(*TABLE_KEY).alias("owner"), location
    ).distinct()
    registered_folders = join_enclosing(
        candidates.select("folder").distinct(), "folder", partition_locations
    ).select("owner.*", "folder")
    vals = transform(
        "segments",
        lambda segment: _unescape_partition_value(
            substr(segment, instr(segment, "=") + 1)
        ),
    )
    discovered = (
        anti_join(candidates, registered_folders, [*TABLE_KEY, "folder"])
        .groupBy("table_id", *TABLE_KEY, "place", "segments")
        .agg(F.sum("n_files").alias("n_files"), F.sum("n_bytes").alias("n_bytes"))
        .withColumns({"rel_location": array_join("segments", "/"), "vals": vals})
    )
    known_partitions = partitions.selectExpr(*PARTITION_KEY, "true is_known").distinct()
    status = when(default_marker_position("vals") > 0, "default_value")
    status = status.when(col("is_known"), "elsewhere").otherwise("new")
    derived_cols = {
        "status": status,
        "location": absolute_location("place", "rel_location"),
    }
    return (
        skew_join(discovered, known_partitions, PARTITION_KEY, "left")
        .withColumns(derived_cols)
        .drop("place", "segments", "is_known")
    )


def _matches_partition_key(segment: Column, key: Column) -> Column:
    """Check whether a path segment has the form ``key=value``, matching ``key`` case-insensitively."""
    has_value = instr(segment, "=").between(1, length(segment) - 1)
    return has_value & (lower(substring_index(segment, "=", 1)) == lower(key))


def _unescape_partition_value(value: Column) -> Column:
    """Percent-decode a value. Writers escape only ASCII, so other percent signs and all plus signs are literal."""
    escaped = regexp_replace(value, "%(?![0-7][0-9A-Fa-f])", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))
