"""Validation rules that a partition must pass before it is registered."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    call_function,
    lit,
    size,
    struct,
    transform,
    upper,
    when,
)

from lakemirror.functions.definitions import partition_key_count, coalesce_array
from lakemirror.functions.locations import relative_location

# The source catalog's placeholder for a null partition value. The warehouse can't cast it to the column type.
DEFAULT_MARKER = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of partitions registered per statement.
BATCH_SIZE = 100


def default_marker_position(vals: Column | str) -> Column:
    """Return the 1-based position of the first default partition marker, or 0 if there is none."""
    return array_position(
        transform(coalesce_array(vals), lambda value: upper(value)), DEFAULT_MARKER
    )


def partition_error(vals: Column | str, n_keys: Column, rel_location: Column) -> Column:
    """Return the first applicable error (``value_count``, ``default_value`` or ``outside``), or null if valid."""
    return (
        when(size(coalesce_array(vals)) != n_keys, "value_count")
        .when(default_marker_position(vals) > 0, "default_value")
        .when(rel_location.isNull(), "outside")
    )


def validate_partition_entries(partitions: Column, definition: Column) -> Column:
    """Add ``rel_location`` and ``problem`` (from :func:`partition_error`) to each (vals, location) entry."""
    table_location = definition["location"]
    n_keys = partition_key_count(definition)

    def add_rel_location(entry: Column) -> Column:
        location = entry["location"]
        rel_location = relative_location(table_location, location).alias("rel_location")
        return struct(
            coalesce_array(entry["vals"]).alias("vals"),
            location.alias("location"),
            rel_location,
        )

    def validate(entry: Column) -> Column:
        return entry.withField(
            "problem", partition_error(entry["vals"], n_keys, entry["rel_location"])
        )

    return transform(transform(partitions, add_rel_location), validate)


def partition_spec(vals: Column | str = "vals") -> Column:
    """Join a partition's values into a slash-separated string."""
    return array_join(vals, "/").alias("spec")


def batch_count(n_partitions: Column) -> Column:
    """Return the number of statements needed to register n partitions, which is also the n-th one's batch number."""
    return call_function("div", n_partitions + (BATCH_SIZE - 1), lit(BATCH_SIZE))
