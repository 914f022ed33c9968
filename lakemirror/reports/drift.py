"""Drift detection between the mirror and the source catalog or storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lakemirror.functions.definitions import (
    file_format,
    has_column_type_change,
    definition_struct,
)
from lakemirror.functions.locations import (
    parent_directory,
    path_under,
    trim_trailing_slashes,
)
from lakemirror.operators.admission import accepted, vet_partitions
from lakemirror.operators.keyed import skew_join, union_by_name
from lakemirror.operators.manifest import get_latest_objects
from lakemirror.schemas import TABLE_KEY


def _select_comparable_definition(tables: DataFrame, alias: str) -> DataFrame:
    def normalize_types(columns: str) -> Column:
        return transform(
            columns,
            lambda col: struct(
                col["name"].alias("name"), lower(col["type"]).alias("type")
            ),
        )

    definition = struct(
        trim_trailing_slashes("location").alias("location"),
        file_format(definition_struct()).alias("format"),
        normalize_types("cols").alias("cols"),
        normalize_types("partition_keys").alias("keys"),
    )
    return tables.select(*TABLE_KEY, definition.alias(alias))


def table_drift(tables: DataFrame, mirror_tables: DataFrame) -> DataFrame:
    """Return tables that are ``missing``, ``extra`` or ``changed`` in the mirror, with flags for what differs."""
    source, mirror = F.col("source"), F.col("mirror")
    diff_flags = {
        "location_differs": ~source["location"].eqNullSafe(mirror["location"]),
        "format_differs": ~source["format"].eqNullSafe(mirror["format"]),
        "names_differ": sort_array(source["cols"]["name"])
        != sort_array(mirror["cols"]["name"]),
        "types_differ": has_column_type_change(source["cols"], mirror["cols"]),
        "keys_differ": source["keys"] != mirror["keys"],
    }
    status = (
        when(mirror.isNull(), "missing")
        .when(source.isNull(), "extra")
        .otherwise("changed")
    )
    return (
        _select_comparable_definition(tables, "source")
        .join(_select_comparable_definition(mirror_tables, "mirror"), TABLE_KEY, "full")
        .withColumns(
            {name: when(status == "changed", flag) for name, flag in diff_flags.items()}
        )
        .select(*TABLE_KEY, status.alias("status"), *diff_flags)
        .filter(" or ".join(["status != 'changed'", *diff_flags]))
    )


def partition_drift(
    tables: DataFrame, partitions: DataFrame, mirror_partitions: DataFrame
) -> DataFrame:
    """Count, per table, the partitions that are unchanged, moved, missing or extra in the mirror."""
    key_cols = [*TABLE_KEY, "vals", "rel_location"]
    source = accepted(
        vet_partitions(partitions, tables.filter(size("partition_keys") > 0))
    )
    mirrored = mirror_partitions.select(*key_cols, lit(None).alias("partition_id"))
    state = (
        when(F.max("partition_id").isNull(), "extra")
        .when(max_by("is_mirrored", "partition_id"), "same")
        .when(F.max("is_mirrored"), "moved")
        .otherwise("missing")
    )
    return (
        source.select(*key_cols, "partition_id")
        .union(mirrored)
        .groupBy(*key_cols)
        .agg(
            F.max("partition_id").alias("partition_id"),
            F.max(isnull("partition_id")).alias("is_mirrored"),
        )
        .groupBy(*TABLE_KEY, "vals")
        .agg(state.alias("state"))
        .groupBy(*TABLE_KEY)
        .agg(
            *(
                count_if(F.col("state") == name).alias(f"n_{name}")
                for name in ("same", "moved", "missing", "extra")
            )
        )
    )


def manifest_drift(mirror_files: DataFrame, listing: DataFrame) -> DataFrame:
    """Return registered files that were deleted (``vanished``) or modified (``changed``) in storage."""
    current = get_latest_objects(listing).selectExpr(
        "path", "size current_size", "modified current_modified"
    )
    return (
        mirror_files.select(*TABLE_KEY, "path", "size", "modified")
        .distinct()
        .join(current, "path", "left")
        .filter("not (size <=> current_size and modified <=> current_modified)")
        .selectExpr(
            *TABLE_KEY,
            "path",
            "if(current_size is null, 'vanished', 'changed') status",
            "size registered_size",
            "current_size",
            "current_modified",
        )
    )


def find_misbound_columns(mirror_tables: DataFrame, tables: DataFrame) -> DataFrame:
    """Find columns of mirrored text tables that read a different field position than the source declares."""
    text_tables = mirror_tables.filter(
        file_format(definition_struct()) == "CSV"
    ).select(*TABLE_KEY, "cols")
    return (
        text_tables.join(tables.selectExpr(*TABLE_KEY, "cols.name declared"), TABLE_KEY)
        .selectExpr(*TABLE_KEY, "declared", "inline(cols)")
        .selectExpr(
            *TABLE_KEY,
            "name column_name",
            "src_pos",
            "int(array_position(declared, name)) declared_pos",
            "get(declared, src_pos - 1) reads_column",
        )
        .filter("declared_pos not in (0, src_pos)")
    )


def find_definition_mismatches(
    tables: DataFrame, mirror_tables: DataFrame
) -> DataFrame:
    """Find catalog tables whose mirrored definition differs or has a column that reads the wrong field."""
    changed = table_drift(tables, mirror_tables).filter("status = 'changed'")
    return tables.join(
        union_by_name(changed, find_misbound_columns(mirror_tables, tables)),
        TABLE_KEY,
        "left_semi",
    )


def relativize_files(mirror_files: DataFrame, tables: DataFrame) -> DataFrame:
    """Return each registered file's path relative to its table's current location in the source."""
    files = mirror_files.select(*TABLE_KEY, "path").distinct()
    return (
        skew_join(files, tables.select(*TABLE_KEY, "location"), TABLE_KEY)
        .withColumn("rel_path", path_under("location", "path"))
        .select(
            *files.columns,
            isnotnull("rel_path").alias("is_inside"),
            "rel_path",
            trim_trailing_slashes(parent_directory("rel_path")).alias("rel_dir"),
        )
    )
