"""Resolve the target namespace and storage root of each source table in the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    explode,
    format_string,
    lit,
    lower,
    min_by,
    regexp_replace,
    replace,
    when,
)

from lakemirror.functions.locations import relative_location, warehouse_url
from lakemirror.operators.keyed import skew_join
from lakemirror.settings import RootMode, Settings


@dataclass(frozen=True)
class Warehouse:
    """The target warehouse of a mirror.

    Attributes:
        settings: See :class:`~lakemirror.settings.Settings`.
        listed_namespaces: Databases with a dedicated namespace. Each entry is unquoted or double-quoted.
        storage_roots: Existing named storage roots. Required only if the settings use a shared root.
    """

    settings: Settings
    listed_namespaces: DataFrame | None = None
    storage_roots: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.settings.root_mode is RootMode.SHARED and self.storage_roots is None:
            raise ValueError("a shared root needs the list of storage roots")


def unquote_namespace(namespace: Column | str) -> Column:
    return regexp_replace(namespace, r'(?s)\A"(.*)"\z', "$1")


def dedicated_root_name(settings: Settings) -> Column:
    """Return the generated storage root name for the table in the ``tbl`` column."""
    return concat(lit(settings.root_prefix), replace("tbl", lit(" ")))


def route_namespaces(
    df: DataFrame, warehouse: Warehouse, db_col: str = "db"
) -> DataFrame:
    """Add ``target_namespace`` and the ``route`` used to resolve it: ``listed``, ``quoted`` or ``default``.

    Matching is case-insensitive and preserves the case of the database name. Unquoted entries take precedence
    over quoted ones.
    """
    if warehouse.listed_namespaces is None:
        matched = df.withColumn("_bare", lit(None).cast("boolean"))
    else:
        entry = lower("entry")
        namespace_lookup = (
            warehouse.listed_namespaces.select(
                "entry", explode(array(entry, unquote_namespace(entry))).alias("_db")
            )
            .groupBy("_db")
            .agg(bool_or(col("_db") == entry).alias("_bare"))
        )
        matched = skew_join(
            df.withColumn("_db", lower(db_col)), namespace_lookup, ["_db"], "left"
        )
    is_unquoted = col("_bare")
    return matched.select(
        *df.columns,
        when(is_unquoted, col(db_col))
        .when(~is_unquoted, format_string('"%s"', db_col))
        .otherwise(warehouse.settings.default_namespace)
        .alias("target_namespace"),
        when(is_unquoted, "listed")
        .when(~is_unquoted, "quoted")
        .otherwise("default")
        .alias("route"),
    )


def resolve_storage_roots(
    routed: DataFrame, warehouse: Warehouse, location: Column
) -> DataFrame:
    """Add ``root_name``, ``root_status`` and, for a shared root, the relative path to each routed row.

    ``root_status`` is ``ok``, ``no_root`` or ``outside``. ``shared_root``, ``root_id`` and
    ``root_rel_path`` are null for tables with a dedicated root.
    """
    settings = warehouse.settings
    if settings.root_mode is not RootMode.SHARED:
        null_value = lit(None)
        return routed.select(
            "*",
            dedicated_root_name(settings).alias("root_name"),
            when(location.isNull(), "no_root").otherwise("ok").alias("root_status"),
            null_value.cast("string").alias("shared_root"),
            null_value.cast("bigint").alias("root_id"),
            null_value.cast("string").alias("root_rel_path"),
        )

    root_name = lit(settings.shared_root)
    roots = (
        warehouse.storage_roots.filter(lower("root_name") == lower(root_name))
        .groupBy(lower("root_namespace").alias("_namespace"))
        .agg(F.min("root_id").alias("root_id"), min_by("url", "root_id").alias("_url"))
    )
    with_join_key = routed.withColumn(
        "_namespace", lower(unquote_namespace("target_namespace"))
    )
    rel_path = relative_location("_url", warehouse_url(location))
    status = (
        when(col("_url").isNull(), "no_root")
        .when(rel_path.isNull(), "outside")
        .otherwise("ok")
    )
    return skew_join(with_join_key, roots, ["_namespace"], "left").select(
        *routed.columns,
        root_name.alias("root_name"),
        status.alias("root_status"),
        root_name.alias("shared_root"),
        "root_id",
        rel_path.alias("root_rel_path"),
    )


def root_rejection_reason() -> Column:
    """Return the rejection reason for a row from :func:`resolve_storage_roots`, or null if its root is valid."""
    status = col("root_status")
    return when(status == "outside", "outside_root").when(
        status == "no_root", "no_root"
    )
