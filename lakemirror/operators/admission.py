"""Validation and filtering of the tables, partitions and events ingested by the mirror.

Validated rows have a ``reason`` column, which is null for accepted rows. This way an invalid row never blocks
other rows, and every rejection can be recorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from lakemirror.functions import events as log
from lakemirror.functions.definitions import (
    added_columns,
    bind_columns,
    definition_error,
    dropped_column_names,
    file_format,
    coalesce_array,
    definition_struct,
)
from lakemirror.functions.locations import relative_location
from lakemirror.functions.partitions import partition_error, validate_partition_entries
from lakemirror.operators.keyed import skew_join
from lakemirror.operators.placement import (
    Warehouse,
    resolve_storage_roots,
    root_rejection_reason,
    route_namespaces,
)
from lakemirror.schemas import REJECTION_TYPES, TABLE_KEY
from lakemirror.settings import Settings
from lakemirror.version import VERSION_LABEL

# Columns of a validated table or event that are used to build the mirror's table entry.
ENTRY_SOURCES = [
    "definition",
    "target_namespace",
    "shared_root",
    "root_name",
    "root_rel_path",
]


def filter_in_scope(events: DataFrame, settings: Settings) -> DataFrame:
    """Return successful events whose table and database match no exclusion pattern."""
    return events.filter(col("ok") & log.in_scope(settings))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``seq``, since the log may deliver an event more than once."""
    return events.dropDuplicates(["seq"])


def filter_unseen_events(events: DataFrame, tables: DataFrame) -> DataFrame:
    """Return events after their table's ``last_seq`` watermark, keeping all events of tables without one."""
    watermarks = tables.filter("last_seq is not null").select(*TABLE_KEY, "last_seq")
    joined = skew_join(events, watermarks, TABLE_KEY, "left")
    return joined.filter("last_seq is null or seq > last_seq").select(*events.columns)


def _with_placement(df: DataFrame, warehouse: Warehouse, db_col: str) -> DataFrame:
    definition = col("definition")
    routed = route_namespaces(
        df.withColumn("file_format", file_format(definition)), warehouse, db_col
    )
    return resolve_storage_roots(routed, warehouse, definition["location"])


def validate_tables(tables: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate in-scope catalog tables, adding ``definition``, ``file_format``, placement columns and ``reason``."""
    in_scope = tables.filter(log.in_scope(warehouse.settings)).withColumn(
        "definition", definition_struct()
    )
    reason = coalesce(definition_error(col("definition")), root_rejection_reason())
    return _with_placement(in_scope, warehouse, "db").withColumn("reason", reason)


def vet_partitions(
    partitions: DataFrame, tables: DataFrame, how: str = "inner"
) -> DataFrame:
    """Validate catalog partitions, adding ``table_id``, ``rel_location`` and ``reason``.

    Partitions with no match in ``tables`` are dropped, or rejected as ``no_table`` when ``how="left"``.
    """
    parent_tables = tables.select(
        *TABLE_KEY,
        "table_id",
        col("location").alias("_base"),
        size("partition_keys").alias("_keys"),
    )
    error = partition_error("vals", col("_keys"), col("rel_location"))
    return (
        skew_join(
            partitions.select(*TABLE_KEY, "partition_id", "vals", "location"),
            parent_tables,
            TABLE_KEY,
            how,
        )
        .withColumn("rel_location", relative_location("_base", "location"))
        .withColumn(
            "reason", when(col("table_id").isNull(), "no_table").otherwise(error)
        )
        .drop("_base", "_keys")
    )


def validate_events(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate events, adding ``reason`` and normalizing the requested changes across event kinds.

    The normalized columns are ``acting_db``, the ``definition`` with its ``file_format`` and placement, the
    validated ``partitions`` to register or drop, and the ``dropped`` and ``added`` columns.
    """
    old_def = col("old_def")
    new_def = col("new_def")
    is_alter_table = log.is_kind(log.ALTER_TABLE) & old_def.isNotNull()
    normalized = events.withColumns(
        {
            "acting_db": log.effective_database(),
            "definition": log.effective_definition(),
            "partitions": validate_partition_entries(
                log.affected_partitions(), new_def
            ),
            "dropped": when(is_alter_table, dropped_column_names(old_def, new_def)),
            "added": when(is_alter_table, added_columns(old_def, new_def)),
        }
    )
    reason = coalesce(
        when(~col("ok"), "failed"),
        log.exclusion_reason(warehouse.settings),
        when(log.is_kind(log.UNREADABLE), log.UNREADABLE)
        .when(~log.is_kind(*log.KNOWN_KINDS), "unknown_kind")
        .when(log.is_unsupported_rename(), "rename")
        .when(log.is_kind(*log.DROPPING_KINDS), None)
        .when(definition_error(col("definition")).isNotNull(), "unsupported")
        .otherwise(root_rejection_reason()),
    )
    return _with_placement(normalized, warehouse, "acting_db").withColumn(
        "reason", reason
    )


def _explode_partitions(validated: DataFrame, generator: str) -> DataFrame:
    """Explode the partitions of accepted events. Drops match on location only, so their values aren't validated."""
    event_cols = [*TABLE_KEY, "seq", "kind"]
    error_expr = f"if(kind = '{log.DROP_PARTITION}', nvl2(entry.rel_location, null, 'outside'), entry.problem)"
    exploded = validated.selectExpr(
        *event_cols,
        "reason",
        f"{generator}(nvl2(reason, null, partitions)) as (i, entry)",
    )
    return exploded.selectExpr(
        *event_cols,
        "coalesce(i + 1, 0) pos",
        "entry.vals",
        "entry.location",
        "entry.rel_location",
        f"nvl2(entry, {error_expr}, reason) reason",
    )


def validate_event_partitions(validated: DataFrame) -> DataFrame:
    """Return one row per partition of each accepted event, with its 1-based ``pos`` and its own ``reason``."""
    return _explode_partitions(validated, "posexplode")


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("reason is null")


def get_rejections(validated: DataFrame) -> DataFrame:
    """Return the rejected rows of any validated DataFrame, in the schema shared by audit and quarantine tables."""
    existing_cols = set(validated.columns)
    return validated.filter("reason is not null").selectExpr(
        *(
            name if name in existing_cols else f"cast(null as {dtype}) {name}"
            for name, dtype in REJECTION_TYPES.items()
        )
    )


def get_event_rejections(validated: DataFrame) -> DataFrame:
    """Return rejected events (at ``pos`` 0) and the rejected partitions of accepted events."""
    return get_rejections(_explode_partitions(validated, "posexplode_outer"))


def as_mirror_tables(
    validated: DataFrame, last_seq: Column | int | None = None
) -> DataFrame:
    """Convert accepted tables or events (one row per table) to the schema of the mirror's tables."""
    return validated.select(*TABLE_KEY, mirror_entry(last_seq).alias("entry")).select(
        *TABLE_KEY, "entry.*"
    )


def mirror_entry(last_seq: Column | int | None = None) -> Column:
    """Build a mirror table entry, without its key, from the :data:`ENTRY_SOURCES` of a validated row."""
    return struct(
        "definition.location",
        "definition.input_format",
        "definition.serde",
        "definition.serde_params",
        "definition.props",
        bind_columns(col("definition.cols")).alias("cols"),
        coalesce_array("definition.partition_keys").alias("partition_keys"),
        "shared_root",
        lit(last_seq).cast("bigint").alias("last_seq"),
        "target_namespace",
        file_format(col("definition")).alias("file_format"),
        "root_name",
        "root_rel_path",
        lit(VERSION_LABEL).alias("created_by"),
        lit(False).alias("is_replicated"),
    )
