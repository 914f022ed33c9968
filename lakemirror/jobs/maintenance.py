"""Jobs that apply one kind of change to a mirror, publish it, and report the outcome.

Each job updates the mirror in ``out_dir``, initializing it from the exported mirror if it does not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, expr, isnull, lit, when

from lakemirror.functions import events as log
from lakemirror.functions.definitions import format_bindings
from lakemirror.functions.partitions import partition_spec
from lakemirror.jobs.defaults import UNFILTERED, resolve_output_folder
from lakemirror.mirror import Mirror
from lakemirror.operators import maintenance
from lakemirror.operators.admission import (
    accepted,
    validate_event_partitions,
    validate_tables,
)
from lakemirror.operators.keyed import skew_join
from lakemirror.reports.contents import with_content_totals
from lakemirror.schemas import LOCATION_KEY, PARTITION_KEY, TABLE_KEY
from lakemirror.settings import Settings
from lakemirror.sources.export import Export


def _open(
    spark: SparkSession, data_dir: str, out_dir: str | None, settings: Settings
) -> tuple[Export, Mirror]:
    export = Export(spark, data_dir)
    return export, export.mirror(
        resolve_output_folder(spark, out_dir, "mirror"), settings
    )


def _get_pending_events(export: Export, mirror: Mirror, *kinds: str) -> DataFrame:
    return maintenance.get_pending_events(
        mirror, export["catalog_events"], export.warehouse(mirror.settings), *kinds
    )


def _add_match_flag(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], flag_col: str = "existed"
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether ``lookup_df`` has a row with the same keys."""
    lookup_keys = lookup_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return skew_join(rows, lookup_keys, keys, "left").fillna({flag_col: False})


def ensure_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = UNFILTERED,
) -> DataFrame:
    """Create source tables missing from the mirror and report each table as ``created`` or ``kept``."""
    export, before = _open(spark, data_dir, out_dir, settings)
    validated_tables = validate_tables(
        export["catalog_tables"], export.warehouse(settings)
    )
    after = maintenance.ensure_tables(before, validated_tables).publish()
    return _add_match_flag(after.tables, before.tables, TABLE_KEY).select(
        *TABLE_KEY,
        when(col("existed"), "kept").otherwise("created").alias("outcome"),
        "location",
        "serde",
        format_bindings("cols").alias("bound_cols"),
        array_join("partition_keys.name", ",").alias("key_names"),
    )


def replace_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = UNFILTERED,
) -> DataFrame:
    """Apply pending create events and report each table as ``created``, ``replaced`` or ``kept``."""
    export, before = _open(spark, data_dir, out_dir, settings)
    after = maintenance.replace_tables(
        before, _get_pending_events(export, before, log.CREATE_TABLE)
    ).publish()
    previous_tables = before.tables.selectExpr(
        *TABLE_KEY, "true existed", "last_seq earlier_seq"
    )
    outcome = (
        when(isnull("existed"), "created")
        .when(expr("last_seq <=> earlier_seq"), "kept")
        .otherwise("replaced")
    )
    return with_content_totals(
        after.tables.join(previous_tables, TABLE_KEY, "left"), after
    ).select(
        *TABLE_KEY,
        outcome.alias("outcome"),
        "location",
        array_join("cols.name", ",").alias("col_names"),
        "n_partitions",
        "n_files",
    )


def drop_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = UNFILTERED,
) -> DataFrame:
    """Remove tables dropped at the source and report each one's partition count, file count and dropped root."""
    export, before = _open(spark, data_dir, out_dir, settings)
    dropped_tables = maintenance.find_dropped_tables(
        _get_pending_events(export, before, *log.RESETTING_KINDS)
    )
    maintenance.drop_tables(before, dropped_tables).publish()
    previous_tables = before.tables.selectExpr(
        *TABLE_KEY, "true existed", "nvl2(shared_root, null, root_name) dropped_root"
    )
    return with_content_totals(
        dropped_tables.join(previous_tables, TABLE_KEY, "left"), before
    ).selectExpr(
        *TABLE_KEY,
        "seq",
        "existed is not null was_mirrored",
        "n_partitions",
        "n_files",
        "dropped_root",
    )


def apply_column_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = UNFILTERED,
) -> DataFrame:
    """Apply pending column changes and return all columns; ``clash`` flags those bound to the same source field."""
    export, before = _open(spark, data_dir, out_dir, settings)
    after = maintenance.apply_column_changes(
        before, _get_pending_events(export, before, log.ALTER_TABLE)
    ).publish()
    return after.tables.selectExpr(
        *TABLE_KEY, "cols.src_pos fields", "posexplode(cols) as (i, col)"
    ).selectExpr(
        *TABLE_KEY,
        "i + 1 pos",
        "col.name column_name",
        "col.type column_type",
        "col.src_pos",
        "size(fields) - size(array_remove(fields, col.src_pos)) > 1 clash",
    )


def add_partitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = UNFILTERED,
) -> DataFrame:
    """Upsert pending partition additions and report each partition as ``inserted``, ``updated`` or ``kept``."""
    export, before = _open(spark, data_dir, out_dir, settings)
    add_events = _get_pending_events(export, before, log.ADD_PARTITION)
    after = maintenance.register_partitions(before, add_events).publish()
    outcome = (
        when(~col("existed"), "inserted")
        .when(col("is_added"), "updated")
        .otherwise("kept")
    )
    partitions = _add_match_flag(after.partitions, before.partitions, PARTITION_KEY)
    partitions = _add_match_flag(partitions, add_events, ["seq"], "is_added")
    return partitions.select(
        *TABLE_KEY, partition_spec(), "rel_location", outcome.alias("outcome")
    )


def touch_partitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = UNFILTERED,
) -> DataFrame:
    """Re-register partitions with pending alter (touch) events and return their current files."""
    export, before = _open(spark, data_dir, out_dir, settings)
    touch_events = _get_pending_events(export, before, log.ALTER_PARTITION)
    after = maintenance.register_partitions(
        before, touch_events, export["storage_objects"]
    ).publish()
    touched_locations = (
        accepted(validate_event_partitions(touch_events))
        .select(*LOCATION_KEY)
        .distinct()
    )
    files = _add_match_flag(
        skew_join(after.files, touched_locations, LOCATION_KEY),
        before.files,
        [*TABLE_KEY, "path"],
    )
    return files.selectExpr(
        *LOCATION_KEY, "path", "size", "modified", "not existed is_new"
    )


def drop_partitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = UNFILTERED,
) -> DataFrame:
    """Unregister partition locations dropped at the source and return the remaining partitions."""
    export, before = _open(spark, data_dir, out_dir, settings)
    after = maintenance.drop_partitions(
        before, _get_pending_events(export, before, log.DROP_PARTITION)
    ).publish()
    file_counts = after.files.groupBy(*LOCATION_KEY).agg(count("*").alias("n_files"))
    partitions = skew_join(after.partitions, file_counts, LOCATION_KEY, "left").fillna(
        {"n_files": 0}
    )
    return partitions.select(*TABLE_KEY, partition_spec(), "rel_location", "n_files")


def refresh_file_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = UNFILTERED,
) -> DataFrame:
    """Register the current files of all unpartitioned tables and return the full manifest."""
    export, before = _open(spark, data_dir, out_dir, settings)
    after = maintenance.refresh_file_manifest(
        before, export["storage_objects"]
    ).publish()
    return after.files.select(*TABLE_KEY, "path", "rel_location", "size", "modified")
