"""Jobs that generate warehouse DDL statements and write them as a table under ``out_dir``/statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemirror.functions import events as log
from lakemirror.jobs.defaults import (
    SHARED_ROOT,
    MIRROR_SIGNATURE_SETTINGS,
    UNFILTERED,
    resolve_output_folder,
)
from lakemirror.operators.admission import (
    accepted,
    get_event_rejections,
    filter_in_scope,
    deduplicate_events,
    get_rejections,
    validate_events,
    vet_partitions,
    validate_tables,
)
from lakemirror.operators.keyed import union_by_name
from lakemirror.plans import ddl, scripts
from lakemirror.plans.sync import plan_sync
from lakemirror.settings import STANDARD, Settings
from lakemirror.sources.export import Export
from lakemirror.storage.scratch import materialize, write_table


def _load_validated_tables(export: Export, settings: Settings) -> DataFrame:
    return validate_tables(export["catalog_tables"], export.warehouse(settings))


def _load_validated_events(
    export: Export, settings: Settings, *kinds: str
) -> DataFrame:
    events_df = filter_in_scope(export["catalog_events"], settings).filter(
        log.is_kind(*kinds)
    )
    return validate_events(deduplicate_events(events_df), export.warehouse(settings))


def _write_statements(statements_df: DataFrame, out_dir: str | None) -> DataFrame:
    return write_table(
        statements_df,
        f"{resolve_output_folder(statements_df.sparkSession, out_dir, 'ddl')}/statements",
    )


def ddl_create_roots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = MIRROR_SIGNATURE_SETTINGS,
) -> DataFrame:
    """Render the statement that creates each table's dedicated storage root."""
    return _write_statements(
        ddl.root_statements(
            _load_validated_tables(Export(spark, data_dir), settings), settings
        ),
        out_dir,
    )


def ddl_create_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = UNFILTERED,
) -> DataFrame:
    """Render the statement that creates each table: typed columns, partition keys, location and format."""
    return _write_statements(
        ddl.table_statements(
            _load_validated_tables(Export(spark, data_dir), settings), settings
        ),
        out_dir,
    )


def ddl_add_partitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = UNFILTERED,
) -> DataFrame:
    """Render batched statements that register partitions, and write invalid partitions to ``out_dir``/rejected."""
    export = Export(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "ddl")
    tables_df = accepted(_load_validated_tables(export, settings)).filter(
        "size(partition_keys) > 0"
    )
    partitions_df = materialize(vet_partitions(export["catalog_partitions"], tables_df))
    get_rejections(partitions_df).distinct().write.parquet(f"{out_dir}/rejected")
    return _write_statements(
        ddl.partition_statements(tables_df, partitions_df).drop("statement_kind"),
        out_dir,
    )


def ddl_alter_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = UNFILTERED,
) -> DataFrame:
    """Render the statements that drop and add columns for each ``alter_table`` event."""
    alter_events_df = _load_validated_events(
        Export(spark, data_dir), settings, log.ALTER_TABLE
    )
    return _write_statements(ddl.column_statements(alter_events_df, settings), out_dir)


def ddl_drop_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = UNFILTERED,
) -> DataFrame:
    """Render the statements that drop tables, their storage roots, and partitions."""
    drop_events_df = _load_validated_events(
        Export(spark, data_dir), settings, *log.DROPPING_KINDS
    )
    return _write_statements(ddl.drop_statements(drop_events_df, settings), out_dir)


def export_ddl_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = STANDARD,
) -> DataFrame:
    """Render the statements for each event in log order, without merging events.

    Statements with an unsafe name or type are commented out, and their events are written to
    ``out_dir``/rejected with the rejection reason.
    """
    export = Export(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "ddl")
    events_df = filter_in_scope(export["catalog_events"], settings)
    plan_df = _write_statements(
        ddl.event_statements(events_df, export.warehouse(settings)), out_dir
    )
    get_rejections(
        plan_df.filter("step = 1").withColumnRenamed("hazard", "reason")
    ).write.parquet(f"{out_dir}/rejected")
    return plan_df.select("seq", "step", "db", "tbl", "statement_kind", "statement")


def export_ddl_script(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = SHARED_ROOT,
) -> DataFrame:
    """Render the script that replays the full event log, with namespaces, storage roots and merged partition batches.

    The script text is written to ``out_dir``/script, and records that can't be replayed to ``out_dir``/rejected.
    """
    export = Export(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "ddl")
    commands_df = scripts.build_replay_commands(
        export["catalog_events"], export.warehouse(settings)
    )
    get_event_rejections(commands_df).unionByName(
        ddl.find_unsafe_events(commands_df)
    ).write.parquet(f"{out_dir}/rejected")
    script_df = _write_statements(
        scripts.build_replay_script(commands_df, settings), out_dir
    )
    scripts.write_script_text(script_df, scripts.REPLAY_ORDER, f"{out_dir}/script")
    return script_df


def export_sync_script(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = STANDARD,
) -> DataFrame:
    """Render the script that runs a full sync on the warehouse.

    The script text is written to ``out_dir``/script, and tables and partitions that can't be created to
    ``out_dir``/rejected.
    """
    export = Export(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "ddl")
    plan = plan_sync(
        export["mirror_files"],
        export["catalog_tables"],
        export["catalog_partitions"],
        export.warehouse(settings),
    )
    rejected_df = union_by_name(
        get_rejections(plan.tables),
        ddl.find_unsafe_tables(plan.tables),
        get_rejections(plan.partitions).distinct(),
    )
    rejected_df.write.parquet(f"{out_dir}/rejected")
    script_df = _write_statements(scripts.build_sync_script(plan, settings), out_dir)
    scripts.write_script_text(script_df, scripts.SYNC_ORDER, f"{out_dir}/script")
    return script_df
