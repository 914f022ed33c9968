"""Jobs that synchronize a mirror with a catalog export.

Each job publishes its changes atomically as a single version. An interrupted run leaves the mirror unchanged
and is safe to retry.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from lakemirror.functions.partitions import partition_spec
from lakemirror.jobs.defaults import UNFILTERED, resolve_output_folder
from lakemirror.mirror import Mirror
from lakemirror.operators.admission import accepted, validate_tables
from lakemirror.operators.keyed import skew_join
from lakemirror.plans import sync
from lakemirror.reports.contents import with_content_totals
from lakemirror.reports.drift import find_definition_mismatches
from lakemirror.settings import STANDARD, Settings
from lakemirror.sources.definition import Field, TableDefinition, fields
from lakemirror.sources.export import Export
from lakemirror.sources.external import (
    filter_by_table,
    get_partition_files,
    partition_value,
)
from lakemirror.sources.formats import parse_records
from lakemirror.storage.scratch import materialize, write_table


def initial_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = STANDARD,
    as_of_seq: int | None = None,
) -> DataFrame:
    """Bootstrap a new mirror with all eligible tables and return each table's namespace, root and content totals."""
    mirror = Mirror.open(
        spark, resolve_output_folder(spark, out_dir, "mirror"), settings
    )
    export = Export(spark, data_dir)
    mirror = sync.sync_catalog(
        mirror, export.snapshot(as_of_seq), export.warehouse(settings)
    ).publish()
    tables = mirror.tables.select(
        "db", "tbl", "target_namespace", "root_name", "file_format"
    )
    return with_content_totals(tables, mirror)


def sync_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = STANDARD,
    as_of_seq: int | None = None,
) -> DataFrame:
    """Sync the catalog to the mirror in ``out_dir`` (or the exported mirror if absent) and return its partitions."""
    export = Export(spark, data_dir)
    mirror = export.mirror(resolve_output_folder(spark, out_dir, "mirror"), settings)
    mirror = sync.sync_catalog(
        mirror, export.snapshot(as_of_seq), export.warehouse(settings)
    ).publish()
    return mirror.partitions.select("db", "tbl", partition_spec(), "rel_location")


def repair_drifted_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = STANDARD,
    as_of_seq: int | None = None,
) -> DataFrame:
    """Re-register mirrored tables whose definitions have drifted and return their updated content totals.

    Neither sync nor replication propagates changes to a table's location, format, column types or partition keys.
    """
    export = Export(spark, data_dir)
    mirror = export.mirror(resolve_output_folder(spark, out_dir, "mirror"), settings)
    snapshot = export.snapshot(as_of_seq)
    drifted_tables = materialize(
        find_definition_mismatches(snapshot.tables, mirror.tables)
    )
    snapshot = replace(
        snapshot,
        tables=drifted_tables,
        partitions=snapshot.partitions.filter("size(vals) > 0"),
    )
    warehouse = export.warehouse(settings)
    mirror = sync.publish_tables(mirror, snapshot, warehouse).publish()
    return with_content_totals(
        accepted(validate_tables(drifted_tables, warehouse)).select("db", "tbl"), mirror
    )


def reconcile_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = STANDARD,
) -> DataFrame:
    """Write the planned sync actions, ordered per table, without applying them (dry run)."""
    export = Export(spark, data_dir)
    plan = sync.plan_sync(
        export["mirror_files"],
        export["catalog_tables"],
        export["catalog_partitions"],
        export.warehouse(settings),
    )
    return write_table(
        sync.list_sync_actions(plan), resolve_output_folder(spark, out_dir, "sync-plan")
    )


def publish_and_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = UNFILTERED,
    db: str = "web",
    tbl: str = "app_logs",
) -> DataFrame:
    """Publish the current files of a log table, then count its records by day and severity.

    ``n_new`` counts records from files that were not registered in the exported mirror.
    """
    export = Export(spark, data_dir)
    tables, partitions, previous_files, records = (
        filter_by_table(export[name], db, tbl)
        for name in (
            "catalog_tables",
            "catalog_partitions",
            "mirror_files",
            "file_records",
        )
    )
    mirror = Mirror.open(
        spark, resolve_output_folder(spark, out_dir, "mirror"), settings
    )
    snapshot = sync.Snapshot(tables, partitions, export["storage_objects"])
    mirror = sync.publish_tables(mirror, snapshot, export.warehouse(settings)).publish()

    files = get_partition_files(mirror, db, tbl, one_owner=True)
    files = files.join(
        previous_files.selectExpr("path", "true was_visible").distinct(), "path", "left"
    )
    files = files.select("path", partition_value(0, Field("dt", "date")), "was_visible")
    definition = TableDefinition(data_dir, "JSON", fields(severity="string"))
    return (
        parse_records(
            skew_join(records, files, ["path"]), definition, keep=["dt", "was_visible"]
        )
        .groupBy("dt", "severity")
        .agg(
            count("*").alias("n_records"),
            count_if(isnull("was_visible")).alias("n_new"),
        )
    )
