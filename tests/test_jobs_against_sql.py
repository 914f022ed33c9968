"""Test every job that can be expressed in SQL against its reference query."""

import pytest

from lakemirror.jobs import (
    catalog,
    catalog_sql,
    ddl,
    ddl_sql,
    drift,
    drift_sql,
    maintenance,
    maintenance_sql,
    records,
    records_sql,
    streams,
    streams_sql,
    sync,
    sync_sql,
)
from tests.support.rows import assert_matches_sql

JOB_SQL = {
    catalog.scan_catalog_snapshot: catalog_sql.SCAN_CATALOG_SNAPSHOT,
    catalog.classify_formats: catalog_sql.CLASSIFY_FORMATS,
    catalog.map_declared_types: catalog_sql.MAP_DECLARED_TYPES,
    catalog.rewrite_locations: catalog_sql.REWRITE_LOCATIONS,
    catalog.route_namespaces: catalog_sql.ROUTE_NAMESPACES,
    catalog.resolve_storage_roots: catalog_sql.RESOLVE_STORAGE_ROOTS,
    catalog.validate_partitions: catalog_sql.VALIDATE_PARTITIONS,
    catalog.sync_readiness: catalog_sql.SYNC_READINESS,
    catalog.target_name_collisions: catalog_sql.TARGET_NAME_COLLISIONS,
    catalog.find_unsafe_names: catalog_sql.UNSAFE_NAMES,
    catalog.similar_schemas: catalog_sql.SIMILAR_PAIRS,
    catalog.schema_families: catalog_sql.SCHEMA_FAMILIES,
    records.project_partition_columns: records_sql.PROJECT_PARTITION_COLUMNS,
    records.find_undeclared_keys: records_sql.UNDECLARED_KEYS,
    records.project_variant: records_sql.PROJECT_VARIANT,
    drift.table_drift: drift_sql.TABLE_DRIFT,
    drift.partition_drift: drift_sql.PARTITION_DRIFT,
    drift.manifest_drift: drift_sql.MANIFEST_DRIFT,
    drift.misbound_columns: drift_sql.MISBOUND_COLUMNS,
    drift.relativize_locations: drift_sql.RELATIVE_FILE_LOCATIONS,
    drift.find_stale_partitions: drift_sql.STALE_DIRECTORIES,
    maintenance.ensure_tables: maintenance_sql.ENSURE_TABLES,
    maintenance.replace_tables: maintenance_sql.REPLACE_TABLES,
    maintenance.drop_tables: maintenance_sql.DROP_TABLES,
    maintenance.apply_column_changes: maintenance_sql.APPLY_COLUMN_CHANGES,
    maintenance.add_partitions: maintenance_sql.ADD_PARTITIONS,
    maintenance.touch_partitions: maintenance_sql.TOUCH_PARTITIONS,
    maintenance.drop_partitions: maintenance_sql.DROP_PARTITIONS,
    maintenance.refresh_file_manifest: maintenance_sql.REFRESHED_MANIFEST,
    sync.initial_sync: sync_sql.INITIAL_SYNC,
    sync.sync_catalog: sync_sql.SYNCED_PARTITIONS,
    sync.repair_drifted_tables: sync_sql.REPAIRED_TABLES,
    sync.reconcile_catalog: sync_sql.SYNC_ACTIONS,
    sync.publish_and_query: sync_sql.PUBLISHED_SEVERITIES,
    ddl.ddl_create_roots: ddl_sql.ROOT_STATEMENTS,
    ddl.ddl_add_partitions: ddl_sql.ADD_PARTITION_STATEMENTS,
    ddl.ddl_drop_statements: ddl_sql.DROP_STATEMENTS,
    streams.replicate_with_files: streams_sql.CAUGHT_UP_FILES,
    streams.trim_change_journal: streams_sql.TRIMMED_JOURNAL,
    streams.audit_log: streams_sql.AUDIT_LOG,
    streams.stream_replication_load: streams_sql.REPLICATION_LOAD,
    streams.stream_out_of_order_events: streams_sql.OVERTAKEN_EVENTS,
    streams.stream_partition_bursts: streams_sql.PARTITION_BURSTS,
    streams.stream_unpublished_files: streams_sql.UNPUBLISHED_FILES,
}


@pytest.mark.parametrize("job", JOB_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, lake, job):
    assert_matches_sql(job(spark, lake), lake, JOB_SQL[job])


def test_ddl_plan_steps_match_reference_sql(spark, lake):
    assert_matches_sql(
        ddl.export_ddl_plan(spark, lake).drop("statement"),
        lake,
        ddl_sql.STATEMENT_KINDS,
    )
