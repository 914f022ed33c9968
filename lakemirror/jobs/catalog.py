"""Jobs that analyze a catalog export, typically before the first sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakemirror import schemas
from lakemirror.jobs.defaults import SHARED_ROOT, resolve_output_folder
from lakemirror.operators import placement
from lakemirror.operators.admission import accepted, get_rejections, vet_partitions
from lakemirror.reports import catalog, similarity, type_model
from lakemirror.settings import STANDARD, Settings
from lakemirror.sources.export import Export
from lakemirror.storage.scratch import materialize
from lakemirror.storage.store import Store


def scan_catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table in the export with each of its partitions."""
    export = Export(spark, data_dir)
    return catalog.catalog_snapshot(
        export["catalog_tables"], export["catalog_partitions"]
    )


def classify_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each table's file format and reader options, and flag tables the warehouse can't read."""
    return catalog.classify_formats(Export(spark, data_dir)["catalog_tables"])


def map_declared_types(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Map each column and partition key to its warehouse type and its key in the source record."""
    return catalog.map_declared_types(
        Export(spark, data_dir)["catalog_tables"], settings.column_casing
    )


def rewrite_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite table and partition locations to the warehouse's URL format."""
    export = Export(spark, data_dir)
    return catalog.rewrite_locations(
        export["catalog_tables"], export["catalog_partitions"]
    )


def route_namespaces(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return each table's target warehouse namespace and the routing rule that matched."""
    export = Export(spark, data_dir)
    tables_df = export["catalog_tables"].select("table_id", "db", "tbl")
    return placement.route_namespaces(tables_df, export.warehouse(settings))


def resolve_storage_roots(
    spark: SparkSession, data_dir: str, settings: Settings = SHARED_ROOT
) -> DataFrame:
    """Resolve each table's path relative to its namespace's named storage root, or report why that fails."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse(settings)
    routed_df = placement.route_namespaces(export["catalog_tables"], warehouse)
    resolved_df = placement.resolve_storage_roots(routed_df, warehouse, col("location"))
    return resolved_df.selectExpr(
        "table_id", "root_id", "root_status status", "root_rel_path"
    )


def validate_partitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the partitions that can be registered, quarantine the rest, and return each partition's status."""
    export = Export(spark, data_dir)
    partitions_df = export["catalog_partitions"].drop("created_at").distinct()
    validated_df = materialize(
        vet_partitions(partitions_df, export["catalog_tables"], how="left")
    )

    table_schemas = {
        "accepted": schemas.MIRROR_PARTITIONS,
        "quarantine": schemas.REJECTIONS,
    }
    store = Store(
        spark,
        resolve_output_folder(spark, out_dir, "validated-partitions"),
        table_schemas,
    )
    accepted_df = accepted(validated_df).select(
        "partition_id", "db", "tbl", "vals", "rel_location"
    )
    store.latest().commit(
        {"accepted": accepted_df, "quarantine": get_rejections(validated_df)}
    )
    return validated_df.selectExpr(
        "partition_id",
        "db",
        "tbl",
        "coalesce(reason, 'ok') status",
        "nvl2(reason, null, rel_location) rel_location",
    )


def sync_readiness(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Count, per database, the objects a sync would accept or reject and the partition statements it would need."""
    export = Export(spark, data_dir)
    return catalog.sync_readiness(
        export["catalog_tables"], export["catalog_partitions"], settings
    )


def target_name_collisions(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Find tables that would overwrite each other because they map to the same warehouse name."""
    export = Export(spark, data_dir)
    return catalog.find_target_name_collisions(
        export["catalog_tables"], export.warehouse(settings)
    )


def find_unsafe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find table, column and partition key names that would break the generated DDL."""
    return catalog.unsafe_names(Export(spark, data_dir)["catalog_tables"])


def partition_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each partition key to detect over-partitioned tables."""
    export = Export(spark, data_dir)
    return catalog.partition_key_cardinality(
        export["catalog_tables"], export["catalog_partitions"]
    )


def similar_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of tables whose column name sets have a Jaccard similarity of at least 0.8."""
    return similarity.find_similar_schemas(Export(spark, data_dir)["catalog_tables"])


def schema_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables with similar columns, and mark the oldest of each group as the likely original."""
    return similarity.find_schema_families(Export(spark, data_dir)["catalog_tables"])


def suggest_column_types(
    spark: SparkSession, data_dir: str, hold_out_one_in: int = 5
) -> DataFrame:
    """Train a model that predicts type families from column names, and apply it to the holdout tables."""
    columns_df = type_model.declared_families(Export(spark, data_dir)["catalog_tables"])
    is_held_out = col("table_id") % hold_out_one_in == 0
    model = type_model.train_type_model(columns_df.filter(~is_held_out))
    predictions_df = type_model.predict_families(columns_df.filter(is_held_out), model)
    return predictions_df.selectExpr(
        "table_id", "column_name", "family actual_family", "predicted_family"
    )
