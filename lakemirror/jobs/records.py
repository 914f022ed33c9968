"""Jobs that map raw records to the columns declared in the catalog or mirror."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakemirror.functions import variants
from lakemirror.operators import records
from lakemirror.sources.definition import TableDefinition, fields
from lakemirror.sources.export import Export
from lakemirror.sources.external import filter_by_table
from lakemirror.sources.formats import parse_records


def project_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map record fields to columns by position for every mirrored text table."""
    export = Export(spark, data_dir)
    return records.project_by_position(export["file_records"], export["mirror_tables"])


def project_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON table's column values under each case-sensitivity setting, to help choose a setting."""
    export = Export(spark, data_dir)
    return records.project_by_name(export["file_records"], export["catalog_tables"])


def project_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each mirrored partition's values to its table's partition key types."""
    export = Export(spark, data_dir)
    return records.project_partition_columns(
        export["mirror_partitions"], export["mirror_tables"]
    )


def cast_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that fail to cast to the declared type, for each column of the plain text tables."""
    export = Export(spark, data_dir)
    return records.count_failed_casts(export["file_records"], export["catalog_tables"])


def scan_schemaless_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read tables with no declared columns as key-value pairs."""
    export = Export(spark, data_dir)
    return records.scan_schemaless_records(
        export["file_records"], export["catalog_tables"]
    )


def find_undeclared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON keys missing from the table schema and flag those that differ from a column name only in case."""
    export = Export(spark, data_dir)
    return records.find_undeclared_keys(
        export["file_records"], export["catalog_tables"]
    )


def project_variant(
    spark: SparkSession, data_dir: str, db: str = "web", tbl: str = "app_logs"
) -> DataFrame:
    """Extract nested values from the semi-structured ``tags`` and ``ctx`` variant columns of application logs."""
    logs = filter_by_table(Export(spark, data_dir)["file_records"], db, tbl)
    definition = TableDefinition(
        data_dir, "JSON", fields(tags="variant", ctx="variant")
    )
    tags, context = col("tags"), col("ctx")
    return parse_records(logs, definition, keep=records.RECORD_KEY).select(
        *records.RECORD_KEY,
        variants.shape(context).alias("ctx_kind"),
        variants.string_at(context, "$.device.os").alias("device_os"),
        variants.bigint_at(context, "$.device.build").alias("device_build"),
        variants.bigint_at(context, "$.retries").alias("retries"),
        variants.array_length(tags).alias("n_tags"),
        variants.string_at(tags, "$[0]").alias("first_tag"),
    )
