"""Expressions that render the warehouse's DDL statements.

Every ``table`` argument is a table name already escaped with :func:`~.sql_text.escape_identifier`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    size,
    transform,
    upper,
    when,
    zip_with,
)

from lakemirror.functions.definitions import (
    bind_columns,
    coalesce_array,
    source_key,
    text_option,
    uses_snappy,
)
from lakemirror.functions.locations import warehouse_url
from lakemirror.functions.sql_text import (
    escape_comment,
    escape_identifier,
    string_literal,
)
from lakemirror.functions.types import warehouse_type
from lakemirror.settings import Settings

# Warehouse statement templates.
USE_NAMESPACE = "USE SCHEMA %s;"
CREATE_ROOT = "%s %s URL=%s%s%s;"
CREATE_TABLE = "%s %s%s%s location=%s file_format=(%s) AUTO_REFRESH=false%s;"
REFRESH = "ALTER EXTERNAL TABLE %s REFRESH;"
ADD_COLUMNS = "ALTER TABLE %s ADD COLUMN %s;"
DROP_COLUMNS = "ALTER TABLE %s DROP COLUMN %s;"
ADD_PARTITIONS = "ALTER EXTERNAL TABLE %s ADD %s /* TABLE LOCATION = '%s' */;"
DROP_PARTITION = (
    "ALTER EXTERNAL TABLE %s DROP PARTITION LOCATION %s /* TABLE LOCATION = '%s' */;"
)
DROP_TABLE = "DROP EXTERNAL TABLE IF EXISTS %s;"
DROP_ROOT = "DROP STAGE IF EXISTS %s;"
NO_PARTITIONS = "SELECT NULL /* No partitions to add. */;"
NO_DROPS = "SELECT NULL /* No partitions to drop. */;"
NOT_SUPPORTED = "SELECT NULL /* The table's definition is not supported. */;"
NO_ALTERATION = "SELECT NULL /* Received no-op alter table command. */;"

# Clause templates.
DATA_COLUMN = "%1$s %2$s as (VALUE:%3$s::%2$s)"
PARTITION_COLUMN = (
    "%1$s %2$s as (parse_json(metadata$external_table_partition):%3$s::%2$s)"
)
KEYED_PARTITIONING = "partition by (%s)partition_type=user_specified"
IMPLICIT_PARTITIONING = "partition_type=implicit"
PARTITION = "PARTITION(%s) LOCATION %s"
INTEGRATION = "\nSTORAGE_INTEGRATION=%s"
SIGNATURE = " COMMENT='Generated with {} (version={}).'"


def _create_clause(object_type: str, replace: Column) -> Column:
    return when(replace, f"CREATE OR REPLACE {object_type}").otherwise(
        f"CREATE {object_type} IF NOT EXISTS"
    )


def _signature_clause(settings: Settings) -> Column:
    return lit(SIGNATURE.format(settings.tool, settings.tool_version))


def use_namespace(namespace: Column) -> Column:
    return format_string(USE_NAMESPACE, namespace)


def create_root(
    stage: Column, location: Column, settings: Settings, replace: Column
) -> Column:
    """Render CREATE STAGE for a table's dedicated stage. Access is only configured via a storage integration."""
    integration = settings.integration
    auth_clause = (
        format_string(INTEGRATION, escape_identifier(lit(integration)))
        if integration
        else lit("")
    )
    url = string_literal(warehouse_url(location))
    return format_string(
        CREATE_ROOT,
        _create_clause("STAGE", replace),
        stage,
        url,
        auth_clause,
        _signature_clause(settings),
    )


def stage_location(stage: Column, rel_path: Column) -> Column:
    """Render a table's location as ``@stage``, or ``@stage/path`` for a shared stage, quoted if necessary."""
    unquoted = concat_ws("/", concat(lit("@"), stage), rel_path)
    return when(rel_path.rlike(r"[^\w./=%+-]"), string_literal(unquoted)).otherwise(
        unquoted
    )


def _data_column_clauses(
    bound_columns: Column, table_format: Column, casing: str
) -> Column:
    def render_clause(col: Column) -> Column:
        key = escape_identifier(source_key(col, table_format, casing))
        return format_string(
            DATA_COLUMN,
            escape_identifier(col["name"]),
            warehouse_type(col["type"]),
            key,
        )

    return transform(bound_columns, render_clause)


def _partition_column_clause(key: Column) -> Column:
    name = key["name"]
    return format_string(
        PARTITION_COLUMN,
        escape_identifier(name),
        warehouse_type(key["type"]),
        escape_identifier(upper(name)),
    )


def partition_key_names(definition: Column) -> Column:
    return transform(
        coalesce_array(definition["partition_keys"]["name"]),
        lambda name: escape_identifier(name),
    )


def _format_options(definition: Column, table_format: Column) -> Column:
    def render_csv_option(option: str) -> Column:
        return when(
            table_format == "CSV", string_literal(text_option(definition, option))
        )

    options = {
        "RECORD_DELIMITER": render_csv_option("record_delimiter"),
        "SNAPPY_COMPRESSION": when(
            table_format == "PARQUET", upper(uses_snappy(definition))
        ),
        "FIELD_DELIMITER": render_csv_option("field_delimiter"),
        "TYPE": table_format,
        "ESCAPE": render_csv_option("escape_char"),
        "FIELD_OPTIONALLY_ENCLOSED_BY": render_csv_option("quote_char"),
    }
    return concat_ws(
        ",", *(concat(lit(f"{name}="), value) for name, value in options.items())
    )


def create_table(
    table: Column,
    definition: Column,
    table_format: Column,
    location: Column,
    settings: Settings,
    replace: Column,
) -> Column:
    """Render CREATE EXTERNAL TABLE at ``location`` (from :func:`stage_location`). Partition columns come last."""
    keys = coalesce_array(definition["partition_keys"])
    data_columns = _data_column_clauses(
        bind_columns(definition["cols"]), table_format, settings.column_casing
    )
    column_list = format_string(
        "(%s)", concat_ws(",", data_columns, transform(keys, _partition_column_clause))
    )
    partition_by = format_string(
        KEYED_PARTITIONING, concat_ws(",", partition_key_names(definition))
    )
    return format_string(
        CREATE_TABLE,
        _create_clause("EXTERNAL TABLE", replace),
        table,
        when(
            size(keys) + size(coalesce_array(definition["cols"])) > 0, column_list
        ).otherwise(""),
        when(size(keys) > 0, partition_by).otherwise(IMPLICIT_PARTITIONING),
        location,
        _format_options(definition, table_format),
        _signature_clause(settings),
    )


def refresh(table: Column) -> Column:
    return format_string(REFRESH, table)


def add_columns(
    table: Column, bound_columns: Column, table_format: Column, casing: str
) -> Column:
    clauses = _data_column_clauses(bound_columns, table_format, casing)
    return format_string(ADD_COLUMNS, table, concat_ws(", COLUMN ", clauses))


def drop_columns(table: Column, names: Column) -> Column:
    column_list = concat_ws(
        ", ", transform(names, lambda name: escape_identifier(name))
    )
    return format_string(DROP_COLUMNS, table, column_list)


def partition_clause(keys: Column, vals: Column, rel_location: Column) -> Column:
    """Render a valid partition's clause for :func:`add_partitions`, given its table's :func:`partition_key_names`."""
    assignments = zip_with(
        keys, vals, lambda key, value: concat_ws("=", key, string_literal(value))
    )
    return format_string(
        PARTITION, concat_ws(",", assignments), string_literal(rel_location)
    )


def add_partitions(table: Column, clauses: Column, location: Column) -> Column:
    """Render ADD PARTITION from an array of :func:`partition_clause` results, or a no-op statement if it is empty."""
    statement = format_string(
        ADD_PARTITIONS, table, concat_ws(", ", clauses), escape_comment(location)
    )
    return when(size(clauses) > 0, statement).otherwise(NO_PARTITIONS)


def drop_partition(table: Column, rel_location: Column, location: Column) -> Column:
    return format_string(
        DROP_PARTITION, table, string_literal(rel_location), escape_comment(location)
    )


def drop_table(table: Column) -> Column:
    return format_string(DROP_TABLE, table)


def drop_root(stage: Column) -> Column:
    return format_string(DROP_ROOT, stage)
