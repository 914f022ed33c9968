"""Reports on the contents of a catalog export and how they would map to the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    replace,
    size,
    transform,
    upper,
    when,
    xxhash64,
)

from lakemirror.functions.definitions import (
    TEXT_OPTIONS,
    bind_columns,
    file_format,
    format_error,
    is_supported,
    definition_struct,
    source_key,
    text_option,
    uses_snappy,
)
from lakemirror.functions.events import in_scope
from lakemirror.functions.locations import warehouse_url
from lakemirror.functions.partitions import batch_count, partition_spec
from lakemirror.functions.sql_text import escape_identifier, is_plain_identifier
from lakemirror.functions.types import warehouse_type
from lakemirror.operators.admission import vet_partitions
from lakemirror.operators.keyed import skew_join
from lakemirror.operators.placement import (
    Warehouse,
    route_namespaces,
    unquote_namespace,
)
from lakemirror.schemas import TABLE_KEY
from lakemirror.settings import Settings


def catalog_snapshot(tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """Left-join tables to their partitions, without validation. Tables with no partitions get nulls."""
    table_info = tables.selectExpr(
        "table_id",
        *TABLE_KEY,
        "location table_location",
        "size(cols) n_cols",
        "size(partition_keys) n_keys",
    )
    specs = partitions.select(
        *TABLE_KEY,
        "partition_id",
        partition_spec(),
        col("location").alias("partition_location"),
    )
    # Spark can't split skewed keys on the nullable side of an outer join, so union an inner join and an anti join.
    matched = skew_join(specs.distinct(), table_info, TABLE_KEY)
    unmatched = table_info.join(
        partitions.select(*TABLE_KEY).distinct(), TABLE_KEY, "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        "table_id",
        "partition_id",
        *TABLE_KEY,
        "table_location",
        "n_cols",
        "n_keys",
        "spec",
        "partition_location",
    )


def classify_formats(tables: DataFrame) -> DataFrame:
    """Return each table's file format, its reader options, and whether the warehouse can read it."""
    definition = definition_struct()
    format_col = col("file_format")
    return tables.withColumn("file_format", file_format(definition)).select(
        "table_id",
        format_col,
        *(
            when(format_col == "CSV", text_option(definition, option)).alias(option)
            for option in TEXT_OPTIONS
        ),
        when(format_col == "PARQUET", uses_snappy(definition)).alias("snappy"),
        coalesce(format_error(definition), lit("ok")).alias("status"),
    )


def map_declared_types(tables: DataFrame, column_casing: str = "NONE") -> DataFrame:
    """Map each column, followed by each partition key, to its warehouse type and source record key."""
    column = col("column")
    is_key = col("column.src_pos") > col("n_cols")
    key = when(is_key, upper(column["name"])).otherwise(
        source_key(column, col("file_format"), column_casing)
    )
    return (
        tables.withColumns(
            {"file_format": file_format(definition_struct()), "n_cols": size("cols")}
        )
        .withColumn("column", explode(bind_columns(concat("cols", "partition_keys"))))
        .select(
            "table_id",
            column["src_pos"].alias("pos"),
            column["name"].alias("column_name"),
            is_key.alias("is_key"),
            warehouse_type(column["type"]).alias("target_type"),
            key.alias("source_key"),
        )
    )


def rewrite_locations(tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """Convert every table and partition location to a warehouse URL, and flag those that change."""
    objects = tables.selectExpr(
        "'table' object_kind", "table_id object_id", "location"
    ).union(partitions.selectExpr("'partition'", "partition_id", "location").distinct())
    rewritten = objects.withColumn("target_url", warehouse_url("location"))
    return rewritten.selectExpr(
        "object_kind",
        "object_id",
        "target_url",
        "not (target_url <=> location) changed",
    )


def sync_readiness(
    tables: DataFrame, partitions: DataFrame, settings: Settings
) -> DataFrame:
    """Count, per database, the tables and partitions a sync would accept or reject, and its partition statements."""
    state = when(~in_scope(settings), "excluded").when(
        is_supported(definition_struct()), "ready"
    )
    tables = tables.withColumn("state", state.otherwise("unsupported"))
    validated = vet_partitions(
        partitions, tables.filter("state = 'ready' and size(partition_keys) > 0")
    )
    partition_counts = (
        validated.selectExpr("table_id", "partition_id", "reason is null is_valid")
        .distinct()
        .groupBy("table_id")
        .agg(
            count_if("is_valid").alias("n_valid"),
            count_if(~col("is_valid")).alias("n_rejected"),
        )
    )
    return (
        tables.select("table_id", "db", "state")
        .join(partition_counts, "table_id", "left")
        .fillna(0)
        .groupBy("db")
        .agg(
            *(
                count_if(col("state") == name).alias(f"n_{name}")
                for name in ("excluded", "unsupported", "ready")
            ),
            F.sum("n_valid").alias("n_valid"),
            F.sum("n_rejected").alias("n_rejected"),
            F.sum(batch_count(col("n_valid") + col("n_rejected"))).alias("n_batches"),
        )
    )


def find_target_name_collisions(tables: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Find tables whose names collide in the warehouse, which upper-cases unquoted identifiers."""
    namespace = col("target_namespace")
    is_quoted = (col("route") != "listed") & (unquote_namespace(namespace) != namespace)
    target_key = ["target_namespace", "target_name"]
    targets = route_namespaces(tables, warehouse).select(
        "table_id",
        *TABLE_KEY,
        when(is_quoted, unquote_namespace(namespace))
        .otherwise(upper(namespace))
        .alias("target_namespace"),
        upper(replace("tbl", lit(" "))).alias("target_name"),
    )
    collisions = (
        targets.groupBy(*target_key)
        .agg(count("*").alias("n_tables"))
        .filter("n_tables > 1")
    )
    return skew_join(targets, collisions, target_key).select(
        *targets.columns, "n_tables"
    )


def unsafe_names(tables: DataFrame) -> DataFrame:
    """Find table, column and partition key names that the warehouse can't use unchanged.

    ``problem`` is ``not_an_identifier`` for a name that would need quoting, and ``ambiguous`` for a column or
    partition key that duplicates another in the same table, ignoring spaces and case.
    """

    def normalize_name(name: Column) -> Column:
        return upper(replace(name, lit(" ")))

    name, is_table = col("name"), col("pos") == 0
    role = (
        when(is_table, "table")
        .when(col("pos") <= col("n_cols"), "column")
        .otherwise("partition_key")
    )
    n_matches = size("folded") - size(array_remove("folded", normalize_name(name)))
    problem = when(~is_plain_identifier(name), "not_an_identifier").when(
        ~is_table & (n_matches > 1), "ambiguous"
    )
    return (
        tables.withColumns(
            {
                "names": concat("cols.name", "partition_keys.name"),
                "n_cols": size("cols"),
            }
        )
        .withColumn("folded", transform("names", normalize_name))
        .select(
            "*", posexplode(array_prepend("names", col("tbl"))).alias("pos", "name")
        )
        .withColumns(
            {"role": role, "rendered": escape_identifier(name), "problem": problem}
        )
        .select("table_id", *TABLE_KEY, "pos", "role", "name", "rendered", "problem")
        .filter("problem is not null")
    )


def partition_key_cardinality(tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return the partition count and approximate distinct value count for each partition key.

    Only partitions with one value per key are counted.
    """
    keys = tables.select(
        *TABLE_KEY, "table_id", col("partition_keys.name").alias("key_names")
    )
    # Hash the values first because the HLL sketch ignores empty strings.
    approx_distinct = hll_sketch_estimate(hll_sketch_agg(xxhash64("value")))
    return (
        skew_join(
            partitions.select(*TABLE_KEY, "partition_id", "vals").distinct(),
            keys,
            TABLE_KEY,
        )
        .filter("size(vals) = size(key_names)")
        .select("table_id", "key_names", posexplode("vals").alias("index", "value"))
        .groupBy(
            "table_id",
            expr("index + 1").alias("key_pos"),
            expr("key_names[index]").alias("key_name"),
        )
        .agg(count("*").alias("n_partitions"), approx_distinct.alias("approx_values"))
    )
