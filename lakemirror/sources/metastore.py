"""Build a catalog export from the Hive metastore's backing database tables.

Querying the metastore service one table at a time takes hours on a large catalog. Its backing tables can be
dumped or read in parallel, and a few joins reconstruct the table definitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    map_from_entries,
    sort_array,
    struct,
    timestamp_seconds,
)

from lakemirror.functions.definitions import coalesce_array
from lakemirror.functions.times import to_utc_ntz
from lakemirror.operators.keyed import skew_join

# Loads a metastore table by name, such as ``TBLS``, from a dump or through ``spark.read.jdbc``.
Loader = Callable[[str], DataFrame]


def _collect_ordered_lists(
    df: DataFrame, group_key: str, entry_expr: str, output_col: str
) -> DataFrame:
    """Collect each group's entries into an array ordered by ``INTEGER_IDX``. A table's column count bounds its size."""
    sorted_entries = sort_array(
        collect_list(struct("INTEGER_IDX", expr(entry_expr).alias("entry")))
    )
    return df.groupBy(group_key).agg(sorted_entries["entry"].alias(output_col))


def _collect_parameters(df: DataFrame, group_key: str, output_col: str) -> DataFrame:
    entries = sort_array(collect_list(struct("PARAM_KEY", "PARAM_VALUE")))
    return (
        df.filter("PARAM_VALUE is not null")
        .groupBy(group_key)
        .agg(map_from_entries(entries).alias(output_col))
    )


def _load_tables_with_db(load: Loader) -> DataFrame:
    tables_df = load("TBLS").selectExpr(
        "TBL_ID", "DB_ID", "SD_ID", "CREATE_TIME", "TBL_NAME tbl"
    )
    return skew_join(tables_df, load("DBS").selectExpr("DB_ID", "NAME db"), ["DB_ID"])


def _created_at() -> Column:
    return to_utc_ntz(timestamp_seconds("CREATE_TIME")).alias("created_at")


def catalog_tables(load: Loader) -> DataFrame:
    """Load all tables with their definitions. Views have no location or SerDe."""
    columns_df = _collect_ordered_lists(
        load("COLUMNS_V2"),
        "CD_ID",
        "struct(COLUMN_NAME as name, TYPE_NAME as type)",
        "cols",
    )
    partition_keys_df = _collect_ordered_lists(
        load("PARTITION_KEYS"),
        "TBL_ID",
        "struct(PKEY_NAME as name, PKEY_TYPE as type)",
        "partition_keys",
    )
    tables_df = _load_tables_with_db(load)
    for join_key, details_df in (
        (
            "SD_ID",
            load("SDS").select(
                "SD_ID", "CD_ID", "SERDE_ID", "LOCATION", "INPUT_FORMAT"
            ),
        ),
        ("SERDE_ID", load("SERDES").select("SERDE_ID", "SLIB")),
        (
            "SERDE_ID",
            _collect_parameters(load("SERDE_PARAMS"), "SERDE_ID", "serde_params"),
        ),
        ("TBL_ID", _collect_parameters(load("TABLE_PARAMS"), "TBL_ID", "props")),
        ("TBL_ID", partition_keys_df),
        ("CD_ID", columns_df),
    ):
        tables_df = skew_join(tables_df, details_df, [join_key], "left")
    return tables_df.select(
        col("TBL_ID").cast("bigint").alias("table_id"),
        "db",
        "tbl",
        col("LOCATION").alias("location"),
        col("INPUT_FORMAT").alias("input_format"),
        col("SLIB").alias("serde"),
        "serde_params",
        "props",
        coalesce_array("cols").alias("cols"),
        coalesce_array("partition_keys").alias("partition_keys"),
        _created_at(),
    )


def catalog_partitions(load: Loader) -> DataFrame:
    """Load all partitions with their values and locations."""
    partitions_df = load("PARTITIONS").select(
        "PART_ID", "TBL_ID", "SD_ID", "CREATE_TIME"
    )
    values_df = _collect_ordered_lists(
        load("PARTITION_KEY_VALS"), "PART_ID", "PART_KEY_VAL", "vals"
    )
    partitions_df = partitions_df.join(values_df, "PART_ID", "left")
    partitions_df = skew_join(
        partitions_df, load("SDS").select("SD_ID", "LOCATION"), ["SD_ID"], "left"
    )
    return skew_join(
        partitions_df,
        _load_tables_with_db(load).select("TBL_ID", "db", "tbl"),
        ["TBL_ID"],
    ).select(
        col("PART_ID").cast("bigint").alias("partition_id"),
        "db",
        "tbl",
        coalesce_array("vals").alias("vals"),
        col("LOCATION").alias("location"),
        _created_at(),
    )
