"""Parse the raw records of multiple tables against their schemas in a single pass.

``records`` has the columns (path, record_no, db, tbl, body). Each table has its own schema and delimiters, so
results are in long format: one row per record and column. To read a single table in wide format, see
:mod:`lakemirror.sources.external`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    lower,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lakemirror.functions import delimited, json_records
from lakemirror.functions.definitions import (
    DEFAULT_FIELD_DELIMITER,
    file_format,
    definition_struct,
    record_key,
    text_option,
)
from lakemirror.functions.types import (
    UNSIZED_TYPES,
    fits_type,
    parse_text_as,
    parse_bounded_integer,
    build_type_rule,
    warehouse_type,
)
from lakemirror.operators.keyed import skew_join
from lakemirror.schemas import TABLE_KEY

RECORD_KEY = ["path", "record_no"]

_CASINGS = {"as_declared": "NONE", "as_upper": "UPPER", "as_lower": "LOWER"}


def with_parsed(df: DataFrame, col_name: str, parsed: Column) -> DataFrame:
    """Add a column and drop the rows where it is null.

    With a plain filter, predicate pushdown would duplicate the expression and parse every record twice.
    """
    return df.withColumn(col_name, explode(array(parsed))).filter(
        F.col(col_name).isNotNull()
    )


def parse_json_objects(
    records: DataFrame, validate: Callable[[Column], Column] = lambda members: members
) -> DataFrame:
    """Return the records whose ``body`` is a well-formed JSON object, with its parsed ``members``.

    ``validate`` is applied to the members before filtering and receives null for all other records.
    """
    body = F.col("body")
    preparsed = records.withColumn("_reading", json_records.preparse_record(body))
    return with_parsed(
        preparsed, "members", validate(json_records.members(body, F.col("_reading")))
    ).drop("_reading")


def _filter_by_format(tables: DataFrame, format_name: str) -> DataFrame:
    return tables.filter(file_format(definition_struct()) == format_name)


def _join_table_metadata(
    records: DataFrame, tables: DataFrame, *columns: Column | str
) -> DataFrame:
    # Semi-join on table name hashes to filter out other tables' records before any shuffle.
    # The hashes can still be broadcast when the full definitions are too large.
    name_hash = xxhash64(*TABLE_KEY).alias("_name")
    filtered = (
        records.filter("body != ''")
        .select("*", name_hash)
        .join(tables.select(name_hash), "_name", "left_semi")
    )
    return skew_join(
        filtered.drop("_name"), tables.select(*TABLE_KEY, *columns), TABLE_KEY
    )


def _plain_separator() -> Column:
    """Return the delimiter regex for a text table with no quote or escape character, or null for other tables."""
    definition = definition_struct()
    delimiter = text_option(definition, "field_delimiter", skip_empty=True)
    escape = text_option(definition, "escape_char")
    quote = text_option(definition, "quote_char")
    is_plain_text = (
        (file_format(definition) == "CSV") & escape.isNull() & quote.isNull()
    )
    return when(
        is_plain_text,
        delimited.literal_pattern(coalesce(delimiter, lit(DEFAULT_FIELD_DELIMITER))),
    )


def _with_cast_rules(schema_col: str) -> Column:
    """Map each column definition in ``schema_col`` to its warehouse type and add that type's cast ``rule``."""
    mapped = transform(
        schema_col, lambda col: col.withField("type", warehouse_type(col["type"]))
    )
    return transform(
        mapped, lambda col: col.withField("rule", build_type_rule(col["type"]))
    ).alias("columns")


def project_by_position(records: DataFrame, mirror_tables: DataFrame) -> DataFrame:
    """Extract ``field_text`` for each column of a mirrored text table by field position.

    Skips records with malformed quoting and tables with ambiguous delimiters.
    """
    definition = definition_struct()
    dialect_options = (
        coalesce(
            text_option(definition, "field_delimiter"), lit(DEFAULT_FIELD_DELIMITER)
        ),
        text_option(definition, "escape_char"),
        text_option(definition, "quote_char"),
    )
    tables = _filter_by_format(mirror_tables, "CSV").filter(
        delimited.is_valid_dialect(*dialect_options)
    )
    dialect = F.col("dialect")
    joined = _join_table_metadata(
        records,
        tables,
        "cols",
        delimited.build_dialect(*dialect_options).alias("dialect"),
    )
    return (
        with_parsed(
            joined, "fields", delimited.split_raw_fields(F.col("body"), dialect)
        )
        .select(*RECORD_KEY, "dialect", "fields", inline("cols"))
        .withColumn("raw", get("fields", F.col("src_pos") - 1))
        .select(
            *RECORD_KEY,
            F.col("name").alias("column_name"),
            delimited.unquote_field(F.col("raw"), dialect).alias("field_text"),
        )
    )


def project_by_name(records: DataFrame, tables: DataFrame) -> DataFrame:
    """Extract each column of a JSON table by name under each of the three casing settings."""

    def build_lookup_keys(col: Column) -> Column:
        keys = (
            record_key(col["name"], casing).alias(name)
            for name, casing in _CASINGS.items()
        )
        return struct(col["name"].alias("column_name"), *keys)

    members = F.col("members")
    return (
        parse_json_objects(
            _join_table_metadata(
                records,
                _filter_by_format(tables, "JSON"),
                transform("cols", build_lookup_keys).alias("lookups"),
            )
        )
        .select(*RECORD_KEY, "members", inline("lookups"))
        .withColumns(
            {
                name: json_records.find_key_index(members, F.col(name))
                for name in _CASINGS
            }
        )
        .select(
            *RECORD_KEY,
            "column_name",
            *(
                json_records.text_at(members, F.col(name)).alias(name)
                for name in _CASINGS
            ),
        )
    )


def project_partition_columns(
    mirror_partitions: DataFrame, mirror_tables: DataFrame
) -> DataFrame:
    """Pair each registered partition value with its key and cast it to the key's type. Paths are never parsed."""
    rule = F.col("key.rule")
    raw_value = F.col("raw_value")

    def parse_if_type(type_name: str) -> Column:
        return when(
            rule["target"] == type_name,
            parse_text_as(raw_value, UNSIZED_TYPES[type_name]),
        )

    partitions = mirror_partitions.select(*TABLE_KEY, "vals", "rel_location").distinct()
    return (
        skew_join(
            partitions,
            mirror_tables.select(*TABLE_KEY, _with_cast_rules("partition_keys")),
            TABLE_KEY,
        )
        .select(*partitions.columns, posexplode("columns").alias("index", "key"))
        .withColumn("raw_value", get("vals", F.col("index")))
        .select(
            *TABLE_KEY,
            "rel_location",
            F.col("key.name").alias("key_name"),
            "raw_value",
            parse_bounded_integer(raw_value, rule).alias("as_integer"),
            parse_if_type("DATE").alias("as_date"),
            parse_if_type("TIMESTAMP").alias("as_timestamp"),
            parse_if_type("BOOLEAN").alias("as_boolean"),
        )
    )


def count_failed_casts(records: DataFrame, tables: DataFrame) -> DataFrame:
    """Count non-empty values (``n_values``) and cast failures (``n_failed``) per column of plain text tables."""
    plain_text_tables = tables.withColumn("pattern", _plain_separator()).filter(
        "pattern is not null"
    )
    value = F.col("value")
    return (
        _join_table_metadata(
            records, plain_text_tables, "table_id", "pattern", _with_cast_rules("cols")
        )
        .withColumn("fields", split("body", F.col("pattern")))
        .selectExpr("table_id", "fields", "posexplode(columns) as (index, col)")
        .selectExpr(
            "table_id", "col.name column_name", "col.rule", "get(fields, index) value"
        )
        .select(
            "table_id",
            "column_name",
            when(value != "", fits_type(value, F.col("rule"))).alias("fits"),
        )
        .groupBy("table_id", "column_name")
        .agg(
            count("fits").alias("n_values"), count_if(~F.col("fits")).alias("n_failed")
        )
    )


def scan_schemaless_records(records: DataFrame, tables: DataFrame) -> DataFrame:
    """Explode the records of schemaless JSON and plain text tables into ``record_key`` and ``value_text`` pairs."""
    schemaless_tables = tables.filter(size("cols") == 0).withColumn(
        "pattern", _plain_separator()
    )
    schemaless_tables = schemaless_tables.filter(
        F.col("pattern").isNotNull() | (file_format(definition_struct()) == "JSON")
    )
    body = F.col("body")
    members = F.col("members")
    is_json = F.col("pattern").isNull()

    def build_entry(key: Column, value: Column) -> Column:
        return struct(key.alias("record_key"), value.alias("value_text"))

    json_entries = transform(
        array_distinct(members["keys"]),
        lambda key: build_entry(
            key,
            json_records.text_at(members, json_records.find_key_index(members, key)),
        ),
    )
    delimited_entries = transform(
        split(body, F.col("pattern")),
        lambda text, i: build_entry(concat(lit("c"), i + 1), when(text != "", text)),
    )
    return (
        _join_table_metadata(records, schemaless_tables, "pattern")
        .withColumn("reading", when(is_json, json_records.preparse_record(body)))
        .withColumn(
            "members", when(is_json, json_records.members(body, F.col("reading")))
        )
        .select(
            *RECORD_KEY,
            inline(when(is_json, json_entries).otherwise(delimited_entries)),
        )
    )


def find_undeclared_keys(records: DataFrame, tables: DataFrame) -> DataFrame:
    """Find top-level JSON keys that are missing from the table schema.

    ``case_only`` flags keys that differ from a declared column only by case.
    """
    key = F.col("record_key")
    json_tables = _filter_by_format(tables, "JSON").withColumn(
        "names", F.col("cols.name")
    )
    lower_names = transform("names", lambda name: lower(name)).alias("lower_names")
    undeclared_keys = array_except("members.keys", "names")
    return (
        parse_json_objects(
            _join_table_metadata(records, json_tables, "table_id", "names", lower_names)
        )
        .select(
            "table_id",
            "path",
            "lower_names",
            explode(undeclared_keys).alias("record_key"),
        )
        .groupBy("table_id", "record_key")
        .agg(
            count("*").alias("n_records"),
            count_distinct("path").alias("n_files"),
            bool_or(array_contains("lower_names", lower(key))).alias("case_only"),
        )
    )
