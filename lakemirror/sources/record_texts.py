"""Read the records of multiple tables as text in a single scan, parsing each file by its own table definition.

Useful for inspecting tables whose schemas are undeclared or unreliable. ``tables`` holds catalog tables, and
``files`` has the ``table_id``, ``path`` and ``size`` of every file to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    map_keys,
    size,
    sort_array,
    transform,
    when,
)

from lakemirror.functions import delimited, xml_records
from lakemirror.functions.definitions import (
    DEFAULT_FIELD_DELIMITER,
    definition_struct,
    text_option,
)
from lakemirror.operators.keyed import skew_join
from lakemirror.operators.records import with_parsed
from lakemirror.sources.framing import read_records, record_syntax
from lakemirror.storage.scratch import materialize


def select_text_tables(tables: DataFrame) -> DataFrame:
    """Select the JSON, XML and readable delimited tables, and add a ``syntax`` column.

    A delimited table is readable if its separator, escape and quote are distinct characters.
    """
    definition = definition_struct()
    file_format = col("syntax.file_format")
    separator = coalesce(
        text_option(definition, "field_delimiter"), lit(DEFAULT_FIELD_DELIMITER)
    )
    escape = text_option(definition, "escape_char")
    quote = text_option(definition, "quote_char")
    is_readable = file_format.isin("JSON", "XML") | (
        (file_format == "CSV") & delimited.is_valid_dialect(separator, escape, quote)
    )
    return tables.withColumn("syntax", record_syntax(definition)).filter(is_readable)


def quoted_dialect(syntax: Column) -> Column:
    """Build the CSV dialect for a table with a quote character."""
    return delimited.build_dialect(
        syntax["separator"],
        syntax["escape"],
        syntax["quote"],
        escape_in_quotes_only=True,
    )


def select_xml_tables(tables: DataFrame) -> DataFrame:
    """Return the ``table_id``, ``syntax`` and column ``names`` of the XML tables."""
    return (
        select_text_tables(tables)
        .filter("syntax.file_format = 'XML'")
        .selectExpr("table_id", "syntax", "cols.name names")
    )


def select_columnless_csv_tables(tables: DataFrame) -> DataFrame:
    """Return the ``table_id`` and ``syntax`` of readable tables with a quote character and no declared columns."""
    return (
        select_text_tables(tables)
        .filter("syntax.quote is not null and size(cols) = 0")
        .select("table_id", "syntax")
    )


def scan_xml_texts(tables: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per well-formed record of the tables from :func:`select_xml_tables`.

    ``record_text`` lists the non-empty values as name=text pairs, and ``n_values`` counts them. The pairs cover the
    declared columns in order or, if there are none, all child elements sorted by name.
    """
    records = _read_table_records(files, select_xml_tables(tables))
    parsed = with_parsed(
        records, "parsed", xml_records.parse_record(col("body"), col("syntax.row_tag"))
    )
    children = col("children")
    names = when(size("names") > 0, col("names")).otherwise(
        sort_array(map_keys(children))
    )
    entries = transform(
        names,
        lambda name: concat(name, lit("="), xml_records.child_text(children, name)),
    )
    with_children = with_parsed(
        parsed, "children", xml_records.child_elements(col("parsed"))
    )
    with_entries = with_children.withColumn("entries", array_compact(entries))
    return with_entries.selectExpr(
        "table_id", "size(entries) n_values", "array_join(entries, ';') record_text"
    )


def scan_csv_texts(tables: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per well-formed record of the tables from :func:`select_columnless_csv_tables`.

    ``record_text`` lists the fields as ``c1=text;c2=text;...``, and ``n_fields`` counts them.
    """
    csv_tables = select_columnless_csv_tables(tables).withColumn(
        "dialect", quoted_dialect(col("syntax"))
    )
    dialect = col("dialect")

    def format_field(raw_field: Column, index: Column) -> Column:
        return concat_ws(
            "",
            lit("c"),
            (index + 1).cast("string"),
            lit("="),
            delimited.unquote_field(raw_field, dialect),
        )

    return with_parsed(
        _read_table_records(files, csv_tables),
        "fields",
        delimited.split_raw_fields(col("body"), dialect),
    ).select(
        "table_id",
        size("fields").alias("n_fields"),
        array_join(transform("fields", format_field), ";").alias("record_text"),
    )


def _read_table_records(files: DataFrame, tables: DataFrame) -> DataFrame:
    return read_records(materialize(skew_join(files, tables, ["table_id"])))
