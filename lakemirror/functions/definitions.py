"""Expressions that extract the file format, reader options and columns from a table definition.

Each function takes the definition as a single struct: an event's ``new_def`` or ``old_def``, or
:func:`definition_struct` for rows that store the fields as top-level columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    transform,
    upper,
    when,
)

from lakemirror.schemas import DEFINITION_FIELDS

# File formats supported by the warehouse, and the Hadoop input format for plain text.
FILE_FORMATS = ("CSV", "JSON", "AVRO", "ORC", "PARQUET", "XML")
TEXT_INPUT_FORMAT = "org.apache.hadoop.mapred.TextInputFormat"

# Text table options mapped to the SerDe parameters that set them, in order of precedence.
TEXT_OPTIONS = {
    "field_delimiter": ("field.delim", "separatorChar"),
    "record_delimiter": ("line.delim",),
    "escape_char": ("escape.delim", "escapeChar"),
    "quote_char": ("quoteChar",),
}
DEFAULT_FIELD_DELIMITER = ","

# The table property for the Parquet compression codec, and the codecs supported by the warehouse.
CODEC_PROPERTY = "parquet.compression"
PARQUET_CODECS = ("SNAPPY", "NONE", "UNCOMPRESSED")


def definition_struct() -> Column:
    return struct(*DEFINITION_FIELDS)


def coalesce_array(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def _format_from_serde(definition: Column) -> Column:
    return regexp_extract(upper(definition["serde"]), "|".join(FILE_FORMATS), 0)


def _is_plain_text(definition: Column) -> Column:
    return definition["serde"].isNotNull() & (
        definition["input_format"] == TEXT_INPUT_FORMAT
    )


def file_format(definition: Column) -> Column:
    """Return the first format in the SerDe class name, falling back to CSV for plain text input, or else null."""
    return coalesce(
        nullif(_format_from_serde(definition), lit("")),
        when(_is_plain_text(definition), "CSV"),
    )


def text_option(definition: Column, option: str, skip_empty: bool = False) -> Column:
    """Return the value of a :data:`TEXT_OPTIONS` option, or null if unset. ``skip_empty`` ignores empty values."""
    values = [
        definition["serde_params"][parameter] for parameter in TEXT_OPTIONS[option]
    ]
    if skip_empty:
        values = [nullif(value, lit("")) for value in values]
    return coalesce(*values)


def uses_snappy(definition: Column) -> Column:
    """Return whether the declared codec is Snappy, or null if the codec is unset or unsupported."""
    codec = upper(definition["props"][CODEC_PROPERTY])
    return when(codec.isin(*PARQUET_CODECS), codec == "SNAPPY")


def format_error(definition: Column) -> Column:
    """Return ``unsupported_format`` or ``unsupported_codec``, or null if the warehouse can read the files."""
    serde_format = _format_from_serde(definition)
    has_format = (_is_plain_text(definition) | (serde_format != "")).eqNullSafe(True)
    is_unsupported_codec = ~upper(definition["props"][CODEC_PROPERTY]).isin(
        *PARQUET_CODECS
    )
    codec_error = when(
        is_unsupported_codec, when(serde_format == "PARQUET", "unsupported_codec")
    )
    return when(has_format, codec_error).otherwise("unsupported_format")


def definition_error(definition: Column) -> Column:
    """Return the reason a definition can't be mirrored, or null if it can."""
    return coalesce(
        format_error(definition), when(definition["location"].isNull(), "no_location")
    )


def is_supported(definition: Column) -> Column:
    return definition_error(definition).isNull()


def partition_key_count(definition: Column) -> Column:
    return size(coalesce_array(definition["partition_keys"]))


def column_names(definition: Column) -> Column:
    return coalesce_array(definition["cols"]["name"])


def bind_columns(columns: Column, offset: Column | int = 0) -> Column:
    """Add ``src_pos`` to each column: the 1-based position of its source field in a text record."""
    return transform(
        coalesce_array(columns), lambda col, i: col.withField("src_pos", i + 1 + offset)
    )


def dropped_column_names(old_def: Column, new_def: Column) -> Column:
    """Return the names of columns present only in the old definition, in declared order."""
    return array_except(column_names(old_def), column_names(new_def))


def added_columns(old_def: Column, new_def: Column) -> Column:
    """Return the columns present only in the new definition, in declared order, bound as in the warehouse.

    Field positions continue after the old columns if none were dropped, and otherwise restart at 1.
    Restarting can bind two columns to the same field, which the ``find_misbound_columns`` report detects.
    """
    old_names = column_names(old_def)
    added = F.filter(
        new_def["cols"], lambda col: ~array_contains(old_names, col["name"])
    )
    none_dropped = size(dropped_column_names(old_def, new_def)) == 0
    return bind_columns(added, when(none_dropped, size(old_names)).otherwise(0))


def has_column_type_change(left: Column, right: Column) -> Column:
    """Return whether any column has different types in two arrays of (name, type)."""
    left = coalesce_array(left)
    right = coalesce_array(right)
    return size(array_intersect(left["name"], right["name"])) > size(
        array_intersect(left, right)
    )


def format_bindings(columns: Column | str) -> Column:
    """Format bound columns as semicolon-separated ``name:type:src_pos`` entries."""
    entries = transform(
        columns, lambda col: concat_ws(":", col["name"], col["type"], col["src_pos"])
    )
    return concat_ws(";", entries)


def record_key(name: Column, casing: str) -> Column:
    """Return a column's key in self-describing records, applying the casing setting."""
    if casing == "NONE":
        return name
    return upper(name) if casing == "UPPER" else lower(name)


def source_key(column: Column, table_format: Column, casing: str) -> Column:
    """Return a bound column's source key: ``c`` plus its field position for CSV, otherwise its name."""
    return when(table_format == "CSV", concat(lit("c"), column["src_pos"])).when(
        table_format.isNotNull(), record_key(column["name"], casing)
    )
