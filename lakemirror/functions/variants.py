"""Variant accessors that return null on a type mismatch instead of raising an error or coercing the value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_size, schema_of_variant, try_variant_get, when
from pyspark.sql.types import LongType

from lakemirror.functions.types import parse_text_as


def _type_at(value: Column, path: str) -> Column:
    return schema_of_variant(try_variant_get(value, path, "variant"))


def shape(value: Column) -> Column:
    """Classify a variant as ``object``, ``array`` or ``scalar``. Return null for both SQL null and JSON null."""
    schema = schema_of_variant(value)
    return (
        when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema != "VOID", "scalar")
    )


def string_at(value: Column, path: str) -> Column:
    return when(
        _type_at(value, path) == "STRING", try_variant_get(value, path, "string")
    )


def bigint_at(value: Column, path: str) -> Column:
    """Extract the value at ``path`` as a bigint, accepting integers and integer strings."""
    text = when(
        _type_at(value, path).isin("BIGINT", "STRING"),
        try_variant_get(value, path, "string"),
    )
    return parse_text_as(text, LongType())


def array_length(value: Column) -> Column:
    return array_size(try_variant_get(value, "$", "array<variant>"))
