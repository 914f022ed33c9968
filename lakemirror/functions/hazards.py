"""Checks for catalog names and types that would produce invalid SQL or allow SQL injection.

Identifiers are sent to the warehouse unquoted, and type sizes verbatim. Values and locations are always
quoted, so they are safe. All code that renders executable statements shares this check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    exists,
    forall,
    regexp_replace,
    when,
)

from lakemirror.functions import events as log
from lakemirror.functions.definitions import coalesce_array
from lakemirror.functions.sql_text import is_plain_identifier
from lakemirror.functions.types import warehouse_type

_NAMESPACE_PATTERN = r'\A(?:[A-Za-z_][\w$]*|"[^"]+")\z'
_TYPE_PATTERN = r"\A[A-Z]+(?:\( *\d+ *(?:, *\d+ *)?\))?\z"


def _has_unsafe_size(declared: Column) -> Column:
    return declared.contains("(") & ~warehouse_type(declared).rlike(_TYPE_PATTERN)


def _unsafe_reason(*column_lists: Column) -> Column:
    names, types = (
        concat(*(coalesce_array(columns[field]) for columns in column_lists))
        for field in ("name", "type")
    )
    return (
        when(
            ~forall(array_append(names, col("tbl")), is_plain_identifier), "unsafe_name"
        )
        .when(exists(types, _has_unsafe_size), "unsafe_type")
        .when(~col("target_namespace").rlike(_NAMESPACE_PATTERN), "unsafe_namespace")
    )


def table_unsafe_reason() -> Column:
    """Return ``unsafe_name``, ``unsafe_type`` or ``unsafe_namespace`` for a validated table's DDL, or null if safe."""
    return _unsafe_reason(col("definition.cols"), col("definition.partition_keys"))


def event_unsafe_reason() -> Column:
    """Return why a validated event's DDL is unsafe, or null if safe. Drops and renames have no columns to check."""
    defines_columns = ~log.is_unsupported_rename() & ~log.is_kind(*log.DROPPING_KINDS)
    column_lists = "definition.cols", "definition.partition_keys", "added"
    return _unsafe_reason(*(when(defines_columns, col(name)) for name in column_lists))


def comment_out_if_unsafe(statement: Column, unsafe_reason: Column) -> Column:
    """Comment out every line of the statement if ``unsafe_reason`` is not null."""
    return when(unsafe_reason.isNull(), statement).otherwise(
        regexp_replace(statement, r"(?m)^", "-- ")
    )
