"""Expressions that escape catalog identifiers, string literals and comments for use in warehouse SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    replace,
    when,
)

# SQL lambda that escapes either a run of printable ASCII or any other single character.
_ESCAPE_LAMBDA_SQL = r"""piece -> case
    when piece rlike r'[\x20-\x7f]' then regexp_replace(piece, r'["\\]', r'\\$0')
    when contains('\b\t\n\u000c\r', piece) then '\\' || translate(piece, '\b\t\n\u000c\r', 'btnfr')
    else regexp_replace(hex(encode(piece, 'UTF-16BE')), '.{4}', r'\\u$0') end"""


def _escape(text: Column) -> Column:
    """Escape backslashes, double quotes and all characters outside printable ASCII."""
    segments = regexp_extract_all(text, lit(r"(?s)[\x20-\x7f]++|."), 0)
    return array_join(
        call_function("transform", segments, expr(_ESCAPE_LAMBDA_SQL)), ""
    )


def _escape_if_needed(
    text: Column | str, safe_char_class: str, escaped: Column
) -> Column:
    """Return ``escaped``, or skip escaping in the common case where every character matches ``safe_char_class``."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(rf"\A{safe_char_class}*+\z"), text).otherwise(escaped)


def escape_identifier(name: Column | str) -> Column:
    """Remove spaces from an identifier and escape it."""
    return _escape_if_needed(name, r"\w", _escape(replace(name, lit(" "))))


def string_literal(text: Column | str) -> Column:
    """Render an escaped, single-quoted SQL literal, doubling embedded single quotes. Null stays null."""
    quote = lit("'")
    escaped = _escape(replace(text, quote, lit("''")))
    return concat(quote, _escape_if_needed(text, r"[\w ./:=,|-]", escaped), quote)


def escape_comment(text: Column | str) -> Column:
    """Escape ``*/`` so the text can't terminate the enclosing block comment."""
    return replace(text, lit("*/"), lit("* /"))


def is_plain_identifier(name: Column | str) -> Column:
    """Return whether :func:`escape_identifier` produces a valid unquoted warehouse identifier."""
    return replace(name, lit(" ")).rlike(r"\A[A-Za-z_][A-Za-z0-9_$]*\z")
