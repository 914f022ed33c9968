"""Expressions that split delimited records into fields.

Spark's CSV reader takes one dialect per read and honours escapes only inside quotes. Here the dialect is a
column expression, so records from many tables can be split in one pass, and escapes also work outside quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    contains,
    forall,
    format_string,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    split,
    startswith,
    struct,
    substring,
    when,
)

# Regex templates for one field, with the separator as %1$s, the escape as %2$s and the quote as %3$s. All
# quantifiers are possessive to avoid catastrophic backtracking and stack overflows on long fields.
_ESCAPED_ANYWHERE = r"%3$s(?:[^%2$s%3$s]++|%2$s.)*+%3$s|(?:[^%1$s%2$s%3$s]++|%2$s.?+)*+"
_QUOTED = r"%3$s(?:[^%2$s%3$s]++|%2$s[%2$s%3$s]|(?!%3$s)%2$s)*+%3$s"
_ESCAPED_IN_QUOTES = rf"{_QUOTED}|[^%1$s%3$s]*+"
_NEVER_MATCH = r"[^\s\S]"


def literal_pattern(text: Column) -> Column:
    """Return a regex that matches ``text`` literally."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def is_valid_dialect(separator: Column, escape: Column, quote: Column) -> Column:
    """Return whether the separator, escape and quote are distinct single characters, ignoring nulls."""
    chars = array_compact(array(separator, escape, quote))
    all_single_char = forall(chars, lambda char: length(char) == 1)
    return all_single_char & (size(array_distinct(chars)) == size(chars))


def build_dialect(
    separator: Column,
    escape: Column,
    quote: Column,
    escape_in_quotes_only: bool = False,
) -> Column:
    """Build the dialect struct for :func:`split_raw_fields` and :func:`unquote_field`. Escape and quote may be null.

    An escape makes the next character literal. With ``escape_in_quotes_only`` it applies only inside quotes
    and only to a quote or another escape, as in most CSV files; the escape may then be the same as the quote.
    """
    patterns = [
        coalesce(literal_pattern(char), lit(_NEVER_MATCH))
        for char in (separator, escape, quote)
    ]
    field_template = _ESCAPED_IN_QUOTES if escape_in_quotes_only else _ESCAPED_ANYWHERE
    return struct(
        separator.alias("separator"),
        escape.alias("escape"),
        quote.alias("quote"),
        lit(not escape_in_quotes_only).alias("escapes_unquoted"),
        patterns[0].alias("separator_pattern"),
        format_string(rf"(?s)\G%1$s({field_template})(?=%1$s|\z)", *patterns).alias(
            "field_pattern"
        ),
        format_string(
            rf"(?s)\A(?:%1$s(?:{field_template})(?=%1$s|\z))++\z", *patterns
        ).alias("record_pattern"),
        format_string(
            "%2$s([%2$s%3$s])" if escape_in_quotes_only else "(?s)%2$s(.)", *patterns
        ).alias("escape_pattern"),
    )


def has_valid_quoting(record: Column, dialect: Column) -> Column:
    """Return whether every quote in a record either encloses a whole field or is escaped."""
    return regexp_like(concat(dialect["separator"], record), dialect["record_pattern"])


def split_raw_fields(record: Column, dialect: Column) -> Column:
    """Split a record into fields, preserving quotes and escapes. Return null for an unclosed or mid-field quote."""
    has_quote = contains(record, dialect["quote"]).eqNullSafe(True)
    has_escape = contains(record, dialect["escape"]).eqNullSafe(True)
    prefixed_record = concat(dialect["separator"], record)
    return when(
        ~has_quote & ~has_escape, split(record, dialect["separator_pattern"])
    ).when(
        ~has_quote | has_valid_quoting(record, dialect),
        regexp_extract_all(prefixed_record, dialect["field_pattern"], 1),
    )


def unquote_field(raw_field: Column, dialect: Column) -> Column:
    """Unquote and unescape a field from :func:`split_raw_fields`. Return null if it is empty."""
    is_quoted = startswith(raw_field, dialect["quote"])
    unquoted = when(
        is_quoted, substring(raw_field, 2, length(raw_field) - 2)
    ).otherwise(raw_field)
    is_escaped = contains(raw_field, dialect["escape"]) & (
        dialect["escapes_unquoted"] | is_quoted
    )
    unescaped = when(
        is_escaped, regexp_replace(unquoted, dialect["escape_pattern"], "$1")
    ).otherwise(unquoted)
    return when(unquoted != "", unescaped)
