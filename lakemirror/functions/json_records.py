"""Expressions that parse JSON records whose keys are unknown at query planning time.

``from_json`` validates the syntax and decodes keys and strings. It also ignores trailing content after the
object and normalises other values (``1.50`` becomes ``1.5``), so a regex finds where the object and each of
its values end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    least,
    lit,
    map_keys,
    map_values,
    regexp_count,
    regexp_extract_all,
    repeat,
    size,
    struct,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# To match nesting depth n, repeat _OPENING n times and then _CLOSING n times.
_OPENING = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|'
_CLOSING = r")*+[\]}]"
_TYPICAL_DEPTH = 8
# The nesting limit of Spark's JSON parser.
_MAX_DEPTH = 1000

# Matches each member in turn, then the end of the record. Each match is anchored to the end of the previous one.
_MEMBER_OR_END = rf"\G{_SPACE}(?:[{{,]{_SPACE}{_STRING}{_SPACE}:{_SPACE}({_STRING}|%s|[\w.+-]++)|(?:\{{{_SPACE})?\}}{_SPACE}\z)"


def _extract_raw_values(record: Column, depth: Column) -> Column:
    nested_pattern = concat(
        repeat(lit(_OPENING), depth), lit("(?!)"), repeat(lit(_CLOSING), depth)
    )
    return regexp_extract_all(record, format_string(_MEMBER_OR_END, nested_pattern), 1)


def preparse_record(record: Column) -> Column:
    """Pre-parse a record for :func:`members`. This is a separate step so that it is evaluated only once."""
    return struct(
        from_json(record, "map<string,string>", _STRICT_JSON_OPTIONS).alias("decoded"),
        _extract_raw_values(record, lit(_TYPICAL_DEPTH)).alias("written"),
    )


def members(record: Column, preparsed: Column) -> Column:
    """Return a record's ``keys``, ``decoded`` values and raw (``written``) values as three parallel arrays.

    Return null unless the record is a single well-formed JSON object.
    """
    decoded = preparsed["decoded"]
    expected_matches = when(decoded.isNotNull(), size(decoded) + 1)

    def build_if_complete(raw_values: Column) -> Column:
        keys = map_keys(decoded)
        values = map_values(decoded)
        parsed = struct(
            keys.alias("keys"), values.alias("decoded"), raw_values.alias("written")
        )
        return when(expected_matches == size(raw_values), parsed)

    depth = least(regexp_count(record, lit(r"[\[{]")), lit(_MAX_DEPTH))
    deep_parse = when(
        depth > _TYPICAL_DEPTH, build_if_complete(_extract_raw_values(record, depth))
    )
    return coalesce(build_if_complete(preparsed["written"]), deep_parse)


def find_key_index(found: Column, key: Column) -> Column:
    """Return the 0-based index of a key in the result of :func:`members`, or -1 if it is missing.

    The key is case-sensitive and literal, never a path. For duplicate keys, the first occurrence is used.
    """
    return array_position(found["keys"], key).cast("int") - 1


def json_at(found: Column, index: Column) -> Column:
    """Return the raw JSON value at ``index``, including string quotes, or null if it is missing or JSON null."""
    raw_value = get(found["written"], index)
    return when(raw_value != "null", raw_value)


def string_at(found: Column, index: Column) -> Column:
    """Return the decoded string at ``index``, or null for non-string values."""
    return when(
        get(found["written"], index).startswith('"'), get(found["decoded"], index)
    )


def text_at(found: Column, index: Column) -> Column:
    """Return the decoded string at ``index``, or the raw JSON for non-string values."""
    return coalesce(string_at(found, index), json_at(found, index))
