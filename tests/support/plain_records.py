"""Records read one character at a time, to hold the library's expressions against."""

import json
import math
import re
import struct
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from xml.etree import ElementTree

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "integer": 32, "bigint": 64}
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_typed_value(text, declared):
    """A text as a value of a declared type; None if it is out of form. Other types take any text."""
    if text is None:
        return None
    declared = declared.lower()
    trimmed = text.strip(" ")
    try:
        if declared in _INTEGER_BITS:
            limit = 2 ** (_INTEGER_BITS[declared] - 1)
            return (
                int(trimmed)
                if re.fullmatch(r"[+-]?[0-9]+", trimmed)
                and -limit <= int(trimmed) < limit
                else None
            )
        if declared in ("float", "double", "double precision"):
            struct.pack("<f" if declared == "float" else "<d", float(trimmed))
            return (
                float(trimmed)
                if re.fullmatch(_NUMBER, trimmed) and math.isfinite(float(trimmed))
                else None
            )
        if declared == "boolean":
            return {"true": True, "false": False}.get(trimmed.lower())
        if declared == "date":
            return date.fromisoformat(trimmed) if re.fullmatch(_DATE, trimmed) else None
        if declared == "timestamp":
            in_form = re.fullmatch(
                _DATE + r" (?!24)\d\d:\d\d:\d\d(\.\d{1,6})?", trimmed
            )
            return datetime.fromisoformat(trimmed) if in_form else None
    except (ValueError, OverflowError):
        return None
    if sized := re.fullmatch(
        r"decimal\( *(\d+) *, *(\d+) *\)|decimal|numeric", declared
    ):
        return _parse_decimal(trimmed, int(sized[1] or 10), int(sized[2] or 0))
    if sized := re.fullmatch(r"(?:var)?char\((\d+)\)", declared):
        return text if len(text) <= int(sized[1]) else None
    return text


def _parse_decimal(text, precision, scale):
    if not re.fullmatch(_NUMBER, text):
        return None
    value = Decimal(text).quantize(
        Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(prec=1000)
    )
    return value if value.copy_abs() < 10 ** (precision - scale) else None


def split_into_fields(
    body, separator, escape=None, quote=None, escape_in_quotes_only=False
):
    """The fields of a record, None for empty ones; None altogether if a quote is out of place."""
    fields, text, state, position = [], "", "start", 0
    while position < len(body):
        char = body[position]
        following = body[position + 1 : position + 2]
        position += 1
        may_escape = (
            state == "quoted" and following in (quote, escape)
            if escape_in_quotes_only
            else bool(following)
        )
        if char == separator and state != "quoted":
            fields = [*fields, text or None]
            text = ""
            state = "start"
        elif state == "closed" or (char == quote and state == "bare"):
            return None
        elif char == quote:
            state = "quoted" if state == "start" else "closed"
        else:
            if char == escape and may_escape:
                char, position = following, position + 1
            text = text + char
            state = "bare" if state == "start" else state
    return None if state == "quoted" else [*fields, text or None]


def split_into_records(text, delimiter, separator, escape, quote):
    """The non-empty records of a text, cut at each delimiter outside quotes; none if a quote is left open."""
    records = []
    start = 0
    state = "start"
    position = 0
    while position < len(text):
        char, step = text[position], 1
        if state == "quoted":
            step = (
                2
                if char == escape
                and text[position + 1 : position + 2] in (quote, escape)
                else 1
            )
            state = "bare" if char == quote else state
        elif text.startswith(delimiter, position):
            records.append(text[start:position])
            start = position + len(delimiter)
            state = "start"
            step = len(delimiter)
        else:
            state = (
                "start"
                if char == separator
                else "quoted" if (state, char) == ("start", quote) else "bare"
            )
        position += step
    return [] if state == "quoted" else list(filter(None, [*records, text[start:]]))


def get_field(fields, position):
    return (fields[position - 1] or None) if 1 <= position <= len(fields) else None


def _reject_json_constant(constant):
    raise ValueError(constant)


def extract_json_fields(body):
    """Each top-level key with a string's content or another value as written; None if it isn't an object."""
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    try:
        if not isinstance(decoder.decode(body), dict):
            return None
    except ValueError:
        return None
    texts, rest = {}, body.strip()[1:]
    while (rest := rest.lstrip(" \t\r\n,")).startswith('"'):
        key, end = decoder.raw_decode(rest)
        rest = rest[end:].lstrip(" \t\r\n:")
        value, end = decoder.raw_decode(rest)
        texts.setdefault(
            key, value if value is None or isinstance(value, str) else rest[:end]
        )
        rest = rest[end:]
    return texts


def extract_xml_fields(body, row_tag):
    """Each child element's trimmed text; None if the record isn't one element of that name, or of any if None."""
    try:
        root = ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return None
    if row_tag not in (root.tag, None):
        return None
    return {child.tag: (child.text or "").strip(" \t\r\n") or None for child in root}
