"""Parse records that each consist of a single XML element.

The ``row_tag`` argument is the required name of a record's root element, or null to accept any name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    from_xml,
    get,
    lit,
    map_filter,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

_WHITE_SPACE = " \t\r\n"
_DECLARATION = r"\A\s*<\?xml\s[^>]*\?>"
_XML_MISC = r"(?:\s++|<!--.*?-->|<\?.*?\?>)*+"
_ATTRIBUTES = r"""(?:[^<>"'/]++|"[^<"]*+"|'[^<']*+')*+"""
_NAME = r"[\p{L}_][\p{L}\p{M}\p{N}._:-]*+"

_ELEMENT = "lakemirror.element"
_PADDING = "lakemirror.padding"
# Neither is a valid XML name, so they can't collide with an element.
_VALUE_TAG = "#text"
_CORRUPT_RECORD_COLUMN = "#malformed"
_OPTIONS = {
    "valueTag": _VALUE_TAG,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "attributePrefix": "@",
    "ignoreSurroundingSpaces": "false",
}


def parse_record(record: Column, row_tag: Column) -> Column:
    """Parse a record for :func:`child_elements`. Return null unless it is enclosed in the expected root tag.

    ``from_xml`` stops at the end of the first element, so the record is wrapped to validate the entire input. It needs
    the element name up front, so the root is given a fixed name. It matches names exactly only in a map, and parses
    content as a map only if it starts with an element, so a padding element is inserted.
    """
    start_tag_pattern = rf"(?s)\A({_XML_MISC})<({_NAME})(?=[\s/>])({_ATTRIBUTES})"
    element_pattern = rf"{start_tag_pattern}(?:/>|>(.*)</\2\s*>)({_XML_MISC})\z"
    replacement = f"<record>$1<{_ELEMENT}$3><{_PADDING}/>$4</{_ELEMENT}>$5</record>"
    schema = StructType()
    schema.add(_ELEMENT, ArrayType(MapType(StringType(), StringType())))
    schema.add(_CORRUPT_RECORD_COLUMN, StringType())
    root_tag = regexp_extract(record, element_pattern, 2)
    has_valid_root = when(row_tag.isNull(), root_tag != "").otherwise(
        nullif(root_tag, lit("")) == row_tag
    )
    wrapped_xml = regexp_replace(
        regexp_replace(record, _DECLARATION, ""), element_pattern, replacement
    )
    return when(has_valid_root, from_xml(wrapped_xml, schema, _OPTIONS))


def child_elements(parsed_record: Column) -> Column:
    """Return a map of child element names to text, or null unless the record is a single well-formed element."""
    elements = parsed_record[_ELEMENT]

    def is_child(name: Column, _: Column) -> Column:
        return ~name.isin(_PADDING, _VALUE_TAG) & ~name.startswith(
            _OPTIONS["attributePrefix"]
        )

    children = map_filter(coalesce(get(elements, 0), create_map()), is_child)
    return when(
        parsed_record[_CORRUPT_RECORD_COLUMN].isNull() & (size(elements) == 1), children
    )


def child_text(elements: Column, name: Column) -> Column:
    """Return the trimmed text of a :func:`child_elements` entry, or null if it is missing or empty."""
    return nullif(trim(try_element_at(elements, name), lit(_WHITE_SPACE)), lit(""))
