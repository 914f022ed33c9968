"""Table definitions and read options used to plan file scans."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, Row
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import DataType, VariantType

from lakemirror.functions.definitions import FILE_FORMATS, TEXT_OPTIONS
from lakemirror.functions.types import is_nested, spark_type
from lakemirror.settings import validate_casing

# Table property that sets the XML row tag. If unset, any element name is accepted.
ROW_TAG_PROPERTY = "xml.row.tag"
# Default column for a table with no declared columns. Holds the whole record as a variant.
WHOLE_RECORD_COLUMN = "value"
MAX_RECORD_BYTES = 64 << 20


class Field(NamedTuple):
    """A column or partition key. ``src_pos`` is the column's 1-based field position in a text record."""

    name: str
    type: str
    src_pos: int | None = None


def fields(**column_types: str) -> list[Field]:
    """Build columns from ``name="type"`` arguments, assigning source field positions in argument order."""
    return [
        Field(name, dtype, position)
        for position, (name, dtype) in enumerate(column_types.items(), start=1)
    ]


@dataclass(frozen=True)
class TableDefinition:
    location: str
    file_format: str
    cols: Sequence[Field] = ()
    partition_keys: Sequence[Field] = ()
    serde_params: Mapping[str, str] = field(default_factory=dict)
    props: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"the files at {self.location} have no readable format: {self.file_format}"
            )

    @classmethod
    def from_row(cls, row: Row) -> TableDefinition:
        """Build a definition from a row of ``Mirror.tables``."""
        cols, partition_keys = (
            [Field(*entry) for entry in entries]
            for entries in (row.cols, row.partition_keys)
        )
        return cls(
            row.location,
            row.file_format,
            cols,
            partition_keys,
            row.serde_params or {},
            row.props or {},
        )

    @property
    def column_names(self) -> list[str]:
        return [col.name for col in self.cols] or [WHOLE_RECORD_COLUMN]

    @property
    def all_names(self) -> list[str]:
        return [*self.column_names, *(key.name for key in self.partition_keys)]

    @property
    def may_span_lines(self) -> bool:
        """Whether a record can contain the record delimiter: escaped, in a quoted field, or in XML."""
        has_quote_or_escape = bool(
            self.text_option("quote_char") or self.text_option("escape_char")
        )
        return self.file_format == "XML" or (
            self.file_format == "CSV" and has_quote_or_escape
        )

    def as_column(self) -> Column:
        """Return the format and options as a constant struct column, shaped like a catalog definition."""
        entry = {
            "serde": self.file_format,
            "serde_params": dict(self.serde_params),
            "props": dict(self.props),
        }
        schema = "input_format string, serde string, serde_params map<string,string>, props map<string,string>"
        return from_json(lit(json.dumps(entry)), schema)

    def text_option(self, option: str) -> str | None:
        """Return a text option from the SerDe parameters, or None if it is unset or empty."""
        return next(
            filter(None, map(self.serde_params.get, TEXT_OPTIONS[option])), None
        )


@dataclass(frozen=True, kw_only=True)
class ReadOptions:
    """Options for parsing files into rows.

    Attributes:
        column_casing: Look up fields by their ``UPPER`` or ``LOWER`` name. Output names stay as declared.
        nested_as_variant: Read arrays, maps and structs as variants, which preserve values of any shape.
        strict: Fail on type mismatches and malformed records. Otherwise mismatched values become null and malformed
            records are dropped.
        single_line: Assume one record per line in XML and in quoted or escaped text. This skips record boundary
            detection.
        max_record_bytes: Maximum size of a quoted field or XML record. A quote or element that isn't closed within
            this limit is treated as unclosed, making its record malformed. The read fails if no subsequent XML record
            starts within the limit either.
        files_per_scan: Maximum number of file paths passed to Spark at once. Larger sets are read in batches (waves).
    """

    column_casing: str = "NONE"
    nested_as_variant: bool = False
    strict: bool = False
    single_line: bool = False
    max_record_bytes: int = MAX_RECORD_BYTES
    files_per_scan: int = 200_000

    def __post_init__(self) -> None:
        if self.max_record_bytes < 2048 or self.files_per_scan < 1:
            raise ValueError(
                "a record may take at least 2048 bytes, and a scan at least one file"
            )
        object.__setattr__(self, "column_casing", validate_casing(self.column_casing))

    def record_key(self, col: Field) -> str:
        return {"NONE": col.name, "UPPER": col.name.upper(), "LOWER": col.name.lower()}[
            self.column_casing
        ]

    def data_type(self, col: Field) -> DataType:
        declared_type = spark_type(col.type)
        return (
            VariantType()
            if self.nested_as_variant and is_nested(declared_type)
            else declared_type
        )
