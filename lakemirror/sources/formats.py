"""Read an external table's files into typed rows, in any of the six supported formats.

The catalog declares the schema. Delimited text maps to columns by position, all other formats by case-sensitive name,
and columns missing from a file are null. Delimited text, JSON and XML are split into records that are then parsed
independently, so files of any size can be split across tasks and a malformed record doesn't affect adjacent records.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    get,
    left,
    lit,
    map_from_entries,
    raise_error,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from lakemirror.functions import delimited, json_records, xml_records
from lakemirror.functions.definitions import DEFAULT_FIELD_DELIMITER
from lakemirror.functions.types import convert, is_nested
from lakemirror.operators.records import parse_json_objects, with_parsed
from lakemirror.sources.arrivals import FILES_PER_BATCH, file_stream
from lakemirror.sources.definition import (
    ROW_TAG_PROPERTY,
    Field,
    ReadOptions,
    TableDefinition,
)
from lakemirror.sources.framing import read_records, record_syntax
from lakemirror.sources.layouts import SPARK_FORMATS, discover_file_schemas
from lakemirror.storage.filesystem import literal_glob, source_file_path

# Name of the column that holds each row's source file path.
SOURCE_FILE = "_source_file"

_FILE_STATUS = "path string, modificationTime timestamp, length bigint, content binary"
_BINARY_FILE_SCHEMA = StringType()


class _ParsedRecords(NamedTuple):
    """Parsed ``rows``, with accessors for a column's stored value and type and for the whole record."""

    rows: DataFrame
    lookup: Callable[[Field, DataType], tuple[Column, DataType]]
    whole: Callable[[], Column]


def scan_table(
    spark: SparkSession,
    definition: TableDefinition,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Read the data columns of all files under a table's location, including unregistered files."""
    return _scan(
        spark, spark.read, [literal_glob(definition.location)], definition, options
    )


def stream_table(
    spark: SparkSession,
    definition: TableDefinition,
    options: ReadOptions = ReadOptions(),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Streaming version of :func:`scan_table` that processes each file once, as it arrives.

    The stream has a single reader schema, so Parquet, ORC and Avro files must store the declared columns
    consistently. Use :func:`follow_table` if their schemas may differ.
    """
    reader = file_stream(spark, files_per_batch)
    return _scan(
        spark, reader, [literal_glob(definition.location)], definition, options
    )


def follow_table(
    spark: SparkSession,
    definition: TableDefinition,
    sink: Callable[[DataFrame, int], None],
    options: ReadOptions = ReadOptions(),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Return an unstarted stream writer that calls ``sink`` with the rows and ID of each micro-batch of new files.

    Each micro-batch is planned as a scan of only its own files, which supports schema evolution: writers may add,
    drop or reorder fields and change their types.
    """

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        sink(
            scan_files(
                spark, definition, [file.path for file in files_df.collect()], options
            ).drop(SOURCE_FILE),
            batch_id,
        )

    return stream_file_listing(
        spark, definition.location, files_per_batch
    ).writeStream.foreachBatch(process_batch)


def stream_file_listing(
    spark: SparkSession, location: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` and ``size`` of the files under a location without opening them."""
    return _load_file_listing(
        file_stream(spark, files_per_batch), literal_glob(location)
    )


def scan_files(
    spark: SparkSession,
    definition: TableDefinition,
    paths: Sequence[str],
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Read the given files and directories, returning :data:`SOURCE_FILE` and the data columns."""
    return _scan(
        spark,
        spark.read,
        [literal_glob(path) for path in paths],
        definition,
        options,
        name_files=True,
    )


def parse_records(
    records: DataFrame,
    definition: TableDefinition,
    options: ReadOptions = ReadOptions(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse the delimited, JSON or XML records in column ``body``, returning the ``keep`` and data columns."""
    return _select_typed_columns(
        _RECORD_PARSERS[definition.file_format](records, definition, options),
        definition,
        options,
        keep,
    )


def _scan(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    globs: list[str],
    definition: TableDefinition,
    options: ReadOptions,
    name_files: bool = False,
) -> DataFrame:
    is_streaming = isinstance(reader, DataStreamReader)

    def load(
        spark_format: str,
        schema: StructType | str,
        paths: list[str],
        **reader_options: object,
    ) -> DataFrame:
        non_null_options = {
            name: value for name, value in reader_options.items() if value is not None
        }
        configured_reader = (
            reader.format(spark_format)
            .schema(schema)
            .options(recursiveFileLookup=True, **non_null_options)
        )
        df = configured_reader.load(paths[0] if is_streaming else paths)
        return (
            df.withColumn(SOURCE_FILE, source_file_path(df))
            if name_files or options.strict
            else df
        )

    if definition.file_format in SPARK_FORMATS:
        globs_by_schema = _group_files_by_reader_schema(
            spark, globs, definition, options
        )
        if is_streaming and len(globs_by_schema) > 1:
            raise ValueError(
                f"the files at {definition.location} differ in their columns; use follow_table"
            )
        spark_format = SPARK_FORMATS[definition.file_format]
        parsed_groups = [
            _wrap_typed_rows(load(spark_format, schema, paths), schema, options)
            for schema, paths in globs_by_schema.items()
        ]
    else:
        if needs_framing(definition, options):
            files_df = _load_file_listing(reader, globs[0] if is_streaming else globs)
            raw_df = read_framed_records(files_df, definition, options)
        else:
            raw_df = load(
                "text",
                "body string",
                globs,
                lineSep=definition.text_option("record_delimiter"),
            )
        parsed_groups = [
            _RECORD_PARSERS[definition.file_format](raw_df, definition, options)
        ]
    keep = [SOURCE_FILE] if name_files else []
    return reduce(
        DataFrame.union,
        (
            _select_typed_columns(records, definition, options, keep)
            for records in parsed_groups
        ),
    )


def needs_framing(definition: TableDefinition, options: ReadOptions) -> bool:
    """Return whether record boundaries must be detected because the table may not have one record per line."""
    return definition.may_span_lines and not options.single_line


def read_framed_records(
    files_df: DataFrame, definition: TableDefinition, options: ReadOptions
) -> DataFrame:
    """Read one table's files (path, size) with :func:`~.framing.read_records`, as input for :func:`parse_records`."""
    records = read_records(
        files_df.withColumn("syntax", record_syntax(definition.as_column())),
        options.max_record_bytes,
    )
    return records.withColumnRenamed("path", SOURCE_FILE)


def _load_file_listing(
    reader: DataFrameReader | DataStreamReader, globs: str | list[str]
) -> DataFrame:
    files_df = (
        reader.format("binaryFile")
        .schema(_FILE_STATUS)
        .option("recursiveFileLookup", True)
        .load(globs)
    )
    return files_df.select("path", F.col("length").alias("size"))


def _select_typed_columns(
    records: _ParsedRecords,
    definition: TableDefinition,
    options: ReadOptions,
    keep: Sequence[str],
) -> DataFrame:
    def cast_column(col: Field) -> Column:
        target_type = options.data_type(col)
        stored_value, stored_type = records.lookup(col, target_type)
        value = convert(stored_value, stored_type, target_type)
        if not options.strict:
            return value
        error_message = concat(
            lit(f"column {col.name} is declared {col.type} but holds "),
            stored_value.cast("string"),
        )
        return coalesce(
            value, when(stored_value.isNotNull(), raise_error(error_message))
        )

    values = [cast_column(col) for col in definition.cols] or [records.whole()]
    return records.rows.select(
        *keep,
        *(value.alias(name) for value, name in zip(values, definition.column_names)),
    )


def _raise_if_malformed(
    parsed: Column, records: DataFrame, options: ReadOptions
) -> Column:
    if not options.strict:
        return parsed
    file_context = (
        concat(lit(" in "), SOURCE_FILE) if SOURCE_FILE in records.columns else lit("")
    )
    error_message = format_string(
        "malformed record%s: %s", file_context, left("body", lit(200))
    )
    return coalesce(parsed, when(F.col("body") != "", raise_error(error_message)))


def _build_dialect(definition: TableDefinition) -> Column:
    separator = definition.text_option("field_delimiter") or DEFAULT_FIELD_DELIMITER
    special_chars = separator, escape, quote = separator, *map(
        definition.text_option, ("escape_char", "quote_char")
    )
    if (escape or quote) and (
        separator in (escape, quote)
        or any(char and len(char) > 1 for char in special_chars)
    ):
        raise ValueError(
            f"separator, escape and quote must be distinct single characters, not {special_chars}"
        )
    return delimited.build_dialect(
        *(lit(char).cast(_BINARY_FILE_SCHEMA) for char in special_chars),
        escape_in_quotes_only=bool(quote),
    )


def _row_tag(definition: TableDefinition) -> Column:
    return lit(definition.props.get(ROW_TAG_PROPERTY)).cast(_BINARY_FILE_SCHEMA)


def _delimited(
    records: DataFrame, definition: TableDefinition, options: ReadOptions
) -> _ParsedRecords:
    dialect = _build_dialect(definition)
    fields = _raise_if_malformed(
        delimited.split_raw_fields(F.col("body"), dialect), records, options
    )
    parsed_df = with_parsed(records.filter("body != ''"), "_fields", fields)

    def lookup(col: Field, target_type: DataType) -> tuple[Column, DataType]:
        return (
            delimited.unquote_field(get("_fields", (col.src_pos or 0) - 1), dialect),
            _BINARY_FILE_SCHEMA,
        )

    def to_map_entry(raw_field: Column, index: Column) -> Column:
        return struct(
            concat(lit("c"), index + 1), delimited.unquote_field(raw_field, dialect)
        )

    return _ParsedRecords(
        parsed_df,
        lookup,
        lambda: to_variant_object(map_from_entries(transform("_fields", to_map_entry))),
    )


def _parse_json_records(
    records: DataFrame, definition: TableDefinition, options: ReadOptions
) -> _ParsedRecords:
    members = F.col("members")

    def lookup(col: Field, target_type: DataType) -> tuple[Column, DataType]:
        extract_value = json_records.text_at
        if isinstance(target_type, StringType):
            extract_value = json_records.string_at
        elif isinstance(target_type, VariantType) or is_nested(target_type):
            extract_value = json_records.json_at
        return (
            extract_value(
                members,
                json_records.find_key_index(members, lit(options.record_key(col))),
            ),
            _BINARY_FILE_SCHEMA,
        )

    parsed_df = parse_json_objects(
        records, lambda parsed: _raise_if_malformed(parsed, records, options)
    )
    return _ParsedRecords(parsed_df, lookup, lambda: try_parse_json("body"))


def _parse_xml_records(
    records: DataFrame, definition: TableDefinition, options: ReadOptions
) -> _ParsedRecords:
    element = xml_records.parse_record(F.col("body"), _row_tag(definition))
    elements_df = with_parsed(
        records, "_parsed", _raise_if_malformed(element, records, options)
    )
    parsed_df = with_parsed(
        elements_df,
        "_children",
        _raise_if_malformed(
            xml_records.child_elements(F.col("_parsed")), records, options
        ),
    )

    def lookup(col: Field, target_type: DataType) -> tuple[Column, DataType]:
        return (
            xml_records.child_text(F.col("_children"), lit(options.record_key(col))),
            _BINARY_FILE_SCHEMA,
        )

    return _ParsedRecords(parsed_df, lookup, lambda: to_variant_object("_children"))


_RECORD_PARSERS = {
    "CSV": _delimited,
    "JSON": _parse_json_records,
    "XML": _parse_xml_records,
}


def _group_files_by_reader_schema(
    spark: SparkSession,
    globs: list[str],
    definition: TableDefinition,
    options: ReadOptions,
) -> dict[StructType, list[str]]:
    """Map each required reader schema to the globs of the files that need it."""
    globs_by_schema = defaultdict(list)
    for file_schema, paths in discover_file_schemas(
        spark, definition.file_format, globs
    ) or [(StructType(), globs)]:
        globs_by_schema[_build_reader_schema(file_schema, definition, options)] += paths
    return (
        globs_by_schema
        if len(globs_by_schema) > 1
        else dict.fromkeys(globs_by_schema, globs)
    )


def _build_reader_schema(
    file_schema: StructType, definition: TableDefinition, options: ReadOptions
) -> StructType:
    """Build the schema used to request the declared columns from the file reader.

    Readers only support numeric widening, so a column stored as an incompatible type is read with its
    stored type and cast afterwards. Readers are also case-insensitive, so a column is omitted if its
    name appears in the files only with different casing.
    """
    if not definition.cols:
        return file_schema
    stored_types = {field.name: field.dataType for field in file_schema}
    lowercase_names = {name.lower() for name in stored_types}
    requested_types = {}
    for col in definition.cols:
        key = options.record_key(col)
        target_type = options.data_type(col)
        if key in stored_types:
            requested_types[key] = (
                target_type
                if _is_readable_as(stored_types[key], target_type)
                else stored_types[key]
            )
        elif key.lower() not in lowercase_names and not isinstance(
            declared_type := ReadOptions().data_type(col), VariantType
        ):
            requested_types[key] = declared_type
    return StructType(
        [StructField(name, data_type) for name, data_type in requested_types.items()]
    )


def _is_readable_as(stored: DataType, target: DataType) -> bool:
    """Return whether the Parquet, ORC and Avro readers can all read ``stored`` as ``target``, matching fields by name."""
    if isinstance(stored, StructType) and isinstance(target, StructType):
        common_names = set(stored.names) & set(target.names)
        case_mismatches = {name.lower() for name in stored.names} & {
            n.lower() for n in set(target.names) - common_names
        }
        return not case_mismatches and all(
            _is_readable_as(stored[name].dataType, target[name].dataType)
            for name in common_names
        )
    if isinstance(stored, ArrayType) and isinstance(target, ArrayType):
        return _is_readable_as(stored.elementType, target.elementType)
    if isinstance(stored, MapType) and isinstance(target, MapType):
        return stored.keyType == target.keyType and _is_readable_as(
            stored.valueType, target.valueType
        )
    return stored == target or (stored, target) in (
        (IntegerType(), LongType()),
        (FloatType(), DoubleType()),
    )


def _wrap_typed_rows(
    df: DataFrame, schema: StructType, options: ReadOptions
) -> _ParsedRecords:
    def quote_column(name: str) -> Column:
        return F.col("`" + name.replace("`", "``") + "`")

    def lookup(col: Field, target_type: DataType) -> tuple[Column, DataType]:
        key = options.record_key(col)
        return (
            (quote_column(key), schema[key].dataType)
            if key in schema.names
            else (lit(None).cast(target_type), target_type)
        )

    return _ParsedRecords(
        df,
        lookup,
        lambda: convert(
            struct(*map(quote_column, schema.names)), schema, VariantType()
        ),
    )
