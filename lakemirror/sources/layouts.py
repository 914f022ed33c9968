"""Discover the writer schemas of a table's Parquet, ORC or Avro files.

Files in one table may differ in their columns, data types and column name casing. Executors fingerprint the schema in
each file's header or footer, then Spark infers the schema from one sample file per fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import orc, parquet
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemirror.session import ship_package
from lakemirror.storage.filesystem import arrow_location, literal_glob

# Avro's short name is registered by an optional package; the class itself ships with Spark.
SPARK_FORMATS = {
    "AVRO": "org.apache.spark.sql.avro.AvroFileFormat",
    "ORC": "orc",
    "PARQUET": "parquet",
}
AVRO_MAGIC = b"Obj\1"

_AVRO_MARKER_BYTES = 16
_SMALL_FILE_COUNT = 32


def discover_file_schemas(
    spark: SparkSession, file_format: str, globs: list[str]
) -> list[tuple[StructType, list[str]]]:
    """Return a (schema, matching globs) pair for each schema under ``globs``, or an empty list if there are no files."""

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _get_schema_fingerprint(file_format, path)
                for path in batch["path"].to_pylist()
            ]
            yield batch.append_column("layout", pa.array(fingerprints, pa.string()))

    def infer_schema(path: str) -> StructType:
        return (
            spark.read.format(SPARK_FORMATS[file_format])
            .load(literal_glob(path))
            .schema
        )

    paths_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(globs)
        .select("path")
    )
    # For a few files with the same schema, checking on the driver is faster than starting Python workers.
    first_paths = [row.path for row in paths_df.coalesce(1).take(_SMALL_FILE_COUNT + 1)]
    if (
        len(first_paths) <= _SMALL_FILE_COUNT
        and len({_get_schema_fingerprint(file_format, path) for path in first_paths})
        <= 1
    ):
        return [(infer_schema(path), globs) for path in first_paths[:1]]
    ship_package(spark)
    fingerprints_df = paths_df.mapInArrow(
        add_fingerprints, "path string, layout string"
    )
    sample_paths = dict(fingerprints_df.groupBy("layout").agg(F.min("path")).collect())
    if len(sample_paths) <= 1:
        return [(infer_schema(path), globs) for path in sample_paths.values()]
    globs_by_fingerprint = {fingerprint: [] for fingerprint in sample_paths}
    for path, fingerprint in fingerprints_df.toLocalIterator(prefetchPartitions=True):
        globs_by_fingerprint[fingerprint].append(literal_glob(path))
    return [
        (infer_schema(sample_paths[fingerprint]), globs_by_fingerprint[fingerprint])
        for fingerprint in sorted(sample_paths)
    ]


def _get_schema_fingerprint(file_format: str, url: str) -> str:
    """Return a hash of the file's schema. If Arrow can't open the file, return its URL so it forms its own group."""
    try:
        filesystem, path = arrow_location(url)
        with filesystem.open_input_file(path) as file:
            return hashlib.sha256(_SCHEMA_READERS[file_format](file)).hexdigest()
    except (OSError, pa.ArrowException):
        return url


def _read_parquet_schema(file: pa.NativeFile) -> bytes:
    footer = parquet.read_metadata(file)
    # Skip the first line, which identifies the Python object.
    columns = str(footer.schema).partition("\n")[2]
    return columns.encode() + (footer.metadata or {}).get(
        b"org.apache.spark.sql.parquet.row.metadata", b""
    )


def _read_orc_schema(file: pa.NativeFile) -> bytes:
    return orc.ORCFile(file).schema.remove_metadata().serialize().to_pybytes()


def _read_avro_schema(file: pa.NativeFile) -> bytes:
    return read_avro_header(file)[0]


def read_avro_header(file: pa.NativeFile) -> tuple[bytes, bytes]:
    """Return an Avro file's schema and sync marker. Raise ``ArrowInvalid`` if the header is truncated or invalid.

    The header consists of four magic bytes, a block-encoded map of length-prefixed keys and values, and the sync
    marker that ends each data block.
    """
    size = file.size()
    stream = pa.BufferedInputStream(file, 1 << 16)

    def read_exact(n_bytes: int) -> bytes:
        if not 0 <= n_bytes <= size or len(data := stream.read(n_bytes)) < n_bytes:
            raise pa.ArrowInvalid("an Avro file ends within its header")
        return data

    def read_long() -> int:
        value = 0
        for shift in range(0, 64, 7):
            (byte,) = read_exact(1)
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                break
        return (value >> 1) ^ -(value & 1)

    if read_exact(len(AVRO_MAGIC)) != AVRO_MAGIC:
        raise pa.ArrowInvalid("not an Avro file")
    metadata = {}
    while n_entries := read_long():
        if n_entries < 0:
            read_long()
        metadata.update(
            (read_exact(read_long()), read_exact(read_long()))
            for _ in range(abs(n_entries))
        )
    if b"avro.schema" not in metadata:
        raise pa.ArrowInvalid("an Avro file without a schema")
    return metadata[b"avro.schema"], read_exact(_AVRO_MARKER_BYTES)


_SCHEMA_READERS = {
    "AVRO": _read_avro_schema,
    "ORC": _read_orc_schema,
    "PARQUET": _read_parquet_schema,
}
