"""Detect partially written Parquet, ORC and Avro files by checking their header and trailer bytes.

One truncated file fails every scan of its table and blocks a stream permanently, since each restart replays the same
batch. Avro is worse: a truncated file can be read up to the truncation point without any error.

A file is ``missing`` if it doesn't exist in storage, ``wrong_format`` if its magic bytes don't match the table's
format, and ``cut_short`` if they match but its trailer is invalid. Corruption in the middle of a file isn't checked,
and an Avro file truncated at a block boundary is indistinguishable from a complete one. Storage errors fail the task
instead of marking the file as corrupt.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

from lakemirror.operators.keyed import skew_join
from lakemirror.schemas import TABLE_KEY
from lakemirror.session import ship_package
from lakemirror.sources.layouts import AVRO_MAGIC, SPARK_FORMATS, read_avro_header
from lakemirror.storage.filesystem import (
    arrow_location,
    normalize_path,
    supports_direct_access,
)

# Leading magic bytes for each format. Parquet's PARE indicates an encrypted footer.
_MAGIC = {"AVRO": [AVRO_MAGIC], "ORC": [b"ORC"], "PARQUET": [b"PAR1", b"PARE"]}
_TRAILER_BYTES = 16


def damaged_files(tables_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return (db, tbl, path, file_format, reason) for each corrupt or missing file in a mirror's tables."""
    table_formats_df = tables_df.filter(col("file_format").isin(*SPARK_FORMATS)).select(
        *TABLE_KEY, "file_format"
    )
    files_with_format_df = skew_join(
        files_df.select(*TABLE_KEY, "path").distinct(), table_formats_df, TABLE_KEY
    )
    return validate_files(files_with_format_df).filter("reason is not null")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why the file at ``path`` can't be read as its ``file_format``.

    The reason is null if the file passes or is skipped. Text formats and storage that tasks can't access are skipped.
    """
    spark = files_df.sparkSession
    ship_package(spark)

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls_and_formats = zip(
                batch["_url"].to_pylist(), batch["file_format"].to_pylist()
            )
            reasons = [
                url and _detect_corruption(url, file_format)
                for url, file_format in urls_and_formats
            ]
            yield batch.drop_columns("_url").append_column(
                "reason", pa.array(reasons, pa.string())
            )

    url = normalize_path(spark, col("path"))
    files_with_url_df = files_df.withColumn(
        "_url",
        when(
            col("file_format").isin(*_MAGIC) & supports_direct_access(spark, url), url
        ),
    )
    # Rows are small but each triggers storage requests, so data size must not determine the partition count.
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = StructType([*files_df.schema, StructField("reason", StringType())])
    return files_with_url_df.repartition(n_tasks, "path").mapInArrow(
        validate_batches, schema
    )


def _detect_corruption(url: str, file_format: str) -> str | None:
    filesystem, path = arrow_location(url)
    try:
        file = filesystem.open_input_file(path)
    except FileNotFoundError:
        return "missing"
    with file:
        magic = file.read(len(_MAGIC[file_format][0]))
        if not any(
            expected_magic.startswith(magic) for expected_magic in _MAGIC[file_format]
        ):
            return "wrong_format"
        return (
            None
            if file.size() > _TRAILER_BYTES
            and _has_valid_trailer(file, file_format, magic)
            else "cut_short"
        )


def _has_valid_trailer(file: pa.NativeFile, file_format: str, magic: bytes) -> bool:
    trailer = file.read_at(_TRAILER_BYTES, file.size() - _TRAILER_BYTES)
    if file_format == "PARQUET":
        n_footer_bytes = int.from_bytes(trailer[-8:-4], "little")
        return trailer.endswith(magic) and 0 < n_footer_bytes <= file.size() - 12
    if file_format == "ORC":
        # The last byte is the postscript length. All but the earliest writers end the postscript with the magic bytes.
        return trailer[:-1].endswith(magic)
    file.seek(0)
    try:
        _, sync_marker = read_avro_header(file)
    except pa.ArrowInvalid:
        return False
    return trailer == sync_marker
