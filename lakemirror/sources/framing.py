"""Detect record boundaries in text files whose records may span multiple lines.

Files and their blocks are represented as DataFrame rows. Whether a block starts inside a quote, a comment or an
element depends on all preceding content, so its first record is located in three steps:

1. *Sample* (``_survey``). Split each block into records from a speculative offset and report a few of the boundaries.
2. *Reconcile* (``_settle``). Process a file's samples in order: each block actually starts where the previous one
   ended. If the speculative start was wrong, rescan from the actual start until a boundary matches a sampled one.
   The remaining samples are then known to be correct.
3. *Read* (``_read``). Emit the records that start in each block, reading past its end to complete the last one.

Only the boundary samples are shuffled. Each task holds a few records at a time, and the file list is never collected
in one process. Records are parsed downstream, by the same expressions that parse single-line records.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    udf,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lakemirror.functions.definitions import (
    DEFAULT_FIELD_DELIMITER,
    file_format,
    text_option,
)
from lakemirror.operators.keyed import skew_join, union_by_name
from lakemirror.session import ship_package
from lakemirror.sources.cutters import NO_LIMIT, RecordCursor
from lakemirror.sources.definition import MAX_RECORD_BYTES, ROW_TAG_PROPERTY
from lakemirror.storage.filesystem import (
    arrow_location,
    normalize_path,
    supports_direct_access,
    literal_glob,
    source_file_path,
)

_LOOKBACK_BYTES = 64 << 10
_CHUNK_BYTES = 1 << 20
_MIN_BLOCK_BYTES = 4 << 20
_BATCH_RECORDS = 4096
_MAX_TASKS = 100_000
_TASKS_PER_CORE = 4
_MAX_FILES_PER_TASK = 4096
# Compressed file extensions: those Arrow can decompress, and those only Spark's reader supports.
_COMPRESSED_PATTERN = r"\.(gz|bz2|zst)$"
_SPARK_ONLY_COMPRESSED_PATTERN = r"\.(deflate|snappy|lz4|lzo|gzip|zstd)$"
_BLOCK_COLUMNS = ["_url", "syntax", "_start", "_end"]

Batches = Iterator[pa.RecordBatch]


def record_syntax(definition: Column) -> Column:
    """Extract the file format and record framing options from a table definition as a struct."""
    format_name = file_format(definition)
    get_option = partial(text_option, definition, skip_empty=True)
    return struct(
        format_name.alias("file_format"),
        get_option("record_delimiter").alias("delimiter"),
        coalesce(get_option("field_delimiter"), lit(DEFAULT_FIELD_DELIMITER)).alias(
            "separator"
        ),
        when(format_name == "CSV", get_option("escape_char")).alias("escape"),
        when(format_name == "CSV", get_option("quote_char")).alias("quote"),
        when(format_name == "XML", definition["props"][ROW_TAG_PROPERTY]).alias(
            "row_tag"
        ),
    )


def read_records(
    files_df: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row per non-empty record, even if malformed, with its file's columns, ``offset`` and ``body``.

    ``files_df`` is a batch or streaming DataFrame of distinct rows with ``path``, ``size`` and ``syntax`` (from
    :func:`record_syntax`). The size is only a hint for splitting. Compressed files aren't split and are decompressed
    as they are read.
    """
    spark = files_df.sparkSession
    ship_package(spark)
    reader = _RecordReader(files_df.schema, max_record_bytes)
    files_df = files_df.withColumns(
        {
            "_url": normalize_path(spark, col("path")),
            "_file": xxhash64(*files_df.columns),
        }
    )
    if files_df.isStreaming:
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return reader.in_blocks(
            files_df, _get_max_split_bytes(spark), n_tasks, may_split=True
        )

    is_direct = is_read_by_tasks(spark, col("path"))
    stats_df = files_df.agg(
        count("*"), count_if(~is_direct), F.sum("size"), F.max("size")
    )
    n_files, n_indirect, n_bytes, max_file_bytes = stats_df.fillna(0).first()
    n_cores = spark.sparkContext.defaultParallelism
    block_bytes = min(
        _get_max_split_bytes(spark), max(_MIN_BLOCK_BYTES, n_bytes // n_cores)
    )
    # Opening a file costs about as much as reading one chunk. Task startup costs more, so once every core
    # has a few tasks, increase the task size instead of the task count.
    task_cap = max(_TASKS_PER_CORE * n_cores, n_files // _MAX_FILES_PER_TASK)
    n_tasks_by_open_cost = min(
        n_files * _CHUNK_BYTES // _get_max_split_bytes(spark), task_cap
    )
    n_tasks = max(
        n_bytes // block_bytes + 1, min(n_files, max(n_cores, n_tasks_by_open_cost))
    )
    records_df = reader.in_blocks(
        files_df.filter(is_direct),
        block_bytes,
        min(n_tasks, _MAX_TASKS),
        max_file_bytes > block_bytes,
    )
    return (
        union_by_name(records_df, *reader.through_spark(files_df.filter(~is_direct)))
        if n_indirect
        else records_df
    )


def is_read_by_tasks(spark: SparkSession, path: Column) -> Column:
    """Return whether :func:`read_records` opens a file directly in its tasks instead of using Spark's reader."""
    return supports_direct_access(spark, normalize_path(spark, path)) & ~path.rlike(
        _SPARK_ONLY_COMPRESSED_PATTERN
    )


class _RecordReader:
    def __init__(self, file_schema: StructType, patience: int):
        self._columns = file_schema.names
        self._patience = patience
        self._schema = StructType(
            [*file_schema, *StructType.fromDDL("offset bigint, body string")]
        )

    def in_blocks(
        self, files_df: DataFrame, block_bytes: int, n_tasks: int, may_split: bool
    ) -> DataFrame:
        last_byte = when(col("path").rlike(_COMPRESSED_PATTERN), 0).otherwise(
            greatest(col("size") - 1, lit(0))
        )
        blocks_df = files_df.withColumn(
            "_start",
            explode(sequence(lit(0), last_byte.cast("long"), lit(block_bytes))),
        )
        end = col("_start") + block_bytes
        blocks_df = blocks_df.withColumn(
            "_end", when(end <= last_byte, end).otherwise(NO_LIMIT)
        ).repartition(n_tasks)
        if may_split:
            sample_boundaries_udf = udf(
                lambda *block: self._survey(*block), "array<long>", useArrow=False
            )
            samples_df = blocks_df.withColumn(
                "_passed", sample_boundaries_udf(*_BLOCK_COLUMNS)
            )
            aligned_df = samples_df.groupBy("_url", "_file").applyInArrow(
                lambda samples: self._settle(samples), blocks_df.schema
            )
            blocks_df = aligned_df.filter("_start < _end").repartition(n_tasks)
        return blocks_df.mapInArrow(self._read, self._schema)

    def through_spark(self, files_df: DataFrame) -> Iterator[DataFrame]:
        """Read files that only Spark's reader can open, shuffling each file's lines to one task to scan in order."""
        line_sep = when(col("syntax.file_format") == "XML", "<").otherwise(
            coalesce("syntax.delimiter", lit("\n"))
        )
        files_df = files_df.withColumn("_joint", line_sep)
        globs_by_line_sep = defaultdict(list)
        for line_sep, url in (
            files_df.select("_joint", "_url").distinct().toLocalIterator()
        ):
            globs_by_line_sep[line_sep].append(literal_glob(url))
        for line_sep, paths in globs_by_line_sep.items():
            text_df = files_df.sparkSession.read.text(paths, lineSep=line_sep)
            sort_key = struct(
                text_df.metadataColumn("_metadata")["file_block_start"],
                monotonically_increasing_id(),
            )
            lines_df = text_df.select(
                source_file_path(text_df), sort_key, col("value").cast("binary")
            )
            joined_df = skew_join(
                lines_df.toDF("_url", "_at", "_line"),
                files_df.filter(col("_joint") == line_sep),
                ["_url"],
            )
            sorted_df = joined_df.repartition("_file").sortWithinPartitions(
                "_file", "_url", "_at"
            )
            yield sorted_df.mapInArrow(
                partial(self._read_lines, line_sep.encode()), self._schema
            )

    def _survey(self, url: str, syntax: dict, start: int, end: int) -> list[int]:
        speculative_start = max(0, start - _LOOKBACK_BYTES)
        return (
            []
            if end == NO_LIMIT
            else list(self._boundaries(url, syntax, start, end, speculative_start))
        )

    def _settle(self, samples: pa.Table) -> pa.Table:
        samples, starts = samples.sort_by("_start"), [0]
        for sample in samples[:-1].select([*_BLOCK_COLUMNS, "_passed"]).to_pylist():
            *block, sampled_boundaries = sample.values()
            for position, sampled_position in zip(
                self._boundaries(*block, starts[-1]), sampled_boundaries
            ):
                if position == sampled_position:
                    position = sampled_boundaries[-1]
                    break
            starts.append(position)
        aligned_blocks = samples.set_column(
            samples.schema.get_field_index("_start"),
            "_start",
            pa.array(starts, pa.int64()),
        )
        return aligned_blocks.drop_columns("_passed")

    def _boundaries(
        self, url: str, syntax: dict, start: int, end: int, position: int
    ) -> Iterator[int]:
        """Scan from ``position``, yielding the first boundary at or after ``start`` + 0, 1, 3, 7, ... and ``end``."""
        cursor = RecordCursor(_chunks(url, position), position, syntax, self._patience)
        for target in [
            *(start + (1 << bit) - 1 for bit in range((end - start).bit_length())),
            end,
        ]:
            deque(cursor.advance(target), maxlen=0)
            yield cursor.position

    def _read(self, batches: Batches) -> Batches:
        for batch in batches:
            blocks = map(
                dict.values, batch.select(["_url", "_start", "_end"]).to_pylist()
            )
            yield from self._rows(
                batch, ((_chunks(url, start), start, end) for url, start, end in blocks)
            )

    def _read_lines(self, line_sep: bytes, batches: Batches) -> Batches:
        def iter_lines() -> Iterator[tuple]:
            for batch in batches:
                columns = (
                    batch[name].to_pylist() for name in ("_file", "_url", "_line")
                )
                yield from (
                    (*values, batch, index)
                    for index, values in enumerate(zip(*columns))
                )

        for _, lines in groupby(iter_lines(), lambda line: line[:2]):
            *_, first_line, batch, index = next(lines)
            chunks = chain([first_line], (line_sep + line[2] for line in lines))
            yield from self._rows(batch.slice(index, 1), [(chunks, 0, NO_LIMIT)])

    def _rows(
        self, files: pa.RecordBatch, blocks: Iterable[tuple[Iterator[bytes], int, int]]
    ) -> Batches:
        """Yield record batches from one block (chunks, start, end) per row of ``files``. Small files share a batch."""
        records, n_bytes = [], 0
        for index, (syntax, (chunks, start, end)) in enumerate(
            zip(files["syntax"].to_pylist(), blocks)
        ):
            for new_records in RecordCursor(
                chunks, start, syntax, self._patience
            ).advance(end):
                lengths = [len(body) for _, body in new_records]
                # A record with no end and no following record within the size limit is likely oversized, not malformed.
                if (
                    syntax["file_format"] == "XML"
                    and max(lengths, default=0) >= self._patience
                ):
                    raise ValueError(
                        f"{files['path'][index]} has a record of more than {self._patience} bytes"
                    )
                records += [
                    (index, offset, body) for offset, body in new_records if body
                ]
                n_bytes += sum(lengths)
                if len(records) >= _BATCH_RECORDS or n_bytes >= _CHUNK_BYTES:
                    yield self._batch(files, records)
                    records, n_bytes = [], 0
        if records:
            yield self._batch(files, records)

    def _batch(
        self, files: pa.RecordBatch, records: list[tuple[int, int, bytearray]]
    ) -> pa.RecordBatch:
        indices, offsets, bodies = zip(*records)
        decoded_bodies = pa.array(
            [body.decode(errors="replace") for body in bodies], pa.string()
        )
        rows = files.select(self._columns).take(pa.array(indices, pa.int32()))
        return rows.append_column(
            "offset", pa.array(offsets, pa.int64())
        ).append_column("body", decoded_bodies)


def _chunks(url: str, position: int) -> Iterator[bytes]:
    filesystem, path = arrow_location(url)
    with (
        filesystem.open_input_stream
        if re.search(_COMPRESSED_PATTERN, path)
        else filesystem.open_input_file
    )(path) as file:
        if position:
            file.seek(min(position, file.size()))
        yield from iter(partial(file.read, _CHUNK_BYTES), b"")


def _get_max_split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum file split size in bytes."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    return int(number) << 10 * ("", "k", "m", "g", "t").index(unit)
