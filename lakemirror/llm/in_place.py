"""Join per-document decisions to a corpus in place, so that only the decisions are shuffled.

Deduplication, upsampling and sequence packing each join a corpus to a table with one row per document. That table
is too large to broadcast, and a regular join would shuffle the full text of every document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    input_file_name,
    lit,
    pmod,
    shiftleft,
    shiftright,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from lakemirror.llm import ragged
from lakemirror.llm.batches import CHUNK_BYTES, Batches, make_arrow_udf, map_batches
from lakemirror.llm.tables import join_narrow_table, n_partitions, saved
from lakemirror.operators.keyed import skew_join, union_by_name
from lakemirror.storage.filesystem import (
    Folder,
    arrow_location,
    supports_direct_access,
    literal_glob,
    source_file_path,
)
from lakemirror.storage.scratch import new_folder

# A row block (``_stretch``) is 2**_STRETCH_BITS consecutive rows of a file. A task loads matches a few blocks at a time.
_STRETCH_BITS = 16
_FILES_PER_SCAN = 10_000
_ROWS_PER_READ = 1024


def join_without_shuffle(
    wide_df: DataFrame, narrow_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left_semi or left_anti join without shuffling ``wide_df`` or requiring a small ``narrow_df``.

    Only the join keys and row addresses of ``wide_df`` are joined. The matches are written out by address, and each
    scan task looks up the matches for its own rows. For an inner join, ``narrow_df`` must have one row per key.
    Null keys never match. If ``wide_df`` is not a direct Parquet scan, it is materialized first.

    Falls back to :func:`join_narrow_table` if tasks cannot access the shared folder directly.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"no {how} join can be done in place")
    spark, keys = wide_df.sparkSession, list(keys)
    narrow_df = narrow_df if how == "inner" else narrow_df.select(keys).distinct()
    folder = Folder(spark, new_folder(spark, "matches"))
    if (
        spark.range(1)
        .where(supports_direct_access(spark, lit(folder.url("."))))
        .isEmpty()
    ):
        return join_narrow_table(wide_df, saved(narrow_df, "decisions"), keys, how)

    addressed_df = _with_row_address(
        wide_df if _is_parquet_scan(wide_df) else saved(wide_df, "spool"), keys
    )
    match_col = _write_match_lookup(
        skew_join(addressed_df.select("_stretch", "_tag", *keys), narrow_df, keys).drop(
            *keys
        ),
        folder,
    )
    if how == "inner":
        joined_df = addressed_df.select("*", inline(match_col))
    else:
        joined_df = addressed_df.where(size(match_col) == int(how == "left_semi"))
    return joined_df.drop("_stretch", "_tag")


def _is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` exposes file row indexes and has not been shuffled since the scan."""
    try:
        first_row = rows.select(
            input_file_name(), rows.metadataColumn("_metadata").row_index
        ).first()
    except AnalysisException:
        return False
    return first_row is None or first_row[0] != ""


def _with_row_address(scan_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_stretch``, the row block ID, and ``_tag``, which combines the key hash with the offset in the block."""
    metadata = scan_df.metadataColumn("_metadata")
    rows_per_block = 1 << _STRETCH_BITS
    block_id = xxhash64(
        metadata.file_path, shiftright(metadata.row_index, _STRETCH_BITS)
    )
    tag = (
        shiftleft(xxhash64(*keys), _STRETCH_BITS) + metadata.row_index % rows_per_block
    )
    return scan_df.select("*", block_id.alias("_stretch"), tag.alias("_tag"))


def _write_match_lookup(matches_df: DataFrame, folder: Folder) -> Column:
    """Write ``matches_df`` bucketed by row block, and return an array column holding each row's match, if any."""
    n_buckets = n_partitions(matches_df)
    root_url = folder.url(".")
    bucketed_df = matches_df.withColumn(
        "_bucket", pmod("_stretch", lit(n_buckets))
    ).repartition("_bucket")
    # Small, sorted row groups let predicate pushdown skip the other row blocks in a bucket.
    writer = bucketed_df.sortWithinPartitions("_bucket", "_stretch").write.option(
        "parquet.block.size", CHUNK_BYTES
    )
    writer.partitionBy("_bucket").parquet(root_url)
    nonempty_buckets = frozenset(folder.subfolders("."))
    match_schema = matches_df.drop("_stretch").schema
    arrow_schema = to_arrow_schema(match_schema)

    def read_block_matches(block_id: int) -> pa.Table:
        bucket = f"_bucket={block_id % n_buckets}"
        if bucket not in nonempty_buckets:
            return arrow_schema.empty_table()
        filesystem, path = arrow_location(f"{root_url}/{bucket}")
        block_filter = pc.field("_stretch") == block_id
        block_matches = pq.read_table(
            path,
            filesystem=filesystem,
            filters=block_filter,
            partitioning=None,
            use_threads=False,
        )
        return block_matches.select(arrow_schema.names).cast(arrow_schema)

    def look_up_matches(block_ids: pa.Array, tags: pa.Array) -> pa.Array:
        match_tables = [arrow_schema.empty_table()]
        has_match = np.zeros(len(tags), bool)
        for start, end in _run_bounds(block_ids):
            block_matches = read_block_matches(block_ids[start].as_py())
            match_indices = pc.index_in(tags[start:end], block_matches["_tag"])
            match_tables.append(block_matches.take(match_indices.drop_null()))
            has_match[start:end] = match_indices.is_valid()
        columns = [
            column.combine_chunks() for column in pa.concat_tables(match_tables).columns
        ]
        return ragged.to_list_array(
            pa.StructArray.from_arrays(columns, fields=arrow_schema),
            ragged.lengths_to_bounds(has_match),
        )

    return make_arrow_udf(look_up_matches, ArrayType(match_schema))("_stretch", "_tag")


def _run_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return the ``(start, end)`` offsets of each run of equal values."""
    return pairwise([0, *pc.run_end_encode(values).run_ends.to_pylist()])


def fetch_texts(locations_df: DataFrame) -> DataFrame:
    """Add a binary ``text`` column to ``locations_df``, read from row index ``row`` of the Parquet ``file``.

    Each ``(file, row)`` pair must be unique. Tasks open the files directly and read only the row groups that contain
    a requested row. Files they cannot access are fully scanned by Spark in bounded batches. A missing file is an error.
    """
    spark = locations_df.sparkSession
    has_direct_access = supports_direct_access(spark, col("file"))

    def fetch_directly(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for start, end in _run_bounds(batch["file"]):
                for texts in _read_texts_at_rows(
                    batch["file"][start].as_py(), batch["row"][start:end].to_numpy()
                ):
                    yield [*batch.slice(start, len(texts)).columns, texts]
                    start += len(texts)

    def fetch_by_scan(files: Sequence[str]) -> DataFrame:
        docs_df = spark.read.schema("text binary").parquet(*map(literal_glob, files))
        location_cols = source_file_path(docs_df).alias("file"), docs_df.metadataColumn(
            "_metadata"
        ).row_index.alias("row")
        return saved(
            join_without_shuffle(
                docs_df.select(*location_cols, "text"), locations_df, ["file", "row"]
            ),
            "fetched",
        )

    partitioned_df = locations_df.where(has_direct_access).repartition(
        n_partitions(locations_df), "file", shiftright("row", _STRETCH_BITS)
    )
    schema = locations_df.withColumn("text", lit(None).cast("binary")).schema
    direct_read_df = map_batches(
        partitioned_df.sortWithinPartitions("file", "row"), fetch_directly, schema
    )
    fallback_files = (
        row.file
        for row in locations_df.where(~has_direct_access)
        .select("file")
        .distinct()
        .toLocalIterator()
    )
    return union_by_name(
        direct_read_df, *map(fetch_by_scan, batched(fallback_files, _FILES_PER_SCAN))
    )


def _read_texts_at_rows(url: str, rows: np.ndarray) -> Iterator[pa.Array]:
    """Yield batches of texts at the ascending row indexes ``rows``, or nulls if the file has no text column."""
    filesystem, path = arrow_location(url)
    with pq.ParquetFile(
        path, filesystem=filesystem, buffer_size=CHUNK_BYTES, pre_buffer=False
    ) as file:
        if rows[-1] >= file.metadata.num_rows:
            raise ValueError(
                f"{url} has no row {rows[-1]}; it has changed since it was read"
            )
        columns = [name for name in file.schema_arrow.names if name.lower() == "text"]
        if not columns:
            yield pa.nulls(len(rows))
            return
        row_group_bounds = ragged.lengths_to_bounds(
            [file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)]
        )
        split_indices = np.searchsorted(rows, row_group_bounds)
        for row_group in np.flatnonzero(np.diff(split_indices)).tolist():
            remaining_rows = (
                rows[split_indices[row_group] : split_indices[row_group + 1]]
                - row_group_bounds[row_group]
            )
            batches = file.iter_batches(
                _ROWS_PER_READ, [row_group], columns, use_threads=False
            )
            while len(remaining_rows):
                texts = next(batches).column(0)
                rows_in_batch, rows_after_batch = np.split(
                    remaining_rows, [np.searchsorted(remaining_rows, len(texts))]
                )
                remaining_rows = rows_after_batch - len(texts)
                if len(rows_in_batch):
                    yield texts.take(rows_in_batch)
