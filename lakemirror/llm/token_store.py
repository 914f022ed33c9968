"""Binary storage for token ids, with random access by document.

Each document is one Zstandard frame. Short frames have too little history to compress well, so all frames share a
dictionary trained on token id arrays. A store is a directory containing:

``dictionary.zdict``  the compression dictionary
``shards/*.zst``      concatenated frames of little-endian token ids, sorted by ascending doc_id
``index/``            Parquet, one row per document: shard, frame offset and size, and token offset and count
``shard_starts/``     Parquet, one row per shard: the total token count of all preceding shards
``manifest.json``     the dictionary's SHA-256, the token id dtype and the end token id; written last

Each task attempt writes a uniquely named shard, and the index references only shards from committed attempts.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    length,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from lakemirror.llm import ragged
from lakemirror.llm.batches import (
    CHUNK_BYTES,
    Batches,
    chunks,
    map_batches,
    map_texts,
    sanitize_text,
)
from lakemirror.llm.tables import (
    constant_array,
    n_partitions,
    saved,
    deterministic_uniform,
)
from lakemirror.llm.tokens import Encoding
from lakemirror.storage.filesystem import Folder, arrow_location, literal_glob
from lakemirror.storage.scratch import write_table

_INDEX_SCHEMA = "doc_id long, shard string, offset long, size long, start_in_shard long, n_tokens long"
_SHARD_STARTS_SCHEMA = "shard string, shard_start long"


def write_token_store(
    docs: DataFrame,
    path: str,
    encoding: Encoding,
    dictionary_bytes: int = 112 << 10,
    sample_docs: int = 2000,
    level: int = 3,
    sample_bytes: int = 16 << 20,
) -> None:
    """Tokenize ``docs`` and write a new store at ``path``, which must be accessible to both Spark and Arrow.

    The dictionary is trained on whole documents: up to ``sample_docs`` are sampled, and each is used if its token ids
    fit in the remaining ``sample_bytes`` budget. The dictionary is empty if there are too few samples to train on.
    Null or empty text is stored as just the end token. Null doc_ids sort first; rows with duplicate doc_ids are all
    stored, ordered by text hash. Empty input produces an empty store.
    """
    folder = Folder(docs.sparkSession, path)
    texts = docs.select("doc_id", sanitize_text())
    id_type = "<u2" if encoding.greatest_id() < 1 << 16 else "<u4"
    samples = _sample_ids(texts, encoding, id_type, sample_docs, sample_bytes)
    dictionary = _train_dictionary(samples, dictionary_bytes, level)
    folder.publish_bytes("dictionary.zdict", dictionary)
    shards_url = folder.url("shards")

    def write_shard(batches: Batches) -> Iterator[list]:
        chunk_iter = chunks(batches)
        if (first_chunk := next(chunk_iter, None)) is None:
            return
        shard_name = f"{first_chunk['part'][0].as_py():08d}-{uuid.uuid4().hex}.zst"
        compressor = zstandard.ZstdCompressor(
            level, _parsed(dictionary), write_checksum=True, write_dict_id=False
        )
        filesystem, shards_dir = arrow_location(shards_url)
        filesystem.create_dir(shards_dir)
        n_tokens = 0
        with filesystem.open_output_stream(
            f"{shards_dir}/{shard_name}", compression=None
        ) as out:
            for chunk in chain([first_chunk], chunk_iter):
                ids, bounds = encoding.encode(chunk["text"])
                frames = [
                    compressor.compress(array)
                    for array in np.split(ids.astype(id_type), bounds[1:-1])
                ]
                offsets = out.tell() + ragged.lengths_to_bounds(
                    [len(frame) for frame in frames]
                )
                out.write(b"".join(frames))
                position_columns = [
                    offsets[:-1],
                    np.diff(offsets),
                    n_tokens + bounds[:-1],
                    np.diff(bounds),
                ]
                yield [chunk["doc_id"], [shard_name] * len(frames), *position_columns]
                n_tokens += len(ids)

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = texts.repartitionByRange(
        n_partitions(texts), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    index_df = map_batches(
        sorted_df.withColumn("part", spark_partition_id()), write_shard, _INDEX_SCHEMA
    )
    shard_totals = (
        write_table(index_df, folder.url("index"))
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_totals.select("shard", shard_start.alias("shard_start")).write.parquet(
        folder.url("shard_starts")
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    manifest = {
        "dictionary_sha256": digest,
        "id_type": id_type,
        "end_id": encoding.end_id,
    }
    folder.publish_text("manifest.json", json.dumps(manifest, indent=2))


def _sample_ids(
    texts: DataFrame, encoding: Encoding, id_type: str, max_docs: int, byte_budget: int
) -> list[bytes]:
    """Sample serialized token id arrays, checking sizes first so that at most ``byte_budget`` bytes are collected."""

    def serialize(chunk: pa.Array) -> list[pa.Array]:
        ids, bounds = encoding.encode(chunk)
        return [ragged.to_binary_array(ids.astype(id_type), bounds)]

    sample_df = texts.select(
        deterministic_uniform("doc_id").alias("draw"), "text"
    ).filter(col("draw") * texts.count() < max_docs)
    encoded_df = map_texts(sample_df, serialize, "ids binary").withColumn(
        "number", monotonically_increasing_id()
    )
    encoded_df = saved(encoded_df, "dictionary-sample")
    sizes_df = encoded_df.select(
        "number", length("ids"), "draw", xxhash64("ids").alias("hash")
    )
    selected_row_ids = []
    for row_id, size, *_ in sizes_df.orderBy("draw", "hash").take(max_docs):
        if size <= byte_budget:
            selected_row_ids.append(row_id)
            byte_budget -= size
    is_selected = array_contains(
        constant_array(selected_row_ids, "long"), col("number")
    )
    samples_by_row_id = dict(
        encoded_df.filter(is_selected).select("number", "ids").collect()
    )
    return [bytes(samples_by_row_id[row_id]) for row_id in selected_row_ids]


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def read_token_store(
    spark: SparkSession, path: str, where: Column | str | None = None
) -> DataFrame:
    """Read a token store as doc_id, start, n_tokens and ids (little-endian unsigned 32-bit integers).

    ``start`` is the total token count of all preceding documents. ``where`` is a predicate on doc_id or n_tokens that
    is pushed down to the index, so only matching frames are read. Raises on a dictionary mismatch or a corrupt frame.
    """
    folder = Folder(spark, path)
    manifest = json.loads(folder.read_text("manifest.json"))
    dictionary = folder.read_bytes("dictionary.zdict")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary of {path} is not the one that its shards were written with"
        )
    shards_url = folder.url("shards")

    def read_frames(batches: Batches) -> Iterator[list]:
        decompressor = zstandard.ZstdDecompressor(_parsed(dictionary))
        filesystem, shards_dir = arrow_location(shards_url)
        for run in _coalesce_reads(batches):
            frame_bounds = ragged.lengths_to_bounds(run["size"].to_numpy()).tolist()
            with filesystem.open_input_file(
                f"{shards_dir}/{run['shard'][0].as_py()}"
            ) as shard_file:
                frames = shard_file.read_at(frame_bounds[-1], run["offset"][0].as_py())
            payloads = (
                decompressor.decompress(frames[start:end])
                for start, end in pairwise(frame_bounds)
            )
            arrays = [
                np.frombuffer(payload, manifest["id_type"]).astype("<u4")
                for payload in payloads
            ]
            yield [
                run["doc_id"],
                run["start"],
                [len(ids) for ids in arrays],
                [ids.tobytes() for ids in arrays],
            ]

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(
        literal_glob(folder.url("index"))
    )
    shard_starts = spark.read.schema(_SHARD_STARTS_SCHEMA).parquet(
        literal_glob(folder.url("shard_starts"))
    )
    selected_df = (index_df if where is None else index_df.filter(where)).join(
        shard_starts, "shard"
    )
    selected_df = selected_df.select(
        "doc_id",
        "shard",
        "offset",
        "size",
        expr("shard_start + start_in_shard as start"),
    )
    # Repartition explicitly: the index is tiny relative to the frames, so Spark would not parallelize the reads.
    partitioned_df = selected_df.repartition(
        n_partitions(selected_df), "shard", expr(f"offset div {CHUNK_BYTES}")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        partitioned_df.sortWithinPartitions("shard", "offset"), read_frames, schema
    )


def _coalesce_reads(batches: Batches) -> Batches:
    """Group index rows into runs of contiguous frames that can be fetched in one moderately sized read."""
    for batch in batches:
        shard = batch["shard"].dictionary_encode().indices.to_numpy()
        offset = batch["offset"].to_numpy()
        size = batch["size"].to_numpy()
        is_boundary = (
            (np.diff(shard) != 0)
            | (np.diff(offset) != size[:-1])
            | (np.diff(offset // CHUNK_BYTES) != 0)
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
        ):
            yield batch.slice(start, end - start)


def _parsed(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
