"""Pack tokenized documents into training sequences with little padding.

Only the histogram of chunk lengths, which has at most ``capacity`` rows, is collected to the driver. The minimum bin
slack heuristic turns it into packing patterns, and the n-th chunk of each length gets the n-th slot of that length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from lakemirror.llm import ragged
from lakemirror.llm.batches import Batches, chunks, map_batches, sanitize_text
from lakemirror.llm.bin_slack import PackingPattern, minimum_slack_patterns
from lakemirror.llm.in_place import join_without_shuffle
from lakemirror.llm.tables import saved
from lakemirror.llm.tokens import Encoding
from lakemirror.operators.ordered import with_row_number

CAPACITY = 2048

# One record describes a pattern's slots for one chunk length. Slots are numbered across all lengths, shortest first.
_SLOT_FIELDS = "length", "first_sequence", "first_offset", "per_sequence", "n_seats"
_SLOT_DTYPE = np.dtype([(name, np.int64) for name in _SLOT_FIELDS])


def pack_documents(
    docs: DataFrame, encoding: Encoding, capacity: int = CAPACITY
) -> DataFrame:
    """Split ``docs`` with :func:`split_into_chunks` and pack the result with :func:`assign_chunks_to_sequences`."""
    return assign_chunks_to_sequences(
        split_into_chunks(docs, encoding, capacity), capacity
    )


def split_into_chunks(
    docs: DataFrame, encoding: Encoding, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize ``docs`` and split them every ``capacity`` tokens. Documents that fit in a sequence stay whole.

    Returns doc_id, start, length, doc_tokens and ids (little-endian unsigned 32-bit integers). A null or empty text
    gives one chunk with only the EOS id. Each row is chunked separately, even if its doc_id is null or duplicated.
    """

    def tokenize_and_split(batches: Batches) -> Iterator[list]:
        for batch in chunks(batches):
            ids, bounds = encoding.encode(batch["text"])
            doc_tokens = np.diff(bounds)
            chunk_bounds = ragged.lengths_to_bounds(
                (doc_tokens + capacity - 1) // capacity
            )
            doc_index = ragged.parent_indices(chunk_bounds)
            start = ragged.places(chunk_bounds) * capacity
            length = np.minimum(capacity, doc_tokens[doc_index] - start)
            chunk_token_ids = ragged.to_binary_array(
                ids, ragged.lengths_to_bounds(length)
            )
            yield [
                batch["doc_id"].take(doc_index),
                start,
                length,
                doc_tokens[doc_index],
                chunk_token_ids,
            ]

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        docs.select("doc_id", sanitize_text()), tokenize_and_split, schema
    )


def assign_chunks_to_sequences(
    doc_chunks: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on ``doc_chunks`` (doc_id, start, length, ...).

    Sequences are numbered from 0 and have no gaps. Chunks of equal length are assigned to slots in hash order, so the
    result is deterministic and adjacent chunks in a sequence are unrelated. Empty input gives empty output.
    """
    doc_chunks = doc_chunks.drop("sequence_id", "offset", "_piece")
    keyed = saved(
        doc_chunks.withColumn("_piece", monotonically_increasing_id()), "pieces"
    )
    histogram = dict(keyed.groupBy("length").count().limit(capacity + 1).collect())
    slots = _build_slots(minimum_slack_patterns(histogram, capacity))
    slot_bounds = ragged.lengths_to_bounds(slots["n_seats"])

    def assign_slots(batches: Batches) -> Iterator[list]:
        for batch in batches:
            length = batch["length"].to_numpy()
            rank = batch["rank"].to_numpy()
            slot = slot_bounds[np.searchsorted(slots["length"], length)] + rank - 1
            group = np.searchsorted(slot_bounds, slot, side="right") - 1
            # Fill slots round-robin across sequences to separate copies of a duplicated document.
            position, repeat = np.divmod(
                slot - slot_bounds[group],
                slots["n_seats"][group] // slots["per_sequence"][group],
            )
            yield [
                batch["_piece"],
                slots["first_sequence"][group] + repeat,
                slots["first_offset"][group] + position * length,
            ]

    sort_keys = keyed.select(
        "_piece", "length", "doc_id", "start", xxhash64("doc_id", "start").alias("draw")
    )
    order_by = ["draw", "doc_id", "start", "_piece"]
    ranked = with_row_number(sort_keys, ["length"], order_by, "rank").select(
        "_piece", "length", "rank"
    )
    assignments = map_batches(
        ranked, assign_slots, "_piece long, sequence_id long, offset long"
    )
    return join_without_shuffle(keyed, assignments, ["_piece"]).select(
        *doc_chunks.columns, "sequence_id", "offset"
    )


def _build_slots(patterns: Iterable[PackingPattern]) -> np.ndarray:
    rows, first_sequence = [], 0
    for counts, repeats in patterns:
        offset = 0
        for length, count in sorted(counts.items(), reverse=True):
            rows.append((length, first_sequence, offset, count, count * repeats))
            offset += length * count
        first_sequence += repeats
    return np.array(sorted(rows), _SLOT_DTYPE)


def assemble_sequences(
    assigned_chunks: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence: sequence_id, chunk start offsets, n_tokens, and ids padded to ``capacity``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded = rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        padded.alias("ids"),
    )
