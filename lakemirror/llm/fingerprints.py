"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, 2017).

Each text is parsed into the phrases an LZ78 compressor would add to its dictionary. Texts that compress well together
share many phrases, and a bottom-k sketch (the k smallest hashes) of each phrase set is enough to estimate the overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from lakemirror.llm.batches import (
    Batches,
    make_arrow_udf,
    chunks,
    map_batches,
    sanitize_text,
)
from lakemirror.llm.ragged import mix64

N_HASHES = 128

_EMPTY_PHRASE = 1
# A 61-bit safe prime, so powers of 256 have no short cycle under this modulus.
_MODULUS = 0x13C6EF372FE95463
_COMPARISON_SCHEMA = "fingerprint string, edited_fingerprint string, near_edited double, near_previous double"


def _parse_phrases(data: bytes, seen: set[int], phrase: int = _EMPTY_PHRASE) -> int:
    """Resume parsing from a partial ``phrase``, add new phrases to ``seen``, and return the trailing partial phrase."""
    for byte in data:
        phrase = phrase * 256 + byte
        if phrase >= _MODULUS:
            phrase %= _MODULUS
        if phrase not in seen:
            seen.add(phrase)
            phrase = _EMPTY_PHRASE
    return phrase


def extract_phrases(data: bytes) -> set[int]:
    """Return the LZ78 phrases of ``data``, splitting whenever the bytes since the last split form an unseen phrase.

    Each phrase is stored as a rolling hash (its bytes prefixed with a 1 bit, modulo a prime), so the cost per byte is
    constant regardless of phrase length.
    """
    seen = set()
    _parse_phrases(data, seen)
    return seen


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def _bottom_k_signature(phrases: set[int], n_hashes: int) -> str:
    hashes = (
        mix64(np.fromiter(phrases, np.uint64, len(phrases))) >> np.uint64(32)
    ).astype(np.uint32)
    hashes.sort()
    return (
        hashes[_first_occurrence_mask(hashes)][:n_hashes].astype(">u4").tobytes().hex()
    )


def signature(data: bytes, n_hashes: int = N_HASHES) -> str:
    """Return the ``n_hashes`` smallest 32-bit phrase hashes in ascending order, as a hex string."""
    return _bottom_k_signature(extract_phrases(data), n_hashes)


def edit_signatures(
    data: bytes, edited: bytes, n_hashes: int = N_HASHES
) -> tuple[str, str]:
    """Return the :func:`signature` of both the original and the edited text, parsing their common prefix only once."""
    n_bytes = min(len(data), len(edited))
    mismatches = np.frombuffer(data, np.uint8, n_bytes) != np.frombuffer(
        edited, np.uint8, n_bytes
    )
    prefix_len = int(mismatches.argmax()) if mismatches.any() else n_bytes
    seen = set()
    partial_phrase = _parse_phrases(data[:prefix_len], seen)
    seen_in_edited = seen.copy()
    _parse_phrases(data[prefix_len:], seen, partial_phrase)
    _parse_phrases(edited[prefix_len:], seen_in_edited, partial_phrase)
    return _bottom_k_signature(seen, n_hashes), _bottom_k_signature(
        seen_in_edited, n_hashes
    )


def estimate_jaccard(left: str, right: str, n_hashes: int = N_HASHES) -> float:
    """Estimate Jaccard similarity as the fraction of the union's bottom-k hashes present in both signatures.

    Return 1 if both signatures are empty.
    """
    merged = np.sort(
        np.frombuffer(bytes.fromhex(left + right), ">u4").astype(np.uint32)
    )
    run_offsets = np.append(
        np.flatnonzero(_first_occurrence_mask(merged)), len(merged)
    )[: n_hashes + 1]
    sketch_size = len(run_offsets) - 1
    return float(run_offsets[-1] - sketch_size) / sketch_size if sketch_size else 1.0


def fingerprint(text_column: str, n_hashes: int = N_HASHES) -> Column:
    """Compute the :func:`signature` of each full UTF-8 text. Null or empty text yields an empty signature."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [signature(text.as_buffer().to_pybytes(), n_hashes) for text in texts],
            pa.string(),
        )

    return make_arrow_udf(compute_signatures, "string")(sanitize_text(text_column))


def fingerprint_similarity(
    left: Column | str, right: Column | str, n_hashes: int = N_HASHES
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two fingerprints' phrase sets. Return null if either is null."""

    def compute_similarities(
        left_signatures: pa.Array, right_signatures: pa.Array
    ) -> pa.Array:
        pairs = zip(
            left_signatures.to_pylist(), right_signatures.to_pylist(), strict=True
        )
        return pa.array(
            [
                None if None in pair else estimate_jaccard(*pair, n_hashes)
                for pair in pairs
            ],
            pa.float64(),
        )

    return make_arrow_udf(compute_similarities, "double")(left, right)


def fingerprint_documents(docs: DataFrame, n_hashes: int = N_HASHES) -> DataFrame:
    """Return the doc_id and :func:`fingerprint` of every row, including duplicates and rows with a null ID.

    Other columns are ignored, and empty input produces empty output. Time and memory are proportional to text length.
    """
    return docs.select("doc_id", fingerprint("text", n_hashes).alias("fingerprint"))


def compare_edits(df: DataFrame, n_hashes: int = N_HASHES) -> DataFrame:
    """Compare each ``text`` with its ``edited`` version and, as a baseline, with the previous row's text.

    The two text columns are replaced by ``fingerprint``, ``edited_fingerprint`` and the similarities ``near_edited``
    and ``near_previous``, overwriting any columns with those names. There is no shuffle, so input order determines the
    previous row, and ``near_previous`` is null for the first row of each partition. Null text is treated as empty.
    """
    added_schema = StructType.fromDDL(_COMPARISON_SCHEMA)
    passthrough_schema = df.drop("text", "edited", *added_schema.names).schema

    def compare_batches(batches: Batches) -> Iterator[list]:
        prev_sig = None
        for chunk in chunks(batches):
            results = []
            for versions in zip(chunk["text"], chunk["edited"], strict=True):
                text_sig, edited_sig = edit_signatures(
                    *(text.as_buffer().to_pybytes() for text in versions), n_hashes
                )
                prev_similarity = (
                    None
                    if prev_sig is None
                    else estimate_jaccard(text_sig, prev_sig, n_hashes)
                )
                results.append(
                    (
                        text_sig,
                        edited_sig,
                        estimate_jaccard(text_sig, edited_sig, n_hashes),
                        prev_similarity,
                    )
                )
                prev_sig = text_sig
            yield [
                *chunk.select(passthrough_schema.names).columns,
                *zip(*results, strict=True),
            ]

    sanitized_df = df.withColumns(
        {name: sanitize_text(name) for name in ("text", "edited")}
    )
    return map_batches(
        sanitized_df, compare_batches, StructType([*passthrough_schema, *added_schema])
    )
