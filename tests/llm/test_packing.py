import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from lakemirror.llm import jobs, tables
from lakemirror.llm.bin_slack import solve_bounded_subset_sum, minimum_slack_patterns
from lakemirror.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    write_corpus,
)
from tests.support.rows import assert_rows

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4)


def total(counts):
    return sum(length * count for length, count in counts.items())


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def assemble_contiguous_sequences(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += unpack_token_ids(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@given(HISTOGRAMS, st.integers(0, 70))
def test_bounded_subset_sum_is_optimal(available, capacity):
    candidates = (
        dict(zip(available, counts))
        for counts in product(*(range(n + 1) for n in available.values()))
    )
    solution = solve_bounded_subset_sum(available, capacity)
    assert solution <= Counter(available)
    assert total(solution) == max(
        size for size in map(total, candidates) if size <= capacity
    )


@given(HISTOGRAMS)
def test_patterns_pack_each_item_exactly_once(histogram):
    packed = Counter()
    for counts, repeats in minimum_slack_patterns(histogram, 30):
        assert total(counts) <= 30
        packed.update({length: count * repeats for length, count in counts.items()})
    assert packed == Counter(histogram)


def test_patterns_outperform_first_fit_and_scale_to_large_counts():
    scale = 10**12
    patterns = list(minimum_slack_patterns({4: 2 * scale, 3: 4 * scale}, 10))
    assert patterns == [({4: 1, 3: 2}, 2 * scale)]


def test_packs_edge_case_rows_without_truncation(spark, encoding, ids_of):
    pieces = pack_documents(
        documents(spark, EDGE_CASE_ROWS), encoding, capacity=512
    ).collect()
    expected = [
        (row.get("doc_id"), start, len(ids), ids[start : start + 512])
        for row in EDGE_CASE_ROWS
        for ids in [ids_of(row.get("text"))]
        for start in range(0, len(ids), 512)
    ]
    assert_rows(
        [
            (piece.doc_id, piece.start, piece.doc_tokens, unpack_token_ids(piece))
            for piece in pieces
        ],
        expected,
    )
    assert max(map(len, assemble_contiguous_sequences(pieces).values())) == 512


def test_sequences_are_nearly_full_and_independent_of_query_plan(
    spark, encoding, as_if_large, monkeypatch
):
    rows = make_document_rows(
        [generate_text(n, n % 40) for n in range(600)] + ["one hot length"] * 300
    )
    packed = pack_documents(documents(spark, rows), encoding, capacity=128)
    sequences = assemble_contiguous_sequences(packed.collect())
    assert sum(map(len, sequences.values())) > 0.99 * 128 * len(sequences)
    assembled = {
        row.sequence_id: unpack_token_ids(row)
        for row in assemble_sequences(packed, 9, capacity=128).collect()
    }
    assert assembled == {
        sequence_id: ids + [9] * (128 - len(ids))
        for sequence_id, ids in sequences.items()
    }

    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    assert_rows(
        pack_documents(
            documents(spark, rows[::-1]).repartition(5), encoding, capacity=128
        ),
        packed,
    )


def test_job_returns_checksums_and_handles_empty_input(spark, tmp_path):
    expected = [(0, 0, 1, zlib.crc32(b"\1\0\0\0"), 1, 0, 0)]
    assert_rows(
        jobs.packed_pieces(spark, write_corpus(tmp_path, make_document_rows([None]))),
        expected,
    )
    assert jobs.packed_pieces(spark, write_corpus(tmp_path, [])).isEmpty()
