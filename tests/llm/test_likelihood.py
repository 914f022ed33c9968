import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lakemirror.llm import jobs
from lakemirror.llm.lattice import PieceModel
from lakemirror.llm.likelihood import score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    words_of,
    write_corpus,
)

TOY_MODEL = PieceModel.from_weights(
    {
        b" ": 4,
        b" a": 3,
        b"a": 5,
        b"b": 2,
        b"ab": 6,
        b"bab": 1,
        b"aaaa": 1,
        "é".encode(): 2,
    }
)
PIECE_PROBABILITIES = dict(zip(TOY_MODEL.pieces, np.exp(TOY_MODEL.log_probs)))
WORDS = st.lists(st.text("abéz", min_size=1, max_size=7), max_size=5)


def segmentations(data):
    if not data:
        yield ()
    for end in range(1, len(data) + 1):
        if data[:end] in PIECE_PROBABILITIES:
            yield from ((data[:end], *rest) for rest in segmentations(data[end:]))


def weighted_segmentations(word):
    return {
        pieces: math.prod(map(PIECE_PROBABILITIES.get, pieces))
        for pieces in segmentations(b" " + word.encode())
    }


@pytest.fixture(scope="module")
def published():
    return PieceModel.from_sentencepiece(jobs.get_tokenizer_path("piece_bpe_32k.model"))


@given(WORDS)
@settings(deadline=None)
def test_forward_algorithm_sums_over_all_segmentations(words):
    expected = [
        math.log(sum(weighted_segmentations(word).values())) for word in words
    ] + [TOY_MODEL.log_probs[-1]]
    assert TOY_MODEL.log_likelihoods(pa.array([*words, ""])) == pytest.approx(expected)


@given(WORDS)
@settings(deadline=None)
def test_expected_counts_match_brute_force(words):
    expected = Counter()
    for frequency, word in enumerate(words, start=1):
        segmentation_probs = weighted_segmentations(word)
        for pieces, probability in segmentation_probs.items():
            for piece in pieces:
                expected[piece] += (
                    frequency * probability / sum(segmentation_probs.values())
                )
    counts = TOY_MODEL.expected_counts(
        pa.array([*words, ""]), np.arange(1, len(words) + 2)
    )
    assert counts == pytest.approx(
        [*(expected[piece] for piece in TOY_MODEL.pieces), len(words) + 1]
    )


def test_pretrained_vocabulary_is_normalized_and_does_not_underflow(published):
    assert np.exp(published.log_probs).sum() == pytest.approx(1)
    common_score, rare_score, long_score = published.log_likelihoods(
        pa.array(["the", "\U0010fffd", "a" * 5000])
    )
    assert common_score > rare_score > long_score > -math.inf


@pytest.mark.parametrize("max_frequent", [0, 1000])
def test_edge_case_scores_sum_over_tokens_regardless_of_max_frequent(
    spark, max_frequent
):
    rows = [
        (row.get("doc_id"), [*words_of(row.get("text")), b""]) for row in EDGE_CASE_ROWS
    ]
    counts = Counter(
        token for doc_id, tokens in rows if doc_id not in (5, 6) for token in tokens
    )
    expected = [
        (
            *(
                doc_id,
                doc_id in (5, 6),
                len(tokens),
                sum(token in counts for token in tokens),
                n_train_tokens,
            ),
            sum(
                math.log10((counts[token] + 1) / (n_train_tokens + len(counts) + 1))
                for token in tokens
            ),
            TOY_MODEL.log_likelihoods(pa.array(tokens)).sum() / math.log(10),
        )
        for n_train_tokens in [counts.total()]
        for doc_id, tokens in rows
    ]
    scored = score_documents(
        documents(spark, EDGE_CASE_ROWS),
        TOY_MODEL,
        col("doc_id").isin(5, 6),
        0,
        max_frequent,
    ).collect()
    sorted_results = (
        sorted(rows, key=lambda row: str(row[:3])) for rows in (scored, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9)


def test_fitting_favours_in_domain_text_without_leaking_held_out_data(spark, published):
    def compute_scores(held_out, n_iterations):
        docs = documents(
            spark, make_document_rows([generate_text("training", 5000), *held_out])
        )
        scored = score_documents(docs, published, col("doc_id") > 0, n_iterations)
        return [row.score for row in scored.orderBy("doc_id").collect()]

    held_out = [
        generate_text("alike", 300),
        "the quick brown fox jumps over the lazy dog",
    ]
    before = compute_scores(held_out, 0)
    after = compute_scores(held_out, 2)
    assert after[1] > before[1]
    assert after[2] < before[2]
    assert compute_scores([*held_out, "fox " * 5000], 2)[:3] == pytest.approx(after)


def test_handles_empty_training_set_and_empty_input(spark, tmp_path):
    row = score_documents(
        documents(spark, make_document_rows(["ab"])), TOY_MODEL, held_out=lit(True)
    ).first()
    assert row[2:] == pytest.approx(
        (
            2,
            0,
            0,
            0,
            TOY_MODEL.log_likelihoods(pa.array(["ab", ""])).sum() / math.log(10),
        )
    )
    assert jobs.subword_likelihoods(spark, write_corpus(tmp_path, [])).isEmpty()
