"""Tests that operators process a 20 MB document without truncation. The text and its toxic term are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from lakemirror.llm import jobs
from lakemirror.llm.tables import read_corpus_table
from lakemirror.llm.toxicity import ToxicityModel
from tests.llm.corpora import LONG_TEXT, make_document_rows, words_of, write_corpus
from tests.support.rows import assert_rows

PASSAGE = " " + LONG_TEXT
ENDING = " you blockhead"
N_PASSAGES = (20 << 20) // len(PASSAGE) + 1
N_WORDS = N_PASSAGES * len(words_of(PASSAGE))


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write a corpus of two long documents that differ only in their last words."""
    texts = [PASSAGE * N_PASSAGES, PASSAGE * N_PASSAGES + ENDING]
    return write_corpus(
        tmp_path_factory.mktemp("long"),
        make_document_rows(texts, source="a", lang="en"),
    )


@pytest.fixture(scope="module")
def token_ids(ids_of):
    """Return both documents' token IDs without EOS. Tiling is safe because no token crosses a passage boundary."""
    repeated_ids = np.tile(ids_of(PASSAGE)[:-1], N_PASSAGES)
    return [repeated_ids, np.append(repeated_ids, ids_of(ENDING)[:-1])]


def test_mixing_counts_every_word(spark, corpus):
    assert_rows(
        jobs.source_mix(spark, corpus).select("doc_id", "size"),
        [(0, N_WORDS), (1, N_WORDS + 2)],
    )


def test_exact_dedup_keeps_documents_with_different_suffixes(spark, corpus):
    assert_rows(
        jobs.exact_duplicates(spark, corpus).select("doc_id", "kept"),
        [(0, True), (1, True)],
    )


def test_near_dedup_uses_all_shingles(spark, corpus):
    def count_shingles(text):
        words = words_of(text)
        return len({tuple(words[start : start + 5]) for start in range(len(words) - 4)})

    actual = jobs.near_duplicate_groups(spark, corpus).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows(
        actual,
        [
            (0, count_shingles(PASSAGE * 2), 0),
            (1, count_shingles(PASSAGE * 2 + ENDING), 0),
        ],
    )


def test_likelihood_includes_every_word(spark, corpus):
    shorter, longer = sorted(
        jobs.subword_likelihoods(spark, corpus)
        .select("doc_id", "n_tokens", "score")
        .collect()
    )
    assert (shorter.n_tokens, longer.n_tokens) == (N_WORDS + 1, N_WORDS + 3)
    assert -np.inf < longer.score < shorter.score < 0


def test_packs_all_token_ids(spark, corpus, token_ids):
    packed = jobs.packed_pieces(spark, corpus).groupBy("doc_id").agg(F.sum("length"))
    assert_rows(
        packed, [(doc_id, len(ids) + 1) for doc_id, ids in enumerate(token_ids)]
    )


def test_stores_all_token_ids(spark, corpus, token_ids):
    checksums = [
        zlib.crc32(np.append(ids, 2).astype("<u4").tobytes()) for ids in token_ids
    ]
    assert_rows(
        jobs.stored_token_ids(spark, corpus).select("doc_id", "ids_crc32"),
        list(enumerate(checksums)),
    )


def test_detects_toxic_term_at_end_of_document(spark, corpus):
    scored = ToxicityModel.from_lexicon(["blockhead"]).score(
        read_corpus_table(spark, corpus, "documents")
    )
    assert_rows(scored.select("doc_id", size("mentions")), [(0, 0), (1, 1)])
