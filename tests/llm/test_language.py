"""Tests for language identification. The unit tests use two synthetic languages."""

import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from lakemirror.llm import jobs, ragged
from lakemirror.llm.crf import forward_backward
from lakemirror.llm.language import LanguageIdentifier
from lakemirror.llm.words import split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    words_of,
    write_corpus,
)
from tests.support.rows import assert_rows

SYLLABLES = {
    "aa": "ba de ki lo mu na pe ri so tu".split(),
    "zz": "schw ört ung zig eck pfl äh rst".split(),
}
TRAINING = [
    {
        "doc_id": n,
        "lang": lang,
        "text": f"ok {generate_text(n, 30, syllables)} ok {generate_text(-n, 30, syllables)}",
    }
    for n in range(40)
    for lang, syllables in SYLLABLES.items()
]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        {"text": "no language"},
        {"lang": "xx"},
        {"lang": "yy", "text": "12 34"},
    ]
    return LanguageIdentifier.train(
        documents(spark, TRAINING + invalid_rows), n_steps=60
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 2, 2, 7, 8, 11])
    potentials = rng.random((11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise(bounds):
        weights = {
            labels: potentials[range(start, end), labels].prod()
            * np.exp(sum(transitions[label_pair] for label_pair in pairwise(labels)))
            for labels in product(range(3), repeat=end - start)
            if labels
        }
        for labels, weight in weights.items():
            marginals[range(start, end), labels] += weight / sum(weights.values())
            for label_pair in pairwise(labels):
                transition_counts[label_pair] += weight / sum(weights.values())
    for actual, expected in zip(
        forward_backward(potentials, transitions, bounds),
        (marginals, transition_counts),
        strict=True,
    ):
        assert actual == pytest.approx(expected)


def reference_features(word):
    stripped = word.strip(string.punctuation.encode())
    families = [ragged.hash_strings(pa.array([stripped])).tolist()]
    for size in range(1, 6):
        ngrams = [
            int.from_bytes(stripped[start : start + size])
            for start in range(len(stripped) - size + 1)
        ]
        families += (
            [ngrams[:1], ngrams[-1:], ngrams]
            if size <= 3
            else [ngrams[:1], ngrams[-1:]]
        )
    return [
        (key * 64 + n) * 0x9E3779B97F4A7C15 % 2**64 >> 46
        for n, keys in enumerate(families)
        for key in keys
    ]


def labelling_probabilities(crf, words):
    """Return the probability of every possible label sequence for ``words``."""
    scores = [
        crf.weights[:, reference_features(word)].sum(axis=1, dtype=float)
        for word in words
    ]
    weights = {
        labels: np.exp(
            sum(map(np.take, scores, labels))
            + sum(crf.transitions[pair] for pair in pairwise(labels))
        )
        for labels in product(range(len(crf.transitions)), repeat=len(words))
    }
    return {
        labels: weight / sum(weights.values()) for labels, weight in weights.items()
    }


def test_predictions_match_brute_force(spark, identifier):
    texts = [
        "ok",
        "(Bade) 42 ok schwört, ungzig!",
        "漢字 q x",
        "kilo ok pfläh -- ok munape riso",
    ]
    expected = []
    for text in texts:
        words = [
            word for word in words_of(text) if any(map(str.isalpha, word.decode()))
        ]
        sequence_probs = labelling_probabilities(identifier.crf, words).items()
        lang_scores = sum(
            prob * np.bincount(labels, minlength=2) for labels, prob in sequence_probs
        ) / len(words)
        expected.append(
            (
                identifier.languages[lang_scores.argmax()],
                pytest.approx(lang_scores.max(), abs=1e-4),
            )
        )
    predictions = sorted(
        identifier.predict(documents(spark, make_document_rows(texts))).collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == expected


def test_gradients_are_observed_minus_expected_counts(identifier):
    text = "bade ok örtung ok"
    true_labels = (1, 1, 0, 1)
    crf = identifier.crf
    feature_grad = np.zeros(crf.weights.shape)
    transition_grad = np.zeros(crf.transitions.shape)
    for labels, prob in labelling_probabilities(crf, words_of(text)).items():
        for word, label in zip(words_of(text), labels, strict=True):
            np.add.at(
                feature_grad[label],
                reference_features(word),
                (labels == true_labels) - prob,
            )
        for label_pair in pairwise(labels):
            transition_grad[label_pair] += (labels == true_labels) - prob
    gradients = crf.gradients(split_words(pa.array([text])), np.array(true_labels))
    for actual, expected in zip(
        gradients, (feature_grad, transition_grad), strict=True
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-4)


def test_detects_code_switching_and_labels_shared_words_by_context(spark, identifier):
    aa_text = f"{generate_text(1, 4, SYLLABLES['aa'])} ok {generate_text(2, 4, SYLLABLES['aa'])}"
    zz_text = f"{generate_text(3, 13, SYLLABLES['zz'])} ok {generate_text(4, 13, SYLLABLES['zz'])}"
    prediction = identifier.predict(
        documents(spark, make_document_rows([f"{aa_text} -- 42 {zz_text}"]))
    ).first()
    assert (prediction.lang_pred, prediction.spans) == (
        "zz",
        [("aa", 0, 9), ("zz", 11, 27)],
    )
    assert prediction.score == pytest.approx(0.75, abs=0.02)
    assert (identifier.crf.transitions.argmax(axis=1) == [0, 1]).all()


def test_training_is_independent_of_doc_id_source_and_row_order(spark, identifier):
    modified_rows = [
        row | {"doc_id": None, "source": row["lang"]} for row in TRAINING[::-1]
    ]
    retrained = LanguageIdentifier.train(documents(spark, modified_rows), n_steps=60)
    assert retrained.languages == identifier.languages == ("aa", "zz")
    assert np.array_equal(retrained.crf.weights, identifier.crf.weights)


def test_training_covers_every_section_of_long_documents(spark):
    syllable_sets = [
        [f"{consonant}{vowel}" for vowel in "aeiou"] for consonant in "bcdfghklmnpr"
    ]
    rows = [
        {
            "lang": lang,
            "text": " ".join(
                generate_text(0, 1000, syllables) for syllables in syllable_sets[n::2]
            ),
        }
        for n, lang in enumerate(SYLLABLES)
    ]
    identifier = LanguageIdentifier.train(documents(spark, rows), n_steps=60)
    assert (
        identifier.label(
            pa.array([generate_text(1, 20, syllables) for syllables in syllable_sets])
        )[0].tolist()
        == [*SYLLABLES] * 6
    )


def test_predict_handles_edge_case_rows(spark, identifier):
    actual = identifier.predict(documents(spark, EDGE_CASE_ROWS)).collect()
    expected = [
        (row.get("doc_id"), not any(map(str.isalpha, row.get("text") or "")))
        for row in EDGE_CASE_ROWS
    ]
    assert_rows([(row.doc_id, row.lang_pred == "und") for row in actual], expected)
    assert all(
        (
            (row.score, row.spans) == (0, [])
            if row.lang_pred == "und"
            else 0.5 <= row.score <= 1
        )
        for row in actual
    )


def test_job_handles_unlabelled_and_empty_input(spark, tmp_path):
    unlabelled = jobs.document_languages(
        spark, write_corpus(tmp_path, make_document_rows(["some text"]))
    )
    assert_rows(unlabelled.select("lang_pred", "score"), [("und", 0.0)])
    assert jobs.document_languages(spark, write_corpus(tmp_path, [])).isEmpty()


def test_held_out_accuracy(spark, sample_lake):
    docs = spark.read.parquet(f"{sample_lake}/documents.parquet")
    held_out = (
        jobs.document_languages(spark, sample_lake)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert held_out.agg(avg(expr("int(lang_pred = lang)"))).first()[0] > 0.98
