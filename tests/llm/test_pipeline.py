"""End-to-end tests for the corpus pipeline. The texts and the toxic term are synthetic."""

from collections import Counter

import numpy as np

import corpus_pipeline
from lakemirror.llm.tables import read_corpus_table, saved
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, words_of, write_corpus

CLEAN = [
    {"doc_id": n, "text": generate_text(n, 80), "source": "abc"[n % 3]}
    for n in range(100, 220)
]
TOXIC = [
    {"doc_id": n, "text": f"{generate_text(n, 40)} blockhead", "source": "a"}
    for n in range(300, 320)
]
EXACT_COPY = {"doc_id": 400, "text": generate_text(100, 80).upper(), "source": "b"}
NEAR_COPY = {"doc_id": 401, "text": generate_text(101, 78), "source": "c"}


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ids_of):
    labels = {row["doc_id"]: int(row in TOXIC) for row in CLEAN + TOXIC[:10]}
    corpus = write_corpus(tmp_path, [*CLEAN, *TOXIC, EXACT_COPY, NEAR_COPY], labels)
    docs = read_corpus_table(spark, corpus, "documents")
    results = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = saved(stage(spark, docs, corpus), name)
        results[name] = docs.collect()
    doc_ids = {
        name: sorted(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert doc_ids["toxicity"] == [*range(100, 220), 400, 401]
    assert doc_ids["exact_dedup"] == [*range(101, 220), 400, 401]
    assert doc_ids["near_dedup"] == [*range(101, 220), 400]
    word_counts = Counter()
    for row in results["mixing"]:
        word_counts[row.source] += len(words_of(row.text))
    assert word_counts == {"a": 80 * 80, "b": 33 * 80, "c": 67 * 80}
    assert doc_ids["packing"] == doc_ids["mixing"]
    expected = {row.doc_id: [*ids_of(row.text)[:-1], 1] for row in results["mixing"]}
    assert all(
        np.frombuffer(piece.ids, "<u4").tolist() == expected[piece.doc_id]
        for piece in results["packing"]
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_corpus(tmp_path, EDGE_CASE_ROWS))
    doc_counts = Counter(
        row.doc_id for row in pieces.filter("start = 0").select("doc_id").collect()
    )
    assert (doc_counts[20], doc_counts[0], doc_counts[1], doc_counts[2]) == (2, 0, 0, 0)
    assert {doc_counts[doc_id] for doc_id in (None, 5, 6, 7, 8, 9)} <= {1, 2}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
