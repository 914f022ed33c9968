import runpy

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakemirror.llm.fingerprints import (
    compare_edits,
    edit_signatures,
    fingerprint_documents,
    fingerprint_similarity,
    extract_phrases,
    estimate_jaccard,
    signature,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
    write_corpus,
)
from tests.support.rows import assert_rows


def reference_phrases(data):
    phrases, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases


def jaccard(left, right):
    left = reference_phrases(left)
    right = reference_phrases(right)
    return len(left & right) / len(left | right) if left | right else 1.0


def test_each_phrase_is_the_shortest_unseen_substring():
    expected = [b"a", b"ab", b"\0", b"\0a", b"abb"]
    assert extract_phrases(b"aab\0\0aabbab") == {
        int.from_bytes(b"\1" + phrase) for phrase in expected
    }


@given(*[st.text("ab\0é", max_size=40).map(str.encode)] * 2)
def test_jaccard_estimate_is_exact_for_small_phrase_sets(left, right):
    assert estimate_jaccard(signature(left), signature(right)) == pytest.approx(
        jaccard(left, right)
    )


@pytest.mark.parametrize("n_shared", [0, 500, 1500, 2000])
def test_jaccard_estimate_is_within_tolerance_for_large_phrase_sets(n_shared):
    left = generate_text(1, 2000).encode()
    right = f"{generate_text(1, n_shared)} {generate_text(2, 2000 - n_shared)}".encode()
    assert estimate_jaccard(signature(left), signature(right)) == pytest.approx(
        jaccard(left, right), abs=0.12
    )


def test_appending_to_long_text_changes_signature():
    assert signature(LONG_TEXT.encode()) != signature(
        f"{LONG_TEXT} {generate_text(3, 9000, 'xyzw')}".encode()
    )


def test_fingerprint_documents_handles_edge_cases_and_empty_input(spark):
    expected = [
        (row.get("doc_id"), signature((row.get("text") or "").encode()))
        for row in EDGE_CASE_ROWS
    ]
    assert_rows(fingerprint_documents(documents(spark, EDGE_CASE_ROWS)), expected)
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_similarity_of_empty_and_null_fingerprints(spark):
    sig = signature(b"some text")
    pairs = spark.createDataFrame(
        [(sig, sig), ("", ""), (sig, ""), (None, sig)], "a string, b string"
    )
    assert [
        row[0] for row in pairs.select(fingerprint_similarity("a", "b")).collect()
    ] == [1, 1, 0, None]


@given(*[st.text("ab\0éè", max_size=40)] * 3)
def test_edit_signatures_with_common_prefix_match_independent_signatures(
    prefix, suffix, edited_suffix
):
    versions = (prefix + suffix).encode(), (prefix + edited_suffix).encode()
    assert edit_signatures(*versions) == tuple(map(signature, versions))


def test_edits_and_previous_rows_are_compared_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [
        (n, *versions, "clash")
        for n, versions in enumerate(
            zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1], strict=True)
        )
    ]
    edits = spark.createDataFrame(
        rows, "doc_id long, text string, edited string, near_edited string"
    ).coalesce(1)
    expected, previous_sig = [], None
    for n, *versions, _ in rows:
        sig, edited_sig = (signature((text or "").encode()) for text in versions)
        expected.append(
            (
                n,
                sig,
                edited_sig,
                estimate_jaccard(sig, edited_sig),
                estimate_jaccard(sig, previous_sig) if n else None,
            )
        )
        previous_sig = sig
    assert_rows(compare_edits(edits), expected)
    assert compare_edits(edits.limit(0)).collect() == []


def test_job_runs_from_cli(spark, tmp_path, monkeypatch):
    corpus_path = write_corpus(tmp_path, make_document_rows(["some text"]))
    output_path = str(tmp_path / "result")
    monkeypatch.setattr(
        "sys.argv",
        ["lakemirror", "document_fingerprints", corpus_path, "--save", output_path],
    )
    runpy.run_module("lakemirror.llm", run_name="__main__")
    assert_rows(spark.read.parquet(output_path), [(0, signature(b"some text"))])


def test_long_phrases_in_repetitive_text_have_bounded_distinct_hashes():
    phrase_hashes = extract_phrases(b"z" * (2000 * 2001 // 2))
    assert (len(phrase_hashes), max(phrase_hashes).bit_length()) == (2000, 61)
