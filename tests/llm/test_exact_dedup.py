import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakemirror.llm import jobs, jobs_sql, tables
from lakemirror.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    arrow_documents,
    documents,
    make_document_rows,
    write_corpus,
)
from tests.support.rows import assert_matches_sql, assert_rows


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for row in rows:
        ids_by_text[(row.get("text") or "").encode().lower()].append(row.get("doc_id"))
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text).hexdigest()


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "new files [1] 100%"
    folder.mkdir()
    return folder


def write_source_batch(source, rows):
    pq.write_table(
        arrow_documents(rows), source / f"{len(list(source.iterdir()))}.parquet"
    )


def test_job_matches_reference_sql(spark, sample_lake):
    assert_matches_sql(
        jobs.exact_duplicates(spark, sample_lake),
        sample_lake,
        jobs_sql.EXACT_DUPLICATES,
    )


def test_edge_case_rows_match_brute_force(spark, tmp_path):
    assert_rows(
        jobs.exact_duplicates(spark, write_corpus(tmp_path, EDGE_CASE_ROWS)),
        brute_force(EDGE_CASE_ROWS),
    )


def test_hash_collisions_do_not_merge_distinct_texts_across_restarts(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    rows = make_document_rows(f"{'Tt'[n % 2]}ext {n % 41}" for n in range(150))
    for end in (50, 150):
        write_source_batch(source, rows[50:] if end == 150 else rows[:50])
        deduplicator = ExactDeduplicator(
            spark, str(source), str(tmp_path / "state"), key_digits=1
        ).catch_up()
        assert_rows(deduplicator.decisions(), brute_force(rows[:end]))
    assert list((tmp_path / "state").rglob("*.sst")), "the state is on disk"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_incremental_batch_reads_only_matching_row_groups(spark, source, tmp_path):
    rows = make_document_rows(f"text {n}" for n in range(100))
    first_file = source / "0.parquet"
    pq.write_table(arrow_documents(rows), first_file, row_group_size=10)
    deduplicator = ExactDeduplicator(
        spark, str(source), str(tmp_path / "state")
    ).catch_up()

    # Corrupt the text column in all non-matching row groups so that reading any of them would fail.
    metadata = pq.read_metadata(first_file)
    with first_file.open("r+b") as file:
        for group in set(range(10)) - {3, 7}:
            text_column = metadata.row_group(group).column(1)
            file.seek(text_column.dictionary_page_offset)
            file.write(b"\xff" * text_column.total_compressed_size)
    new_rows = [
        {"doc_id": 100 + n, "text": text}
        for n, text in enumerate(["TEXT 30", "text 79", "text 79", "new"])
    ]
    write_source_batch(source, new_rows)
    assert_rows(deduplicator.catch_up().decisions(), brute_force(rows + new_rows))


def test_mid_batch_crash_does_not_lose_or_duplicate_rows(spark, source, tmp_path):
    class CrashingDeduplicator(ExactDeduplicator):
        def _record(self, batch, batch_id):
            super()._record(batch, batch_id)
            raise InterruptedError

    rows = make_document_rows(["a", "b", "A", "c"])
    write_source_batch(source, rows)
    with pytest.raises(StreamingQueryException):
        CrashingDeduplicator(spark, str(source), str(tmp_path / "state")).catch_up()
    restarted = ExactDeduplicator(
        spark, str(source), str(tmp_path / "state")
    ).catch_up()
    assert_rows(restarted.decisions(), brute_force(rows))


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "key"),
        [(row[0], "extra") for row in brute_force(EDGE_CASE_ROWS) if row[3]],
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert jobs.exact_duplicates(spark, write_corpus(tmp_path, [])).isEmpty()
