import shutil
import zlib
from unittest.mock import Mock

import numpy as np
import pytest
import zstandard
from pyspark.errors import PySparkException

from lakemirror.llm import jobs
from lakemirror.llm.token_store import read_token_store, write_token_store
from lakemirror.llm.tokens import Encoding
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    write_corpus,
)
from tests.support.rows import assert_rows

SHORT_ROWS = make_document_rows(generate_text(seed, 25) for seed in range(1500))


def read_stored_ids(spark, path, predicate=None):
    rows = read_token_store(spark, str(path), predicate).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def shard_bytes(path):
    return sum(shard.stat().st_size for shard in (path / "shards").iterdir())


@pytest.fixture(scope="module")
def store(spark, encoding, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store [1]"
    write_token_store(
        documents(spark, SHORT_ROWS[::-1]), str(path), encoding, dictionary_bytes=8192
    )
    return path


@pytest.fixture
def store_copy(store, tmp_path):
    return shutil.copytree(
        store, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )


def test_round_trips_in_doc_id_order_across_shards(spark, store, ids_of):
    ids = [ids_of(row["text"]) for row in SHORT_ROWS]
    offsets = np.cumsum([0, *map(len, ids)])
    assert read_stored_ids(spark, store) == list(zip(range(len(ids)), offsets, ids))
    assert len(list((store / "shards").iterdir())) > 1


def test_dictionary_improves_compression_of_short_documents(
    spark, store, encoding, tmp_path
):
    write_token_store(
        documents(spark, SHORT_ROWS), str(tmp_path), encoding, sample_docs=0
    )
    assert shard_bytes(store) < 0.8 * shard_bytes(tmp_path)


def test_dictionary_trains_on_whole_documents_within_byte_budget(
    spark, encoding, ids_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        zstandard,
        "train_dictionary",
        train_spy := Mock(wraps=zstandard.train_dictionary),
    )
    texts = [generate_text(seed, 1500) for seed in range(12)] + [
        generate_text("longest", 30_000)
    ]
    id_dtype = "<u2" if encoding.greatest_id() < 1 << 16 else "<u4"
    encoded_docs = [np.array(ids_of(text), id_dtype).tobytes() for text in texts]
    docs = documents(spark, make_document_rows(texts))
    write_token_store(docs, str(tmp_path / "all"), encoding)
    assert sorted(train_spy.call_args.args[1]) == sorted(encoded_docs)
    write_token_store(
        docs,
        str(tmp_path / "some"),
        encoding,
        sample_bytes=sum(map(len, encoded_docs[:-1])) - 1,
    )
    assert len(train_spy.call_args.args[1]) == 11
    assert set(train_spy.call_args.args[1]) < set(encoded_docs[:-1])


def test_filtered_read_skips_other_frames_and_full_read_detects_corruption(
    spark, store_copy, ids_of
):
    first_shard = min((store_copy / "shards").iterdir())
    # Deliberately corrupt the checksum of the shard's last frame.
    first_shard.write_bytes(first_shard.read_bytes()[:-4] + bytes(4))
    (store_copy / "shards" / "00000000-of-a-lost-task.zst").write_bytes(b"half written")
    actual = read_stored_ids(spark, store_copy, "doc_id in (0, 2)")
    assert [ids for _, _, ids in actual] == [
        ids_of(generate_text(n, 25)) for n in (0, 2)
    ]
    with pytest.raises(PySparkException, match="checksum"):
        read_stored_ids(spark, store_copy)


def test_rejects_mismatched_dictionary_and_store_overwrite(spark, store_copy, encoding):
    (store_copy / "dictionary.zdict").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(store_copy))
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(store_copy), encoding)


def test_round_trips_edge_case_rows_and_token_ids_above_uint16(
    spark, encoding, ids_of, tmp_path
):
    write_token_store(
        documents(spark, EDGE_CASE_ROWS),
        str(tmp_path),
        Encoding(encoding.path, end_id=70_000),
    )
    actual = read_stored_ids(spark, tmp_path)
    expected = [
        (row.get("doc_id"), [*ids_of(row.get("text"))[:-1], 70_000])
        for row in EDGE_CASE_ROWS
    ]
    assert_rows([(doc_id, ids) for doc_id, _, ids in actual], expected)
    assert [doc_id for doc_id, _, _ in actual] == [
        None,
        None,
        0,
        1,
        2,
        3,
        3,
        *range(4, 10),
        20,
        20,
    ]
    assert [start for _, start, _ in actual] == np.cumsum(
        [0, *(len(ids) for _, _, ids in actual[:-1])]
    ).tolist()


def test_job_returns_checksums_and_handles_empty_input(spark, tmp_path):
    expected = [(n, n, 1, zlib.crc32(b"\2\0\0\0")) for n in range(2)]
    assert_rows(
        jobs.stored_token_ids(
            spark, write_corpus(tmp_path, make_document_rows([None, ""]))
        ),
        expected,
    )
    assert jobs.stored_token_ids(spark, write_corpus(tmp_path, [])).isEmpty()
