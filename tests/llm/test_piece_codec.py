"""Tests that encoding and decoding match the sentencepiece library."""

import hashlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lakemirror.llm import jobs
from lakemirror.llm.backtracking import BacktrackingTokenizer
from lakemirror.llm.piece_codec import (
    PieceCodec,
    decode_documents,
    encode_documents,
    round_trip,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support.rows import assert_rows

CHARACTERS = " \n\t\r\0.,-=01aeinrst\u2581é漢🙂\U0010ffff\ufffd\ufeff"
PARTS = [*CHARACTERS, "  ", " " * 15, "the", "ing", "<s>", "<unk>", "<0x41>"]
TEXTS = st.one_of(st.text(), st.lists(st.sampled_from(PARTS), max_size=40).map("".join))


@pytest.fixture(scope="module")
def model_path():
    return jobs.get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(model_path)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encode_matches_sentencepiece_on_vocabulary_and_repeated_characters(
    codec, library
):
    texts = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    texts += [
        f"x{character * n}y" for character in " -=*z" for n in (*range(70), 200_001)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 28705])
            | st.integers(0, 300)
            | st.integers(0, 31999)
        )
    )
)
@example([[197, 1, 131], [197, 131, 2], [229, 153, 132]])
def test_decode_matches_sentencepiece(codec, library, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 3)),
    st.text("aaabbb?", max_size=40),
)
def test_backtracking_matches_bpe_merging_for_arbitrary_scores_and_ties(
    merge_scores, text
):
    scores = {"a": 0, "b": 0, **merge_scores}
    tokenizer = BacktrackingTokenizer(dict(enumerate(scores)), list(scores.values()))
    id_to_piece = [*scores, "?"]
    assert [
        id_to_piece[piece_id] for piece_id in tokenizer.cut(text)
    ] == tokenizer.merge(text)


def test_round_trips_edge_case_rows(spark, library, model_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    expected = [
        (row.get("doc_id"), library.encode(text := row.get("text") or ""), text)
        for row in EDGE_CASE_ROWS
    ]
    assert_rows(round_trip(docs, model_path), expected)
    decoded = decode_documents(encode_documents(docs, model_path), model_path)
    assert_rows(decoded, [(doc_id, text) for doc_id, _, text in expected])


def test_round_trips_20mb_document(spark, library, model_path):
    text = " ".join([LONG_TEXT] * 48)
    actual = round_trip(documents(spark, [{"text": text}]), model_path).selectExpr(
        "size(ids)", "sha2(decoded, 256)"
    )
    assert_rows(
        actual,
        [
            (
                48 * len(library.encode(LONG_TEXT)),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        ],
    )


def test_handles_empty_input_and_null_token_ids(spark, model_path):
    assert round_trip(documents(spark, []), model_path).collect() == []
    rows = [(1, None, "extra"), (2, [None, 1, 272], "extra")]
    encoded = spark.createDataFrame(rows, "doc_id int, ids array<long>, text string")
    assert_rows(decode_documents(encoded, model_path), [(1, ""), (2, "the")])


def test_job_digests_match_sentencepiece(spark, sample_lake, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"] or "")
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = pq.read_table(f"{sample_lake}/documents.parquet").to_pylist()
    assert_rows(
        jobs.piece_round_trips(spark, sample_lake), map(build_expected_row, docs)
    )


def test_rejects_out_of_range_ids_and_unsupported_model_types(
    codec, model_path, tmp_path
):
    with pytest.raises(IndexError):
        codec.decode(pa.array([[32000]]))
    # Append a synthetic TrainerSpec that sets the model type to unigram.
    (tmp_path / "other.model").write_bytes(
        Path(model_path).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="doesn't merge"):
        PieceCodec(str(tmp_path / "other.model"))
