from bisect import bisect_left

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lakemirror.llm import ragged, tables, tokens
from lakemirror.llm.batches import chunks, map_texts, sanitize_text
from lakemirror.llm.jobs import get_tokenizer_path
from lakemirror.llm.words import count_words, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, words_of
from tests.support.rows import assert_rows

TRICKY_TEXTS = st.lists(
    st.text(" \n\t\r\x1c\x85\u00a0\u2003\u3000.,'sAé1×漢🙂", max_size=12), max_size=6
)


def encode_to_lists(encoding, texts):
    token_ids, offsets = encoding.encode(pa.array(texts, pa.string()))
    return ragged.to_list_array(token_ids, offsets).to_pylist()


@given(TRICKY_TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    vocabulary, codes, offsets = split_words(sliced)
    expected = [[word.decode() for word in words_of(text)] for text in texts]
    assert ragged.to_list_array(vocabulary.take(codes), offsets).to_pylist() == expected
    assert count_words(sliced).tolist() == list(map(len, expected))


@given(TRICKY_TEXTS)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(encoding, ids_of, texts):
    assert encode_to_lists(encoding, texts) == list(map(ids_of, texts))


def test_cache_eviction_does_not_change_token_ids(encoding, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    for text in [
        *(generate_text(seed, 300) for seed in range(4)),
        *filter(None, EDGE_CASE_TEXTS),
    ]:
        assert encode_to_lists(encoding, [text]) == [ids_of(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["Some  Words, here.", "", "Some  Words, here."]
    expected = [
        [*encoded.ids, 0]
        for encoded in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_to_lists(tokens.Encoding(path, end_id=0), texts) == expected


def test_chunks_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["aaaa", "bbbb", "", "c" * 50, "d"]})
    assert [len(chunk) for chunk in chunks(iter([batch, batch[:0]]), size=8)] == [
        2,
        2,
        1,
    ]


def test_invalid_utf8_is_read_with_replacement_characters(spark):
    df = spark.sql("select string(x'61ff62') text").select(sanitize_text())
    assert_rows(
        map_texts(df, lambda texts: [texts.to_pylist()], "seen string"), [("a\ufffdb",)]
    )


def test_range_boundaries_produce_balanced_buckets(spark):
    df = spark.range(20_000).select((col("id") * col("id")).alias("key"))
    boundaries = tables.compute_range_boundaries(df, col("key"))
    bucketed_rows = df.select(
        "key", tables.count_below(boundaries, "long", col("key"))
    ).collect()
    assert all(bucket == bisect_left(boundaries, key) for key, bucket in bucketed_rows)
    assert np.bincount([bucket for _, bucket in bucketed_rows]).max() < 20_000 / 4


def test_broadcasts_only_tables_within_row_limit(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 3)
    for n_rows, is_broadcast in [(3, True), (4, False)]:
        joined = tables.join_narrow_table(spark.range(10), spark.range(n_rows), ["id"])
        assert (
            "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
        ) == is_broadcast
        assert joined.count() == n_rows
