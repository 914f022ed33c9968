"""Tests for operator memory overhead outside the executor's JVM heap. All texts are synthetic."""

import mmap
import platform
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakemirror.llm import ragged, tokens
from lakemirror.llm.batches import CHUNK_BYTES, map_batches
from lakemirror.llm.jobs import build_standard_mix

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bytes_per_batch(spark, n_texts, length):
    texts = spark.range(0, n_texts, 1, 1).selectExpr(
        f"rpad(string(id), {length}, 'x') text"
    )
    sizes = map_batches(
        texts,
        lambda batches: ([[len(ragged.flat_bytes(b["text"])[0])]] for b in batches),
        "n long",
    )
    return [row.n for row in sizes.collect()]


@pytest.mark.parametrize("n_texts, length", [(2000, 10_000), (3, 2 * CHUNK_BYTES)])
def test_batch_size_is_bounded_without_truncating_texts(spark, n_texts, length):
    spark.conf.unset(BATCH_BYTES_SETTING)
    sizes = bytes_per_batch(spark, n_texts, length)
    assert sum(sizes) == n_texts * length
    assert max(sizes) <= CHUNK_BYTES + length


def test_session_batch_size_is_not_overridden(spark, configure):
    configure({BATCH_BYTES_SETTING: "32m"})
    assert bytes_per_batch(spark, 2000, 10_000) == [20_000_000]
    assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="other C libraries can't be asked to release memory",
)
def test_worker_releases_freed_numpy_memory_to_os(spark):
    def measure_rss(batches):
        # The retained arrays fragment the heap, so the allocator would not normally release the freed memory.
        arrays = [np.ones(50_000, np.uint8) for _ in batches for _ in range(2000)]
        pages_before = int(Path("/proc/self/statm").read_text().split()[1])
        arrays = arrays[::100]
        yield [[pages_before * mmap.PAGESIZE]]
        yield [[int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE]]

    before, after = map_batches(
        spark.range(0, 1, 1, 1), measure_rss, "n long"
    ).collect()
    assert before.n - after.n > 80_000_000


def test_mixing_does_not_require_python_rdd_workers(spark, capsys):
    docs = spark.range(30).selectExpr(
        "id doc_id", "'three short words' text", "nullif(string(id % 3), '2') source"
    )
    rows = build_standard_mix(docs).rows
    rows.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
    assert {row.source: row.target for row in rows.collect()} == {
        "0": 60,
        "1": 25,
        None: 50,
    }


def test_encode_does_not_copy_word_cache(encoding, ids_of):
    encoder = tokens._Encoder(Tokenizer.from_file(encoding.path))
    for start in range(0, 200_000, 20_000):
        encoder.encode(
            pa.array([" ".join(f"w{n}" for n in range(start, start + 20_000))])
        )
    text = "Both w7 and w199999 are known, unlike w200000."
    pool = pa.default_memory_pool()
    bytes_with_cache = pool.bytes_allocated()
    total_before = pool.total_bytes_allocated()
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)[:-1]
    allocated = pool.total_bytes_allocated() - total_before
    del encoder
    assert allocated < (bytes_with_cache - pool.bytes_allocated()) / 2
