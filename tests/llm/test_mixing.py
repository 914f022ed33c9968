from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from lakemirror.llm import jobs
from lakemirror.llm.mixing import Inventory, compute_capped_targets, mix_sources
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    words_of,
    write_corpus,
)
from tests.support.rows import assert_rows

BLOCK = 16
ROWS = [
    {
        "doc_id": n,
        "text": generate_text(n, n % 23),
        "source": ["hot", "hot", "b", None][n % 4],
    }
    for n in range(400)
]
TARGETS = {"hot": 1000.4, "b": 2500, None: 500}


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(Inventory.of(documents(spark, ROWS)), TARGETS, BLOCK)


@pytest.fixture(scope="module")
def spans(mix):
    return mix.spans.orderBy("slot", "offset").collect()


def test_capped_targets_redistribute_excess_without_exceeding_caps():
    sizes = {"a": 10, "b": 45, "c": 1000, "d": 5, None: 0}
    weights = {"a": 2, "b": 1, "c": 1, None: 3}
    assert compute_capped_targets(sizes, weights, 300, 2) == {
        "a": 20,
        "b": 90,
        "c": 190,
        "d": 0,
        None: 0,
    }
    assert compute_capped_targets(sizes, weights, 10**6, 2) == {
        "a": 20,
        "b": 90,
        "c": 2000,
        "d": 0,
        None: 0,
    }


def test_blocks_are_fixed_size_contiguous_and_single_source(spans):
    blocks = defaultdict(list)
    for span in spans:
        assert span.offset == sum(prev_span.length for prev_span in blocks[span.slot])
        blocks[span.slot].append(span)
    assert all(len({span.source for span in block}) == 1 for block in blocks.values())
    sizes = Counter(
        (block[0].source, sum(span.length for span in block))
        for block in blocks.values()
    )
    assert sizes == {
        ("hot", 16): 62,
        ("hot", 8): 1,
        ("b", 16): 156,
        ("b", 4): 1,
        (None, 16): 31,
        (None, 4): 1,
    }


def test_every_mix_prefix_approximates_target_weights(spans):
    counts = Counter()
    for span in (span for span in spans if span.offset == 0):
        counts[span.source] += 1
        assert all(
            abs(counts[source] - counts.total() * target / 4000) < 3
            for source, target in TARGETS.items()
        )


def test_slot_assignment_matches_reference_van_der_corput_schedule(spark, mix):
    sources = [
        source
        for source in ("b", "hot", None)
        for _ in range(0, round(TARGETS[source]), BLOCK)
    ]
    points = {slot: int(f"{slot:08b}"[::-1], 2) for slot in range(256)}
    doc_epochs = spark.range(len(ROWS)).selectExpr(
        "id", "explode(array(0L, 1L, 2L)) epoch"
    )
    shuffled = [
        ROWS[row.id]
        for row in doc_epochs.orderBy(
            "epoch", xxhash64("id", "epoch", lit(0))
        ).collect()
    ]
    expected = {row["doc_id"]: [] for row in ROWS}
    for source, target in TARGETS.items():
        slots = [
            slot
            for slot, point in points.items()
            if point < len(sources) and sources[point] == source
        ]
        word_doc_ids = [
            row["doc_id"]
            for row in shuffled
            if row["source"] == source
            for _ in words_of(row["text"])
        ]
        for position, doc_id in enumerate(word_doc_ids[: round(target)]):
            expected[doc_id].append(slots[position // BLOCK])
    usage = mix.usage().select("doc_id", "taken", "slots")
    assert_rows(
        usage,
        [
            (doc_id, len(slots), sorted(set(slots)))
            for doc_id, slots in expected.items()
        ],
    )


def test_words_are_not_repeated_until_source_is_exhausted(spans):
    counts = Counter(
        (span.doc_id, span.start + n) for span in spans for n in range(span.length)
    )
    for source, expected in {"hot": {0, 1}, "b": {2, 3}, None: {0, 1}}.items():
        rows = [row for row in ROWS if row["source"] == source]
        assert {
            counts[row["doc_id"], n]
            for row in rows
            for n in range(len(words_of(row["text"])))
        } == expected


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix, as_if_large):
    inventory = Inventory.of(documents(spark, ROWS[::-1]).repartition(5))
    assert_rows(
        mix_sources(inventory, TARGETS, BLOCK).spans.drop("row_id"),
        mix.spans.drop("row_id"),
    )
    assert (
        not mix_sources(inventory, TARGETS, BLOCK, seed=1)
        .spans.join(mix.spans, "doc_id", "left_anti")
        .isEmpty()
    )


def test_whole_document_mix_is_within_one_document_of_targets(spark, mix):
    docs = documents(spark, ROWS)
    mixed = mix.documents(docs)
    word_counts = Counter()
    for row in mixed.collect():
        word_counts[row.source] += len(words_of(row.text))
    assert mixed.columns == docs.columns
    assert all(
        abs(word_counts[source] - target) <= 12 for source, target in TARGETS.items()
    )


def test_usage_includes_all_edge_case_rows(spark, tmp_path):
    usage = jobs.source_mix(spark, write_corpus(tmp_path, EDGE_CASE_ROWS)).collect()
    assert_rows(
        [row[:2] for row in usage],
        [(row.get("doc_id"), len(words_of(row.get("text")))) for row in EDGE_CASE_ROWS],
    )
    assert all(row.taken <= 2 * row.size for row in usage)
    total = 1.5 * sum(row.size for row in usage)
    assert {row.source: row.target for row in usage} == {"a": 28, None: total - 28}
    assert sum(row.taken for row in usage) == pytest.approx(total, abs=0.5)


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert jobs.source_mix(spark, write_corpus(tmp_path, [])).isEmpty()
