"""Test hard negative mining against a brute-force reference that sorts all pairs."""

import math
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from lakemirror.llm import jobs
from lakemirror.llm.hard_negatives import (
    MiningConfig,
    mine_hard_negatives,
    pack_key,
    sweep,
    unpack_key,
)
from tests.support.rows import assert_rows

LONGS = st.integers(-(2**63), 2**63 - 1)


def brute_force(rows, anchor_stride, config=MiningConfig()):
    valid_rows = sorted(
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    )
    by_id = {vec_id: (label, vector) for vec_id, label, vector in valid_rows}
    for anchor, (label, vector) in by_id.items():
        if anchor % anchor_stride == 0:
            scores = {
                other: sum(a * b for a, b in zip(vector, by_id[other][1]))
                for other in by_id
                if other != anchor
            }
            ranked = sorted(scores, key=lambda other: (-scores[other], other))
            for positive in [other for other in ranked if by_id[other][0] == label][
                : config.n_positives
            ]:
                lower, upper = (
                    config.least_percent * scores[positive],
                    config.most_percent * scores[positive],
                )
                candidates = [
                    n
                    for n in ranked
                    if by_id[n][0] != label and lower <= 100 * scores[n] <= upper
                ]
                for rank, negative in enumerate(
                    candidates[: config.n_negatives], start=1
                ):
                    yield anchor, positive, rank, negative, scores[positive], scores[
                        negative
                    ]


def run_mining(spark, rows, anchor_stride, **options):
    vectors = spark.createDataFrame(
        rows, "vec_id long, label int, embedding array<double>"
    )
    extra_columns = dict.fromkeys(
        ["id", "vector", "is_anchor", "score", "tile", "rank"], lit("extra")
    )
    return mine_hard_negatives(
        vectors.withColumns(extra_columns),
        col("vec_id") % anchor_stride == 0,
        **options,
    )


def test_job_triplets_match_brute_force(spark, sample_lake):
    table = pq.read_table(f"{sample_lake}/embeddings.parquet")
    expected = list(
        brute_force(
            zip(
                *(table[name].to_pylist() for name in ("vec_id", "label", "embedding"))
            ),
            50,
        )
    )
    assert len(expected) > 100
    assert_rows(jobs.hard_negatives(spark, sample_lake), expected)


@pytest.mark.parametrize("mining", [MiningConfig(), MiningConfig(40, 2, 0, 100)])
def test_handles_ties_and_edge_cases_across_many_tiles(spark, mining):
    rng = random.Random(4)
    rows = [
        (n, rng.choice([0, 0, 1, 2]), [rng.randint(-2, 2) / 256 for _ in range(3)])
        for n in range(-40, 60)
    ]
    rows += [
        rows[0],
        (3, 7, [0.01]),
        (None, 0, [1.0]),
        (63, None, [1.0]),
        (66, 0, None),
        (69, 0, [1.0, None]),
    ]
    rows += [
        (72, 0, [math.nan]),
        (75, 1, [-math.inf]),
        (78, 1, []),
        (81, 1, [0.01] * 4),
        (84, 9, [0.5]),
    ]
    expected = list(brute_force(rows, 3, mining))
    assert any(
        score == 0 and negative < positive
        for _, positive, _, negative, score, _ in expected
    )
    assert_rows(run_mining(spark, rows, 3, mining=mining, tile_bytes=1000), expected)


def test_scores_are_exact_within_int64_and_raise_on_overflow(spark):
    large = (2**31 + 1) / 256
    rows = [
        (0, 0, [large, 1 / 256]),
        (1, 0, [large, 2 / 256]),
        (3, 1, [large * 0.75, 1 / 256]),
    ]
    assert_rows(run_mining(spark, rows, 2), brute_force(rows, 2))
    with pytest.raises(PySparkException, match="OverflowError"):
        run_mining(spark, [(0, 0, [1e12]), (1, 0, [1e12])], 2).collect()


@pytest.mark.parametrize("rows", [[], [(0, 0, [1.0])], [(1, 0, [1.0]), (3, 1, [0.7])]])
def test_returns_no_triplets_without_rows_positives_or_anchors(spark, rows):
    assert run_mining(spark, rows, 2).collect() == []


@given(st.lists(st.tuples(LONGS, LONGS, LONGS)))
def test_keys_sort_by_anchor_descending_score_and_id(pairs):
    sorted_pairs = [
        unpack_key(key) for key in sorted(pack_key(*pair) for pair in pairs)
    ]
    assert sorted_pairs == sorted(pairs, key=lambda pair: (pair[0], -pair[1], pair[2]))


@given(st.lists(st.tuples(st.booleans(), st.integers(-3, 12)), max_size=30))
def test_sweep_matches_brute_force_on_unpruned_pairs(candidates):
    rows = [
        (0, True, [1 / 256]),
        *(
            (n, same_label, [score / 256])
            for n, (same_label, score) in enumerate(candidates, start=1)
        ),
    ]
    pairs = sorted(
        (pack_key(0, score, n), same_label)
        for n, (same_label, score) in enumerate(candidates, start=1)
    )
    assert_rows(sweep(MiningConfig(), iter(pairs)), brute_force(rows, 100))


def test_config_rejects_upper_bound_above_100_percent():
    with pytest.raises(ValueError, match="percentages"):
        MiningConfig(most_percent=120)
