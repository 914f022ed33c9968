"""Test approximate and predictive jobs against exact values and held-out data."""

import math
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import explode, lit, sequence

from lakemirror import Export
from lakemirror.jobs import catalog, catalog_sql
from lakemirror.reports import load, similarity, type_model
from tests.support.rows import (
    NOON,
    assert_rows,
    columns,
    event,
    make_dataframe,
    run_sql,
    table,
)


def assert_quantiles(estimates, values, tolerance):
    assert list(estimates.values()) == sorted(estimates.values())
    for probability, estimate in estimates.items():
        assert estimate in values
        assert sum(value < estimate for value in values) <= (
            probability + tolerance
        ) * len(values)
        assert sum(value <= estimate for value in values) >= (
            probability - tolerance
        ) * len(values)


def test_partition_key_cardinality(spark, lake):
    exact_counts = {
        row[:4]: row[4] for row in run_sql(lake, catalog_sql.EXACT_KEY_CARDINALITY)[1]
    }
    rows = catalog.partition_key_cardinality(spark, lake).collect()
    assert_rows([row[:4] for row in rows], exact_counts)
    for row in rows:
        assert row.approx_values == pytest.approx(exact_counts[row[:4]], rel=0.05)


def daily_events(spark, daily_counts):
    event_times = [
        NOON + timedelta(days=day)
        for day, n in enumerate(daily_counts)
        for _ in range(n)
    ]
    return make_dataframe(
        spark,
        "catalog_events",
        *(
            event(seq, "insert", event_time=time)
            for seq, time in enumerate(event_times)
        ),
    )


def test_forecast_follows_trend_without_leaking_holdout_data(spark):
    rising_counts = list(range(1, 61))
    low_load_df, high_load_df = (
        load.forecast_event_load(daily_events(spark, rising_counts + [n] * 14))
        for n in (1, 90)
    )
    assert_rows(low_load_df.drop("actual"), high_load_df.drop("actual"))
    assert low_load_df.first().predicted > sum(rising_counts) / len(rising_counts) + 5


@pytest.mark.parametrize("loads", [[], [3] * 14])
def test_forecast_is_empty_without_training_data(spark, loads):
    assert load.forecast_event_load(daily_events(spark, loads)).isEmpty()


def test_suggested_types_beat_majority_class_baseline(spark, sample_lake):
    families = type_model.declared_families(
        Export(spark, sample_lake)["catalog_tables"]
    ).collect()
    majority_family = Counter(
        row.family for row in families if row.table_id % 5
    ).most_common(1)[0][0]
    rows = catalog.suggest_column_types(spark, sample_lake).collect()

    assert_rows(
        [row[:3] for row in rows], [row for row in families if row.table_id % 5 == 0]
    )
    assert len({(row.column_name, row.predicted_family) for row in rows}) == len(
        {row.column_name for row in rows}
    )
    gain = sum(
        (row.actual_family == row.predicted_family)
        - (row.actual_family == majority_family)
        for row in rows
    )
    assert gain / len(rows) >= 0.25


def test_type_model_generalises_across_naming_styles_and_falls_back_to_majority_class(
    spark,
):
    training_cols = columns(
        paid_at="TIMESTAMP",
        sent_at="timestamp",
        a="char(1)",
        b="string",
        c="varchar",
        fee="decimal(9,2)",
    )
    model = type_model.train_type_model(
        type_model.declared_families(
            make_dataframe(spark, "catalog_tables", table(cols=training_cols))
        )
    )
    names_df = spark.createDataFrame(
        [("shippedAt",), ("SEEN_AT_2",), ("zzz",), ("",)], "column_name string"
    )
    assert_rows(
        type_model.predict_families(names_df, model).drop("reliability"),
        [
            ("shippedAt", "timestamp"),
            ("SEEN_AT_2", "timestamp"),
            ("zzz", "text"),
            ("", "text"),
        ],
    )


@pytest.mark.parametrize("least", [Fraction(4, 5), Fraction(3, 5), Fraction(1)])
def test_similar_schemas_match_brute_force_jaccard(spark, least):
    subsets = [
        set(names)
        for size in (4, 5, 6, 7, 8, 9, 9)
        for names in combinations("abcdefghi", size)
    ]
    tables = [
        table(f"t{i}", i, cols=columns(**dict.fromkeys(names, "int")))
        for i, names in enumerate(subsets)
    ]
    expected = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(subsets), 2)
        if len(a) >= 5 and Fraction(len(a & b), len(a | b)) >= least
    ]
    assert_rows(
        similarity.find_similar_schemas(
            make_dataframe(spark, "catalog_tables", *tables), least
        ),
        expected,
    )


def test_many_identical_schemas_yield_all_pairs_and_one_family(spark):
    n = 2500
    duplicates_df = make_dataframe(
        spark, "catalog_tables", table(cols=columns(**dict.fromkeys("abcde", "int")))
    )
    duplicates_df = duplicates_df.withColumn(
        "table_id", explode(sequence(lit(1), lit(n)))
    )
    assert (
        similarity.find_similar_schemas(duplicates_df)
        .filter("table_a < table_b")
        .distinct()
        .count()
        == n * (n - 1) // 2
    )
    assert_rows(
        similarity.find_schema_families(duplicates_df)
        .groupBy("family_id", "family_size")
        .count(),
        [(1, n, n)],
    )


def test_near_duplicate_schemas_form_one_family_without_comparing_all_pairs(
    spark, monkeypatch
):
    original_similar = similarity._similar
    pair_counts = []

    def spy_similar(candidates_df, *args):
        pair_counts.append(candidates_df.select("a", "b").distinct().count())
        return original_similar(candidates_df, *args)

    monkeypatch.setattr(similarity, "_similar", spy_similar)
    shared_cols = {f"c{n}": "int" for n in range(20)}
    tables = [
        table(f"t{n}", n, cols=columns(**shared_cols, **{f"own{n}": "int"}))
        for n in range(3000)
    ]
    families_df = similarity.find_schema_families(
        make_dataframe(spark, "catalog_tables", *tables)
    )
    assert_rows(families_df.select("family_id", "family_size").distinct(), [(0, 3000)])
    assert sum(pair_counts) < 3000
