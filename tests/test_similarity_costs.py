"""Tests for how the cost of schema comparison scales with catalog size."""

import random
from itertools import combinations

from lakemirror.reports import similarity
from tests.support.rows import assert_rows, columns, make_dataframe, table


def make_catalog(spark, signatures):
    tables = (
        table(f"t{n}", n, cols=columns(**dict.fromkeys(names, "int")))
        for n, names in enumerate(signatures)
    )
    return make_dataframe(spark, "catalog_tables", *tables)


def test_wide_tables_with_incidental_column_overlap_are_pruned_from_candidates(
    spark, monkeypatch
):
    original_similar = similarity._similar
    pair_counts = []

    def similar_spy(candidates_df, *args):
        pair_counts.append(candidates_df.select("a", "b").distinct().count())
        return original_similar(candidates_df, *args)

    monkeypatch.setattr(similarity, "_similar", similar_spy)
    signatures = [
        random.Random(n).sample([f"c{i}" for i in range(600)], 150) for n in range(40)
    ]
    signatures += [signatures[0][:120], signatures[1][:119]]
    expected = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(map(set, signatures)), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert expected == [(0, 40, 0.8)]
    assert_rows(
        similarity.find_similar_schemas(make_catalog(spark, signatures)), expected
    )
    assert sum(pair_counts) < 5


def test_find_schema_families_does_not_broadcast_catalog(spark, monkeypatch):
    original_materialize = similarity.materialize
    plans = []

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialized_df

    monkeypatch.setattr(similarity, "materialize", materialize_spy)
    families_df = materialize_spy(
        similarity.find_schema_families(
            make_catalog(spark, ["abcde", "abcdef", "vwxyz"])
        )
    )
    assert_rows(families_df.select("table_id", "family_id"), [(0, 0), (1, 0)])
    assert not any("BroadcastExchange" in plan for plan in plans)
