"""Tests for operators that handle data skew by distributing hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit, spark_partition_id

from lakemirror.operators.graphs import connected_components
from lakemirror.operators.keyed import skew_join, tile_count, tiled_join
from lakemirror.operators.ordered import SlicedWindow
from lakemirror.operators.prefixes import join_enclosing
from tests.support.rows import assert_rows, event


def make_skewed_df(spark, n_rows):
    """Return a DataFrame in which about half of the rows have key 0."""
    return spark.range(0, n_rows, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id % 997) key", "id", "nullif(id % 7, 3) value"
    )


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("include_row", [True, False])
@pytest.mark.parametrize("direction", [asc, desc])
def test_running_aggregates_match_native_window(
    spark, as_if_large, direction, include_row
):
    df = make_skewed_df(spark, 6000)
    measures = {
        "total": (F.sum, col("value")),
        "least": (F.min, F.hash("id")),
        "greatest": (F.max, col("value")),
    }
    window = (
        Window.partitionBy("key")
        .orderBy(direction("id"))
        .rowsBetween(Window.unboundedPreceding, include_row - 1)
    )
    assert_rows(
        SlicedWindow.by(df, ["key"], direction("id"))
        .running(include_row=include_row, **measures)
        .rows,
        df.withColumns(
            {
                name: agg_func(column).over(window)
                for name, (agg_func, column) in measures.items()
            }
        ),
    )


def test_running_aggregates_distribute_hot_key_across_tasks(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "48"})
    counts_df = (
        SlicedWindow.by(make_skewed_df(spark, 48_000), ["key"], "id")
        .running(n=(F.sum, lit(1)))
        .rows
    )
    assert largest_partition_fraction(counts_df.filter("n > 0")) < 0.15


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = make_skewed_df(spark, 200_000)
    max_ids_df = df.groupBy("key").agg(F.max("id").alias("last"))

    def run_join(join_func):
        result_df = (
            join_func(df, max_ids_df, ["key"])
            .groupBy("key")
            .agg(F.sum(expr("last - id")))
        )
        return (
            result_df.collect(),
            "skew=true" in result_df._jdf.queryExecution().executedPlan().toString(),
        )

    (expected, baseline_is_split), (actual, is_split) = run_join(
        type(df).join
    ), run_join(skew_join)
    assert (baseline_is_split, is_split) == (False, True)
    assert_rows(actual, expected)


def test_tiled_join_distributes_large_group_across_tasks(spark, as_if_large):
    def make_join_input(col_name, n_rows):
        tiles = tile_count(lit(4500)).alias("left_tiles"), tile_count(lit(2500)).alias(
            "right_tiles"
        )
        return spark.range(n_rows).select(
            expr("id div 10000 as key"), col("id").alias(col_name), *tiles
        )

    pairs_df = tiled_join(
        make_join_input("a", 4500), make_join_input("b", 2500), ["key"]
    )
    assert pairs_df.selectExpr("count(*)", "sum(a * b)").first()[:] == (
        4500 * 2500,
        sum(range(4500)) * sum(range(2500)),
    )
    assert largest_partition_fraction(pairs_df) < 0.4


def test_join_enclosing_matches_whole_path_segments(spark):
    paths = [
        "s3://b/t/b=1/f",
        "s3://b/t/b=10/f",
        "s3://b/t_old/f",
        "s3://b/t",
        "/f",
        "f",
        "s3://b//t/f",
    ]
    prefixes = ["s3://b/t", "s3://b/t/b=1", "s3://b", "", "S3://b"]
    matched_df = join_enclosing(
        spark.createDataFrame(paths, "string").toDF("path"),
        "path",
        spark.createDataFrame(prefixes, "string").toDF("place"),
    )
    expected = [
        (path, prefix)
        for path in paths
        for prefix in prefixes
        if path.startswith(prefix + "/")
    ]
    assert_rows(matched_df.select("path", "place"), expected)


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    nodes = random.Random(5).sample(range(-1000, 1000), 700)
    chain = nodes[:300]
    star = nodes[300:690]
    cycle = nodes[690:699]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [(nodes[-1], nodes[-1]), *edges[::9]]
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )
