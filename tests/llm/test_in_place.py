import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from lakemirror.llm import in_place
from lakemirror.llm.in_place import fetch_texts, join_without_shuffle
from lakemirror.llm.tables import saved
from lakemirror.storage.filesystem import DIRECT_SCHEMES_SETTING
from tests.support.rows import assert_rows


@pytest.fixture(scope="module")
def wide(spark):
    """Return a three-file table with a skewed join key: a third of the rows share one key, and some keys are null."""
    key_expr = "case when id % 3 = 0 then 0 when id % 10 != 1 then id end as key"
    return saved(
        spark.range(0, 600, 1, 3).selectExpr(
            key_expr, "concat('text ', id) text", "'own' _metadata"
        ),
        "wide",
    )


@pytest.fixture(scope="module")
def narrow(spark):
    return spark.range(0, 900, 4).selectExpr(
        "nullif(id, 8) key", "nullif(int(id % 5), 2) copies"
    )


def assert_matches_join(wide, narrow, how):
    assert_rows(
        join_without_shuffle(wide, narrow, ["key"], how), wide.join(narrow, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_matches_spark_join_without_shuffling_or_copying(
    wide, narrow, how, monkeypatch, capsys
):
    monkeypatch.setattr(in_place, "_STRETCH_BITS", 5)
    monkeypatch.delattr(in_place, "saved")
    joined = join_without_shuffle(wide, narrow, ["key"], how)
    assert_rows(joined, wide.join(narrow, "key", how))
    joined.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_rows_exploded_from_same_source_row_join_independently(
    wide, narrow, as_if_large
):
    assert_matches_join(
        wide.selectExpr("explode(array(key, key, key + 2)) key", "text"),
        narrow,
        "inner",
    )


def test_shuffled_input_is_materialized_before_join(spark, wide, narrow):
    assert not any(
        map(
            in_place._is_parquet_scan,
            [wide.repartition(2), wide.distinct(), spark.range(3)],
        )
    )
    assert_matches_join(wide.repartition(2), narrow, "inner")


def test_join_handles_empty_input_on_either_side(wide, narrow):
    assert_matches_join(wide, narrow.limit(0), "left_anti")
    assert_matches_join(wide.filter("key < 0"), narrow, "inner")


def test_join_works_when_tasks_cannot_access_shared_storage_directly(
    wide, narrow, configure
):
    configure({DIRECT_SCHEMES_SETTING: "s3"})
    assert_matches_join(wide, narrow, "inner")


@pytest.mark.parametrize("schemes", ["file", "s3"])
def test_fetches_texts_by_file_and_row_index(spark, tmp_path, configure, schemes):
    configure({DIRECT_SCHEMES_SETTING: schemes})
    texts = [None if n % 7 == 0 else f"text {n}" for n in range(5000)]
    text_path = tmp_path / "a+b [1] 100%.parquet"
    no_text_path = tmp_path / "bare.parquet"
    pq.write_table(pa.table({"Text": texts}), text_path, row_group_size=2200)
    pq.write_table(pa.table({"other": [1, 2]}), no_text_path)
    row_indices = [0, 1, 1023, 1024, 2199, 2200, 4399, 4999]
    expected = [(f"file:{text_path}", row, texts[row]) for row in row_indices] + [
        (f"file:{no_text_path}", 1, None)
    ]
    row_locations = spark.createDataFrame(
        [row[:2] for row in expected], "file string, row long"
    )
    assert_rows(
        fetch_texts(row_locations).withColumn("text", col("text").cast("string")),
        expected,
    )


def test_fetch_texts_raises_on_out_of_range_row_index(spark, tmp_path):
    pq.write_table(pa.table({"text": ["only"]}), tmp_path / "short.parquet")
    row_locations = spark.createDataFrame(
        [(f"file:{tmp_path}/short.parquet", 1)], "file string, row long"
    )
    with pytest.raises(PythonException, match="has no row 1"):
        fetch_texts(row_locations).collect()
