"""Tests for streaming reads of tables with evolving file schemas."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lakemirror import (
    TableCopy,
    TableDefinition,
    TableTotals,
    fields,
    follow_table,
    list_storage,
    scan_table,
)
from lakemirror.sources.layouts import SPARK_FORMATS
from tests.support.rows import assert_rows

COLUMNS = fields(k="string", n="bigint", price="decimal(5,2)", s="struct<a:int,b:int>")
SCHEMA_VERSION_EXPRS = [
    ["'x' k", "1 n"],
    ["'x' k", "2 n", "1.5F price", "named_struct('a', 1) s"],
    [
        "'2.25' price",
        "3000000000L n",
        "named_struct('b', 2, 'a', '3') s",
        "true unknown",
    ],
    ["'x' K", "'4' n"],
]


@pytest.fixture(params=SPARK_FORMATS)
def table(request, tmp_path):
    (tmp_path / "table").mkdir()
    return TableDefinition(f"file:{tmp_path}/table", request.param, COLUMNS)


def write(spark, table, *schema_versions):
    for version in schema_versions:
        df = spark.range(0, 1, 1, 1).selectExpr(SCHEMA_VERSION_EXPRS[version])
        df.write.format(SPARK_FORMATS[table.file_format]).save(
            f"{table.location}/{version}"
        )


def test_stream_started_on_empty_table_matches_batch_scan(spark, table):
    rows = []
    query = follow_table(
        spark, table, lambda batch_df, _: rows.extend(batch_df.collect())
    ).start()
    try:
        for schema_versions in ([0], [1, 2, 3]):
            write(spark, table, *schema_versions)
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.n for row in rows) == [1, 2, 4, 3000000000]
    assert_rows(rows, scan_table(spark, table))


def test_totals_are_correct_after_restarts_and_duplicate_files(spark, table, tmp_path):
    measures = {"n_rows": count("*"), "n": F.sum("n"), "price": F.sum("price")}
    for schema_versions in ([0], [1, 2, 3]):
        write(spark, table, *schema_versions)
        totals = TableTotals(spark, str(tmp_path / "totals"), table, ["k"], measures)
        totals.catch_up(totals.arrivals(files_per_batch=2))
    totals.apply(list_storage(spark, table.location))
    assert_rows(
        totals.result(), scan_table(spark, table).groupBy("k").agg(*measures.values())
    )


def test_table_copy_supports_text_files(spark, tmp_path):
    (tmp_path / "table").mkdir()
    table = TableDefinition(
        str(tmp_path / "table"), "CSV", COLUMNS[:2], (), {"quoteChar": '"'}
    )
    table_copy = TableCopy(spark, str(tmp_path / "copy"), table)
    for file_number in (1, 2):
        (tmp_path / "table" / str(file_number)).write_text(f'"a\nb",{file_number}\n')
        table_copy.catch_up(table_copy.arrivals())
    assert_rows(table_copy.result(), [("a\nb", 1), ("a\nb", 2)])
