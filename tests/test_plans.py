"""Tests for query plan properties that don't affect results but matter for performance at scale."""

import re

import pytest

from lakemirror.jobs import catalog, records
from lakemirror.streaming.consumer import filter_unseen


@pytest.fixture
def plan_of(spark, sample_lake, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )
    return (
        lambda job: job(spark, sample_lake)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "job",
    [
        records.project_by_name,
        records.find_undeclared_keys,
        records.scan_schemaless_records,
        records.project_variant,
    ],
    ids=lambda job: job.__name__,
)
def test_json_record_is_parsed_once(plan_of, job):
    assert plan_of(job).count("from_json(") == 1


def test_deduplication_skips_files_of_older_events(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    spark.range(0, 10_000, 1, 10).toDF("seq").write.parquet(str(tmp_path / "seen"))
    batch_df = spark.range(9_990, 10_005).toDF("seq")
    unseen_df = filter_unseen(
        batch_df, spark.read.parquet(str(tmp_path / "seen")), batch_df
    )
    assert sorted(row.seq for row in unseen_df.collect()) == list(range(10_000, 10_005))

    scan = unseen_df._jdf.queryExecution().executedPlan().collectLeaves().last()
    assert "parquet" in scan.nodeName()
    assert scan.metrics().apply("numOutputRows").value() == 1000
