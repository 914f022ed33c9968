"""Tests that streaming reports match their batch SQL across overlapping micro-batches and a restart."""

import os
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lakemirror import Export, TableDefinition, Warehouse, fields, stream_table
from lakemirror.jobs import streams, streams_sql
from lakemirror.settings import STANDARD
from lakemirror.streaming.files import CurrentTotals, UnpublishedFiles
from lakemirror.streaming.monitors import (
    AuditLog,
    OvertakenEvents,
    PartitionBursts,
    ReplicationLoad,
)
from tests.support.deliveries import FileStreamSource
from tests.support.rows import (
    NOON,
    assert_rows,
    event,
    make_dataframe,
    partition,
    read_export,
    run_sql,
)

MONITOR_SQL = {
    AuditLog: streams_sql.AUDIT_LOG,
    ReplicationLoad: streams_sql.REPLICATION_LOAD,
    OvertakenEvents: streams_sql.OVERTAKEN_EVENTS,
    PartitionBursts: streams_sql.PARTITION_BURSTS,
    UnpublishedFiles: streams_sql.UNPUBLISHED_FILES,
}


@pytest.mark.parametrize("monitor", MONITOR_SQL, ids=lambda monitor: monitor.__name__)
def test_monitor_matches_sql_across_batches_duplicates_and_restarts(
    spark, odd_lake, tmp_path, monitor
):
    dataset = "catalog_events"
    monitor_args = [Warehouse(STANDARD)] if monitor is AuditLog else []
    if monitor is UnpublishedFiles:
        dataset = "storage_objects"
        monitor_args = [
            Export(spark, odd_lake).mirror(str(tmp_path / "mirror"), STANDARD)
        ]
    rows = read_export(odd_lake, dataset)
    random.Random(4).shuffle(rows)

    source = FileStreamSource(spark, tmp_path / "input", dataset)
    for batches in ([rows[:500], rows[400:-5]], [[], rows[-5:] + rows[:2]]):
        consumer = monitor(
            spark, str(tmp_path / "result"), *monitor_args, bucket_bytes=4000
        )
        consumer.catch_up(source.add(*batches).stream())

    column_names, expected = run_sql(odd_lake, MONITOR_SQL[monitor])
    assert consumer.store.latest().number == 4
    assert_rows(consumer.result().select(*column_names), expected)


def test_event_log_supports_json_lines(spark, odd_lake, tmp_path):
    timestamp_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    events_df = Export(spark, odd_lake)["catalog_events"]
    events_df.write.options(**timestamp_options).json(
        str(tmp_path / "catalog_events.json")
    )
    assert_rows(Export(spark, str(tmp_path))["catalog_events"], events_df)
    assert_rows(
        streams.audit_log(spark, str(tmp_path)),
        run_sql(odd_lake, streams_sql.AUDIT_LOG)[1],
    )


def test_late_event_merges_two_bursts(spark, tmp_path):
    def make_add_event(seq, **time_offset):
        return event(
            seq,
            "add_partition",
            *[partition("p", "1", "x")] * 40,
            event_time=NOON + timedelta(**time_offset)
        )

    bursts = PartitionBursts(spark, str(tmp_path))
    event_past_gap = make_add_event(4, hours=1.5, microseconds=1)
    bursts.apply(
        make_dataframe(
            spark,
            "catalog_events",
            make_add_event(1),
            make_add_event(3, hours=1),
            event_past_gap,
        )
    )
    assert bursts.result().count() == 3
    bursts.apply(make_dataframe(spark, "catalog_events", make_add_event(2, minutes=30)))
    assert_rows(
        bursts.result().select("n_events", "n_partitions", "n_batches"),
        [(3, 120, 2), (1, 40, 1)],
    )


def test_streaming_aggregation_processes_new_files_incrementally(spark, tmp_path):
    data_dir = tmp_path / "data"
    data_dir.mkdir()

    def process_available_files():
        definition = TableDefinition(
            str(data_dir), "CSV", fields(day="date", qty="int")
        )
        totals_df = (
            stream_table(spark, definition, files_per_batch=1)
            .groupBy("day")
            .agg(F.sum("qty").alias("total"))
        )
        sink = CurrentTotals(totals_df, ["day"], str(tmp_path / "result"))
        sink.catch_up(totals_df)
        return sink.result()

    (data_dir / "a").write_text("2025-01-01,1\nnever,2\n")
    (data_dir / "b").write_text("2025-01-01,10\n")
    assert_rows(process_available_files(), [(date(2025, 1, 1), 11), (None, 2)])

    (data_dir / "a").write_text("2025-01-01,1000\n")
    (data_dir / "late").write_text(",20\n")
    one_year_ago = (data_dir / "late").stat().st_mtime - timedelta(
        days=365
    ).total_seconds()
    os.utime(data_dir / "late", (one_year_ago, one_year_ago))
    assert_rows(process_available_files(), [(date(2025, 1, 1), 11), (None, 22)])
