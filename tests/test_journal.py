"""Test journal compaction, which discards events superseded by a later table create or drop."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from lakemirror import ChangeJournal, Mirror, Replicator, Warehouse
from lakemirror.jobs import streams_sql
from lakemirror.settings import STANDARD
from tests.support.deliveries import FileStreamSource
from tests.support.plain_catalog import ReferenceMirror
from tests.support.rows import (
    assert_matches_sql,
    assert_rows,
    event,
    make_dataframe,
    partition,
    read_export,
    stored,
)
from tests.test_replication import assert_matches_reference, definition_with_columns

WAREHOUSE = Warehouse(STANDARD)


def make_table_lifecycle_events(cycle):
    """Return events that create a table, add many partitions and then drop it."""
    first_seq = 1000 * cycle
    rng = random.Random(cycle)
    partition_events = [
        event(
            first_seq + n,
            "add_partition",
            partition(rng.randbytes(40).hex(), str(n), "x"),
        )
        for n in range(1, 500)
    ]
    return [
        event(first_seq, "create_table"),
        *partition_events,
        event(first_seq + 999, "drop_table"),
    ]


def test_journal_replay_matches_full_log_after_redelivery_and_crash(
    spark, odd_lake, tmp_path
):
    class CrashingJournal(ChangeJournal):
        def merge(self, batch_df):
            super().merge(batch_df)
            raise InterruptedError

    events = read_export(odd_lake, "catalog_events")
    source = FileStreamSource(spark, tmp_path / "log", "catalog_events").add(
        events[:500], events[300:-3], events[-3:]
    )
    with pytest.raises(StreamingQueryException):
        CrashingJournal(spark, str(tmp_path / "journal"), WAREHOUSE).catch_up(
            source.stream()
        )
    journal = ChangeJournal(
        spark, str(tmp_path / "journal"), WAREHOUSE, bucket_bytes=1000
    )
    journal.catch_up(source.stream())

    assert_matches_sql(journal.result(), odd_lake, streams_sql.TRIMMED_JOURNAL)
    assert journal.store.latest().read("events").count() == journal.result().count()
    replayed_mirror = ReferenceMirror().replay(
        journal.events().toArrow().to_pylist(maps_as_pydicts="strict")
    )
    assert_rows(
        replayed_mirror.table_rows(), ReferenceMirror().replay(events).table_rows()
    )
    assert_rows(replayed_mirror.partitions, ReferenceMirror().replay(events).partitions)


def test_create_drop_cycles_do_not_grow_journal_or_disk_usage(spark, tmp_path):
    (tmp_path / "data" / "events-of-another-run").mkdir(parents=True)
    journal = ChangeJournal(spark, str(tmp_path), WAREHOUSE, keep_versions=1)
    sizes = []
    for cycle in (1, 2, 3, 4, 5, 0):
        journal.apply(
            make_dataframe(spark, "catalog_events", *make_table_lifecycle_events(cycle))
        )
        sizes.append(journal.store.folder.size("data"))
    assert max(sizes[3:]) < sizes[0]
    assert_rows(journal.result(), [(5999, "sales", "t1", "drop_table", 5999)])
    assert (tmp_path / "data" / "events-of-another-run").exists()


def test_replication_handles_late_and_duplicate_events_after_compaction(
    spark, tmp_path
):
    files = ["f"]
    mirror = Mirror.open(spark, str(tmp_path))
    replicator = Replicator(
        mirror,
        WAREHOUSE,
        lambda: make_dataframe(spark, "storage_objects", *map(stored, files)),
    )
    unpartitioned_def = definition_with_columns("a") | {"partition_keys": []}
    create_events = [
        event(seq, "create_table", tbl="flat", new_def=unpartitioned_def)
        for seq in (1, 2)
    ]
    retained_events = [
        event(
            seq,
            "add_partition",
            partition(name, name, "x"),
            tbl="t2",
            new_def=definition_with_columns(name),
        )
        for seq, name in [(3, "a"), (5, "b")]
    ]
    batches = [
        [*create_events, *retained_events, *make_table_lifecycle_events(1)],
        [*make_table_lifecycle_events(2), *make_table_lifecycle_events(3)],
        make_table_lifecycle_events(4),
    ]
    for batch in batches:
        replicator.apply(make_dataframe(spark, "catalog_events", *batch))
    assert_rows(
        replicator.store.latest().read("journal").select("seq"), zip([2, 3, 5, 4999])
    )
    assert len(list((tmp_path / "data").glob("journal-*"))) == 1

    files.append("late")
    batches.append(
        [
            event(4, "drop_table", tbl="t2"),
            create_events[0],
            *make_table_lifecycle_events(1)[:5],
        ]
    )
    replicator.apply(make_dataframe(spark, "catalog_events", *batches[-1]))
    assert_matches_reference(
        replicator.mirror(),
        ReferenceMirror().replay([row for batch in batches for row in batch]),
    )
    assert_rows(
        replicator.mirror().files.select("tbl", "path"), [("flat", stored("f")["path"])]
    )
