"""Tests that compare batch replication with a reference that replays one event at a time."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakemirror import (
    Export,
    Mirror,
    Replicator,
    Snapshot,
    Warehouse,
    publish_tables,
    sync_catalog,
)
from lakemirror.jobs import streams_sql
from lakemirror.settings import STANDARD
from tests.support.deliveries import FileStreamSource
from tests.support.plain_catalog import ReferenceMirror
from tests.support.rows import (
    BASE_LOCATION,
    arrow_table,
    assert_matches_sql,
    assert_rows,
    catalog_partition,
    columns,
    definition,
    event,
    make_dataframe,
    partition,
    read_export,
    stored,
    table,
)

WAREHOUSE = Warehouse(STANDARD)


def assert_matches_reference(mirror, reference):
    assert_rows(
        mirror.tables.select("db", "tbl", "location", "cols"), reference.table_rows()
    )
    assert_rows(
        mirror.partitions.select("db", "tbl", "vals", "rel_location", "seq"),
        reference.partitions,
    )
    assert_rows(
        mirror.roots.select("db", "tbl"),
        mirror.tables.filter("shared_root is null").select("db", "tbl"),
    )


@pytest.fixture
def replicate(spark, tmp_path):
    """Return a function that applies event batches to the test's mirror and returns the updated mirror."""

    def apply_batches(*batches, warehouse=WAREHOUSE, listing=None):
        list_objects = (
            None
            if listing is None
            else lambda: make_dataframe(spark, "storage_objects", *map(stored, listing))
        )
        replicator = Replicator(
            Mirror.open(spark, str(tmp_path)), warehouse, list_objects
        )
        for batch in batches:
            replicator.apply(make_dataframe(spark, "catalog_events", *batch))
        return replicator.mirror()

    return apply_batches


def test_out_of_order_events_match_ordered_replay(spark, odd_lake, tmp_path):
    events = read_export(odd_lake, "catalog_events")
    random.Random(2).shuffle(events)
    # Use small buckets so the last batches rewrite only part of the mirror.
    replicator = Replicator(
        Mirror.open(spark, str(tmp_path), bucket_bytes=30_000), WAREHOUSE
    )
    for start, end in [(0, 400), (400, 700), (650, -6), (-6, -3), (-3, None)]:
        replicator.apply(make_dataframe(spark, "catalog_events", *events[start:end]))
        assert_matches_reference(
            replicator.mirror(), ReferenceMirror().replay(events[:end])
        )

    mirror = replicator.mirror()
    assert len(mirror.version.parts["tables"]) > 1
    assert mirror.version.has("marks"), "deferred changes were folded in on the way"
    audit_df = mirror.audit.select("seq", "pos", "db", "tbl", "kind", "reason")
    assert_matches_sql(audit_df, odd_lake, streams_sql.AUDIT_LOG)


def test_crash_between_merge_and_checkpoint_applies_events_exactly_once(
    spark, odd_lake, tmp_path
):
    class CrashingReplicator(Replicator):
        def merge(self, batch):
            super().merge(batch)
            raise InterruptedError

    export = Export(spark, odd_lake)
    events = read_export(odd_lake, "catalog_events")
    source = FileStreamSource(spark, tmp_path / "log", "catalog_events").add(
        events[::2], events[1::2]
    )
    with pytest.raises(StreamingQueryException):
        CrashingReplicator(
            export.mirror(str(tmp_path / "mirror"), STANDARD), WAREHOUSE
        ).catch_up(source.stream())
    restarted = Replicator(export.mirror(str(tmp_path / "mirror"), STANDARD), WAREHOUSE)
    restarted.catch_up(source.stream())

    mirror = restarted.mirror()
    reference = ReferenceMirror(
        read_export(odd_lake, "mirror_tables"),
        read_export(odd_lake, "mirror_partitions"),
    )
    assert_matches_reference(mirror, reference.replay(events))
    assert mirror.audit.count() == mirror.audit.select("seq", "pos").distinct().count()
    for row in mirror.tables.collect():
        seqs = [
            e["seq"] for e in events if (e["db"], e["tbl"]) == (row.db, row.tbl)
        ] + [reference.last_seq.get(row[:2])]
        assert row.last_seq == max(
            (seq for seq in seqs if seq is not None), default=None
        )


def definition_with_columns(*names):
    return definition(cols=columns(**dict.fromkeys(names, "int")))


def test_late_drop_recreates_table_from_next_event(replicate):
    mirror = replicate(
        [
            event(
                1,
                "add_partition",
                partition("p1", "1", "x"),
                new_def=definition_with_columns("a"),
            ),
            event(
                3,
                "add_partition",
                partition("p3", "3", "x"),
                new_def=definition_with_columns("b"),
            ),
            event(
                4,
                "alter_table",
                old_def=definition_with_columns("b"),
                new_def=definition_with_columns("b", "c"),
            ),
        ],
        [],
        [event(2, "drop_table")],
    )
    assert_rows(
        mirror.tables.select("cols", "last_seq"),
        [([("b", "int", 1), ("c", "int", 2)], 4)],
    )
    assert_rows(mirror.partitions.select("rel_location"), [("p3",)])


def test_definitions_only_replication_skips_partitions(spark, tmp_path):
    replicator = Replicator(
        Mirror.open(spark, str(tmp_path)), WAREHOUSE, definitions_only=True
    )
    replicator.apply(
        make_dataframe(
            spark,
            "catalog_events",
            event(1, "add_partition", partition("p1", "1", "x")),
        )
    )
    mirror = replicator.mirror()
    assert_rows(
        mirror.tables.select("tbl", "target_namespace", "file_format"),
        [("t1", "public", "CSV")],
    )
    assert mirror.partitions.isEmpty()


def test_partition_and_table_events_update_file_manifest(replicate):
    def collect_files(mirror):
        return {
            (row.tbl, row.rel_location, row.path.removeprefix(BASE_LOCATION + "/"))
            for row in mirror.files.collect()
        }

    unpartitioned = definition(partition_keys=[], location=f"{BASE_LOCATION}/flat")
    add_events = [
        event(i, "add_partition", partition(f"p{i}", str(i), "x")) for i in (1, 2, 3)
    ]
    initial_files = ["p1/f", "p2/f", "p3/f", "flat/f"]
    mirror = replicate(
        [*add_events, event(4, "create_table", tbl="flat", new_def=unpartitioned)],
        listing=initial_files,
    )
    assert collect_files(mirror) == {
        ("t1", "p1", "p1/f"),
        ("t1", "p2", "p2/f"),
        ("t1", "p3", "p3/f"),
        ("flat", None, "flat/f"),
    }

    change_events = [
        event(5, "alter_partition", partition("p1", "1", "x")),
        event(6, "drop_partition", partition("p2")),
        event(
            7, "alter_table", tbl="flat", old_def=unpartitioned, new_def=unpartitioned
        ),
    ]
    mirror = replicate(change_events, listing=["p1/g", "p2/g", "p3/g", "flat/g"])
    assert collect_files(mirror) == {
        ("t1", "p1", "p1/g"),
        ("t1", "p3", "p3/f"),
        ("flat", None, "flat/g"),
    }
    assert (
        collect_files(
            replicate([event(8, "drop_table"), event(9, "drop_table", tbl="flat")])
        )
        == set()
    )


def test_table_outside_shared_root_is_audited_without_blocking_others(spark, replicate):
    root = {
        "root_id": 1,
        "root_namespace": "public",
        "root_name": "common",
        "url": "s3://bucket/path",
    }
    settings = replace(STANDARD, integration=None, shared_root="common")
    warehouse = Warehouse(
        settings, storage_roots=make_dataframe(spark, "storage_roots", root)
    )
    events = [
        event(1, "create_table", tbl="far", new_def=definition(location="gs://far")),
        event(2, "create_table"),
    ]
    mirror = replicate(events, warehouse=warehouse)
    assert_rows(
        mirror.tables.select("tbl", "shared_root", "root_rel_path"),
        [("t1", "common", "to/table")],
    )
    assert_rows(mirror.audit.select("seq", "reason"), [(1, "outside_root")])
    assert mirror.roots.isEmpty()


def snapshot(spark, as_of_seq=None, **overrides):
    partitions_df = make_dataframe(
        spark, "catalog_partitions", catalog_partition(1, "p1", "1", "x")
    )
    tables_df = make_dataframe(spark, "catalog_tables", table(**overrides))
    return Snapshot(
        tables_df, partitions_df, make_dataframe(spark, "storage_objects"), as_of_seq
    )


def test_replication_resumes_from_synced_snapshot(spark, replicate):
    sync_catalog(replicate(), snapshot(spark, as_of_seq=5), WAREHOUSE).publish()
    mirror = replicate(
        [event(5, "create_table"), event(6, "add_partition", partition("p2", "2", "x"))]
    )
    assert_rows(
        mirror.partitions.select("rel_location", "seq"), [("p1", None), ("p2", 6)]
    )


def test_replication_preserves_repair_made_between_batches(spark, replicate):
    alter_event = event(1, "alter_table", new_def=definition_with_columns("a"))
    mirror = replicate([alter_event, event(2, "drop_partition", partition("p1"))])
    publish_tables(mirror, snapshot(spark, cols=columns(b="date")), WAREHOUSE).publish()
    mirror = replicate(
        [
            event(
                3,
                "alter_table",
                old_def=definition_with_columns("b"),
                new_def=definition_with_columns("b", "c"),
            )
        ]
    )
    assert_rows(mirror.tables.select("cols"), [([("b", "date", 1), ("c", "int", 2)],)])
    assert_rows(mirror.partitions.select("rel_location"), [("p1",)])


def test_replication_preserves_repair_made_before_first_batch(spark, replicate):
    mirror = sync_catalog(
        replicate(), snapshot(spark, as_of_seq=5, cols=columns(a="int")), WAREHOUSE
    ).publish()
    publish_tables(mirror, snapshot(spark, cols=columns(a="date")), WAREHOUSE).publish()
    mirror = replicate([event(5, "create_table", new_def=definition_with_columns("a"))])
    assert_rows(mirror.tables.select("cols", "last_seq"), [([("a", "date", 1)], 5)])


def test_late_event_does_not_overwrite_newer_repair(spark, replicate):
    mirror = replicate([event(7, "add_partition", partition("p7", "7", "x"))])
    publish_tables(
        mirror, snapshot(spark, as_of_seq=8, cols=columns(a="date")), WAREHOUSE
    ).publish()
    mirror = replicate(
        [event(5, "create_table"), event(9, "add_partition", partition("p9", "9", "x"))]
    )
    assert_rows(mirror.tables.select("cols", "last_seq"), [([("a", "date", 1)], 9)])
    assert_rows(mirror.partitions.select("rel_location"), [("p1",), ("p9",)])


def test_single_event_on_large_table_avoids_rewrite_and_full_listing_scan(
    spark, tmp_path
):
    names = sorted(f"{random.Random(n).getrandbits(128):032x}" for n in range(20_000))
    inventory = tmp_path / "inventory.parquet"
    objects = arrow_table("storage_objects", [stored(f"{name}/f") for name in names])
    pq.write_table(objects, inventory, row_group_size=1000)
    existing_partitions = [
        catalog_partition(n, name, name, "x") for n, name in enumerate(names[1:])
    ]
    partitions_df = make_dataframe(spark, "catalog_partitions", *existing_partitions)
    source = Snapshot(
        make_dataframe(spark, "catalog_tables", table()),
        partitions_df,
        spark.read.parquet(str(inventory)),
    )
    synced = sync_catalog(
        Mirror.open(spark, str(tmp_path / "mirror")), source, WAREHOUSE
    ).publish()
    size_before = synced.version.store.folder.size(".")

    # Corrupt every row group except the first so that reading any of them fails.
    footer = pq.read_metadata(inventory)
    content = bytearray(inventory.read_bytes())
    start = footer.row_group(1).column(0).dictionary_page_offset
    end = len(content) - footer.serialized_size - 8
    content[start:end] = bytes(end - start)
    inventory.write_bytes(content)

    replicator = Replicator(
        synced, WAREHOUSE, listing=lambda: spark.read.parquet(str(inventory))
    )
    replicator.apply(
        make_dataframe(
            spark,
            "catalog_events",
            event(1, "add_partition", partition(names[0], "new", "x")),
        )
    )
    assert synced.version.store.folder.size(".") - size_before < 0.05 * size_before
    assert (
        replicator.mirror().partitions.count()
        == replicator.mirror().files.count()
        == len(names)
    )
