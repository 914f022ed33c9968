"""Tests for the state that maintenance and sync jobs persist, beyond the reports they return."""

import pytest

from lakemirror import Mirror
from lakemirror.jobs import catalog, maintenance, streams, sync
from lakemirror.storage.filesystem import Folder
from lakemirror.version import VERSION_LABEL
from tests.support.rows import (
    BASE_LOCATION,
    assert_rows,
    catalog_partition,
    columns,
    definition,
    event,
    partition,
    stored,
    table,
    write_export,
)


def registered(rel_location, *vals, tbl="t1"):
    return {"db": "sales", "tbl": tbl, "vals": list(vals), "rel_location": rel_location}


def registered_file(rel_location, rel_path, tbl="t1"):
    return {"db": "sales", "tbl": tbl, "rel_location": rel_location, **stored(rel_path)}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on a two-table mirror and opens the persisted result."""
    initial_state = {
        "mirror_tables": [table(last_seq=10), table("t2", shared_root="common")],
        "mirror_partitions": [
            registered("a", "1", "x"),
            registered("a/b", "2", "x"),
            registered("a", "1", "x", tbl="t2"),
        ],
        "mirror_files": [
            registered_file("a", "a/f"),
            registered_file("a/b", "a/b/f"),
            registered_file("a", "a/f", tbl="t2"),
        ],
    }

    def run_job(job, **tables):
        export_dir = tmp_path / "export"
        if not export_dir.exists():
            write_export(export_dir, **initial_state | tables)
        job(spark, str(export_dir), str(tmp_path / "mirror"))
        return Mirror.open(spark, str(tmp_path / "mirror"))

    return run_job


def files(mirror):
    return [
        (row.tbl, row.rel_location, row.path.removeprefix(BASE_LOCATION + "/"))
        for row in mirror.files.collect()
    ]


def assert_same_mirror(actual, expected):
    for dataset in ("tables", "roots", "partitions", "files", "quarantine"):
        assert_rows(getattr(actual, dataset), getattr(expected, dataset))


def test_replace_table_records_version_and_clears_partitions_and_files(run):
    create_events = [
        event(i, "create_table", new_def=definition(cols=columns(**{f"c{i}": "int"})))
        for i in (9, 11, 12)
    ]
    unsupported_event = event(13, "create_table", new_def=definition(serde=None))
    mirror = run(
        maintenance.replace_tables, catalog_events=[*create_events, unsupported_event]
    )

    tables_df = mirror.tables.select("tbl", "cols", "created_by")
    assert_rows(
        tables_df, [("t1", [("c12", "int", 1)], VERSION_LABEL), ("t2", [], None)]
    )
    roots_df = mirror.roots.select("root_name", "url", "created_by")
    assert_rows(roots_df, [("lake__t1", "s3://bucket/path/to/table", VERSION_LABEL)])
    assert_rows(mirror.partitions.select("tbl"), [("t2",)])
    assert files(mirror) == [("t2", "a", "a/f")]
    assert_rows(mirror.quarantine.select("seq", "reason"), [(13, "unsupported")])


def test_drop_table_removes_its_dedicated_root(run):
    drop_events = [event(11, "drop_table"), event(12, "drop_table", tbl="absent")]
    mirror = run(maintenance.drop_tables, catalog_events=drop_events)
    for df in (mirror.tables, mirror.partitions, mirror.files):
        assert_rows(df.select("tbl"), [("t2",)])
    assert mirror.roots.isEmpty()


def test_ensure_tables_records_rejection_reasons_and_is_idempotent(run):
    gzipped = {"serde": "Parquet", "props": {"parquet.compression": "gzip"}}
    source = [
        table(location="s3://moved"),
        table("new", 2),
        table("view", 3, serde=None),
        table("gz", 4, **gzipped),
    ]
    mirror = run(
        maintenance.ensure_tables,
        catalog_tables=[*source, table("nowhere", 5, location=None)],
    )

    assert_rows(
        mirror.tables.select("tbl", "location"),
        [("t1", BASE_LOCATION), ("t2", BASE_LOCATION), ("new", BASE_LOCATION)],
    )
    expected_reasons = [
        ("view", "unsupported_format"),
        ("gz", "unsupported_codec"),
        ("nowhere", "no_location"),
    ]
    assert_rows(mirror.quarantine.select("tbl", "reason"), expected_reasons)
    assert_same_mirror(run(maintenance.ensure_tables), mirror)


def test_add_partitions_creates_table_and_quarantines_invalid_partitions(run):
    invalid = [
        partition("x", "1"),
        partition("x", "1", "__hive_default_partition__"),
        {"vals": ["1", "x"]},
    ]
    events = [
        event(
            12,
            "add_partition",
            partition("p", "1", "x"),
            tbl="new",
            new_def=definition(cols=columns(late="int")),
        ),
        *[
            event(
                11,
                "add_partition",
                *invalid,
                tbl="new",
                new_def=definition(cols=columns(first="int")),
            )
        ]
        * 2,
    ]
    mirror = run(maintenance.add_partitions, catalog_events=events)

    assert_rows(
        mirror.tables.filter("tbl = 'new'").select("cols.name", "file_format"),
        [(["first"], "CSV")],
    )
    assert_rows(
        mirror.quarantine.select("pos", "reason"),
        [(1, "value_count"), (2, "default_value"), (3, "outside")],
    )
    assert_same_mirror(run(maintenance.add_partitions), mirror)


def test_replicated_partitions_are_kept_when_no_events_are_pending(spark, tmp_path):
    export_dir = write_export(
        tmp_path / "export",
        catalog_events=[event(1, "add_partition", partition("a", "1", "x"))],
    )
    streams.replicate_with_files(spark, export_dir, str(tmp_path / "mirror"))
    assert_rows(
        maintenance.add_partitions(spark, export_dir, str(tmp_path / "mirror")).select(
            "outcome"
        ),
        [("kept",)],
    )


def test_touch_preserves_nested_partition_files_and_assigns_namespaces_to_imported_tables(
    run,
):
    touch_event = event(11, "alter_partition", partition("a", "1", "x"))
    listing = [stored("a/b/f"), stored("a/b/g")]
    mirror = run(
        maintenance.touch_partitions,
        catalog_events=[touch_event],
        storage_objects=listing,
    )
    assert_rows(
        files(mirror),
        [("t1", "a/b", "a/b/f"), ("t1", "a", "a/b/g"), ("t2", "a", "a/f")],
    )
    assert_rows(mirror.tables.select("target_namespace"), [("public",)] * 2)


@pytest.mark.parametrize("job", [sync.sync_catalog, streams.replicate_with_files])
def test_files_are_unique_per_table_and_every_table_has_a_namespace(
    spark, sample_lake, tmp_path, job
):
    job(spark, sample_lake, str(tmp_path))
    mirror = Mirror.open(spark, str(tmp_path))
    assert (
        mirror.files.groupBy("db", "tbl", "path").count().filter("count > 1").isEmpty()
    )
    assert mirror.tables.filter("target_namespace is null").isEmpty()


def test_touch_does_not_refresh_files_of_other_partitions(run):
    touch_event = event(11, "alter_partition", partition("a/b", "2", "x"))
    listing = [stored("a/new"), stored("a/b/new")]
    mirror = run(
        maintenance.touch_partitions,
        catalog_events=[touch_event],
        storage_objects=listing,
    )
    assert_rows(
        files(mirror),
        [("t1", "a", "a/f"), ("t1", "a/b", "a/b/new"), ("t2", "a", "a/f")],
    )


def test_drop_partition_preserves_nested_locations(run):
    drop_event = event(
        11,
        "drop_partition",
        partition("a/", "other", "values"),
        {"vals": [], "location": "s3://elsewhere"},
    )
    mirror = run(maintenance.drop_partitions, catalog_events=[drop_event])
    assert_rows(files(mirror), [("t1", "a/b", "a/b/f"), ("t2", "a", "a/f")])
    assert_rows(
        mirror.quarantine.select("pos", "reason", "location"),
        [(2, "outside", "s3://elsewhere")],
    )


def test_validation_quarantines_invalid_partitions_with_reason(run):
    partitions = [
        catalog_partition(1, "a", "1", "x"),
        *[catalog_partition(2, "a", "1", "x", tbl="absent")] * 2,
    ]
    mirror = run(
        catalog.validate_partitions,
        catalog_tables=[table()],
        catalog_partitions=partitions,
    )
    assert_rows(mirror.quarantine.select("partition_id", "reason"), [(2, "no_table")])


SOURCE = {
    "catalog_tables": [
        table(),
        table("flat", 2, partition_keys=[], location=f"{BASE_LOCATION}/moved"),
        table("tmp_x", 3),
    ],
    "catalog_partitions": [
        catalog_partition(1, "moved", "1", "x"),
        catalog_partition(2, "z", "2"),
    ],
    "storage_objects": [stored("moved/f"), stored("moved/_SUCCESS"), stored("a/f")],
    "listed_namespaces": [{"entry": "SALES"}],
}


def test_sync_reconciles_partitions_and_files_and_is_idempotent(run):
    mirror = run(sync.sync_catalog, **SOURCE)

    new_tables_df = mirror.tables.filter("created_by is not null").select(
        "tbl", "target_namespace", "root_name"
    )
    assert_rows(new_tables_df, [("flat", "sales", "lake__flat")])
    assert_rows(
        mirror.partitions.select("tbl", "rel_location"), [("t1", "moved"), ("t2", "a")]
    )
    assert_rows(
        files(mirror),
        [("t1", "moved", "moved/f"), ("flat", None, "moved/f"), ("t2", "a", "a/f")],
    )
    assert_rows(
        mirror.quarantine.select("partition_id", "reason"), [(2, "value_count")]
    )
    assert_same_mirror(run(sync.sync_catalog), mirror)


def test_file_outside_table_location_cancels_removals_but_not_additions(run):
    outside_file = registered_file("a", "a/f") | {"path": "s3://old/home/f"}
    mirror = run(
        sync.sync_catalog,
        **SOURCE,
        mirror_files=[outside_file, registered_file("a/b", "a/b/f")],
    )
    assert_rows(
        mirror.partitions.filter("tbl = 't1'").select("rel_location"),
        [("moved",), ("a/b",)],
    )
    cancelled_df = mirror.quarantine.filter("reason = 'removals_cancelled'")
    assert_rows(cancelled_df.select("tbl", "location"), [("t1", "s3://old/home")])


def test_sync_interrupted_before_commit_leaves_mirror_unchanged(
    run, spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Folder, "publish_text", raise_interrupted)
        run(sync.initial_sync, **SOURCE)
    assert Mirror.open(spark, str(tmp_path / "mirror")).tables.isEmpty()

    sync.initial_sync(spark, str(tmp_path / "export"), str(tmp_path / "undisturbed"))
    assert_same_mirror(
        run(sync.initial_sync), Mirror.open(spark, str(tmp_path / "undisturbed"))
    )
