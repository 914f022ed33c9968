"""Tests that streaming jobs shuffle narrow keys where possible and wide columns only when required."""

from functools import partial

from lakemirror import Export, Mirror, Replicator, Warehouse
from lakemirror.settings import STANDARD
from lakemirror.streaming.statements import Outbox
from tests.support.rows import (
    assert_rows,
    columns,
    definition,
    event,
    make_dataframe,
    partition,
    stored,
    write_export,
)
from tests.support.shuffles import incompressible_text, measure_shuffle_bytes

WAREHOUSE = Warehouse(STANDARD)
N_ROWS, WIDTH = 150, 10_000
PAYLOAD_SIZE = N_ROWS * WIDTH


def make_add_partition_event(seq, **overrides):
    return event(
        seq,
        "add_partition",
        partition(f"p{seq}", str(seq), "x"),
        new_def=definition(**overrides),
    )


def test_outbox_orders_commands_without_shuffling_statement_text(
    spark, tmp_path, as_if_large
):
    events = [
        make_add_partition_event(
            seq, cols=columns(**{f"c{incompressible_text(seq, WIDTH)}": "int"})
        )
        for seq in range(N_ROWS)
    ]
    outbox = Outbox(spark, str(tmp_path), WAREHOUSE)
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: outbox.apply(make_dataframe(spark, "catalog_events", *events)),
        )
        < 2.5 * PAYLOAD_SIZE
    )
    commands_df = outbox.result().select(
        "step", "first_seq", "last_seq", "n_partitions"
    )
    assert_rows(commands_df, [(1, 0, 99, 100), (2, 100, 149, 50)])
    assert not list(tmp_path.glob("data/spool-*"))


def make_wide_partition_events(spark):
    events = (
        make_add_partition_event(
            2 * n, props={"comment": incompressible_text(n, WIDTH)}
        )
        for n in range(N_ROWS)
    )
    return make_dataframe(spark, "catalog_events", *events)


def test_replication_shuffles_only_effective_definitions(spark, tmp_path, as_if_large):
    replicator = Replicator(Mirror.open(spark, str(tmp_path)), WAREHOUSE)
    for batch_df in (
        make_wide_partition_events(spark),
        make_dataframe(spark, "catalog_events", event(5, "drop_table")),
    ):
        assert (
            measure_shuffle_bytes(spark, partial(replicator.apply, batch_df))
            < PAYLOAD_SIZE / 2
        )
    assert_rows(
        replicator.mirror().tables.select("props.comment"),
        [(incompressible_text(3, WIDTH),)],
    )


def test_resume_finds_pending_events_without_shuffling_payloads(
    spark, tmp_path, as_if_large
):
    existing_table = {"db": "sales", "tbl": "t1", **definition(), "last_seq": 98}
    export = Export(
        spark, write_export(tmp_path / "export", mirror_tables=[existing_table])
    )
    replicator = Replicator(
        export.mirror(str(tmp_path / "mirror"), STANDARD), WAREHOUSE
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: replicator.apply(make_wide_partition_events(spark))
        )
        < PAYLOAD_SIZE / 2
    )
    assert_rows(replicator.result().select("seq"), zip(range(100, 2 * N_ROWS, 2)))


def test_deferred_changes_are_applied_to_files_in_single_join(
    spark, tmp_path, as_if_large
):
    table_key = {"db": "sales", "tbl": "t1"}
    files = [
        table_key
        | {"rel_location": f"p{n % 2}"}
        | stored(incompressible_text(n, WIDTH))
        for n in range(N_ROWS)
    ]
    partitions = [
        table_key | {"vals": [str(n), "x"], "rel_location": f"p{n}"} for n in range(2)
    ]
    export_dir = write_export(
        tmp_path / "export",
        mirror_partitions=partitions,
        mirror_files=[*files, files[0]],
    )
    replicator = Replicator(
        Export(spark, export_dir).mirror(str(tmp_path / "mirror"), STANDARD), WAREHOUSE
    )
    replicator.apply(
        make_dataframe(
            spark, "catalog_events", event(1, "drop_partition", partition("p1"))
        )
    )
    paths_df = replicator.mirror().files.select("path")
    expected = [(file["path"],) for file in files[::2]]
    assert (
        measure_shuffle_bytes(spark, lambda: assert_rows(paths_df, expected))
        < 2 * PAYLOAD_SIZE
    )


def test_outbox_deduplicates_events_without_shuffling_payloads(
    spark, tmp_path, as_if_large
):
    outbox = Outbox(spark, str(tmp_path), WAREHOUSE)
    events_df = make_wide_partition_events(spark)
    assert (
        measure_shuffle_bytes(spark, lambda: outbox.apply(events_df.union(events_df)))
        < PAYLOAD_SIZE / 2
    )
    assert_rows(outbox.result().select("step", "n_partitions"), [(1, 100), (2, 50)])
