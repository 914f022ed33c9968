"""Tests for the outbox and the SQL injection check on names and types. The malicious inputs are synthetic."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import explode, split

from lakemirror import Warehouse
from lakemirror.jobs import ddl, streams, streams_sql
from lakemirror.settings import STANDARD
from lakemirror.streaming.statements import Outbox
from tests.support.deliveries import FileStreamSource
from tests.support.rows import (
    NOON,
    assert_matches_sql,
    assert_rows,
    columns,
    definition,
    event,
    partition,
    read_export,
    table,
    write_export,
)

WAREHOUSE = Warehouse(STANDARD)
HOSTILE_NAME = "a;DROP/**/DATABASE/**/b"
HOSTILE_TYPE = "varchar(1;\nDROP DATABASE b;)"


def test_commands_match_sql_across_batches_duplicates_and_restarts(
    spark, odd_lake, tmp_path, as_if_large
):
    events = read_export(odd_lake, "catalog_events")
    random.Random(6).shuffle(events)
    source = FileStreamSource(spark, tmp_path / "log", "catalog_events")
    for batches in ([events[:500]], [events[400:], events[:9]]):
        outbox = Outbox(spark, str(tmp_path / "outbox"), WAREHOUSE)
        outbox.catch_up(source.add(*batches).stream())
    assert_matches_sql(
        outbox.result().drop("target_namespace", "steps"),
        odd_lake,
        streams_sql.OUTBOX_COMMANDS,
    )
    assert (
        outbox.result()
        .filter("coalesce(size(array_compact(steps.statement)), 0) = 0")
        .isEmpty()
    )
    assert outbox.rejected().count() == outbox.rejected().distinct().count()
    assert (
        outbox.store.latest().read_appended("commands").isEmpty()
    ), "a batch of repeats revises nothing"


def test_applying_statements_in_order_matches_ordered_event_replay(spark, tmp_path):
    def make_add_event(seq, *partition_numbers):
        return event(
            seq,
            "add_partition",
            *(partition(f"p{n}", str(n), "x") for n in partition_numbers),
        )

    late_create = event(2, "create_table", received_at=NOON + timedelta(days=1))
    add_events = (
        make_add_event(1, 0),
        make_add_event(3, *range(1, 61)),
        make_add_event(4, *range(61, 121)),
    )
    first_batch = [*add_events, event(5, "drop_partition", partition("p7"))]
    (tmp_path / "export").mkdir()
    source = FileStreamSource(
        spark, tmp_path / "export" / "catalog_events.parquet", "catalog_events"
    )
    runs = []
    for batch in (first_batch, [late_create]):
        source.add(batch)
        statements_df = streams.stream_statements(
            spark, str(tmp_path / "export"), str(tmp_path / "outbox")
        )
        runs.append(statements_df.orderBy("step", "statement_no").collect())
    assert runs[1][: len(runs[0])] == runs[0], "what was sent stays as it is"

    registered_locations, batch_sizes = set(), []
    for row in runs[1]:
        locations = set(re.findall(r"LOCATION '(p\d+)'", row.statement))
        if row.statement_kind == "replace_table":
            registered_locations = set()
        elif row.statement_kind == "add_partitions":
            registered_locations = registered_locations | locations
            batch_sizes = [*batch_sizes, len(locations)]
        else:
            registered_locations -= locations
    assert registered_locations == {f"p{n}" for n in range(1, 121)} - {"p7"}
    assert batch_sizes == [100, 21, 100, 20]


@pytest.mark.parametrize(
    "job",
    [
        ddl.export_ddl_plan,
        ddl.export_ddl_script,
        ddl.export_sync_script,
        streams.stream_statements,
    ],
)
def test_sql_injection_in_name_or_type_is_rejected_and_never_executable(
    spark, tmp_path, job
):
    unsafe_def = definition(cols=columns(a=HOSTILE_TYPE))
    events = [
        event(1, "drop_table", tbl=HOSTILE_NAME),
        event(2, "add_partition", partition("p", "1", "x"), tbl=HOSTILE_NAME),
        event(3, "alter_table", new_def=unsafe_def),
        event(4, "add_partition", partition("p", "1", "x"), new_def=unsafe_def),
        event(
            5,
            "create_table",
            tbl="harmless",
            new_def=definition(cols=columns(a="decimal(9, 2)")),
        ),
    ]
    tables = [
        table(HOSTILE_NAME, 1),
        table("t1", 2, **unsafe_def),
        table("harmless", 3, cols=columns(a="decimal(9, 2)")),
    ]
    out_dir = str(tmp_path / "out")
    export_dir = write_export(
        tmp_path / "export", catalog_events=events, catalog_tables=tables
    )
    result_df = job(spark, export_dir, out_dir, STANDARD)

    lines = [
        line
        for (line,) in result_df.select(explode(split("statement", "\n"))).collect()
    ]
    executable_sql = "\n".join(line for line in lines if not line.startswith("-- "))
    assert "DATABASE" not in executable_sql
    assert "DECIMAL(9, 2)" in executable_sql
    is_outbox = job is streams.stream_statements
    rejected_df = (
        Outbox(spark, out_dir, WAREHOUSE).rejected()
        if is_outbox
        else spark.read.parquet(f"{out_dir}/rejected")
    )
    assert_rows(
        rejected_df.select("tbl", "reason").distinct(),
        [(HOSTILE_NAME, "unsafe_name"), ("t1", "unsafe_type")],
    )
