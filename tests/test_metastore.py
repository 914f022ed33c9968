"""Tests for reading the metastore's backing tables. Messages are built with the Hive classes bundled with Spark."""

import base64
import gzip
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakemirror import Export
from lakemirror.jobs import ingest, sync
from tests.support.rows import (
    assert_rows,
    catalog_partition,
    columns,
    definition,
    event,
    make_dataframe,
    partition,
    table,
    write_export,
)

# 2025-01-01 12:00:00 UTC
NOON_SECONDS = 1_735_732_800


def write_dump(dump_dir, **tables):
    for name, (header, *rows) in tables.items():
        pq.write_table(
            pa.table(list(zip(*rows)), names=header.split()),
            dump_dir / f"{name}.parquet",
        )
    return str(dump_dir)


def test_catalog_export_denormalizes_metastore_tables(spark, tmp_path):
    dump_dir = write_dump(
        tmp_path,
        DBS=["DB_ID NAME", (1, "sales"), (2, "empty")],
        TBLS=[
            "TBL_ID DB_ID SD_ID TBL_NAME CREATE_TIME",
            (1, 1, 10, "t1", NOON_SECONDS),
            (2, 1, None, "view", None),
        ],
        SDS=[
            "SD_ID CD_ID SERDE_ID LOCATION INPUT_FORMAT",
            (10, 5, 20, "s3://t", "In"),
            (11, 5, 21, "s3://t/p", "In"),
        ],
        SERDES=["SERDE_ID NAME SLIB", (20, "unused", "Json"), (21, "unused", "Other")],
        SERDE_PARAMS=[
            "SERDE_ID PARAM_KEY PARAM_VALUE",
            (20, "field.delim", "\t"),
            (20, "unset", None),
            (21, "k", "v"),
        ],
        TABLE_PARAMS=["TBL_ID PARAM_KEY PARAM_VALUE", (1, "team", "é")],
        COLUMNS_V2=[
            "CD_ID COLUMN_NAME TYPE_NAME INTEGER_IDX",
            (5, "a", "int", 10),
            (5, "z", "date", 9),
        ],
        PARTITION_KEYS=[
            "TBL_ID PKEY_NAME PKEY_TYPE INTEGER_IDX",
            (1, "site", "string", 1),
            (1, "day", "int", 0),
        ],
        PARTITIONS=["PART_ID TBL_ID SD_ID CREATE_TIME", (7, 1, 11, 0), (8, 1, None, 0)],
        PARTITION_KEY_VALS=[
            "PART_ID PART_KEY_VAL INTEGER_IDX",
            (7, "", 1),
            (7, "3", 0),
        ],
    )
    ingest.export_metastore_catalog(spark, dump_dir, str(tmp_path / "export"))

    export = Export(spark, str(tmp_path / "export"))
    epoch = datetime(1970, 1, 1)
    storage = {
        "location": "s3://t",
        "input_format": "In",
        "serde": "Json",
        "serde_params": {"field.delim": "\t"},
    }
    table_row = table(
        cols=columns(z="date", a="int"),
        props={"team": "é"},
        created_at=datetime(2025, 1, 1, 12),
        **storage,
    )
    view_row = {
        "table_id": 2,
        "db": "sales",
        "tbl": "view",
        "cols": [],
        "partition_keys": [],
    }
    assert_rows(
        export["catalog_tables"],
        make_dataframe(spark, "catalog_tables", table_row, view_row),
    )
    assert_rows(
        export["catalog_partitions"],
        [
            (7, "sales", "t1", ["3", ""], "s3://t/p", epoch),
            (8, "sales", "t1", [], None, epoch),
        ],
    )


class MessageBuilder:
    """Builds the notification message that the metastore logs for an event."""

    def __init__(self, spark):
        self.jvm = spark._jvm
        self.api = self.jvm.org.apache.hadoop.hive.metastore.api
        self.factory = (
            self.jvm.org.apache.hadoop.hive.metastore.messaging.json.JSONMessageFactory()
        )

    def build(self, class_name, **properties):
        instance = getattr(self.api, class_name)()
        for name, value in properties.items():
            getattr(instance, f"set{name}")(value)
        return instance

    def table(self, db, tbl, table_def):
        cols, partition_keys = (
            [
                self.api.FieldSchema(col["name"], col["type"], "a comment")
                for col in table_def[name]
            ]
            for name in ("cols", "partition_keys")
        )
        serde = self.api.SerDeInfo(None, table_def["serde"], table_def["serde_params"])
        storage_fields = {
            "Location": table_def["location"],
            "InputFormat": table_def["input_format"],
        }
        storage = self.build(
            "StorageDescriptor", Cols=cols, SerdeInfo=serde, **storage_fields
        )
        table_fields = {
            "Sd": storage,
            "PartitionKeys": partition_keys,
            "Parameters": table_def["props"],
        }
        return self.build("Table", DbName=db, TableName=tbl, **table_fields)

    def partition(self, entry):
        storage = self.build("StorageDescriptor", Location=entry["location"])
        return self.build(
            "Partition",
            DbName="sales",
            TableName="t1",
            Values=entry["vals"],
            Sd=storage,
        )

    def of(self, row):
        new_table = self.table(row["db"], row["tbl"], row["new_def"])
        factory = self.factory
        partitions = self.jvm.java.util.ArrayList(
            [self.partition(entry) for entry in row["partition_list"] or []]
        )
        no_files = self.jvm.java.util.Collections.emptyIterator()
        match row["kind"]:
            case "create_table":
                return factory.buildCreateTableMessage(new_table, no_files)
            case "drop_table":
                return factory.buildDropTableMessage(new_table)
            case "alter_table":
                return factory.buildAlterTableMessage(
                    self.table(row["old_db"], row["old_tbl"], row["old_def"]), new_table
                )
            case "add_partition":
                return factory.buildAddPartitionMessage(
                    new_table, partitions.iterator(), no_files
                )
            case "alter_partition":
                return factory.buildAlterPartitionMessage(
                    new_table, self.partition(row["old_partition"]), partitions[0]
                )
        return factory.buildDropPartitionMessage(new_table, partitions.iterator())


@pytest.mark.parametrize(
    "dumps", [[(0, 9)], [(0, 3), (2, 9)]], ids=["at once", "overlapping"]
)
def test_events_round_trip_through_notification_log(spark, tmp_path, dumps):
    complex_def = definition(
        cols=columns(a="map<int,int>", é="date"),
        serde_params={"quoteChar": '"'},
        props={"k": "\\\n"},
    )
    original, moved, recreated = (
        partition(location, "1", 'x"y') for location in ("first", "moved", "again")
    )
    preexisting = partition("older", "2", "")
    unknown = {"vals": ["3", "z"], "location": None}
    events = [
        event(1, "create_table", new_def=complex_def, partition_list=None),
        event(2, "add_partition", original, partition("other", "9", "x")),
        event(3, "alter_partition", moved, old_partition=original),
        event(4, "drop_partition", preexisting, moved, unknown),
        event(5, "add_partition", recreated),
        event(
            6,
            "alter_table",
            tbl="t2",
            old_tbl="t1",
            old_def=complex_def,
            partition_list=None,
        ),
        event(7, "drop_table", tbl="t2", partition_list=None),
    ]
    builder = MessageBuilder(spark)
    log = [
        (
            e["seq"],
            NOON_SECONDS,
            e["kind"].upper(),
            e["db"],
            e["tbl"],
            builder.of(e).toString(),
        )
        for e in events
    ]
    log[1] = (
        *log[1][:-1],
        base64.b64encode(gzip.compress(log[1][-1].encode())).decode(),
    )
    # The corrupt message is synthetic test data.
    log += [
        (8, NOON_SECONDS, "DROP_TABLE", "sales", "t1", "damaged"),
        (9, 0, "CREATE_DATABASE", "new", None, "{}"),
    ]
    previous_export = write_export(
        tmp_path / "earlier",
        catalog_partitions=[catalog_partition(1, "older", "2", "")],
    )
    for start, end in dumps:
        header = "EVENT_ID EVENT_TIME EVENT_TYPE DB_NAME TBL_NAME MESSAGE"
        dump_dir = write_dump(tmp_path, NOTIFICATION_LOG=[header, *log[start:end]])
        ingest.export_metastore_log(
            spark, dump_dir, str(tmp_path / "export"), previous_export
        )

    events[-1]["new_def"] = {}
    events.append(event(8, "unreadable_message", new_def={}, partition_list=None))
    assert_rows(
        Export(spark, str(tmp_path / "export"))["catalog_events"],
        make_dataframe(spark, "catalog_events", *events),
    )
    unreplicable_df = spark.read.parquet(
        str(tmp_path / "export" / "lost_changes.parquet")
    )
    expected = [(4, ["3", "z"], "unlocated_drop"), (8, None, "unreadable_message")]
    assert_rows(unreplicable_df.select("seq", "vals", "reason"), expected)


def test_mirror_resolves_location_of_dropped_partition_that_predates_log(
    spark, tmp_path
):
    partitions = [catalog_partition(1, "old", "1", "x")]
    source_dir = write_export(
        tmp_path / "source", catalog_tables=[table()], catalog_partitions=partitions
    )
    sync.initial_sync(spark, source_dir, str(tmp_path / "mirror"))
    drop_event = event(1, "drop_partition", partition("old", "1", "x"))
    row = (
        1,
        NOON_SECONDS,
        "DROP_PARTITION",
        "sales",
        "t1",
        MessageBuilder(spark).of(drop_event).toString(),
    )
    dump_dir = write_dump(
        tmp_path,
        NOTIFICATION_LOG=[
            "EVENT_ID EVENT_TIME EVENT_TYPE DB_NAME TBL_NAME MESSAGE",
            row,
        ],
    )
    events_df = ingest.export_metastore_log(
        spark, dump_dir, str(tmp_path / "export"), mirror_dir=str(tmp_path / "mirror")
    )
    assert_rows(events_df, make_dataframe(spark, "catalog_events", drop_event))
