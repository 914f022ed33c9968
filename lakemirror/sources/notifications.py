"""Build the change log from a Hive metastore's ``NOTIFICATION_LOG``, without running any code in the metastore.

Notification messages are JSON, optionally gzipped and base64-encoded. Tables and partitions are embedded as JSON
strings in Thrift's encoding: fields are keyed by ID, a list is ``[type, length, entries...]`` and a map is
``[key type, value type, size, {entries}]``.
"""

from __future__ import annotations

import base64
import gzip
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    udf,
    when,
)

from lakemirror.functions import events as log
from lakemirror.functions.definitions import coalesce_array
from lakemirror.functions.locations import absolute_location
from lakemirror.functions.times import to_utc_ntz
from lakemirror.mirror import Mirror
from lakemirror.operators.admission import get_rejections
from lakemirror.operators.keyed import skew_join, union_by_name
from lakemirror.operators.ordered import SlicedWindow
from lakemirror.schemas import PARTITION_KEY, TABLE_KEY
from lakemirror.storage.scratch import materialize

_MESSAGE_SCHEMA = (
    "db string, tableObjJson string, tableObjBeforeJson string, tableObjAfterJson string, "
    "partitionListJson array<string>, partitionObjBeforeJson string, partitionObjAfterJson string, "
    "partitions array<map<string,string>>"
)

# Schemas for the Thrift fields we read, keyed by field ID.
_TEXT = "struct<str string>"
_LIST = "struct<lst array<string>>"
_MAP = "struct<map array<string>>"
_FIELD = f"`1` {_TEXT}, `2` {_TEXT}"  # name, type
_SERDE = f"struct<rec struct<`2` {_TEXT}, `3` {_MAP}>>"  # class, parameters
_STORAGE = f"struct<rec struct<`1` {_LIST}, `2` {_TEXT}, `3` {_TEXT}, `7` {_SERDE}>>"  # columns, location, input, SerDe
_TABLE = f"`1` {_TEXT}, `2` {_TEXT}, `7` {_STORAGE}, `8` {_LIST}, `9` {_MAP}"  # name, db, storage, keys, properties
_PARTITION = f"`1` {_LIST}, `6` struct<rec struct<`2` {_TEXT}>>"  # values, storage


def _parse_thrift_list(thrift_list: Column) -> Column:
    return F.filter(thrift_list["lst"], lambda _, index: index >= 2)


def _columns(thrift_list: Column) -> Column:
    fields = transform(
        _parse_thrift_list(thrift_list), lambda entry: from_json(entry, _FIELD)
    )
    return transform(
        fields,
        lambda field: struct(
            field["1"]["str"].alias("name"), field["2"]["str"].alias("type")
        ),
    )


def _parse_thrift_map(thrift_map: Column) -> Column:
    return from_json(get(thrift_map["map"], 3), "map<string,string>")


def _definition(table: Column) -> Column:
    storage = table["7"]["rec"]
    serde = storage["7"]["rec"]
    return struct(
        storage["2"]["str"].alias("location"),
        storage["3"]["str"].alias("input_format"),
        serde["2"]["str"].alias("serde"),
        _parse_thrift_map(serde["3"]).alias("serde_params"),
        _parse_thrift_map(table["9"]).alias("props"),
        _columns(storage["1"]).alias("cols"),
        _columns(table["8"]).alias("partition_keys"),
    )


def _parse_partitions(json_strings: Column) -> Column:
    def to_partition_struct(partition: Column) -> Column:
        location = partition["6"]["rec"]["2"]["str"]
        return struct(
            coalesce_array(_parse_thrift_list(partition["1"])).alias("vals"),
            location.alias("location"),
        )

    return transform(
        transform(
            array_compact(json_strings), lambda text: from_json(text, _PARTITION)
        ),
        to_partition_struct,
    )


def _decompress_message(message: Column) -> Column:
    """Decompress messages that start with the gzip magic number. Uses a Python UDF, as Spark has no gzip function."""

    @udf("string", useArrow=True)
    def decompress(encoded: str | None) -> str | None:
        try:
            return encoded and gzip.decompress(base64.b64decode(encoded)).decode()
        except (OSError, EOFError, ValueError, zlib.error):
            return None

    return coalesce(decompress(when(message.startswith("H4sI"), message)), message)


def parse_notifications(notifications: DataFrame) -> DataFrame:
    """Parse table notifications into change log events. Supports batch and streaming DataFrames.

    Dropped partitions have a null location because their messages only contain the partition values; see
    :func:`resolve_drop_locations`. The metastore only logs successful operations, so ``ok`` is always true.
    Events with a corrupt message get the ``UNREADABLE`` kind.
    """
    message = col("message")
    table = col("table")
    old_table = col("old_table")
    partition_keys = coalesce_array(_columns(table["8"])["name"])

    def spec_to_partition(spec: Column) -> Column:
        vals = array_compact(transform(partition_keys, lambda key: spec[key]))
        return struct(vals.alias("vals"), lit(None).cast("string").alias("location"))

    partition_list = (
        when(
            log.is_kind(log.ADD_PARTITION),
            _parse_partitions(message["partitionListJson"]),
        )
        .when(
            log.is_kind(log.ALTER_PARTITION),
            _parse_partitions(array(message["partitionObjAfterJson"])),
        )
        .when(
            log.is_kind(log.DROP_PARTITION),
            transform(message["partitions"], spec_to_partition),
        )
    )
    committed_at = to_utc_ntz(timestamp_seconds("EVENT_TIME"))
    return (
        notifications.filter("TBL_NAME is not null")
        .withColumns(
            {
                "message": from_json(
                    _decompress_message(col("MESSAGE")), _MESSAGE_SCHEMA
                ),
                "kind": lower("EVENT_TYPE"),
            }
        )
        .withColumn(
            "table",
            from_json(
                coalesce(message["tableObjAfterJson"], message["tableObjJson"]), _TABLE
            ),
        )
        .withColumn("old_table", from_json(message["tableObjBeforeJson"], _TABLE))
        .select(
            col("EVENT_ID").cast("bigint").alias("seq"),
            committed_at.alias("event_time"),
            committed_at.alias("received_at"),
            when(message["db"].isNull(), log.UNREADABLE)
            .otherwise(col("kind"))
            .alias("kind"),
            lit(True).alias("ok"),
            coalesce(table["2"]["str"], "DB_NAME").alias("db"),
            coalesce(table["1"]["str"], "TBL_NAME").alias("tbl"),
            _definition(table).alias("new_def"),
            old_table["2"]["str"].alias("old_db"),
            old_table["1"]["str"].alias("old_tbl"),
            when(old_table.isNotNull(), _definition(old_table)).alias("old_def"),
            partition_list.alias("partition_list"),
            get(_parse_partitions(array(message["partitionObjBeforeJson"])), 0).alias(
                "old_partition"
            ),
        )
    )


def mentions(events: DataFrame) -> DataFrame:
    """Explode events into one row per partition: table key, ``seq``, ``pos``, ``vals``, ``location``, ``is_drop``."""
    is_drop = log.is_kind(log.DROP_PARTITION).alias("is_drop")
    exploded = events.select(*TABLE_KEY, "seq", is_drop, posexplode("partition_list"))
    return exploded.select(*TABLE_KEY, "seq", "is_drop", "pos", "col.*")


def get_mirrored_locations(mirror: Mirror) -> DataFrame:
    """Return the key and absolute location of each mirrored partition, for :func:`resolve_drop_locations`."""
    partitions = skew_join(
        mirror.partitions, mirror.tables.select(*TABLE_KEY, "location"), TABLE_KEY
    )
    return partitions.select(
        *PARTITION_KEY, absolute_location("location", "rel_location").alias("location")
    )


def find_unreplicable_events(events: DataFrame) -> DataFrame:
    """Return rejections for events the mirror can't replicate: ``unreadable_message`` or ``unlocated_drop``."""
    unresolved_drops = (
        mentions(events)
        .filter("is_drop and location is null")
        .withColumn("pos", col("pos") + 1)
    )
    unresolved_drops = unresolved_drops.withColumns(
        {"kind": lit(log.DROP_PARTITION), "reason": lit("unlocated_drop")}
    )
    unreadable_events = events.filter(log.is_kind(log.UNREADABLE)).withColumn(
        "reason", col("kind")
    )
    return get_rejections(unreadable_events).union(get_rejections(unresolved_drops))


def resolve_drop_locations(events: DataFrame, *prior_locations: DataFrame) -> DataFrame:
    """Fill in each dropped partition's last known location, since the mirror drops partitions by location.

    The location comes from the partition's latest add or alter event before the drop. Pass state that predates
    ``events`` as ``prior_locations``: :func:`mentions` of older events, and catalog partitions or
    :func:`get_mirrored_locations` from before all events. The location stays null if no input provides it.
    """
    events = materialize(events)
    is_drop = log.is_kind(log.DROP_PARTITION)
    dropped_keys = mentions(events).filter("is_drop").select(*PARTITION_KEY).distinct()
    history = (
        union_by_name(mentions(events), *prior_locations)
        .select(*mentions(events).columns)
        .fillna({"is_drop": False})
    )
    history = skew_join(history, dropped_keys, PARTITION_KEY).distinct()

    location_update = when(~col("is_drop"), struct("seq", "pos", "location"))
    window = SlicedWindow.by(history, PARTITION_KEY, "seq", "pos", "location")
    indexed_partition = struct(
        "pos", struct("vals", "last_seen.location").alias("partition")
    )
    resolved_partitions = (
        window.running(last_seen=(F.max, location_update))
        .rows.filter("is_drop")
        .groupBy("seq")
        .agg(
            sort_array(collect_list(indexed_partition))["partition"].alias(
                "partition_list"
            )
        )
    )
    drop_events = events.filter(is_drop).dropDuplicates(["seq"]).drop("partition_list")
    return events.filter(~is_drop).unionByName(
        drop_events.join(resolved_partitions, "seq", "left")
    )
