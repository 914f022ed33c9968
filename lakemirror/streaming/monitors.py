"""Persisted monitoring reports on the change stream, updated incrementally with each micro-batch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, size

from lakemirror.functions import events as log
from lakemirror.functions.definitions import coalesce_array
from lakemirror.functions.partitions import batch_count
from lakemirror.functions.times import floor_time
from lakemirror.operators.admission import get_event_rejections, validate_events
from lakemirror.operators.keyed import skew_join
from lakemirror.operators.ordered import SlicedWindow
from lakemirror.operators.placement import Warehouse
from lakemirror.schemas import REJECTIONS, TABLE_KEY
from lakemirror.storage.store import BUCKET_BYTES
from lakemirror.streaming.consumer import Consumer, filter_unseen

BURST_GAP = timedelta(minutes=30)


def _n_listed() -> Column:
    return size(coalesce_array("partition_list")).alias("n_listed")


class AuditLog(Consumer):
    """Maintains a dead-letter table of skipped events and rejected partitions, with the reason for each."""

    schemas = {"result": REJECTIONS}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        super().__init__(spark, folder, bucket_bytes)
        self.warehouse = warehouse

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_event_rejections(validate_events(stream_df, self.warehouse))

    def merge(self, batch_df: DataFrame) -> None:
        version = self.store.latest()
        version.commit(
            appended={
                "result": filter_unseen(
                    batch_df.distinct(), version.read("result"), batch_df
                )
            }
        )


class ReplicationLoad(Consumer):
    """Counts events, failures and listed partitions by commit hour and event kind."""

    schemas = {
        "seen": "seq bigint, hour_start timestamp_ntz, kind string, ok boolean, n_listed int",
        "result": "hour_start timestamp_ntz, kind string, n_events bigint, n_failed bigint, n_partitions bigint",
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_start = floor_time(col("event_time"), timedelta(hours=1)).alias(
            "hour_start"
        )
        return stream_df.select("seq", hour_start, "kind", "ok", _n_listed())

    def merge(self, batch_df: DataFrame) -> None:
        keys = ["hour_start", "kind"]
        count_cols = ["n_events", "n_failed", "n_partitions"]
        version = self.store.latest()
        version = version.stage(
            appended={
                "seen": filter_unseen(
                    batch_df.distinct(), version.read("seen"), batch_df
                )
            }
        )
        new_counts = version.read_appended("seen").selectExpr(
            *keys,
            "1 n_events",
            "int(not ok) n_failed",
            "if(ok, n_listed, 0) n_partitions",
        )
        version = version.touching(new_counts, keys, ["result"])
        totals_df = (
            version.read("result")
            .unionByName(new_counts)
            .groupBy(*keys)
            .agg(*(F.sum(c).alias(c) for c in count_cols))
        )
        version.commit({"result": totals_df})


class OvertakenEvents(Consumer):
    """Reports events delivered after a higher-seq event for the same table, along with the highest such seq."""

    schemas = {
        "seen": "seq bigint, db string, tbl string, kind string, received_at timestamp_ntz",
        "result": "seq bigint, db string, tbl string, kind string, overtaken_by bigint",
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("seq", *TABLE_KEY, "kind", "received_at")

    def merge(self, batch_df: DataFrame) -> None:
        version = self.store.latest()
        version = version.stage(
            appended={
                "seen": filter_unseen(
                    batch_df.distinct(), version.read("seen"), batch_df
                )
            }
        )
        new_events = version.read_appended("seen")
        bounds = F.min("seq").alias("lowest"), F.min("received_at").alias("earliest")

        # A stored event matters only if it could be out of order relative to a new event for the same table.
        # Batch-level bounds enable file skipping, and per-table bounds reduce the rows to sort.
        def is_candidate(min_seq: Column, min_received_at: Column) -> Column:
            return (col("seq") >= min_seq) | (col("received_at") > min_received_at)

        recent_events = version.read("seen").filter(
            is_candidate(*(new_events.agg(bound).scalar() for bound in bounds))
        )
        candidates = skew_join(
            recent_events, new_events.groupBy(*TABLE_KEY).agg(*bounds), TABLE_KEY
        )
        candidates = candidates.filter(
            is_candidate(col("lowest"), col("earliest"))
        ).select(new_events.columns)
        # Break ties by seq so that events delivered at the same time are not flagged as out of order.
        delivery_window = SlicedWindow.by(candidates, TABLE_KEY, "received_at", "seq")
        late_events = delivery_window.running(
            overtaken_by=(F.max, col("seq"))
        ).rows.filter("overtaken_by > seq")

        version = version.touching(late_events, ["seq"], ["result"])
        all_late_events = version.read("result").unionByName(
            late_events.drop("received_at")
        )
        max_overtaken_by = F.max("overtaken_by").alias("overtaken_by")
        version.commit(
            {
                "result": all_late_events.groupBy("seq", *TABLE_KEY, "kind").agg(
                    max_overtaken_by
                )
            }
        )


class PartitionBursts(Consumer):
    """Sessionizes each table's partition registrations into bursts with no gap longer than :data:`BURST_GAP`."""

    schemas = {
        "seen": "seq bigint, db string, tbl string, event_time timestamp_ntz, n_listed int",
        "result": (
            "db string, tbl string, first_time timestamp_ntz, last_time timestamp_ntz, "
            "n_events bigint, n_partitions bigint, n_batches bigint"
        ),
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(log.is_committed(*log.REGISTERING_KINDS)).select(
            "seq", *TABLE_KEY, "event_time", _n_listed()
        )

    def merge(self, batch_df: DataFrame) -> None:
        version = self.store.latest()
        version = version.stage(
            appended={
                "seen": filter_unseen(
                    batch_df.distinct(), version.read("seen"), batch_df
                )
            }
        )
        new_intervals = version.read_appended("seen").selectExpr(
            *TABLE_KEY,
            "event_time first_time",
            "event_time last_time",
            "1 n_events",
            "n_listed n_partitions",
        )
        version = version.touching(new_intervals, TABLE_KEY, ["result"])
        bursts = merge_intervals(
            version.read("result").drop("n_batches").unionByName(new_intervals),
            BURST_GAP,
        )
        version.commit(
            {"result": bursts.withColumn("n_batches", batch_count(col("n_partitions")))}
        )


def merge_intervals(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each table's time intervals that overlap or are at most ``gap`` apart, summing their counts.

    Intervals that start in the same ``gap``-sized time bucket always merge, so they are pre-aggregated.
    The window then processes at most one row per time bucket, regardless of a table's event count.
    """
    agg_exprs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("n_events").alias("n_events"),
        F.sum("n_partitions").alias("n_partitions"),
    ]
    bucketed_df = intervals.groupBy(
        *TABLE_KEY, floor_time(col("first_time"), gap).alias("interval")
    ).agg(*agg_exprs)
    window_spec = Window.partitionBy(*TABLE_KEY).orderBy("interval")
    prev_max_end = F.max("last_time").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.withColumn("starts", col("first_time") - prev_max_end > lit(gap))
        .withColumn("number", count_if("starts").over(window_spec))
        .groupBy(*TABLE_KEY, "number")
        .agg(*agg_exprs)
        .drop("number")
    )
