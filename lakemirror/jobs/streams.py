"""Streaming jobs that consume an exported table and incrementally update a stored result.

Each job processes all available data and exits, or runs until stopped if a trigger ``interval`` is given.
Restarting with the same ``out_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from lakemirror.jobs.defaults import resolve_output_folder
from lakemirror.settings import STANDARD, Settings
from lakemirror.sources.export import Export
from lakemirror.streaming.consumer import Consumer
from lakemirror.streaming.files import UnpublishedFiles
from lakemirror.streaming.journal import ChangeJournal
from lakemirror.streaming.monitors import (
    AuditLog,
    OvertakenEvents,
    PartitionBursts,
    ReplicationLoad,
)
from lakemirror.streaming.replication import Replicator
from lakemirror.streaming.statements import Outbox


def _run_consumer(
    consumer: Consumer, stream: DataFrame, interval: str | None
) -> DataFrame:
    consumer.follow(stream, interval).awaitTermination()
    return consumer.result()


def replicate_with_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = STANDARD,
    interval: str | None = None,
) -> DataFrame:
    """Apply the change log to a mirror's tables, partitions and files, and return its file manifest."""
    export = Export(spark, data_dir)
    mirror = export.mirror(resolve_output_folder(spark, out_dir, "mirror"), settings)
    load_listing = (
        (lambda: export["storage_objects"]) if export.has("storage_objects") else None
    )
    replicator = Replicator(mirror, export.warehouse(settings), load_listing)
    replicator.follow(export.stream("catalog_events"), interval).awaitTermination()
    return replicator.mirror().files


def audit_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = STANDARD,
    interval: str | None = None,
) -> DataFrame:
    """Record every event and partition that replication would skip, with the reason."""
    export = Export(spark, data_dir)
    audit = AuditLog(
        spark,
        resolve_output_folder(spark, out_dir, "audit"),
        export.warehouse(settings),
    )
    return _run_consumer(audit, export.stream("catalog_events"), interval).select(
        "seq", "pos", "db", "tbl", "kind", "reason"
    )


def trim_change_journal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = STANDARD,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a compacted copy of the change log, removing events superseded by a later table create or drop."""
    export = Export(spark, data_dir)
    journal = ChangeJournal(
        spark,
        resolve_output_folder(spark, out_dir, "journal"),
        export.warehouse(settings),
    )
    journal.follow(export.stream("catalog_events"), interval).awaitTermination()
    journal.trim()
    return journal.result()


def stream_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = STANDARD,
    interval: str | None = None,
) -> DataFrame:
    """Maintain an outbox of warehouse commands and return their statements.

    Executing a table's statements ordered by ``step`` and ``statement_no`` yields the same state as an in-order replay.
    """
    export = Export(spark, data_dir)
    outbox = Outbox(
        spark,
        resolve_output_folder(spark, out_dir, "outbox"),
        export.warehouse(settings),
    )
    statements = _run_consumer(
        outbox, export.stream("catalog_events"), interval
    ).select("*", posexplode("steps"))
    order_cols = "db", "tbl", "step", "pos + 1 statement_no"
    return statements.selectExpr(
        *order_cols, "round_day", "first_seq", "last_seq", "target_namespace", "col.*"
    )


def stream_replication_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count events, failures and partitions per hour and event kind."""
    monitor = ReplicationLoad(
        spark, resolve_output_folder(spark, out_dir, "replication-load")
    )
    return _run_consumer(
        monitor, Export(spark, data_dir).stream("catalog_events"), interval
    )


def stream_out_of_order_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Flag events that arrived after an event with a higher sequence number for the same table."""
    monitor = OvertakenEvents(
        spark, resolve_output_folder(spark, out_dir, "overtaken-events")
    )
    return _run_consumer(
        monitor, Export(spark, data_dir).stream("catalog_events"), interval
    )


def stream_partition_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Detect bursts of partition additions per table and count the batched statements each burst needs."""
    monitor = PartitionBursts(
        spark, resolve_output_folder(spark, out_dir, "partition-bursts")
    )
    return _run_consumer(
        monitor, Export(spark, data_dir).stream("catalog_events"), interval
    )


def stream_unpublished_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor incoming files and return the tables and partitions that need a touch event to register them."""
    export = Export(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "unpublished-files")
    monitor = UnpublishedFiles(
        spark, out_dir, export.mirror(f"{out_dir}/mirror", STANDARD)
    )
    return _run_consumer(monitor, export.stream("storage_objects"), interval)
