"""An outbox of warehouse commands that a consumer can execute sequentially.

Each table has one replay round per day on which it received events. A round emits all of the table's events to date in
seq order, starting from that day's minimum seq. Events that follow a late event are therefore replayed after it, so a
late ``CREATE OR REPLACE`` cannot permanently drop added partitions. Within a round, consecutive partition additions are
merged into statements of up to ``BATCH_SIZE`` partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lakemirror.functions import events as log
from lakemirror.functions.partitions import BATCH_SIZE, batch_count
from lakemirror.operators.admission import (
    get_event_rejections,
    filter_in_scope,
    deduplicate_events,
    validate_events,
)
from lakemirror.operators.keyed import skew_join, union_by_name
from lakemirror.operators.ordered import SlicedWindow
from lakemirror.operators.picking import POSITION, filter_by_position, with_row_position
from lakemirror.operators.placement import Warehouse
from lakemirror.plans import ddl
from lakemirror.schemas import REJECTIONS, TABLE_KEY
from lakemirror.storage.store import BUCKET_BYTES, Version
from lakemirror.streaming.consumer import Consumer, filter_unseen

_ROUND_KEY = [*TABLE_KEY, "round_day"]
_STEPS = "array<struct<statement_kind string, statement string>>"


class Outbox(Consumer):
    """Stores a change stream's commands, numbered by ``step`` within each table, along with its rejections.

    All state is append-only. Each micro-batch recomputes rounds only for the affected tables, starting from the earliest
    day of its events, and writes them as a new ``revision``. Events read in delivery order therefore only ever revise
    the current day, and a consumer can treat the rounds of earlier days as final.

    Commands are batched and numbered using only each event's partition count; the SQL text is joined in last.
    """

    schemas = {
        # Each event's statements are rendered once, however often it is replayed.
        "journal": (
            "seq bigint, db string, tbl string, kind string, day date, target_namespace string, location string, "
            f"is_runnable boolean, steps {_STEPS}, clauses array<string>"
        ),
        "rounds": "db string, tbl string, round_day date, from_seq bigint, revision bigint",
        "commands": (
            "db string, tbl string, step bigint, round_day date, kind string, first_seq bigint, last_seq bigint, "
            f"n_partitions int, target_namespace string, steps {_STEPS}, revision bigint"
        ),
        "rejected": REJECTIONS,
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        super().__init__(spark, folder, bucket_bytes)
        self.warehouse = warehouse

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_in_scope(stream, self.warehouse.settings).filter(
            log.is_kind(*log.KNOWN_KINDS)
        )

    def result(self) -> DataFrame:
        """Return each round's latest commands, with their target namespace and ``steps`` (statement_kind, statement)."""
        version = self.store.latest()
        latest_revisions = (
            version.read("rounds")
            .groupBy(*_ROUND_KEY)
            .agg(F.max("revision").alias("revision"))
        )
        commands = with_row_position(version.read("commands"))
        return filter_by_position(
            commands, skew_join(commands, latest_revisions, [*_ROUND_KEY, "revision"])
        ).drop("revision")

    def rejected(self) -> DataFrame:
        """Return unsupported definitions, invalid partitions and unsafe names and types. None appears in runnable SQL."""
        return self.store.latest().read("rejected")

    def merge(self, batch: DataFrame) -> None:
        base_version = self.store.latest()
        version = self._journal(base_version, batch)

        affected_tables = (
            version.read_appended("journal")
            .groupBy(*TABLE_KEY)
            .agg(F.min("day").alias("from_day"))
        )
        recent_events = skew_join(
            version.read("journal"), affected_tables, TABLE_KEY
        ).filter("day >= from_day")
        rounds = recent_events.groupBy(*TABLE_KEY, col("day").alias("round_day")).agg(
            F.min("seq").alias("from_seq")
        )
        revision = lit(base_version.number + 1).cast("bigint")
        version = version.stage(
            appended={"rounds": rounds.withColumn("revision", revision)}
        )

        prior_commands = skew_join(
            base_version.read("commands"), affected_tables, TABLE_KEY
        ).filter("round_day < from_day")
        last_step = F.max(struct("round_day", "revision", "step"))["step"]
        step_offsets = prior_commands.groupBy(*TABLE_KEY).agg(
            last_step.alias("steps_before")
        )
        rounds = version.read_appended("rounds")
        journal = version.read("journal").filter(
            col("seq") >= rounds.agg(F.min("from_seq")).scalar()
        )
        with self.store.spooled(
            _split_events_by_step(
                _assign_events_to_rounds(journal, rounds, step_offsets)
            )
        ) as event_slices:
            commands = _build_commands(event_slices, journal).withColumn(
                "revision", revision
            )
            version.commit(
                appended={
                    "commands": commands.select(base_version.read("commands").columns)
                }
            )

    def _journal(self, version: Version, batch: DataFrame) -> Version:
        """Stage the rendered statements and rejections for the batch's new events."""
        validated = validate_events(batch, self.warehouse).drop(
            "old_def", "partition_list", "old_partition"
        )
        with self.store.spooled(validated) as spooled:
            incoming = with_row_position(spooled)
            events = filter_by_position(
                incoming,
                filter_unseen(
                    deduplicate_events(incoming.select("seq", POSITION)),
                    version.read("journal"),
                    spooled,
                ),
            )
            dated_events = events.withColumn("day", col("received_at").cast("date"))
            rendered = ddl.with_mergeable_steps(
                dated_events, self.warehouse.settings
            ).select(version.read("journal").columns)
            rejections = get_event_rejections(events).unionByName(
                ddl.find_unsafe_events(events)
            )
            return version.stage(appended={"journal": rendered, "rejected": rejections})


def _assign_events_to_rounds(
    journal: DataFrame, rounds: DataFrame, step_offsets: DataFrame
) -> DataFrame:
    """Return one row per event for each of the ``rounds`` that emits it. A table has at most one round per day.

    ``n_clauses`` is null unless the event registers partitions.
    """
    rounds_by_table = rounds.groupBy(*TABLE_KEY).agg(
        collect_list(struct("round_day", "from_seq")).alias("rounds")
    )
    matching_rounds = F.filter(
        "rounds",
        lambda r: (col("day") <= r["round_day"]) & (col("seq") >= r["from_seq"]),
    )
    n_clauses = when(log.is_kind(*log.REGISTERING_KINDS), size("clauses")).alias(
        "n_clauses"
    )
    event_metadata = journal.select(*TABLE_KEY, "seq", "day", n_clauses)
    return skew_join(
        event_metadata, rounds_by_table.join(step_offsets, TABLE_KEY, "left"), TABLE_KEY
    ).select(
        *TABLE_KEY,
        explode(matching_rounds["round_day"]).alias("round_day"),
        "seq",
        "n_clauses",
        "steps_before",
    )


def _split_events_by_step(round_events: DataFrame) -> DataFrame:
    """Return one row per emitted event and ``step``, covering the whole event or ``length`` clauses from ``start``."""
    # Within a run of consecutive partition registrations, an event's clauses span (start_offset, end_offset].
    is_standalone = isnull("n_clauses")
    end_offset = col("through")
    start_offset = end_offset - col("n_clauses")
    n_new_steps = when(is_standalone, 1).otherwise(
        batch_count(end_offset) - batch_count(start_offset)
    )
    running_totals = (
        SlicedWindow.by(round_events, TABLE_KEY, "round_day", "seq")
        .running(run_no=(F.sum, is_standalone.cast("int")))
        .within("round_day")
        .within("run_no")
        .running(through=(F.sum, col("n_clauses")))
        .across("round_day", "run_no")
        .running(n_steps=(F.sum, n_new_steps))
        .rows.filter("not n_clauses <=> 0")
    )
    batch_no = col("batch_no")
    slice_offset = greatest(start_offset, (batch_no - 1) * BATCH_SIZE)
    last_step = zeroifnull("steps_before") + col("n_steps")
    batch_numbers = sequence(batch_count(start_offset + 1), batch_count(end_offset))
    return running_totals.withColumn("batch_no", explode_outer(batch_numbers)).select(
        *_ROUND_KEY,
        "seq",
        (last_step - zeroifnull(batch_count(end_offset) - batch_no)).alias("step"),
        (slice_offset - start_offset + 1).cast("int").alias("start"),
        (least(end_offset, batch_no * BATCH_SIZE) - slice_offset)
        .cast("int")
        .alias("length"),
    )


def _build_commands(event_slices: DataFrame, journal: DataFrame) -> DataFrame:
    """Build the commands. Merged additions first ensure the table exists, as defined by their first runnable event."""
    standalone = event_slices.filter("length is null").selectExpr(
        *_ROUND_KEY, "step", "seq", "seq first_seq", "seq last_seq"
    )
    partition_events = journal.filter(log.is_kind(*log.REGISTERING_KINDS)).select(
        "seq", "is_runnable", "clauses"
    )
    clause_slice = struct("seq", F.slice("clauses", "start", "length").alias("clauses"))
    # Force sort-merge joins: statements compress so well that Spark would underestimate their size and broadcast them.
    merged = (
        event_slices.filter("length is not null")
        .join(partition_events.hint("merge"), "seq")
        .groupBy(*_ROUND_KEY, "step")
        .agg(
            coalesce(F.min(when(col("is_runnable"), col("seq"))), F.min("seq")).alias(
                "seq"
            ),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            flatten(sort_array(collect_list(clause_slice))["clauses"]).alias("clauses"),
        )
    )
    event_details = journal.select(
        "seq", "kind", "target_namespace", "location", "steps"
    ).hint("merge")
    is_merged = isnotnull("clauses")
    command_columns = {
        "kind": when(is_merged, log.ADD_PARTITION).otherwise(col("kind")),
        "n_partitions": when(is_merged, size("clauses")).otherwise(0),
        "steps": when(is_merged, ddl.merged_steps()).otherwise(col("steps")),
    }
    return (
        union_by_name(standalone, merged)
        .join(event_details, "seq")
        .withColumns(command_columns)
    )
