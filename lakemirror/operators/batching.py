"""Batching of a table's consecutive partition additions into fewer, larger warehouse statements."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from lakemirror.functions import events as log
from lakemirror.functions.partitions import batch_count
from lakemirror.operators.admission import deduplicate_events
from lakemirror.operators.keyed import skew_join
from lakemirror.operators.ordered import SlicedWindow
from lakemirror.schemas import TABLE_KEY


class EventRuns(NamedTuple):
    """All events, materialized as ``source``, and the ``registering`` events with their offsets within each run."""

    source: DataFrame
    registering: DataFrame
    keys: Sequence[str]
    entries: str


def find_event_runs(
    events: DataFrame, keys: Sequence[str], entries_col: str
) -> EventRuns:
    """Find runs of consecutive add and alter partition events per key in deduplicated ``events``.

    Any other event ends a run. ``entries_col`` names the array column that holds each event's partitions.
    """
    is_registration = log.is_kind(*log.REGISTERING_KINDS)
    window = SlicedWindow.by(events, keys, "seq")
    registrations = (
        window.running(run_no=(F.sum, (~is_registration).cast("int")))
        .within("run_no")
        .running(
            run_seq=(F.min, when(is_registration, col("seq"))),
            through=(F.sum, when(is_registration, size(entries_col))),
        )
        .rows.filter(is_registration)
    )
    return EventRuns(window.rows, registrations, keys, entries_col)


def split_runs_into_batches(runs: EventRuns, *aggregates: Column) -> DataFrame:
    """Concatenate the entries of each run and split them into batches that each fit in one statement.

    Returns the keys, ``run_seq``, a 1-based ``batch_no``, the batch's entries, the ``first_seq`` and ``last_seq``
    of their source events, and the ``aggregates`` over those events.
    """
    with_offsets = runs.registering.withColumn(
        "before", col("through") - size(runs.entries)
    )
    return (
        with_offsets.select(
            *with_offsets.drop(runs.entries).columns,
            posexplode(runs.entries).alias("index", "entry"),
        )
        .groupBy(
            *runs.keys,
            "run_seq",
            batch_count(expr("before + index + 1")).cast("int").alias("batch_no"),
        )
        .agg(
            sort_array(collect_list(struct("seq", "index", "entry")))["entry"].alias(
                runs.entries
            ),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            *aggregates,
        )
    )


def compact_partition_batches(
    events: DataFrame, *first_event_cols: Column | str
) -> DataFrame:
    """Batch each table's ``partitions`` with :func:`split_runs_into_batches`.

    Adds ``first_event_cols`` from each run's first event. Order, duplicates and invalid partitions are preserved.
    """
    committed = events.filter(log.is_committed(*log.KNOWN_KINDS))
    deduplicated = deduplicate_events(
        committed.select(
            *TABLE_KEY,
            "seq",
            "kind",
            log.affected_partitions().alias("partitions"),
            *first_event_cols,
        )
    )
    runs = find_event_runs(deduplicated, TABLE_KEY, "partitions")
    run_attributes = runs.source.drop(
        *TABLE_KEY, "kind", "partitions"
    ).withColumnRenamed("seq", "run_seq")
    return skew_join(split_runs_into_batches(runs), run_attributes, ["run_seq"])
