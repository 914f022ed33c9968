"""Replication state tables and the functions that merge a batch of events into them.

Events are never replayed sequentially. The current state is derived from a few min/max values per key, which
any batch can update with an aggregation:

* A table is *reset* by its latest create or drop event. Earlier events are ignored.
* Its definition is the first one provided by an event since the reset, plus subsequent column changes.
* Its partitions are derived from the *marks* described in :mod:`lakemirror.operators.deferred`.

As a result, a table with many events is never processed by a single task, late events take effect in seq order,
and duplicates have no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, min_by, struct, when

from lakemirror import schemas
from lakemirror.functions import events as log
from lakemirror.operators.admission import accepted, validate_event_partitions
from lakemirror.operators.columns import evolve_columns
from lakemirror.operators.deferred import apply_removals
from lakemirror.operators.keyed import aggregate_min_max, skew_join, union_by_name
from lakemirror.operators.picking import POSITION, filter_by_position, with_row_position
from lakemirror.schemas import TABLE_KEY
from lakemirror.storage.store import Version

_ENTRY = f"struct<{schemas.MIRROR_ENTRY}>"
_VALIDATED_PARTITION = (
    "struct<vals array<string>, location string, rel_location string, problem string>"
)
_COLUMN_CHANGE = f"dropped array<string>, added {schemas.BOUND_COLUMN_LIST}"

# Replication state tables, stored alongside the mirror.
STATE_SCHEMAS = {
    # Validated events. `defines` flags those that create their table if it doesn't exist.
    "journal": (
        "seq bigint, kind string, db string, tbl string, acting_db string, reason string, defines boolean, "
        f"resets boolean, definition {_ENTRY}, partitions array<{_VALIDATED_PARTITION}>, {_COLUMN_CHANGE}"
    ),
    # The seq of each table's latest event, reset and definition, plus flags for changes made by the last batch.
    "progress": (
        "db string, tbl string, last_seq bigint, reset_seq bigint, defined_seq bigint, "
        "just_reset boolean, just_redefined boolean, just_dropped_late boolean"
    ),
    # Each table's initial definition and column changes since its reset.
    "origins": f"db string, tbl string, seq bigint, definition {_ENTRY}",
    "column_changes": f"db string, tbl string, seq bigint, {_COLUMN_CHANGE}",
}


def _select_defining_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select the events that create their table if it doesn't exist, with ``acting_db`` aliased to ``db``."""
    return events.filter("defines").selectExpr("acting_db db", "tbl", "seq", *columns)


def merge_progress(version: Version, events: DataFrame) -> DataFrame:
    """Merge the journal rows in ``events`` into each table's progress."""
    event_seqs = events.selectExpr(
        *TABLE_KEY,
        "seq new_seq",
        "if(resets, seq, null) new_reset",
        f"if(resets and kind = '{log.DROP_TABLE}', seq, null) new_drop",
    )
    definition_seqs = _select_defining_events(events).selectExpr(
        *TABLE_KEY, "seq new_definition"
    )
    seq_cols = [
        "last_seq",
        "reset_seq",
        "defined_seq",
        "new_seq",
        "new_reset",
        "new_drop",
        "new_definition",
    ]
    return (
        union_by_name(version.read("progress"), event_seqs, definition_seqs)
        .groupBy(*TABLE_KEY)
        .agg(*(F.max(name).alias(name) for name in seq_cols))
        .selectExpr(
            *TABLE_KEY,
            "greatest(last_seq, new_seq) last_seq",
            "greatest(reset_seq, new_reset) reset_seq",
            "greatest(defined_seq, new_definition) defined_seq",
            "not (greatest(reset_seq, new_reset) <=> reset_seq) just_reset",
            "coalesce(new_reset, new_definition) is not null just_redefined",
            "new_drop < defined_seq and new_drop = greatest(reset_seq, new_reset) just_dropped_late",
        )
    )


def new_marks(events: DataFrame) -> DataFrame:
    """Build marks for the partition registrations, partition drops and table resets in the given journal rows."""
    partition_values = when(log.is_kind(*log.REGISTERING_KINDS), col("vals")).alias(
        "vals"
    )
    partition_marks = accepted(validate_event_partitions(events)).select(
        *TABLE_KEY, partition_values, "rel_location", "seq", "pos"
    )
    return union_by_name(
        partition_marks, events.filter("resets").select(*TABLE_KEY, "seq")
    )


def _filter_since_reset(df: DataFrame, version: Version) -> DataFrame:
    resets = version.read("progress").selectExpr(
        *TABLE_KEY, "reset_seq removed_at", "just_reset just_removed"
    )
    return apply_removals(df, resets, TABLE_KEY)


def _filter_valid_state(state_df: DataFrame, tables: DataFrame) -> DataFrame:
    """Keep stored state only for tables that no other job has since dropped or redefined."""
    return skew_join(
        state_df, tables.filter("is_replicated").select(*TABLE_KEY), TABLE_KEY
    )


def merge_origins(version: Version, tables: DataFrame, events: DataFrame) -> DataFrame:
    """Return each table's first definition since its reset. ``progress`` must already be staged."""
    progress = version.read("progress")
    origins = with_row_position(version.read("origins"))
    tables = with_row_position(tables)
    defining_events = _select_defining_events(
        with_row_position(events), "definition", POSITION
    )
    # A table defined outside replication starts from its existing definition, which sorts before any event.
    definition = struct(*tables.drop(*TABLE_KEY, POSITION).columns).alias("definition")
    unreplicated_tables = tables.filter("is_replicated is not true").select(
        *TABLE_KEY, definition, POSITION
    )
    existing_definitions = unreplicated_tables.join(
        progress.filter("just_redefined"), TABLE_KEY, "left_semi"
    )
    candidates = union_by_name(
        _filter_valid_state(origins, tables), existing_definitions, defining_events
    )

    # After a late-arriving drop, an event previously applied to the existing table becomes the one that creates it.
    late_drops = progress.filter("just_dropped_late")
    if (
        version.has("origins")
        and (min_reset_seq := late_drops.agg(F.min("reset_seq")).first()[0]) is not None
    ):
        journal = _select_defining_events(
            with_row_position(version.read("journal")), "definition", POSITION
        )
        post_drop_events = skew_join(
            journal.filter(col("seq") > min_reset_seq),
            late_drops.select(*TABLE_KEY),
            TABLE_KEY,
        )
        candidates = union_by_name(candidates, post_drop_events)
        defining_events = journal.filter(
            col("seq") >= least(lit(min_reset_seq), events.agg(F.min("seq")).scalar())
        )

    first_positions = aggregate_min_max(
        _filter_since_reset(candidates, version),
        TABLE_KEY,
        min_by(POSITION, struct("seq")).alias(POSITION),
    )
    return filter_by_position(
        union_by_name(origins, unreplicated_tables, defining_events), first_positions
    )


def merge_column_changes(
    version: Version, tables: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each table's column changes since its reset. ``progress`` must already be staged."""
    new_changes = _select_defining_events(events, "dropped", "added").filter(
        "size(dropped) + size(added) > 0"
    )
    return _filter_since_reset(
        _filter_valid_state(version.read("column_changes"), tables).unionByName(
            new_changes
        ),
        version,
    ).distinct()


def merge_tables(version: Version, tables: DataFrame) -> DataFrame:
    """Return the mirror's ``tables``, using the staged state to rebuild those that the batch redefined."""
    origins = version.read("origins").select(*TABLE_KEY, "definition.*")
    evolved_df = evolve_columns(origins, version.read("column_changes"))
    progress = version.read("progress").selectExpr(
        *TABLE_KEY, "last_seq seen", "just_redefined"
    )
    redefined_df = progress.filter("just_redefined")
    existing_df = with_row_position(tables)
    rebuilt_df = evolved_df.withColumn("is_replicated", lit(True)).join(
        redefined_df, TABLE_KEY
    )
    unchanged_df = filter_by_position(
        existing_df, existing_df.join(redefined_df, TABLE_KEY, "left_anti")
    ).join(progress, TABLE_KEY, "left")
    return (
        union_by_name(unchanged_df, rebuilt_df)
        .withColumn("last_seq", greatest("last_seq", "seen"))
        .select(*tables.columns)
    )
