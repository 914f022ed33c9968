"""Merge-on-read handling of partition and file changes.

A single event may affect a table with a third of all partitions, so an event batch must not rewrite tables. It only
appends *marks* (change records) and *listings*. These are merged with stored rows on read and compacted periodically.

A mark with values registers a partition. A mark with only a location is a tombstone for that location, and one with
neither resets the table. The latest registration of a partition's values applies, unless its location was dropped or
its table reset afterwards. Marks can therefore arrive out of order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from lakemirror.operators.keyed import max_per_key, skew_join, union_by_name, upsert
from lakemirror.operators.manifest import FILE_COLUMNS, deduplicate_files
from lakemirror.schemas import LOCATION_KEY, PARTITION_KEY, TABLE_KEY


def merge_marks(compacted: DataFrame, pending: DataFrame) -> DataFrame:
    """Return the latest mark per partition key, location and table. ``is_old`` flags already compacted marks."""
    marks = union_by_name(
        compacted.withColumn("is_old", lit(True)),
        pending.withColumn("is_old", lit(False)),
    )
    keyed = marks.selectExpr("*", "if(vals is null, rel_location, null) dropped")
    # A redelivered event ties with its original mark; is_old breaks the tie in favour of the compacted one.
    return max_per_key(
        keyed, [*PARTITION_KEY, "dropped"], "seq", "pos", "rel_location", "is_old"
    ).drop("dropped")


def apply_removals(df: DataFrame, removals: DataFrame, keys: list[str]) -> DataFrame:
    """Filter out rows deleted by a later tombstone in ``removals`` (keys, removed_at, just_removed).

    Rows with a null seq didn't come from the stream, so only removals that arrive after them apply.
    """
    joined = skew_join(
        df, removals.select(*keys, "removed_at", "just_removed"), keys, "left"
    )
    return joined.filter("not coalesce(seq < removed_at, just_removed, false)").select(
        *df.columns
    )


def resolve_current_partitions(stored: DataFrame, marks: DataFrame) -> DataFrame:
    """Apply ``marks`` from :func:`merge_marks` to the ``stored`` partitions."""
    registered = marks.filter("vals is not null and not is_old").select(
        *PARTITION_KEY, "rel_location", "seq"
    )
    removals = marks.filter("vals is null").selectExpr(
        *LOCATION_KEY, "seq removed_at", "not is_old just_removed"
    )
    resets = removals.filter("rel_location is null")
    since_reset = apply_removals(
        upsert(stored, registered, PARTITION_KEY), resets, TABLE_KEY
    )
    return apply_removals(since_reset, removals, LOCATION_KEY)


def resolve_current_files(
    stored: DataFrame, listings: DataFrame, marks: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Apply ``listings`` and the ``marks`` from :func:`merge_marks` to the ``stored`` files.

    Each ``batch`` that lists a location has a null-path row for it, and the latest such batch replaces its files.
    In tables changed by marks, files are retained only at the locations of ``partitions``, which come from
    :func:`resolve_current_partitions`. The result is deduplicated.
    """
    relisted = listings.filter("path is null").selectExpr(
        *LOCATION_KEY, "batch", "rel_location is null is_live"
    )
    changed_tables = (
        union_by_name(marks.filter("not is_old"), relisted)
        .select(*TABLE_KEY)
        .distinct()
    )
    stale_candidates = skew_join(
        stored.filter("rel_location is not null").select(*LOCATION_KEY).distinct(),
        changed_tables,
        TABLE_KEY,
    )
    live_locations = partitions.selectExpr(*LOCATION_KEY, "true is_live")

    # Resolve the state per location so that files are joined only once.
    # Wrapping the location in a struct makes the join null-safe for unpartitioned tables.
    location = struct("rel_location").alias("place")
    join_keys = [*TABLE_KEY, "place"]
    all_locations = union_by_name(
        relisted, stale_candidates.withColumn("is_live", lit(False)), live_locations
    ).select("*", location)
    location_states = all_locations.groupBy(*join_keys).agg(
        F.max("batch").alias("last_batch"), F.max("is_live").alias("is_live")
    )
    files = (
        union_by_name(stored, listings.filter("path is not null"))
        .select("*", location)
        .drop("rel_location")
    )
    current_files = skew_join(
        files,
        location_states.filter("last_batch is not null or not is_live"),
        join_keys,
        "left",
    )
    current_files = current_files.filter(
        "batch <=> last_batch and is_live is not false"
    ).select("*", "place.*")
    return deduplicate_files(
        current_files.select(*FILE_COLUMNS, col("batch").alias("seq"))
    )
