"""Bulk operations on mirrored tables, each applying one kind of change. Data files are never touched.

The operators take events from :func:`get_pending_events` and return the updated mirror, ready to be published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when

from lakemirror.functions import events as log
from lakemirror.mirror import Mirror
from lakemirror.operators.admission import (
    ENTRY_SOURCES,
    accepted,
    filter_unseen_events,
    as_mirror_tables,
    validate_event_partitions,
    get_rejections,
    validate_events,
)
from lakemirror.operators.columns import evolve_columns
from lakemirror.operators.keyed import aggregate_min_max, max_per_key, upsert, anti_join
from lakemirror.operators.manifest import (
    prune_listing,
    get_partition_locations,
    relist_partitions,
    relist_tables,
    get_table_locations,
)
from lakemirror.operators.placement import Warehouse
from lakemirror.schemas import LOCATION_KEY, PARTITION_KEY, TABLE_KEY
from lakemirror.storage.scratch import materialize


def get_pending_events(
    mirror: Mirror, events: DataFrame, warehouse: Warehouse, *kinds: str
) -> DataFrame:
    """Return validated events of the given kinds that succeeded in the source and that the mirror hasn't seen."""
    validated = validate_events(
        filter_unseen_events(events.filter(log.is_committed(*kinds)), mirror.tables),
        warehouse,
    )
    # Every operator derives several tables from these events, so materialize them to validate only once.
    return materialize(
        validated.drop("new_def", "old_def", "partition_list", "old_partition")
    )


def _create_missing_tables(
    mirror: Mirror, validated: DataFrame, order_col: str, last_seq: int | None = None
) -> Mirror:
    """Create each table missing from the mirror, using its first accepted row by ``order_col``."""
    existing = mirror.tables
    first_rows = aggregate_min_max(
        accepted(validated),
        TABLE_KEY,
        min_by(struct(*ENTRY_SOURCES), order_col).alias("first"),
    )
    missing = first_rows.join(existing, TABLE_KEY, "left_anti").select(
        *TABLE_KEY, "first.*"
    )
    return mirror.changed(
        tables=existing.unionByName(as_mirror_tables(missing, last_seq))
    )


def _clear_table_contents(mirror: Mirror, tables: DataFrame) -> Mirror:
    return mirror.changed(
        partitions=anti_join(mirror.partitions, tables, TABLE_KEY, unique=True),
        files=anti_join(mirror.files, tables, TABLE_KEY, unique=True),
    )


def _build_quarantine_rows(events: DataFrame, partitions: DataFrame) -> DataFrame:
    return get_rejections(events).unionByName(get_rejections(partitions)).distinct()


def ensure_tables(
    mirror: Mirror, tables: DataFrame, as_of_seq: int | None = None
) -> Mirror:
    """Create the validated catalog ``tables`` that are missing from the mirror. Existing tables are unchanged.

    ``as_of_seq`` is the last event that the catalog reflects. It becomes the new tables' ``last_seq``.
    """
    updated = _create_missing_tables(mirror, tables, "table_id", as_of_seq).changed(
        quarantine=get_rejections(tables)
    )
    return _advance_watermarks(
        updated,
        anti_join(accepted(tables), mirror.tables, TABLE_KEY, unique=True),
        as_of_seq,
    )


def _advance_watermarks(
    mirror: Mirror, tables: DataFrame, as_of_seq: int | None
) -> Mirror:
    """If replication has started, advance the watermarks so ``tables`` skip even late events up to ``as_of_seq``."""
    if as_of_seq is None or not mirror.is_replicated:
        return mirror
    watermarks = tables.select(
        *TABLE_KEY, lit(as_of_seq).cast("bigint").alias("last_seq")
    )
    return mirror.changed(
        baseline=max_per_key(
            mirror.baseline.unionByName(watermarks), TABLE_KEY, "last_seq"
        )
    )


def replace_tables(mirror: Mirror, create_events: DataFrame) -> Mirror:
    """Create or replace each table from its latest accepted create event, clearing its partitions and files."""
    latest = aggregate_min_max(
        accepted(create_events),
        TABLE_KEY,
        max_by(struct("seq", *ENTRY_SOURCES), "seq").alias("newest"),
    )
    created = materialize(
        as_mirror_tables(latest.select(*TABLE_KEY, "newest.*"), last_seq=col("seq"))
    )
    return _clear_table_contents(mirror, created).changed(
        tables=upsert(mirror.tables, created, TABLE_KEY),
        quarantine=get_rejections(create_events).distinct(),
    )


def find_dropped_tables(events: DataFrame) -> DataFrame:
    """Return the tables whose latest create or drop event is an accepted drop, with that event's ``seq``."""
    drop_seq = when(log.is_kind(log.DROP_TABLE) & col("reason").isNull(), col("seq"))
    latest = events.groupBy(*TABLE_KEY).agg(
        F.max("seq").alias("seq"), F.max(drop_seq).alias("drop_seq")
    )
    return latest.filter("seq = drop_seq").drop("drop_seq")


def drop_tables(mirror: Mirror, tables: DataFrame) -> Mirror:
    """Drop ``tables`` with their partitions, files and dedicated storage roots. Missing tables are ignored."""
    return _clear_table_contents(mirror, tables).changed(
        tables=anti_join(mirror.tables, tables, TABLE_KEY, unique=True)
    )


def apply_column_changes(mirror: Mirror, alter_events: DataFrame) -> Mirror:
    """Add, drop and replace the columns of tables that were altered in place.

    The tables are already mirrored, so changes apply even if their definitions would now fail validation.
    """
    in_place = alter_events.filter("old_db = db and old_tbl = tbl").filter(
        log.in_scope(mirror.settings)
    )
    changes = in_place.filter("size(dropped) + size(added) > 0").select(
        *TABLE_KEY, "seq", "dropped", "added"
    )
    return mirror.changed(tables=evolve_columns(mirror.tables, changes))


def register_partitions(
    mirror: Mirror, events: DataFrame, listing: DataFrame | None = None
) -> Mirror:
    """Upsert the valid partitions that ``events`` add or touch, creating missing tables first.

    The latest registration replaces all mirrored partitions with the same values. If a storage
    ``listing`` is given, the file manifest of each registered location is also refreshed.
    """
    partitions = validate_event_partitions(events)
    latest = max_per_key(
        accepted(partitions), PARTITION_KEY, "seq", "pos", "rel_location"
    ).drop("pos")
    mirror = _create_missing_tables(mirror, events, "seq").changed(
        partitions=upsert(mirror.partitions, latest, PARTITION_KEY),
        quarantine=_build_quarantine_rows(events, partitions),
    )
    if listing is None:
        return mirror
    locations = materialize(get_partition_locations(accepted(partitions)))
    return mirror.changed(files=relist_partitions(mirror.files, listing, locations))


def drop_partitions(mirror: Mirror, events: DataFrame) -> Mirror:
    """Unregister the partitions and files at the exact locations listed in ``events``.

    Partition values are ignored, and nested locations are unaffected.
    """
    partitions = validate_event_partitions(events)
    return mirror.changed(
        partitions=anti_join(mirror.partitions, accepted(partitions), LOCATION_KEY),
        files=anti_join(mirror.files, accepted(partitions), LOCATION_KEY),
        quarantine=_build_quarantine_rows(events, partitions),
    )


def refresh_file_manifest(mirror: Mirror, listing: DataFrame) -> Mirror:
    """Replace the registered files of every unpartitioned table with its current files."""
    return mirror.changed(
        files=relist_tables(mirror.files, listing, get_table_locations(mirror.tables))
    )


def touch_table(mirror: Mirror, db: str, tbl: str, listing: DataFrame) -> Mirror:
    """Refresh a single table as in :func:`refresh_file_manifest`, reading only its path range of the listing."""
    location = materialize(
        get_table_locations(
            mirror.tables.filter((col("db") == db) & (col("tbl") == tbl))
        )
    )
    return mirror.changed(
        files=relist_tables(mirror.files, prune_listing(listing, location), location)
    )
