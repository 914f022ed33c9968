"""Incremental replication of the change stream into a mirror.

The result is equivalent to applying each table's events exactly once in seq order, regardless of delivery order.
See :mod:`lakemirror.streaming.state` for details. A batch rewrites the definitions in the affected hash buckets and
only appends partition and file changes, so its cost is independent of table size.
Whenever the event journal doubles in size, it is compacted to drop events before each table's latest reset.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit
from pyspark.sql.types import StructType

from lakemirror.functions import events as log
from lakemirror.functions.locations import absolute_location
from lakemirror.mirror import (
    DEFINITION_TABLES,
    MIRROR_SCHEMAS,
    Mirror,
    get_dedicated_roots,
)
from lakemirror.operators.admission import (
    accepted,
    filter_unseen_events,
    get_event_rejections,
    mirror_entry,
    validate_events,
)
from lakemirror.operators.keyed import skew_join, union_by_name
from lakemirror.operators.manifest import list_files, prune_listing, get_table_locations
from lakemirror.operators.picking import POSITION, filter_by_position, with_row_position
from lakemirror.operators.placement import Warehouse
from lakemirror.schemas import LOCATION_KEY, TABLE_KEY
from lakemirror.storage.scratch import materialize
from lakemirror.storage.store import Version
from lakemirror.streaming import state
from lakemirror.streaming.consumer import Consumer, filter_unseen
from lakemirror.streaming.journal import filter_since_reset


class Replicator(Consumer):
    """Applies change events to a mirror, starting after each table's ``last_seq``.

    Args:
        listing: Callable returning the current storage listing, used to register the files of added or touched
            partitions and tables. If omitted, files are only removed, never added.
        definitions_only: Replicate tables and columns only, skipping partitions and files.
    """

    schemas = {**MIRROR_SCHEMAS, **state.STATE_SCHEMAS}

    def __init__(
        self,
        mirror: Mirror,
        warehouse: Warehouse,
        listing: Callable[[], DataFrame] | None = None,
        definitions_only: bool = False,
    ):
        store = mirror.version.store
        super().__init__(store.spark, store.folder.url("."), store.bucket_bytes)
        self.warehouse = warehouse
        self.listing = listing
        self.definitions_only = definitions_only

    def mirror(self) -> Mirror:
        """Return the mirror as of the last merged batch."""
        return Mirror(self.store.latest(), self.warehouse.settings)

    def result(self) -> DataFrame:
        return self.mirror().partitions

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_accepted = isnull("reason")
        has_target = ~log.is_kind(log.ALTER_TABLE) | isnotnull("old_db")
        validated_df = validate_events(stream_df, self.warehouse).withColumns(
            {
                "defines": is_accepted & ~log.is_kind(*log.DROPPING_KINDS) & has_target,
                "resets": is_accepted & log.is_kind(*log.RESETTING_KINDS),
                "definition": mirror_entry(),
            }
        )
        return validated_df.select(
            *StructType.fromDDL(state.STATE_SCHEMAS["journal"]).names
        )

    def merge(self, batch_df: DataFrame) -> None:
        version, events = self._journal(batch_df)
        tables = version.read("tables")
        version = version.stage({"progress": state.merge_progress(version, events)})

        appended = {"audit": partial(_get_new_rejections, version, events)}
        if not self.definitions_only:
            appended["pending_marks"] = partial(state.new_marks, events)
        replaced = {
            "origins": partial(state.merge_origins, version, tables, events),
            "column_changes": partial(
                state.merge_column_changes, version, tables, events
            ),
        }
        if version.has_doubled("journal"):
            replaced["journal"] = partial(_compact_journal, version.whole())
        version = version.stage(replaced, appended)
        version = version.stage({"tables": state.merge_tables(version, tables)})

        has_files = (
            self.listing or version.has("files") or version.has("pending_listings")
        )
        should_track_files = has_files and not self.definitions_only
        new_listings = (
            {"pending_listings": self._listings(version, events)}
            if should_track_files
            else {}
        )
        updated_mirror = Mirror(
            version.commit(
                {"roots": get_dedicated_roots(version.read("tables"))}, new_listings
            ),
            self.warehouse.settings,
        )
        self.store.release(["journal"], keep_versions=1)
        if updated_mirror.is_worth_folding:
            updated_mirror.folded().publish()

    def _journal(self, batch_df: DataFrame) -> tuple[Version, DataFrame]:
        """Stage pending events in the journal. Return the version pruned to the affected buckets, and the events."""
        mirror = self.mirror()
        version = mirror.version
        if version.has("tables") and not mirror.is_replicated:
            version = version.stage({"baseline": mirror.baseline})
        if version.has("baseline"):
            with self.store.spooled(batch_df) as spooled_df:
                indexed_df = with_row_position(spooled_df)
                pending_df = filter_by_position(
                    indexed_df,
                    filter_unseen_events(indexed_df, version.read("baseline")),
                )
                version = version.stage(appended={"journal": pending_df})
        else:
            version = version.stage(appended={"journal": batch_df})
        events = version.read_appended("journal")
        affected_tables = events.selectExpr("explode(array(db, acting_db)) db", "tbl")
        return version.touching(affected_tables, TABLE_KEY, DEFINITION_TABLES), events

    def _listings(self, version: Version, events: DataFrame) -> DataFrame:
        """Return file listings for the locations a batch touched, and empty listings for the tables it reset.

        Redelivered events are ignored, since they would publish files that arrived after the first delivery. So are
        events from before their table's reset, which compaction may have removed from the journal.
        """
        listings = version.read("progress").filter("just_reset").select(*TABLE_KEY)
        if self.listing:
            indexed_df = with_row_position(events)
            seen_df = self.store.latest().read("journal")
            events = filter_by_position(
                indexed_df,
                filter_unseen(
                    filter_since_reset(indexed_df, version.read("progress")),
                    seen_df,
                    events,
                ),
            )
            defined_tables = events.filter("defines").selectExpr("acting_db db", "tbl")
            affected_tables = version.read("tables").join(
                defined_tables, TABLE_KEY, "left_semi"
            )
            registered_df = (
                state.new_marks(events)
                .filter("vals is not null")
                .select(*LOCATION_KEY)
                .distinct()
            )
            partitions = skew_join(
                registered_df,
                affected_tables.filter("size(partition_keys) > 0"),
                TABLE_KEY,
            ).select(
                *LOCATION_KEY,
                absolute_location("location", "rel_location").alias("place"),
            )
            locations = materialize(
                partitions.unionByName(get_table_locations(affected_tables))
            )
            files = list_files(
                prune_listing(self.listing(), locations), locations, innermost=False
            )
            listings = union_by_name(listings, locations.drop("place"), files)
        batch_id = lit(version.number).cast("bigint")
        return union_by_name(
            version.read("pending_listings").limit(0), listings
        ).withColumn("batch", batch_id)


def _compact_journal(version: Version) -> DataFrame:
    """Return accepted events since each table's reset, with only the columns for deduplication and definitions."""
    journal = accepted(with_row_position(version.read("journal")))
    events = journal.select(
        "seq", "acting_db", "tbl", "defines", "definition", POSITION
    )
    return filter_by_position(
        events, filter_since_reset(events, version.read("progress"))
    )


def _get_new_rejections(version: Version, events: DataFrame) -> DataFrame:
    return filter_unseen(
        get_event_rejections(events).distinct(), version.read("audit"), events
    )
