"""A persisted copy of the change log, compacted to limit its growth.

A table is *reset* by its latest drop or accepted create, which makes all of its earlier events obsolete. The journal
retains each table's events from its reset onward, so replaying it produces the same mirror as the full log. A final
drop is retained as a tombstone, so a late-arriving older event cannot recreate the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from lakemirror.functions import events as log
from lakemirror.operators.admission import (
    accepted,
    filter_in_scope,
    deduplicate_events,
    validate_events,
)
from lakemirror.operators.keyed import skew_join
from lakemirror.operators.placement import Warehouse
from lakemirror.schemas import CATALOG_EVENTS, TABLE_KEY
from lakemirror.storage.store import BUCKET_BYTES, Version
from lakemirror.streaming.consumer import Consumer, filter_unseen


def filter_since_reset(events: DataFrame, resets: DataFrame) -> DataFrame:
    """Add each table's ``reset_seq`` (null if never reset), joining on (acting_db, tbl), and drop earlier events."""
    reset_seqs = resets.filter("reset_seq is not null").selectExpr(
        "db acting_db", "tbl", "reset_seq"
    )
    joined_df = skew_join(events, reset_seqs, ["acting_db", "tbl"], "left")
    return joined_df.filter("reset_seq is null or seq >= reset_seq").select(
        *events.columns, "reset_seq"
    )


class ChangeJournal(Consumer):
    """Stores full, deduplicated events for in-scope tables and discards those made obsolete by a reset.

    Each batch appends its new events and updates the resets of the affected tables. Obsolete events are filtered out
    on read and removed by compaction, which runs whenever the journal doubles in size. This bounds write amplification
    regardless of journal size. Files written by this instance are deleted once none of the last
    ``keep_versions`` versions references them, so readers must finish before then.
    """

    schemas = {
        "events": CATALOG_EVENTS,
        "resets": "db string, tbl string, reset_seq bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse,
        keep_versions: int = 10,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        super().__init__(spark, folder, bucket_bytes)
        self.warehouse = warehouse
        self.keep_versions = keep_versions

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_in_scope(stream_df, self.warehouse.settings).filter(
            log.is_kind(*log.KNOWN_KINDS)
        )

    def merge(self, batch_df: DataFrame) -> None:
        version = self.store.latest()
        version = version.stage(
            appended={
                "events": filter_unseen(
                    deduplicate_events(batch_df), version.read("events"), batch_df
                )
            }
        )
        reset_events = version.read_appended("events").filter(
            log.is_kind(*log.RESETTING_KINDS)
        )
        new_resets = accepted(validate_events(reset_events, self.warehouse)).select(
            *TABLE_KEY, "seq"
        )
        version = version.touching(new_resets, TABLE_KEY, ["resets"])
        resets = (
            version.read("resets")
            .union(new_resets)
            .groupBy(*TABLE_KEY)
            .agg(F.max("reset_seq").alias("reset_seq"))
        )
        version = version.stage({"resets": resets})
        self._commit(version, rewrite=version.has_doubled("events"))

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, then compact the journal with :meth:`trim`."""
        super().catch_up(stream_df)
        self.trim()

    def trim(self) -> None:
        """Compact the journal now, removing obsolete events without waiting for it to double in size."""
        self._commit(self.store.latest(), rewrite=True)

    def events(self) -> DataFrame:
        """Return the retained events in the change log schema, for replay."""
        return self._needed(self.store.latest()).select(
            StructType.fromDDL(CATALOG_EVENTS).names
        )

    def result(self) -> DataFrame:
        """Return each retained event's seq, kind and table, along with that table's ``reset_seq``."""
        return self._needed(self.store.latest()).selectExpr(
            "seq", "acting_db db", "tbl", "kind", "reset_seq"
        )

    def _needed(self, version: Version) -> DataFrame:
        acting_db = when(log.is_unsupported_rename(), col("db")).otherwise(
            log.effective_database()
        )
        return filter_since_reset(
            version.read("events").withColumn("acting_db", acting_db),
            version.read("resets"),
        )

    def _commit(self, version: Version, rewrite: bool) -> None:
        version = version.whole()
        if rewrite:
            # Sort by seq so that deduplicating recent events can skip the files holding older ones.
            version = version.stage(
                {
                    "events": self._needed(version)
                    .drop("acting_db", "reset_seq")
                    .orderBy("seq")
                }
            )
        version.commit()
        self.store.release(list(self.schemas), self.keep_versions)
