"""Mirror state: the registered tables, partitions and files, backed by a versioned store."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from lakemirror import schemas
from lakemirror.functions.definitions import file_format, definition_struct
from lakemirror.functions.locations import warehouse_url
from lakemirror.operators import deferred
from lakemirror.operators.placement import (
    Warehouse,
    dedicated_root_name,
    route_namespaces,
)
from lakemirror.settings import STANDARD, Settings
from lakemirror.storage.store import BUCKET_BYTES, Store, Version

MIRROR_SCHEMAS = {
    "tables": schemas.MIRROR_TABLES,
    "roots": schemas.MIRROR_ROOTS,
    "partitions": schemas.MIRROR_PARTITIONS,
    "files": schemas.MIRROR_FILES,
    "quarantine": schemas.REJECTIONS,
    "audit": schemas.REJECTIONS,
    "baseline": schemas.BASELINE,
    "marks": schemas.PARTITION_MARKERS,
    "pending_marks": schemas.PARTITION_MARKERS,
    "pending_listings": schemas.LISTINGS,
}

# These hold per-table metadata, so they are hash-bucketed by table key.
DEFINITION_TABLES = ["tables", "roots", "progress", "origins", "column_changes"]

_PENDING_TABLES = ("pending_marks", "pending_listings")
_CONTENT_TABLES = ("partitions", "files", "marks")


def get_dedicated_roots(tables: DataFrame) -> DataFrame:
    """Return the roots that are created and dropped with their table, excluding shared roots."""
    return tables.filter("shared_root is null").select(
        *schemas.TABLE_KEY,
        "target_namespace",
        "root_name",
        warehouse_url("location").alias("url"),
        "created_by",
    )


@dataclass(frozen=True)
class Mirror:
    """A snapshot of a stored mirror, plus any unpublished changes.

    Operators take a mirror and return an updated copy. Nothing is persisted until :meth:`publish`.
    """

    version: Version
    settings: Settings = STANDARD
    changes: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        settings: Settings = STANDARD,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> Mirror:
        """Open the latest version of the mirror in ``folder``, or an empty mirror if none exists."""
        return cls(
            Store(spark, folder, MIRROR_SCHEMAS, bucket_bytes).latest(), settings
        )

    def latest(self) -> Mirror:
        """Return the latest published version of this mirror."""
        return Mirror(self.version.store.latest(), self.settings)

    def adopt(self, export_paths: Mapping[str, str], warehouse: Warehouse) -> Mirror:
        """Bootstrap a new mirror from exported tables (name to path). A mirror already in use is returned unchanged.

        Partitions and files are read in place. Table metadata is rewritten with its namespace, format and root.
        """
        if not (export_paths and self.is_new):
            return self
        version = self.version.link(export_paths)
        tables = version.read("tables")
        routed_df = route_namespaces(
            tables.withColumnRenamed("target_namespace", "known_namespace"), warehouse
        )
        derived = {
            "target_namespace": coalesce("known_namespace", "target_namespace"),
            "file_format": file_format(definition_struct()),
            "root_name": coalesce(
                "root_name", "shared_root", dedicated_root_name(self.settings)
            ),
        }
        return Mirror(
            version.commit(
                {"tables": routed_df.withColumns(derived).select(tables.columns)}
            ),
            self.settings,
        )

    def changed(self, **tables: DataFrame) -> Mirror:
        """Return a copy of this mirror with the contents of the given tables replaced."""
        return Mirror(self.version, self.settings, {**self.changes, **tables})

    def folded(self) -> Mirror:
        """Return this mirror with deferred changes compacted into regular changes, so publishing materializes them."""
        if not self.version.has("pending_marks"):
            return self
        contents = {
            "partitions": self.partitions,
            "marks": self._marks().drop("is_old"),
        }
        if self.version.has("files") or self.version.has("pending_listings"):
            contents["files"] = self.files
        return Mirror(
            self.version.emptied(*_PENDING_TABLES),
            self.settings,
            {**self.changes, **contents},
        )

    @property
    def is_worth_folding(self) -> bool:
        """Whether enough changes are deferred to keep compaction's write amplification to a small factor."""
        threshold_bytes = (
            max(self.version.size(*_CONTENT_TABLES), self.version.store.bucket_bytes)
            / 4
        )
        return self.version.size(*_PENDING_TABLES) > threshold_bytes

    def publish(self) -> Mirror:
        """Commit the changes as a single new version and return it."""
        # Updated content tables already reflect the deferred changes, so compact to avoid applying them twice.
        mirror = self.folded() if self.changes.keys() & set(_CONTENT_TABLES) else self
        version = mirror.version.bucketed(schemas.TABLE_KEY, DEFINITION_TABLES)
        staged = version.stage(mirror.changes)
        roots = (
            {"roots": get_dedicated_roots(staged.read("tables"))}
            if "tables" in self.changes
            else {}
        )
        return Mirror(staged.commit(roots), self.settings)

    @property
    def is_new(self) -> bool:
        return self.version.number == 0 and not self.changes

    @property
    def is_replicated(self) -> bool:
        """Whether replication has begun."""
        return self.version.has("journal")

    @property
    def tables(self) -> DataFrame:
        """One row per table, with its definition, column-to-field mapping and placement."""
        return self._read("tables")

    @property
    def roots(self) -> DataFrame:
        is_stored = self.version.has("roots") and "tables" not in self.changes
        return self._read("roots") if is_stored else get_dedicated_roots(self.tables)

    @property
    def partitions(self) -> DataFrame:
        """One row per registered partition. ``seq`` or ``partition_id`` identifies the source event or export row."""
        stored = self._read_distinct("partitions")
        return (
            deferred.resolve_current_partitions(stored, self._marks())
            if self._is_deferred("partitions")
            else stored
        )

    @property
    def files(self) -> DataFrame:
        """The manifest of files visible to queries, each with the partition location that registered it."""
        if not self._is_deferred("files"):
            return self._read_distinct("files")
        stored = self._read("files")
        partitions = Mirror(self.version, self.settings).partitions
        return deferred.resolve_current_files(
            stored, self.version.read("pending_listings"), self._marks(), partitions
        )

    @property
    def quarantine(self) -> DataFrame:
        """The records rejected by the last batch job."""
        return self._read("quarantine")

    @property
    def baseline(self) -> DataFrame:
        """The last event that replication can skip for each table. Before replication starts, the last event seen."""
        return (
            self._read("baseline")
            if self.is_replicated
            else self.tables.select(*schemas.TABLE_KEY, "last_seq")
        )

    @property
    def audit(self) -> DataFrame:
        """The audit log of all events and partitions skipped by replication."""
        return self._read("audit")

    def _read(self, table: str) -> DataFrame:
        return (
            self.changes[table] if table in self.changes else self.version.read(table)
        )

    def _read_distinct(self, table: str) -> DataFrame:
        """Read ``table``, deduplicating it if it is linked to an export, which may contain duplicate rows."""
        is_linked = table not in self.changes and self.version.is_linked(table)
        return self._read(table).distinct() if is_linked else self._read(table)

    def _is_deferred(self, table: str) -> bool:
        return table not in self.changes and self.version.has("pending_marks")

    def _marks(self) -> DataFrame:
        return deferred.merge_marks(
            self.version.read("marks"), self.version.read("pending_marks")
        )
