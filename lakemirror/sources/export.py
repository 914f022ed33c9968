"""Reader for a folder of exported tables: the source catalog, event log and storage, and the warehouse state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemirror import schemas
from lakemirror.mirror import Mirror
from lakemirror.operators.placement import Warehouse
from lakemirror.plans.sync import Snapshot
from lakemirror.settings import RootMode, Settings
from lakemirror.sources.arrivals import FILES_PER_BATCH, file_stream
from lakemirror.storage.filesystem import Folder, literal_glob

EXPORT_SCHEMAS = {
    "catalog_tables": schemas.CATALOG_TABLES,
    "catalog_partitions": schemas.CATALOG_PARTITIONS,
    "catalog_events": schemas.CATALOG_EVENTS,
    "storage_objects": schemas.STORAGE_OBJECTS,
    "file_records": schemas.FILE_RECORDS,
    "listed_namespaces": schemas.LISTED_NAMESPACES,
    "storage_roots": schemas.STORAGE_ROOTS,
    "mirror_tables": schemas.MIRROR_TABLES,
    "mirror_partitions": schemas.MIRROR_PARTITIONS,
    "mirror_files": schemas.MIRROR_FILES,
}

# Fail on malformed JSON lines instead of silently reading them as all-null rows.
_FAILFAST_OPTIONS = {"mode": "FAILFAST"}


class Export:
    """Reads the tables in :data:`EXPORT_SCHEMAS` from ``folder``.

    Each table is a file or a folder of files, named ``<name>.parquet``, or ``<name>.json`` for JSON Lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)

    def _format(self, name: str) -> str:
        return "json" if self._folder.exists(f"{name}.json") else "parquet"

    def path(self, name: str) -> str:
        return self._folder.url(f"{name}.{self._format(name)}")

    def has(self, name: str) -> bool:
        return self._folder.exists(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read.options(**_FAILFAST_OPTIONS)
        return reader.load(
            literal_glob(self.path(name)), self._format(name), EXPORT_SCHEMAS[name]
        )

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Return a streaming DataFrame over a table's existing and newly arriving files."""
        if not self.has(name):
            raise FileNotFoundError(self.path(name))
        # The streaming file source only accepts a single file if its path is a glob pattern.
        pattern = f"{literal_glob(self._folder.url(name))}.{{{self._format(name)}}}"
        reader = file_stream(self.spark, files_per_batch).options(**_FAILFAST_OPTIONS)
        return reader.load(pattern, self._format(name), EXPORT_SCHEMAS[name])

    def snapshot(self, as_of_seq: int | None = None) -> Snapshot:
        """Return a snapshot of the source catalog and storage. ``as_of_seq`` is its event log position, if known."""
        return Snapshot(
            self["catalog_tables"],
            self["catalog_partitions"],
            self["storage_objects"],
            as_of_seq,
        )

    def warehouse(self, settings: Settings) -> Warehouse:
        """The warehouse under ``settings``. Without ``listed_namespaces`` all goes to the default namespace."""
        listed_namespaces = (
            self["listed_namespaces"] if self.has("listed_namespaces") else None
        )
        storage_roots = (
            self["storage_roots"] if settings.root_mode is RootMode.SHARED else None
        )
        return Warehouse(settings, listed_namespaces, storage_roots)

    def mirror(self, folder: str, settings: Settings) -> Mirror:
        """Open the mirror in ``folder``. A new mirror is bootstrapped from the exported mirror tables, if any."""
        export_names = {
            component: f"mirror_{component}"
            for component in ("tables", "partitions", "files")
        }
        paths = {
            component: self.path(name)
            for component, name in export_names.items()
            if self.has(name)
        }
        if not all(path.endswith(".parquet") for path in paths.values()):
            raise ValueError("a mirror can only start from Parquet tables")
        return Mirror.open(self.spark, folder, settings).adopt(
            paths, self.warehouse(settings)
        )
