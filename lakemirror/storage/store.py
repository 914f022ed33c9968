"""Versioned Parquet storage with atomic multi-table commits.

Every write goes to a new folder under ``data/``. A small JSON version file under ``versions/`` lists the
folders that make up each table. It is published last, so commits are atomic for readers and a job that
fails midway leaves the previous version current. Data is never overwritten, and only
:meth:`Store.release` and :meth:`Store.spooled` delete it. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from lakemirror.storage.filesystem import Folder, literal_glob
from lakemirror.storage.scratch import empty_dataframe

BUCKET_BYTES = 128 << 20

# Cap the bucket count to keep version files small. Past the cap, buckets grow in size; each may hold many files.
_MAX_BUCKETS = 4096
# Appending compacts a table's small parts into one once there are this many.
_MAX_SMALL_PARTS = 24
_BUCKET = "bucket"
# The version file already marks a folder as complete, so no _SUCCESS marker is needed.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
# Logs of statements and paths contain long repeated strings, which Spark's default codec compresses poorly.
_LOG_WRITE_OPTIONS = {**_NO_SUCCESS_MARKER_OPTIONS, "compression": "zstd"}

# A table can be passed as a callable so that its plan is built while the other tables are being written.
Tables = Mapping[str, DataFrame | Callable[[], DataFrame]]


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer has committed since the version this commit is based on."""


@dataclass(frozen=True)
class Part:
    """A folder holding a table's rows for one hash ``bucket`` out of ``buckets``."""

    path: str
    size: int
    bucket: int = 0
    buckets: int = 1
    linked: bool = False


@dataclass(frozen=True)
class _BucketScope:
    """The buckets of ``tables`` that a commit reads and rewrites. ``touched=None`` means all buckets."""

    tables: Sequence[str] = ()
    keys: Sequence[str] = ()
    buckets: int = 1
    touched: frozenset[int] | None = None

    def bucket(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(self.buckets)).cast("int")

    def covers(self, table: str, part: Part) -> bool:
        return (
            table not in self.tables
            or self.touched is None
            or part.bucket in self.touched
        )


class Store:
    """A set of versioned tables stored under ``root``. ``schemas`` maps table names to DDL schemas."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.spark = spark
        self.schemas = dict(schemas)
        self.bucket_bytes = bucket_bytes
        self.folder = Folder(spark, root)
        self._own_folders: dict[str, str] = {}

    def latest(self) -> Version:
        """Return the latest version, using an exponential search over the consecutive version numbers."""
        latest_number, step = 0, 1
        while step:
            if self.folder.exists(_version_file(latest_number + step)):
                latest_number = latest_number + step
                step = step * 2
            else:
                step //= 2
        return self.version(latest_number)

    def version(self, number: int) -> Version:
        """Load a version by number. Version 0 is the empty store."""
        metadata = (
            json.loads(self.folder.read_text(_version_file(number))) if number else {}
        )
        parts = {
            table: [Part(**part) for part in entries]
            for table, entries in metadata.items()
        }
        return Version(self, number, parts)

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List folders unused by the last ``keep_versions`` versions. They are safe to delete if no job is writing."""
        used_folders = self._used_folders(keep_versions)
        all_folders = (
            self.folder.subfolders("data") if self.folder.exists("data") else []
        )
        return [
            self.folder.url(f"data/{name}")
            for name in all_folders
            if f"data/{name}" not in used_folders
        ]

    def new_folder(self, table: str) -> str:
        """Register and return a unique relative path for writing a table's data."""
        path = f"data/{table}-{uuid.uuid4().hex}"
        self._own_folders[path] = table
        return path

    @contextmanager
    def spooled(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield ``df`` materialized as Parquet in a temporary, unversioned folder that is deleted on exit."""
        path = f"data/spool-{uuid.uuid4().hex}"
        try:
            df.write.options(**_LOG_WRITE_OPTIONS).parquet(url := self.folder.url(path))
            yield self.spark.read.schema(df.schema).parquet(literal_glob(url))
        finally:
            self.folder.remove(path)

    def release(self, tables: Sequence[str], keep_versions: int) -> None:
        """Delete the :meth:`unused_folders` of ``tables`` written by this instance. No writes may be staged."""
        used_folders = self._used_folders(keep_versions)
        for path in [
            path
            for path, table in self._own_folders.items()
            if table in tables and path not in used_folders
        ]:
            self.folder.remove(path)
            del self._own_folders[path]

    def _used_folders(self, keep_versions: int) -> set[str]:
        if keep_versions < 1:
            raise ValueError("at least one version must be kept")
        latest = self.latest().number
        retained_versions = [
            self.version(number)
            for number in range(max(1, latest - keep_versions + 1), latest + 1)
        ]
        parts = (
            part
            for version in retained_versions
            for parts in version.parts.values()
            for part in parts
        )
        return {part.path.split(f"/{_BUCKET}=")[0] for part in parts}


@dataclass(frozen=True)
class Version:
    """An immutable snapshot of the store at one commit, unaffected by later commits."""

    store: Store
    number: int
    parts: Mapping[str, Sequence[Part]]
    scope: _BucketScope = field(default_factory=_BucketScope)

    def has(self, table: str) -> bool:
        return bool(self.parts.get(table))

    def read(self, table: str) -> DataFrame:
        """Read a table within the current bucket scope. The result is empty if the table was never written."""
        return self._scan(
            table, [p for p in self.parts.get(table, ()) if self.scope.covers(table, p)]
        )

    def read_appended(self, table: str) -> DataFrame:
        """Read the rows from the most recent append to a table."""
        return self._scan(table, self.parts[table][-1:])

    def size(self, *tables: str) -> int:
        """Return the total size of ``tables`` in bytes."""
        return sum(part.size for table in tables for part in self.parts.get(table, ()))

    def has_doubled(self, table: str) -> bool:
        """Return whether appends have doubled a table's size since it was last replaced, or compaction is due."""
        base_part, *appended_parts = self.parts[table]
        is_compaction_due = (
            base_part.size < self.store.bucket_bytes
            and len(appended_parts) + 1 >= _MAX_SMALL_PARTS
        )
        return (
            is_compaction_due
            or sum(part.size for part in appended_parts) > base_part.size
        )

    def whole(self) -> Version:
        """Remove the bucket filter set by :meth:`touching`, keeping staged writes."""
        return replace(self, scope=replace(self.scope, touched=None))

    def emptied(self, *tables: str) -> Version:
        """Stage a truncation of ``tables``."""
        return replace(
            self,
            parts={
                table: parts
                for table, parts in self.parts.items()
                if table not in tables
            },
        )

    def is_linked(self, table: str) -> bool:
        """Return whether a table references external data added with :meth:`link`."""
        return any(part.linked for part in self.parts.get(table, ()))

    def bucketed(self, keys: Sequence[str], tables: Sequence[str]) -> Version:
        """Hash-bucket subsequent writes to ``tables`` by ``keys``. The bucket count doubles as the tables grow."""
        num_buckets = max(
            (part.buckets for table in tables for part in self.parts.get(table, ())),
            default=1,
        )
        while (
            self.size(*tables) > num_buckets * self.store.bucket_bytes
            and num_buckets < _MAX_BUCKETS
        ):
            num_buckets *= 2
        return replace(self, scope=_BucketScope(tables, keys, num_buckets))

    def touching(
        self, df: DataFrame, keys: Sequence[str], tables: Sequence[str]
    ) -> Version:
        """Prune the :meth:`bucketed` ``tables`` to the buckets that the ``keys`` of ``df`` hash to.

        The returned version reads and replaces only those buckets, so merging a small batch doesn't
        rewrite a large table.
        """
        scope = self.bucketed(keys, tables).scope
        parts = [part for table in tables for part in self.parts.get(table, ())]
        if scope.buckets > 1 and all(part.buckets == scope.buckets for part in parts):
            affected_buckets = df.agg(collect_set(scope.bucket())).first()[0]
            scope = replace(scope, touched=frozenset(affected_buckets))
        return replace(self, scope=scope)

    def stage(
        self, replaced: Tables | None = None, appended: Tables | None = None
    ) -> Version:
        """Write the given tables in parallel. Until committed, the writes are visible only to the returned version."""
        writes = {
            table: (self._replace, source) for table, source in (replaced or {}).items()
        }
        writes |= {
            table: (self._append, source) for table, source in (appended or {}).items()
        }

        def write_table(table: str) -> list[Part]:
            write_fn, source = writes[table]
            return write_fn(table, source() if callable(source) else source)

        with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(self.store.spark)(write_table), table
                )
                for table in writes
            }
        return replace(
            self,
            parts={
                **self.parts,
                **{table: future.result() for table, future in futures.items()},
            },
        )

    def link(self, paths: Mapping[str, str]) -> Version:
        """Stage existing Parquet data as tables without copying it. The source files must not change afterwards."""
        linked_parts = {
            table: [Part(p, self.store.folder.size(p), linked=True)]
            for table, p in paths.items()
        }
        return replace(self, parts={**self.parts, **linked_parts})

    def commit(
        self, replaced: Tables | None = None, appended: Tables | None = None
    ) -> Version:
        """Commit the given tables and all staged writes as the next version."""
        parts = self.stage(replaced, appended).parts
        metadata = {
            table: [asdict(part) for part in entries]
            for table, entries in parts.items()
        }
        try:
            self.store.folder.publish_text(
                _version_file(self.number + 1), json.dumps(metadata)
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{exc} was published by another writer"
            ) from exc
        return Version(self.store, self.number + 1, parts)

    def _scan(self, table: str, parts: Sequence[Part]) -> DataFrame:
        spark = self.store.spark
        schema = self.store.schemas[table]
        if not parts:
            return empty_dataframe(spark, schema)
        paths = [literal_glob(self.store.folder.url(part.path)) for part in parts]
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _replace(self, table: str, df: DataFrame) -> list[Part]:
        retained_parts = [
            part
            for part in self.parts.get(table, ())
            if not self.scope.covers(table, part)
        ]
        if table in self.scope.tables and self.scope.buckets > 1:
            return retained_parts + self._write_buckets(table, df)
        return [*retained_parts, self._write(table, df)]

    def _append(self, table: str, df: DataFrame) -> list[Part]:
        retained_parts = list(self.parts.get(table, ()))
        small_parts = [
            part for part in retained_parts if part.size < self.store.bucket_bytes
        ]
        if len(small_parts) >= _MAX_SMALL_PARTS:
            retained_parts = [
                part for part in retained_parts if part not in small_parts
            ]
            retained_parts.append(
                self._write(table, self._scan(table, small_parts), _LOG_WRITE_OPTIONS)
            )
        return [*retained_parts, self._write(table, df, _LOG_WRITE_OPTIONS)]

    def _write(
        self,
        table: str,
        df: DataFrame,
        options: Mapping[str, str] = _NO_SUCCESS_MARKER_OPTIONS,
    ) -> Part:
        folder = self.store.folder
        path = self.store.new_folder(table)
        df.write.options(**options).parquet(folder.url(path))
        return Part(path, folder.size(path))

    def _write_buckets(self, table: str, df: DataFrame) -> list[Part]:
        folder = self.store.folder
        path = self.store.new_folder(table)
        # Rebalance to coalesce small buckets into few files and split skewed buckets across tasks.
        bucketed_df = df.withColumn(_BUCKET, self.scope.bucket()).hint(
            "rebalance", _BUCKET
        )
        bucketed_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            _BUCKET
        ).parquet(folder.url(path))
        bucket_folders = [
            name for name in folder.subfolders(path) if name.startswith(f"{_BUCKET}=")
        ]

        def build_part(name: str) -> Part:
            return Part(
                f"{path}/{name}",
                folder.size(f"{path}/{name}"),
                int(name.split("=")[1]),
                self.scope.buckets,
            )

        with ThreadPoolExecutor(max_workers=16) as pool:
            return list(pool.map(build_part, bucket_folders))


def _version_file(number: int) -> str:
    return f"versions/{number:012d}.json"
