"""Streaming jobs that incrementally ingest an external table as its files arrive.

The stream contains file paths rather than rows, and each micro-batch is planned as a scan of just those files. Parquet,
ORC and Avro writers can therefore add, drop, reorder and retype fields while the job runs, and the result still matches
a single scan of all files. Files are recorded in the same commit as their rows, so none is ingested twice, even if
Spark's checkpoint is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from lakemirror.operators.keyed import max_per_key, anti_join
from lakemirror.sources.arrivals import FILES_PER_BATCH
from lakemirror.sources.definition import ReadOptions, TableDefinition
from lakemirror.sources.formats import (
    SOURCE_FILE,
    stream_file_listing,
    parse_records,
    read_framed_records,
    scan_files,
)
from lakemirror.sources.integrity import validate_files
from lakemirror.sources.layouts import SPARK_FORMATS
from lakemirror.sources.quarantine import validate_records, select_rejected_records
from lakemirror.storage.scratch import materialize
from lakemirror.storage.store import BUCKET_BYTES, Version
from lakemirror.streaming.consumer import Consumer

_STATE_SCHEMAS = {
    "files": "path string",
    "damaged": "path string, reason string, attempt int",
    "rejects": "path string, offset bigint, raw_text string, reason string",
}


class TableCopy(Consumer):
    """Replicates all rows of a table, with their declared types, into a single Parquet table.

    With ``quarantine``, bad input neither fails the stream nor is silently dropped. Malformed text records are written
    to :meth:`rejects` in the same commit as the valid rows. Parquet, ORC and Avro files found to be :mod:`corrupt
    <lakemirror.sources.integrity>` produce no rows and are listed by :meth:`set_aside` until a :meth:`retry` succeeds.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        definition: TableDefinition,
        options: ReadOptions = ReadOptions(),
        bucket_bytes: int = BUCKET_BYTES,
        quarantine: bool = False,
    ):
        self.definition = definition
        self.options = options
        self.quarantine = quarantine
        self.schemas = _STATE_SCHEMAS
        super().__init__(spark, folder, bucket_bytes)
        result_schema = self._reduced(self._rows([])).schema.toNullable().toDDL()
        self.store.schemas |= dict.fromkeys(("result", "arrived"), result_schema)

    def arrivals(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Return the source stream of files arriving at the table's location."""
        return stream_file_listing(
            self.store.spark, self.definition.location, files_per_batch
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.select("path", "size") if self.quarantine else stream.select("path")
        )

    def merge(self, batch: DataFrame) -> None:
        version = self.store.latest()
        batch_paths = {file.path for file in batch.collect()}
        ingested_files = version.read("files").filter(
            col("path").isin(list(batch_paths))
        )
        new_paths = sorted(
            batch_paths - {file.path for file in ingested_files.collect()}
        )
        if not new_paths:
            return
        if not self.quarantine:
            df = self._rows(new_paths)
        elif self.definition.file_format in SPARK_FORMATS:
            version, new_paths = self._stage_damaged(version, new_paths)
            df = self._rows(new_paths)
        else:
            version, df = self._stage_rejects(
                version, batch.filter(col("path").isin(new_paths))
            )
        self._stage(version, self._reduced(df)).commit(
            appended={"files": self._as_rows(new_paths)}
        )

    def rejects(self) -> DataFrame:
        """Return the (path, offset, raw_text, reason) of each malformed text record seen so far."""
        return self.store.latest().read("rejects")

    def set_aside(self) -> DataFrame:
        """Return the ``path`` of each file still in quarantine, with the ``reason`` from its latest attempt."""
        version = self.store.latest()
        quarantined = anti_join(
            version.read("damaged"), version.read("files"), ["path"], unique=True
        )
        return max_per_key(quarantined, ["path"], "attempt", "reason").drop("attempt")

    def retry(self) -> None:
        """Ingest quarantined files that now pass validation. The stream must not be running."""
        for files in batched(self.set_aside().toLocalIterator(), FILES_PER_BATCH):
            self.merge(self._as_rows([file.path for file in files]))

    def _stage_damaged(
        self, version: Version, paths: list[str]
    ) -> tuple[Version, list[str]]:
        """Stage quarantine entries for corrupt files, and return the version and the valid paths."""
        files = self._as_rows(paths).withColumn(
            "file_format", lit(self.definition.file_format)
        )
        failures = (
            validate_files(files).filter("reason is not null").drop("file_format")
        )
        corrupt_files = failures.withColumn("attempt", lit(version.number)).toArrow()
        if corrupt_files.num_rows:
            version = version.stage(
                appended={"damaged": self.store.spark.createDataFrame(corrupt_files)}
            )
        return version, sorted(set(paths) - set(corrupt_files["path"].to_pylist()))

    def _stage_rejects(
        self, version: Version, files: DataFrame
    ) -> tuple[Version, DataFrame]:
        """Stage malformed records, and return the version and the valid rows. The files are read only once."""
        distinct_files = files.groupBy("path").agg(F.max("size").alias("size"))
        records = materialize(
            validate_records(
                read_framed_records(distinct_files, self.definition, self.options)
            ).drop("syntax")
        )
        valid_rows = parse_records(
            records.filter("reason is null"), self.definition, self.options
        )
        return (
            version.stage(appended={"rejects": select_rejected_records(records)}),
            valid_rows,
        )

    def _as_rows(self, paths: list[str]) -> DataFrame:
        return self.store.spark.range(0, 1, 1, 1).select(
            explode(lit(paths).cast("array<string>")).alias("path")
        )

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        return scan_files(self.store.spark, self.definition, paths, self.options).drop(
            SOURCE_FILE
        )

    def _reduced(self, df: DataFrame) -> DataFrame:
        """Transform a batch's rows before they are stored. The default returns them unchanged."""
        return df

    def _stage(self, version: Version, df: DataFrame) -> Version:
        return version.stage(appended={"result": df})


class TableTotals(TableCopy):
    """Incrementally aggregates a table's ``measures`` by ``keys``. Measures must be additive, like counts and sums."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        definition: TableDefinition,
        keys: Sequence[str],
        measures: dict[str, Column],
        options: ReadOptions = ReadOptions(),
        bucket_bytes: int = BUCKET_BYTES,
        quarantine: bool = False,
    ):
        self.keys, self.measures = keys, measures
        super().__init__(spark, folder, definition, options, bucket_bytes, quarantine)

    def _reduced(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(measure.alias(name) for name, measure in self.measures.items())
        )

    def _stage(self, version: Version, df: DataFrame) -> Version:
        version = version.stage({"arrived": df})
        batch_totals = version.read("arrived")
        version = version.touching(batch_totals, self.keys, ["result"])
        sums = [
            F.sum(name).cast(batch_totals.schema[name].dataType).alias(name)
            for name in self.measures
        ]
        return version.stage(
            {
                "result": version.read("result")
                .union(batch_totals)
                .groupBy(*self.keys)
                .agg(*sums)
            }
        )
