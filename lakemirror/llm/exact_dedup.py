"""Incremental exact deduplication of an append-only corpus using stateful Structured Streaming.

The RocksDB state store holds one entry per digest, with no TTL: the ID and location of the first row with that digest,
the row to keep, and a count. It stores no text. A row with a previously seen digest is a duplicate candidate; both
texts are fetched by location and compared in full, so hash collisions can never merge different texts. For previously
ingested files, only the row groups containing those texts are reread.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    lit,
    replace,
    sha2,
    struct,
    substring,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from lakemirror.llm.batches import ascii_lower, sanitize_text
from lakemirror.llm.in_place import fetch_texts, join_without_shuffle
from lakemirror.llm.tables import saved
from lakemirror.operators.keyed import max_per_key, skew_join, union_by_name
from lakemirror.sources.arrivals import FILES_PER_BATCH, file_stream
from lakemirror.storage.filesystem import Folder, literal_glob
from lakemirror.storage.scratch import new_folder, empty_dataframe

_ROCKSDB_STATE_CONF = {
    f"spark.sql.streaming.stateStore.{name}": value
    for name, value in {
        "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "unloadOnCommit": "true",
        "rocksdb.boundedMemoryUsage": "true",
        "rocksdb.maxMemoryUsageMB": "200",
        "rocksdb.allowFAllocate": "false",
        "rocksdb.trackTotalNumberOfRows": "false",
    }.items()
}

_ROW_REF_TYPE = "struct<doc_id long, file string, row long>"
_TABLE_SCHEMAS = {
    "groups": f"key string, group_size long, keeper {_ROW_REF_TYPE}",
    "members": f"key string, text_sha256 string, place {_ROW_REF_TYPE}",
    "collisions": f"key string, place {_ROW_REF_TYPE}, variant string",
}


class ExactDeduplicator:
    """Find exact duplicates among the Parquet documents at ``source``, persisting state in ``folder``.

    Texts are compared after ASCII lowercasing, with null treated as empty. Each duplicate group keeps the row with the
    highest doc_id (nulls sort lowest); if that row is repeated, exactly one copy is kept. Source files may be added
    but not modified. The state key is the first ``key_digits`` hex digits of the SHA-256: fewer digits shrink the state
    and cause more collisions, but never change the result. Other columns are ignored regardless of name, and empty
    input produces no decisions. Each text is loaded in full, using time and memory proportional to its length.
    """

    def __init__(
        self, spark: SparkSession, source: str, folder: str, key_digits: int = 32
    ):
        self.spark = spark
        self._source = literal_glob(Folder(spark, source).url("."))
        self._folder = Folder(spark, folder)
        self._key_digits = key_digits

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> ExactDeduplicator:
        """Ingest the files added since the last call. Safe to retry after a failure."""
        schema = self.spark.read.parquet(self._source).schema
        # The streaming file source only accepts a single file if its path is a glob pattern.
        docs = (
            file_stream(self.spark, files_per_batch)
            .schema(schema)
            .parquet(self._source + "{}")
        )
        digests = _texts(docs).select(
            "place", sha2(_normalized_text(), 256).alias("text_sha256")
        )
        self._drain(
            digests.writeStream.format("parquet").option(
                "path", self._folder.url("digests")
            ),
            "digesting",
        )

        # The stateful aggregation and the collision check both consume the digest log, so texts are scanned once.
        digest_log = (
            file_stream(self.spark, files_per_batch)
            .schema(digests.schema)
            .parquet(self._folder.url("digests"))
        )
        new_rows = digest_log.withColumn(
            "key", substring("text_sha256", 1, self._key_digits)
        )
        timestamped = new_rows.withColumn("seen_at", current_timestamp())
        state = timestamped.groupBy("key").agg(
            F.min(struct("seen_at", "place")).alias("first"),
            F.max("place").alias("keeper"),
            count("*").alias("group_size"),
        )
        with _temporary_spark_conf(self.spark, _ROCKSDB_STATE_CONF):
            self._drain(
                union_by_name(new_rows, state)
                .writeStream.outputMode("update")
                .foreachBatch(self._record),
                "state",
            )
        return self

    def _drain(self, writer: DataStreamWriter, checkpoint: str) -> None:
        query = (
            writer.option("checkpointLocation", self._folder.url(checkpoint))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's new rows, updated state entries and any hash collisions."""
        # Adaptive query execution is disabled in stateful streams, so read the batch back in the caller's session.
        path = self._folder.url(f"batches/batch={batch_id}")
        batch_df.write.parquet(path, mode="overwrite")
        saved_df = self.spark.read.schema(batch_df.schema).parquet(literal_glob(path))
        first_seen = saved_df.filter("group_size > 1").select(
            "key", col("first.place").alias("first")
        )
        candidates = skew_join(
            saved_df.filter("group_size is null").select("key", "place"),
            first_seen,
            ["key"],
        )
        candidates = saved(candidates.filter("place != first"), "hits")

        # Grouping compares the full text, and partial aggregation shuffles only one copy of each text per task.
        variants = _get_text_variants(candidates).select("key", "variant").distinct()
        colliding_keys = saved(
            variants.groupBy("key").count().filter("count > 1").select("key"),
            "colliding",
        )
        if colliding_keys.isEmpty():
            return
        texts = saved(
            _get_text_variants(
                skew_join(candidates, colliding_keys, ["key"], "left_semi")
            ),
            "hit-texts",
        )
        first_texts = texts.filter("is_first").select(
            "key", col("variant").alias("known")
        )
        collisions = (
            skew_join(texts, first_texts, ["key"])
            .filter("variant != known")
            .select("key", "place", "variant")
        )
        collisions.write.parquet(
            self._folder.url(f"collisions/batch={batch_id}"), mode="overwrite"
        )

    def _read(self, folder: str, table: str) -> DataFrame:
        if not self._folder.exists(folder):
            return empty_dataframe(self.spark, _TABLE_SCHEMAS[table])
        return (
            self.spark.read.schema(_TABLE_SCHEMAS[table])
            .parquet(literal_glob(self._folder.url(folder)))
            .drop("batch")
        )

    def _judged(self) -> DataFrame:
        """Return every ingested row with its duplicate group's size and retained row."""
        members = self._read("batches", "members").filter("text_sha256 is not null")
        groups = max_per_key(
            self._read("batches", "groups").filter("group_size > 0"),
            ["key"],
            "group_size",
            "keeper",
        )
        collisions = self._read("collisions", "collisions")
        if collisions.isEmpty():
            return skew_join(members, groups, ["key"])
        # Different texts with a colliding key share a state entry, so regroup those few rows by their full text.
        colliding_keys = collisions.select("key").distinct()
        colliding_rows = skew_join(members, colliding_keys, ["key"], "left_semi").join(
            collisions, ["key", "place"], "left"
        )
        colliding_rows = colliding_rows.withColumn(
            "content", struct("key", "variant")
        ).drop("variant")
        regrouped = colliding_rows.groupBy("content").agg(
            count("*").alias("group_size"), F.max("place").alias("keeper")
        )
        non_colliding_rows = skew_join(
            members, groups.join(colliding_keys, "key", "left_anti"), ["key"]
        )
        return non_colliding_rows.unionByName(
            skew_join(colliding_rows, regrouped, ["content"]).drop("content")
        )

    def decisions(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept and text_sha256 (of the normalized text) for each ingested row."""
        return self._judged().select(
            "place.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            expr("place = keeper as kept"),
            "text_sha256",
        )

    def kept_documents(self) -> DataFrame:
        """Return the source rows with all their columns, excluding rows identified as duplicates."""
        docs = self.spark.read.parquet(self._source)
        docs = docs.select(struct("*").alias("doc"), _encode_row_ref(_row_ref(docs)))
        duplicates = (
            self._judged()
            .filter("place != keeper")
            .select(_encode_row_ref(col("place")))
        )
        return join_without_shuffle(docs, duplicates, ["identity"], "left_anti").select(
            "doc.*"
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text. The input is staged to Parquet because the state references texts by location."""
    staging_path = new_folder(docs.sparkSession, "spool")
    docs.write.parquet(staging_path)
    deduplicator = ExactDeduplicator(
        docs.sparkSession, staging_path, new_folder(docs.sparkSession, "dedup")
    )
    return deduplicator.catch_up().kept_documents()


def _get_text_variants(candidates: DataFrame) -> DataFrame:
    """Return ``key``, ``place`` and the normalized text (``variant``) for each duplicate candidate.

    The first row seen for each key is also included once, flagged with ``is_first``.
    """
    first_seen = candidates.selectExpr(
        "key", "first as place", "true as is_first"
    ).distinct()
    row_refs = candidates.selectExpr("key", "place", "false as is_first").union(
        first_seen
    )
    file_path = url_decode(replace("place.file", lit("+"), lit("%2B")))
    texts = fetch_texts(
        row_refs.select("*", file_path.alias("file"), "place.row")
    ).withColumn("text", sanitize_text())
    return texts.select("key", "place", "is_first", _normalized_text().alias("variant"))


def _row_ref(docs: DataFrame) -> Column:
    """Build a row reference (doc_id, file path and row index) for a DataFrame read from files."""
    metadata = docs.metadataColumn("_metadata")
    doc_id = col("doc_id").cast("long").alias("doc_id")
    fields = doc_id, metadata.file_path.alias("file"), metadata.row_index.alias("row")
    return struct(*fields).alias("place")


def _encode_row_ref(row_ref: Column) -> Column:
    """Encode a row reference as a fixed-width struct by hashing its file path."""
    fields = (
        row_ref.doc_id.alias("doc_id"),
        xxhash64(row_ref.file).alias("file"),
        row_ref.row.alias("row"),
    )
    return struct(*fields).alias("identity")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(_row_ref(docs), sanitize_text())


def _normalized_text() -> Column:
    return ascii_lower(col("text"))


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
