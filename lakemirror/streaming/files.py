"""Streaming jobs driven by file arrivals rather than catalog events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, struct

from lakemirror.functions.locations import absolute_location, folder, is_data_file
from lakemirror.mirror import Mirror
from lakemirror.operators.keyed import skew_join, upsert, anti_join
from lakemirror.operators.manifest import (
    match_folders_to_locations,
    get_table_locations,
)
from lakemirror.schemas import LOCATION_KEY, TABLE_KEY
from lakemirror.storage.scratch import materialize
from lakemirror.storage.store import BUCKET_BYTES
from lakemirror.streaming.consumer import Consumer


def get_watched_locations(mirror: Mirror) -> DataFrame:
    """Return the locations of the mirror's partitions and unpartitioned tables (``rel_location = ''``)."""
    partitioned_tables = mirror.tables.filter(size("partition_keys") > 0).select(
        *TABLE_KEY, "location"
    )
    partitions = skew_join(
        mirror.partitions.select(*LOCATION_KEY).distinct(),
        partitioned_tables,
        TABLE_KEY,
    )
    return (
        get_table_locations(mirror.tables)
        .withColumn("rel_location", lit(""))
        .unionByName(
            partitions.select(
                *LOCATION_KEY,
                absolute_location("location", "rel_location").alias("place"),
            )
        )
    )


class UnpublishedFiles(Consumer):
    """Tracks mirror locations with unregistered files, from a stream of storage objects (path, size, modified).

    The mirror never refreshes automatically, so a new file stays invisible until its location gets a touch event.
    """

    schemas = {
        "files": "db string, tbl string, rel_location string, path string, modified timestamp_ntz",
        "arrived": "db string, tbl string, rel_location string, path string, modified timestamp_ntz",
        "result": "db string, tbl string, rel_location string, n_files bigint, last_modified timestamp_ntz",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mirror: Mirror,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        super().__init__(spark, folder, bucket_bytes)
        self.registered = mirror.files
        self.places = materialize(get_watched_locations(mirror))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_data_file("path", col("size"))).select(
            "path", "modified"
        )

    def merge(self, batch_df: DataFrame) -> None:
        matched_files = skew_join(
            batch_df.withColumn("folder", folder("path")),
            match_folders_to_locations(batch_df, self.places),
            ["folder"],
        )
        unpublished_files = anti_join(
            matched_files, self.registered, [*TABLE_KEY, "path"]
        )
        version = self.store.latest().stage(
            {"arrived": unpublished_files.select(*LOCATION_KEY, "path", "modified")}
        )

        new_files = version.read("arrived")
        version = version.touching(new_files, LOCATION_KEY, ["files", "result"])
        max_modified = F.max("modified")
        files = (
            version.read("files")
            .unionByName(new_files)
            .groupBy(*LOCATION_KEY, "path")
            .agg(max_modified.alias("modified"))
        )
        location_stats = files.groupBy(*LOCATION_KEY).agg(
            count("*").alias("n_files"), max_modified.alias("last_modified")
        )
        version.commit({"files": files, "result": location_stats})


class CurrentTotals(Consumer):
    """Persists a streaming aggregation. Spark holds the state, and each batch upserts the totals that changed."""

    output_mode = "update"

    def __init__(
        self,
        totals_df: DataFrame,
        keys: Sequence[str],
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.schemas = dict.fromkeys(
            ("changed", "result"), totals_df.schema.toNullable().toDDL()
        )
        self.keys = keys
        super().__init__(totals_df.sparkSession, folder, bucket_bytes)

    def merge(self, batch_df: DataFrame) -> None:
        version = self.store.latest().stage({"changed": batch_df})
        updates_df = version.read("changed")
        version = version.touching(updates_df, self.keys, ["result"])
        # Wrap the join keys in a struct for null-safe equality.
        existing_df, updates_df = (
            df.withColumn("_key", struct(*self.keys))
            for df in (version.read("result"), updates_df)
        )
        version.commit(
            {"result": upsert(existing_df, updates_df, ["_key"]).drop("_key")}
        )
