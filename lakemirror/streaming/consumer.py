"""Base class for streaming jobs that merge each micro-batch into a store.

Events can be duplicated, out of order or days late, and none may be dropped, so there is no watermark. Instead,
every merge is idempotent and order-independent. Spark's checkpoint only avoids reprocessing: replaying a
batch, or even the whole stream, leaves the result unchanged.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lakemirror.storage.store import BUCKET_BYTES, Store


def filter_unseen(df: DataFrame, seen_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``seq`` is not in ``seen_df``. ``df`` must be derived from ``batch_df``.

    ``seen_df`` is stored roughly in seq order, so filtering on the batch's minimum seq skips most of its files.
    """
    recent_df = seen_df.filter(col("seq") >= batch_df.agg(F.min("seq")).scalar())
    return df.join(recent_df, "seq", "left_anti")


class Consumer(ABC):
    """Maintains the tables defined by :attr:`schemas` in ``folder``. ``result`` is the output table for readers."""

    schemas: ClassVar[dict[str, str]]
    output_mode: ClassVar[str] = "append"

    def __init__(
        self, spark: SparkSession, folder: str, bucket_bytes: int = BUCKET_BYTES
    ):
        self.store = Store(spark, folder, self.schemas, bucket_bytes)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter and project the stream for :meth:`merge`, since Spark doesn't optimize across ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def merge(self, batch_df: DataFrame) -> None:
        """Merge a prepared batch into the store in a single commit."""

    def apply(self, df: DataFrame) -> None:
        """Prepare and merge a static DataFrame, such as a backfill."""
        self.merge(self.prepare(df))

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval``, or with ``availableNow`` if it is omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(lambda batch_df, _: self.merge(batch_df))
            .option("checkpointLocation", self.store.folder.url("stream"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input and block until the query finishes."""
        self.follow(stream_df).awaitTermination()

    def result(self) -> DataFrame:
        """Return the ``result`` table as of the last merged batch."""
        return self.store.latest().read("result")
