"""Interleave sources by target weight, so that every contiguous range of the mix approximates those weights.

Each source's documents are shuffled once per epoch, concatenated and split into fixed-size blocks. Slots in the
mix are assigned to sources using the van der Corput sequence, and a source's n-th slot holds its n-th block.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    conv,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    reverse,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from lakemirror.llm.batches import map_texts, sanitize_text
from lakemirror.llm.in_place import join_without_shuffle
from lakemirror.llm.tables import count_below, n_partitions, saved
from lakemirror.llm.words import count_words
from lakemirror.operators.ordered import SlicedWindow, with_row_number

# Callers supply a weight per source, so cardinality should be low. Exceeding this suggests the wrong column was used.
MAX_SOURCES = 100_000

Source = str | None


@dataclass(frozen=True)
class Inventory:
    """The data available for mixing: ``rows`` (row_id, content_key, doc_id, source, size) and each source's size.

    Sizes are word counts, 0 for null or empty text. Null is treated as a regular source and sorts last. Duplicate rows
    are all counted and share a ``content_key``.
    """

    rows: DataFrame
    source_sizes: dict[Source, int]

    @classmethod
    def of(cls, docs: DataFrame) -> Inventory:
        texts = docs.select(
            _content_key(), "doc_id", col("source").cast("string"), sanitize_text()
        )
        doc_sizes = map_texts(texts, lambda chunk: [count_words(chunk)], "size long")
        rows = saved(
            doc_sizes.withColumn("row_id", monotonically_increasing_id()), "sizes"
        )
        totals = (
            rows.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"more than {MAX_SOURCES} sources; group them before mixing"
            )
        return cls(
            rows, dict(sorted(totals, key=lambda row: (row.source is None, row.source)))
        )


@dataclass(frozen=True)
class Mix:
    """A data mixture sampled from an inventory.

    ``spans`` defines the mix: each span places ``length`` words of a row, from word ``start``, at ``offset`` in the
    block for ``slot``. Slots are increasing but not contiguous. Blocks are equal in size, except each source's last.
    """

    rows: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return the inventory rows with source_size, target, sampled word count (``taken``) and assigned ``slots``."""
        slots = sort_array(collect_set("slot")).alias("slots")
        row_usage = self.spans.groupBy("row_id").agg(
            F.sum("length").alias("taken"), slots
        )
        joined = self.rows.join(row_usage, "row_id", "left").fillna(0, ["taken"])
        return joined.withColumn("slots", coalesce("slots", array()))

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs``, each repeated as many times as the mix samples it.

        The document truncated by a source's quota is rounded to whole copies. Documents with no words are dropped.
        """
        copies = F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_copies")
        counts = (
            self.usage()
            .filter("size > 0")
            .groupBy(col("content_key").alias("_key"))
            .agg(copies)
        )
        keyed = docs.select(struct("*").alias("_doc"), _content_key().alias("_key"))
        joined = join_without_shuffle(
            keyed, saved(counts.filter("_copies > 0"), "copies"), ["_key"]
        )
        return joined.select("_doc", explode(sequence(lit(1), "_copies"))).select(
            "_doc.*"
        )


def _content_key() -> Column:
    return struct("doc_id", xxhash64(sanitize_text(), "source").alias("content")).alias(
        "content_key"
    )


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess.

    Sources without a weight get 0. If every source reaches its cap, the targets sum to less than the budget.
    """
    if min(budget, max_epochs, *weights.values()) < 0:
        raise ValueError("weights, total and epochs can't be negative")
    targets = dict.fromkeys(sizes, 0.0)
    # Sources reach their caps in this order, so a single pass computes all targets.
    sorted_sources = sorted(
        (source for source in sizes if weights.get(source)),
        key=lambda s: sizes[s] / weights[s],
    )
    remaining_weights = reversed(
        list(accumulate(weights[source] for source in reversed(sorted_sources)))
    )
    for source, remaining_weight in zip(sorted_sources, remaining_weights, strict=True):
        targets[source] = float(
            min(max_epochs * sizes[source], budget * weights[source] / remaining_weight)
        )
        budget -= targets[source]
    return targets


def mix_sources(
    inventory: Inventory,
    targets: Mapping[Source, float],
    block_size: int = 2048,
    seed: int = 0,
) -> Mix:
    """Sample each source's target word count, rounded to an integer. The mix is deterministic for a given ``seed``.

    Sampling is without replacement within each epoch. Sources with no words or no target contribute nothing, and an
    empty inventory yields an empty mix.
    """
    spark = inventory.rows.sparkSession
    sizes = inventory.source_sizes
    quotas = [
        round(targets.get(source, 0)) if size else 0 for source, size in sizes.items()
    ]
    columns = {
        "name": pa.array(list(sizes), pa.string()),
        "source_no": pa.array(range(len(sizes)), pa.int32()),
        "source_size": pa.array(list(sizes.values()), pa.int64()),
        "target": pa.array(
            [float(targets.get(source, 0)) for source in sizes], pa.float64()
        ),
        "quota": pa.array(quotas, pa.int64()),
    }
    # Use Arrow because reading Python rows would make each executor start and retain a second Python worker pool.
    sources = spark.createDataFrame(pa.table(columns))
    rows = inventory.rows.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    ).drop("name")
    slots = _schedule_blocks(
        spark, [math.ceil(quota / block_size) for quota in quotas], n_partitions(rows)
    )
    spans = _split_into_blocks(rows, block_size, seed).join(
        slots, ["source_no", "block"]
    )
    return Mix(
        rows.drop("source_no", "quota"),
        spans.select(
            "slot", "offset", "length", "source", "doc_id", "row_id", "epoch", "start"
        ),
    )


def _schedule_blocks(
    spark: SparkSession, block_counts: list[int], n_tasks: int
) -> DataFrame:
    """Assign a ``slot`` to each (source_no, block).

    The first 2^k van der Corput points, scaled by 2^k, are a permutation of the integers in [0, 2^k). A source spanning
    n of the cumulative block count therefore gets exactly n slots. Points past the last source leave their slot unused.
    """
    cumulative_counts = list(accumulate(block_counts))
    n_bits = max(1, (sum(block_counts) - 1).bit_length())
    point = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    points = spark.range(0, 1 << n_bits, 1, n_tasks).select(
        col("id").alias("slot"), point.alias("point")
    )
    source_no = count_below(cumulative_counts, "long", col("point") + 1)
    slots = points.filter(col("point") < sum(block_counts)).select(
        "slot", source_no.alias("source_no")
    )
    return with_row_number(slots, ["source_no"], ["slot"], "rank").select(
        "slot", "source_no", expr("rank - 1 as block")
    )


def _split_into_blocks(rows: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Return the document spans that make up each (source_no, block)."""
    epochs = explode(sequence(lit(0), expr("(quota - 1) div source_size"))).alias(
        "epoch"
    )
    eligible = rows.filter("size > 0 and quota > 0")
    epoch_rows = eligible.select(
        "source_no", "source", "quota", "doc_id", "row_id", "size", epochs
    )
    epoch_rows = epoch_rows.withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
    window = SlicedWindow.by(
        epoch_rows, ["source_no"], "epoch", "draw", "doc_id", "size", "row_id"
    )
    offsets = window.running(end=(F.sum, col("size"))).rows
    sampled = offsets.withColumns(
        {"begin": expr("end - size"), "end": least("end", "quota")}
    ).filter("begin < end")
    blocks = sampled.withColumn(
        "block",
        expr(f"explode(sequence(begin div {block_size}, (end - 1) div {block_size}))"),
    )
    block_start = col("block") * block_size
    span_start = greatest("begin", block_start)
    span_end = least("end", block_start + block_size)
    return blocks.withColumns(
        {
            "offset": span_start - block_start,
            "length": span_end - span_start,
            "start": span_start - col("begin"),
        }
    )
