"""Hard negative mining: find rows with a different label that score almost as high as an anchor's positives.

Every anchor is scored against every row, in tiles of bounded size. Each pair is encoded as a sort key (anchor,
descending score, id) and ordered by a secondary sort. A single pass then builds a score window for each positive and
emits the negatives within it. That pass keeps only a small, bounded state and never buffers all pairs of an anchor.

Shuffling all pairs would cost far more than scoring them, so a first pass over the tiles determines the score windows
and a second pass emits only the top candidates in each window. This pruning does not affect the result.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from lakemirror.llm import ragged
from lakemirror.llm.tables import n_partitions, saved
from lakemirror.operators.keyed import max_per_key, union_by_name
from lakemirror.session import ship_package

TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
# Memory budget for the vectors on each side of a tile.
TILE_BYTES = 32 << 20

_PAIR_SCHEMA = "anchor long, score long, id long, is_positive boolean"
_SCORE_BATCH_SIZE = 1 << 20
_EXCLUDED_SCORE = np.iinfo(np.int64).min
_SORT_KEY_STRUCT = struct.Struct(">QQQ")
_SIGN_BIT = 1 << 63


@dataclass(frozen=True)
class MiningConfig:
    """Each of an anchor's top ``n_positives`` gets the top ``n_negatives`` within a percentage range of its score."""

    n_positives: int = 5
    n_negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.least_percent < self.most_percent <= 100
        ):
            raise ValueError(
                f"counts must be positive, and percentages must ascend within 0 to 100: {self}"
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive (min, max) score range for negatives. It is empty if ``positive_score`` is below 0."""
        return (
            -(-positive_score * self.least_percent // 100),
            positive_score * self.most_percent // 100,
        )


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def mine_hard_negatives(
    vectors_df: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    scale: int = 256,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Mine triplets (:data:`TRIPLET_SCHEMA`) for rows of ``vectors_df`` (vec_id, label, embedding) matching ``is_anchor``.

    A score is the exact inner product of two vectors after :func:`quantize`. Pairs are ranked by descending score, then
    by ascending id. Positives are the other rows with the anchor's label; ``rank`` numbers a positive's negatives from 1.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the greatest (label, vector). Shorter or empty vectors are zero-padded, and very long vectors reduce the
    number of rows per tile. Other columns are ignored, and empty input produces no triplets. A score that overflows
    64 bits raises an error.
    """
    ship_package(vectors_df.sparkSession)
    quantized_df = vectors_df.select(
        col("vec_id").cast("long").alias("id"),
        "label",
        quantize("embedding", scale).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    deduped_df = saved(
        max_per_key(quantized_df.dropna(), ["id"], "label", "vector", "is_anchor"),
        "vectors",
    )
    tiling = _Tiling.of(deduped_df, tile_bytes)
    anchors_df = deduped_df.filter("is_anchor")

    rank = row_number().over(Window.partitionBy("anchor").orderBy(desc("score"), "id"))
    ranked_df = tiling.pairs(
        anchors_df, deduped_df, partial(_select_top_positives, mining)
    ).withColumn("place", rank)
    positives_df = saved(
        ranked_df.filter(col("place") <= mining.n_positives).drop("place"), "positives"
    )
    scores_df = positives_df.groupBy(col("anchor").alias("id")).agg(
        collect_list("score").alias("positive_scores")
    )
    negatives_df = tiling.pairs(
        anchors_df.join(scores_df, "id"),
        deduped_df,
        partial(_select_top_negatives, mining),
    )

    keyed_rdd = positives_df.union(negatives_df).rdd.map(
        lambda pair: (pack_key(*pair[:3]), pair.is_positive)
    )
    sorted_rdd = keyed_rdd.repartitionAndSortWithinPartitions(
        n_partitions(deduped_df), lambda key: zlib.crc32(key[:8])
    )
    return sorted_rdd.mapPartitions(partial(sweep, mining)).toDF(TRIPLET_SCHEMA)


def pack_key(anchor_id: int, score: int, row_id: int) -> bytes:
    """Encode three signed 64-bit integers as bytes that sort by anchor, then by descending score, then by id."""
    return _SORT_KEY_STRUCT.pack(
        anchor_id + _SIGN_BIT, ~score + _SIGN_BIT, row_id + _SIGN_BIT
    )


def unpack_key(key: bytes) -> tuple[int, int, int]:
    anchor_id, score, row_id = _SORT_KEY_STRUCT.unpack(key)
    return anchor_id - _SIGN_BIT, ~(score - _SIGN_BIT), row_id - _SIGN_BIT


@dataclass
class _ScoreWindow:
    positive_id: int
    positive_score: int
    least: int
    most: int
    n_taken: int = 0


def sweep(mining: MiningConfig, pairs: Iterable[tuple[bytes, bool]]) -> Iterator[tuple]:
    """Yield triplets from a stream of (key, is_positive) pairs sorted by key."""
    unpacked = ((*unpack_key(key), is_positive) for key, is_positive in pairs)
    for anchor_id, anchor_pairs in groupby(unpacked, lambda pair: pair[0]):
        windows: list[_ScoreWindow] = []
        # A negative can tie with its positive and sort before it, so process equal scores as a group.
        for score, tied_pairs in groupby(anchor_pairs, lambda pair: pair[1]):
            negative_ids = []
            for *_, row_id, is_positive in tied_pairs:
                if is_positive and len(windows) < mining.n_positives:
                    windows.append(_ScoreWindow(row_id, score, *mining.window(score)))
                elif not is_positive and len(negative_ids) < mining.n_negatives:
                    negative_ids.append(row_id)
            for window in windows:
                if window.least <= score <= window.most:
                    for negative_id in negative_ids[
                        : mining.n_negatives - window.n_taken
                    ]:
                        window.n_taken += 1
                        yield anchor_id, window.positive_id, window.n_taken, negative_id, window.positive_score, score


# Takes a batch of anchors, their scores against a tile's rows and a same-label mask; returns a mask of pairs to keep.
_CandidateSelector = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Tiling:
    """Hash-partitions anchors and rows into blocks by id. Each pair of blocks is a tile, processed by one task."""

    anchor_blocks: int
    row_blocks: int

    @classmethod
    def of(cls, vectors_df: DataFrame, tile_bytes: int) -> _Tiling:
        stats_df = vectors_df.agg(
            count("*"), count_if("is_anchor"), F.max(size("vector"))
        )
        n_rows, n_anchors, dim = stats_df.fillna(0).first()
        rows_per_block = max(1, tile_bytes // (8 * (dim + 2)))
        anchor_blocks = n_anchors // rows_per_block + 1
        min_row_blocks = (
            vectors_df.sparkSession.sparkContext.defaultParallelism // anchor_blocks
        )
        return cls(anchor_blocks, max(n_rows // rows_per_block + 1, min_row_blocks))

    def pairs(
        self, anchors: DataFrame, vectors_df: DataFrame, selector: _CandidateSelector
    ) -> DataFrame:
        """Score every tile and return the pairs kept by ``selector``."""
        n_tiles = self.anchor_blocks * self.row_blocks
        first_tile = pmod(F.hash("id"), lit(self.anchor_blocks)) * self.row_blocks
        anchor_tiles = sequence(first_tile, first_tile + (self.row_blocks - 1))
        row_tiles = sequence(
            pmod(F.hash("id"), lit(self.row_blocks)),
            lit(n_tiles - 1),
            lit(self.row_blocks),
        )
        replicated_df = union_by_name(
            anchors.withColumn("tile", explode(anchor_tiles)),
            vectors_df.withColumn("is_anchor", lit(False)).withColumn(
                "tile", explode(row_tiles)
            ),
        )
        tiles = replicated_df.repartitionById(n_tiles, "tile").groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: _score_tile(tile, selector), _PAIR_SCHEMA
        )


def _score_tile(tile: pa.Table, selector: _CandidateSelector) -> pa.Table:
    anchors = tile.filter(tile["is_anchor"])
    rows = tile.filter(pc.invert(tile["is_anchor"])).sort_by("id")
    dim = pc.max(pc.list_value_length(tile["vector"])).as_py()
    labels = tile["label"].unique()
    anchor_ids = anchors["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    anchor_labels, row_labels = (
        pc.index_in(table["label"], labels).to_numpy() for table in (anchors, rows)
    )
    anchor_matrix, row_matrix = _cast_for_exact_matmul(
        _to_matrix(anchors, dim), _to_matrix(rows, dim)
    )

    results = [(anchor_ids[:0], anchor_ids[:0], row_ids[:0], np.zeros(0, bool))]
    batch_size = _SCORE_BATCH_SIZE // (len(rows) + 1) + 1
    for start in range(0, len(anchors) if len(rows) else 0, batch_size):
        batch = slice(start, start + batch_size)
        scores = (anchor_matrix[batch] @ row_matrix.T).astype(np.int64)
        scores[anchor_ids[batch, None] == row_ids] = _EXCLUDED_SCORE
        same_label = anchor_labels[batch, None] == row_labels
        anchor_indices, row_indices = selected = np.nonzero(
            selector(anchors[batch], scores, same_label)
        )
        results.append(
            (
                anchor_ids[batch][anchor_indices],
                scores[selected],
                row_ids[row_indices],
                same_label[selected],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["anchor", "score", "id", "is_positive"],
    )


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    bounds = ragged.lengths_to_bounds(pc.list_value_length(table["vector"]).to_numpy())
    matrix = np.zeros((len(table), dim), np.int64)
    matrix[ragged.parent_indices(bounds), ragged.places(bounds)] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


def _cast_for_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype in which their product is exact."""
    max_abs_values = (
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    )
    upper_bound = left.shape[1] * math.prod(max_abs_values)
    dtype = (
        np.float64
        if upper_bound < 2**53
        else np.int64 if upper_bound < 2**63 else object
    )
    return left.astype(dtype), right.astype(dtype)


def _mark_top_k(
    selected: np.ndarray, scores: np.ndarray, eligible: np.ndarray, k: int
) -> None:
    """Mark each anchor's top ``k`` eligible scores in ``selected``. Rows are sorted by id, so the lowest id wins ties."""
    remaining = np.where(eligible, scores, _EXCLUDED_SCORE)
    anchor_indices = np.arange(len(scores))
    for _ in range(k):
        best = anchor_indices, remaining.argmax(axis=1)
        selected[best] |= remaining[best] != _EXCLUDED_SCORE
        remaining[best] = _EXCLUDED_SCORE


def _select_top_positives(
    mining: MiningConfig, _: pa.Table, scores: np.ndarray, agree: np.ndarray
) -> np.ndarray:
    selected = np.zeros_like(agree)
    _mark_top_k(selected, scores, agree, mining.n_positives)
    return selected


def _select_top_negatives(
    mining: MiningConfig, anchors: pa.Table, scores: np.ndarray, agree: np.ndarray
) -> np.ndarray:
    # Pad anchors that have fewer than n_positives by repeating their positive scores.
    padded_scores = (
        np.resize(values, mining.n_positives).tolist()
        for values in anchors["positive_scores"].to_pylist()
    )
    windows = np.array(
        [list(map(mining.window, values)) for values in padded_scores], np.int64
    )
    selected = np.zeros_like(agree)
    is_negative = ~agree
    for min_scores, max_scores in windows.transpose(1, 2, 0):
        eligible = (
            is_negative
            & (scores >= min_scores[:, None])
            & (scores <= max_scores[:, None])
        )
        _mark_top_k(selected, scores, eligible, mining.n_negatives)
    return selected
