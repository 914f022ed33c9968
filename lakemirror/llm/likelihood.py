"""Score documents by their marginal likelihood under a unigram subword model.

Subword pieces never cross word boundaries, so a document's lattice is the product of its word lattices. The
forward algorithm therefore runs once per distinct word in the corpus, and the results are summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from lakemirror.llm import ragged
from lakemirror.llm.batches import (
    Batches,
    chunks,
    map_batches,
    map_texts,
    sanitize_text,
)
from lakemirror.llm.lattice import PieceModel
from lakemirror.llm.tables import n_partitions, saved
from lakemirror.llm.words import Words, split_words
from lakemirror.operators.keyed import skew_join

_METRICS = ("n_known", "base_score", "score")
_MAX_FREQUENT_BYTES = 48
# A lattice uses on the order of 100 times the memory of its input words.
_LATTICE_BYTES = 256 << 10


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column,
    n_iterations: int = 2,
    max_broadcast_tokens: int = 400_000,
) -> DataFrame:
    """Score every row of ``docs``, training on the rows where ``held_out`` is false or null.

    Each text is tokenized into words (ASCII-lowercased) plus an end token; null or empty text has only the end token.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens and two log10 probabilities:
    ``score`` under ``model`` after fitting its weights for ``n_iterations``, and the baseline ``base_score`` from
    token counts with add-one smoothing. Duplicate rows and null IDs are counted and scored normally. If there are no
    training rows, the model weights are unchanged.

    Up to ``max_broadcast_tokens`` of the most frequent short tokens are broadcast and the rest are joined, which
    avoids hot join keys. This limit does not affect the result.
    """
    texts = docs.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), sanitize_text()
    )
    vocabulary = saved(_count_tokens(texts), "vocabulary")
    train_counts = vocabulary.filter("n_trained > 0").select("token", "n_trained")
    n_tokens, vocab_size = train_counts.agg(
        coalesce(F.sum("n_trained"), lit(0)), F.count("*")
    ).first()
    model = fit_weights(model, train_counts, n_iterations)

    metric_cols = {
        "n_known": (col("n_trained") > 0).cast("long"),
        "base_score": log10((col("n_trained") + 1) / float(n_tokens + vocab_size + 1)),
    }
    token_scores = saved(_score_tokens(vocabulary, model), "token-scores").withColumns(
        metric_cols
    )
    doc_scores = _sum_token_metrics(
        texts,
        token_scores,
        _collect_frequent_tokens(token_scores, max_broadcast_tokens),
    )
    train_tokens = lit(n_tokens).cast("long").alias("train_tokens")
    return doc_scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def fit_weights(
    model: PieceModel, token_counts: DataFrame, n_iterations: int
) -> PieceModel:
    """Fit the model's piece weights to ``token_counts`` (token, n_trained) by expectation maximization.

    The piece vocabulary is fixed. The input weights serve as both the initial values and the prior.
    """
    fitted = model
    for _ in range(n_iterations):
        fitted = model.reweighted(_expected_counts(fitted, token_counts))
    return fitted


def _expected_counts(model: PieceModel, token_counts: DataFrame) -> np.ndarray:
    def run_e_step(batches: Batches) -> Iterator[list]:
        counts = np.zeros(len(model.log_probs))
        for chunk in chunks(batches, "token", _LATTICE_BYTES):
            counts += model.expected_counts(
                chunk["token"], chunk["n_trained"].to_numpy()
            )
        yield [np.flatnonzero(counts), counts[counts != 0]]

    partial_counts = map_batches(
        _repartition_tokens(token_counts), run_e_step, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.log_probs)
    )


def _repartition_tokens(tokens: DataFrame) -> DataFrame:
    """Repartition by token. Spark sizes tasks by bytes, which greatly underestimates the compute cost of tokens."""
    return tokens.repartition(n_partitions(tokens), "token")


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append the empty string as its end token."""
    distinct, codes, bounds = split_words(texts)
    vocabulary = pa.concat_arrays([distinct, pa.array([""], distinct.type)])
    return Words(
        vocabulary,
        np.insert(codes, bounds[1:], len(distinct)),
        bounds + np.arange(len(bounds)),
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count each token's occurrences in all texts (``n_all``) and in the training texts (``n_trained``)."""

    def count_batches(batches: Batches) -> Iterator[list]:
        for chunk in chunks(batches):
            distinct, codes, bounds = _tokenize(chunk["text"])
            is_train = np.repeat(
                ~chunk["held_out"].to_numpy(zero_copy_only=False), np.diff(bounds)
            )
            yield [
                distinct,
                np.bincount(codes),
                np.bincount(codes[is_train], minlength=len(distinct)),
            ]

    partial_counts = map_batches(
        texts.drop("doc_id"), count_batches, "token string, n_all long, n_trained long"
    )
    return partial_counts.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in ("n_all", "n_trained"))
    )


def _score_tokens(vocabulary: DataFrame, model: PieceModel) -> DataFrame:
    def score_batches(batches: Batches) -> Iterator[list]:
        for chunk in chunks(batches, "token", _LATTICE_BYTES):
            yield [*chunk.columns, model.log_likelihoods(chunk["token"]) / np.log(10)]

    return map_batches(
        _repartition_tokens(vocabulary),
        score_batches,
        "token string, n_all long, n_trained long, score double",
    )


def _collect_frequent_tokens(token_scores: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short tokens, using a histogram of a few hundred buckets."""
    bucketed = token_scores.withColumn("band", floor(8 * log2("n_all")))
    short_tokens = bucketed.filter(octet_length("token") <= _MAX_FREQUENT_BYTES)
    histogram = sorted(short_tokens.groupBy("band").count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in histogram)
    buckets = [
        bucket
        for (bucket, _), total in zip(histogram, cumulative_counts, strict=True)
        if total <= limit
    ]
    return (
        short_tokens.filter(col("band").isin(buckets))
        .select("token", *_METRICS)
        .toArrow()
        .combine_chunks()
    )


def _sum_token_metrics(
    texts: DataFrame, token_scores: DataFrame, frequent_tokens: pa.Table
) -> DataFrame:
    """Add n_tokens and the per-document sum of each token metric to ``texts``."""
    broadcast_tokens = texts.sparkSession.sparkContext.broadcast(frequent_tokens)

    def sum_frequent_metrics(chunk: pa.Array) -> list:
        distinct, codes, bounds = _tokenize(chunk)
        metrics = broadcast_tokens.value.select(_METRICS).take(
            pc.index_in(distinct, broadcast_tokens.value["token"])
        )
        totals = [
            ragged.segment_sums(metrics[name].fill_null(0).to_numpy()[codes], bounds)
            for name in _METRICS
        ]
        is_rare = metrics["score"].is_null().to_numpy()[codes]
        rare_tokens = ragged.to_list_array(
            distinct.take(codes[is_rare]), ragged.lengths_to_bounds(is_rare)[bounds]
        )
        return [np.diff(bounds), *totals, rare_tokens]

    schema = "n_tokens long, n_known long, base_score double, score double, rare array<string>"
    partial_scores = map_texts(texts, sum_frequent_metrics, schema)
    partial_scores = saved(
        partial_scores.withColumn("row", monotonically_increasing_id()),
        "partial-scores",
    )
    rare_scores = skew_join(
        partial_scores.select("row", explode("rare").alias("token")),
        token_scores,
        ["token"],
    )
    rare_sums = rare_scores.groupBy("row").agg(
        struct(*(F.sum(name).alias(name) for name in _METRICS)).alias("rest")
    )
    totals = {
        name: col(name) + coalesce(col("rest")[name], lit(0)) for name in _METRICS
    }
    return (
        partial_scores.drop("rare").join(rare_sums, "row", "left").withColumns(totals)
    )
