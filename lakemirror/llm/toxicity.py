"""Lexicon-based toxicity scoring with fuzzy term matching and context features.

The probability that a distinct mention is abusive depends on its term, edit distance and context window: quotation
marks and reporting verbs lower it, while second-person words and other nearby terms raise it. A text is toxic if any
mention is abusive (noisy-OR). The lexicon and weights are learned from labelled documents, including how much to
discount a term as nearby mentions get sparser. Training cannot flip the sign of a feature's weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    desc,
    expr,
    first,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nullif,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lakemirror.llm import ragged
from lakemirror.llm.batches import (
    Batches,
    chunks,
    ascii_lower,
    map_batches,
    map_texts,
    sanitize_text,
)
from lakemirror.llm.in_place import join_without_shuffle
from lakemirror.llm.mentions import (
    SPACING_KNOTS,
    LETTER_SUBSTITUTES,
    Context,
    Mentions,
    TokenizedBatch,
)
from lakemirror.llm.tables import join_narrow_table, saved, deterministic_uniform
from lakemirror.storage.scratch import empty_dataframe

THRESHOLD = 0.3

# Prior log odds: toxicity with no mentions, abuse by edit distance, and the contribution of each context feature.
# These let the model distinguish misspellings and quotations even if the training data contains none.
_PRIOR_INTERCEPT = -4.0
_PRIOR_BY_EDITS = (3.0, 1.0, 0.0)
_PRIOR_BY_CONTEXT = {
    Context.QUOTED: -6.0,
    Context.REPORTED: -3.0,
    Context.ADDRESSED: 1.5,
    Context.AMONG_OTHERS: 1.0,
    Context.LOOKALIKE: -3.5,
}
_PRIOR_BY_FEATURE = np.array(
    [*map(_PRIOR_BY_CONTEXT.get, Context), *np.zeros(len(SPACING_KNOTS) - 1)]
)
_FEATURE_SLICE = slice(1, 1 + len(_PRIOR_BY_FEATURE))
_PRIOR_VARIANCE = 9.0
# Cap the weights so that no term is strong enough to count as abusive when quoted.
_MAX_LOG_ODDS = 4.5

_MIN_TOXIC_SHARE = 0.5
# Log-likelihood ratio thresholds against the base rate: for the top term of some toxic text, and for any other term.
_MIN_EVIDENCE, _AMPLE_EVIDENCE = 6.0, 10.0

_MENTIONS_SCHEMA = "mentions array<struct<term string, edits int, quoted boolean>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``weights`` holds log odds: the intercept, then one per feature, then one per spelling.

    ``innocent`` holds the indices of misspellings that the labels show to be mostly ordinary words.
    """

    terms: tuple[str, ...]
    weights: np.ndarray
    window: int
    innocent: tuple[int, ...] = ()

    @classmethod
    def from_lexicon(cls, terms: Iterable[str], window: int = 8) -> ToxicityModel:
        """Build an untrained model from single-word terms, with ``window`` context words on each side of a mention."""
        terms = tuple(dict.fromkeys(term.lower() for term in terms))
        return cls(
            terms,
            np.array(
                [_PRIOR_INTERCEPT, *_PRIOR_BY_FEATURE, *_PRIOR_BY_EDITS * len(terms)]
            ),
            window,
        )

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        known_terms: Iterable[str] = (),
        max_terms: int = 20_000,
        sample_docs: int = 200_000,
        window: int = 8,
    ) -> ToxicityModel:
        """Train on the ``docs`` with ``labels`` (doc_id, toxic). Null labels are ignored; conflicts resolve to toxic.

        ``known_terms`` is extended with terms selected from counts over all labelled documents. Raises ValueError if
        more than ``max_terms`` are selected. Weights are fitted on at most ``sample_docs`` documents. With no labels,
        the result is the same as :meth:`from_lexicon`.
        Texts are deduplicated per label, ignoring ASCII case, so duplicates add no evidence.
        """
        is_toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
        doc_labels = saved(
            labels.filter("toxic is not null").groupBy("doc_id").agg(is_toxic), "labels"
        )
        joined_df = join_without_shuffle(
            docs.select("doc_id", "text"), doc_labels, ["doc_id"]
        )
        by_text = joined_df.groupBy(ascii_lower(sanitize_text()).alias("text"), "toxic")
        deduped_df = by_text.agg(F.min("doc_id").alias("doc_id")).withColumn(
            "text_id", monotonically_increasing_id()
        )
        labelled = saved(deduped_df, "labelled")
        learned_terms = _collect_lexicon(
            _needed(_find_candidate_terms(labelled), labelled), max_terms
        )
        prior = cls.from_lexicon([*known_terms, *learned_terms], window)
        sample_df = labelled.filter(
            deterministic_uniform("doc_id") * labelled.count() < sample_docs
        ).select("text", "toxic")

        def fit(model: ToxicityModel) -> ToxicityModel:
            codes_df = map_texts(
                sample_df,
                lambda texts: [ragged.to_list_array(*model.mentions(texts))],
                "codes array<long>",
            )
            patterns = codes_df.groupBy("codes", "toxic").count()
            return model._fitted(
                patterns.orderBy(xxhash64("codes", "toxic"))
                .limit(sample_docs)
                .toArrow()
            )

        # A common word one edit from a term would inflate mention density everywhere. The first fit finds such words.
        return fit(replace(prior, innocent=fit(prior)._unlikely_misspellings()))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Score each row of ``docs`` independently on its full text, returning doc_id, score, predicted and mentions.

        ``score`` is the probability that the text is toxic, and ``predicted`` is 1 at or above ``threshold``. Null or
        empty text scores the same as text with no mentions. Duplicate rows and null ids are scored normally. Other
        columns are ignored, and empty input gives empty output. Time and memory scale linearly with text length.
        """

        def score_batch(texts: pa.Array) -> list:
            mentions = self.mentions(texts)
            terms = pa.array(self.terms, pa.string()).take(mentions.terms)
            fields = [terms, mentions.edits, mentions.contexts[:, Context.QUOTED] == 1]
            details = pa.StructArray.from_arrays(fields, ["term", "edits", "quoted"])
            return [
                self.probabilities(mentions),
                ragged.to_list_array(details, mentions.bounds),
            ]

        scored_df = map_texts(
            docs.select("doc_id", sanitize_text()),
            score_batch,
            f"score double, {_MENTIONS_SCHEMA}",
        )
        predicted = (col("score") >= threshold).cast("int").alias("predicted")
        return scored_df.select("doc_id", "score", predicted, "mentions")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged and without a shuffle."""

        def filter_batches(batches: Batches) -> Iterator[list]:
            for chunk in chunks(batches):
                yield [
                    chunk["doc"].filter(
                        self.probabilities(self.mentions(chunk["text"])) < threshold
                    )
                ]

        nested_df = docs.select(struct("*").alias("doc"), sanitize_text())
        return map_batches(
            nested_df, filter_batches, nested_df.select("doc").schema
        ).select("doc.*")

    def mentions(self, texts: pa.Array) -> Mentions:
        return TokenizedBatch(texts).mentions(self.terms, self.window, self.innocent)

    def probabilities(self, mentions: Mentions) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return -np.expm1(-_compute_hazards(self.weights, mentions)[0])

    def _unlikely_misspellings(self) -> tuple[int, ...]:
        negative_indices = np.flatnonzero(self.weights[_FEATURE_SLICE.stop :] < 0)
        return tuple(
            negative_indices[negative_indices % len(_PRIOR_BY_EDITS) > 0].tolist()
        )

    def _fitted(self, patterns: pa.Table, n_steps: int = 200) -> ToxicityModel:
        """Return a model with MAP weights for ``patterns`` (codes, toxic, count), using this model as the prior."""
        codes = patterns["codes"].combine_chunks()
        is_toxic = patterns["toxic"]
        counts = patterns["count"].to_numpy()
        mentions = Mentions(
            codes.flatten().to_numpy(),
            ragged.lengths_to_bounds(codes.value_lengths().to_numpy()),
        )
        text_indices = ragged.parent_indices(mentions.bounds)
        features = mentions.features
        spellings = mentions.spellings
        weights = self.weights
        step_sizes = np.full(len(self.weights), 0.1)
        prev_signs = np.zeros(len(self.weights))
        for _ in range(n_steps):
            hazards, log_odds = _compute_hazards(weights, mentions)
            text_grad = counts * np.where(
                is_toxic, np.exp(-hazards) / -np.expm1(-hazards), -1
            )
            mention_grad = text_grad[text_indices] * _sigmoid(log_odds)
            spelling_grad = np.bincount(
                spellings, mention_grad, len(weights) - _FEATURE_SLICE.stop
            )
            gradient = np.concatenate(
                [
                    [text_grad.sum() * _sigmoid(weights[0])],
                    mention_grad @ features,
                    spelling_grad,
                ]
            )
            # Rprop uses only the sign of the gradient, so frequent and rare terms are updated at the same rate.
            signs = np.sign(gradient - (weights - self.weights) / _PRIOR_VARIANCE)
            step_sizes = np.minimum(
                step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.2), 0.5
            )
            prev_signs = signs
            weights = np.minimum(weights + signs * step_sizes, _MAX_LOG_ODDS)
            weights[_FEATURE_SLICE] *= (weights[_FEATURE_SLICE] > 0) == (
                _PRIOR_BY_FEATURE > 0
            )
        return replace(self, weights=weights)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _compute_hazards(
    weights: np.ndarray, mentions: Mentions
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``-log P(not toxic)`` for each text and the log odds of abuse for each mention."""
    intercept, feature_weights, spelling_weights = np.split(
        weights, [_FEATURE_SLICE.start, _FEATURE_SLICE.stop]
    )
    log_odds = (
        spelling_weights[mentions.spellings] + mentions.features @ feature_weights
    )
    return (
        np.logaddexp(0, intercept)
        + ragged.segment_sums(np.logaddexp(0, log_odds), mentions.bounds),
        log_odds,
    )


def _find_candidate_terms(labelled: DataFrame) -> DataFrame:
    """Return words strongly overrepresented in toxic documents, with their log-likelihood ratio as ``evidence``."""

    def count_doc_frequencies(batches: Batches) -> Iterator[list]:
        for chunk in chunks(batches):
            vocabulary, word_codes, bounds = TokenizedBatch(
                chunk["text"]
            ).vocabularies()
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[
                ragged.parent_indices(bounds)
            ]
            yield [
                vocabulary,
                np.bincount(word_codes),
                np.bincount(word_codes[is_toxic], minlength=len(vocabulary)),
            ]

    partial_counts = map_batches(
        labelled.select("toxic", "text"),
        count_doc_frequencies,
        "word string, n_docs long, n_toxic long",
    )
    totals = (F.sum(name).alias(name) for name in ("n_docs", "n_toxic"))
    counts = saved(partial_counts.groupBy("word").agg(*totals), "word-counts")
    base_rate = counts.agg(try_divide(F.sum("n_toxic"), F.sum("n_docs"))).first()[0]
    if not base_rate or base_rate == 1:
        return empty_dataframe(labelled.sparkSession, "word string, evidence double")

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("n_docs") * expected_rate))
        ).otherwise(0)

    evidence = llr_term(col("n_toxic"), base_rate) + llr_term(
        expr("n_docs - n_toxic"), 1 - base_rate
    )
    is_mostly_toxic = col("n_toxic") >= col("n_docs") * max(base_rate, _MIN_TOXIC_SHARE)
    candidates = counts.filter(is_mostly_toxic & (evidence >= _MIN_EVIDENCE))
    return saved(candidates.select("word", evidence.alias("evidence")), "candidates")


def _needed(candidates: DataFrame, labelled: DataFrame) -> DataFrame:
    """Keep candidates that rank first in a toxic document, or have strong evidence and co-occur with several top terms.

    This prunes words that only co-occur with a single top term, such as rare words in near-duplicates of a toxic text,
    and words that differ from another term only by leading or trailing symbols.
    """

    def explode_words(batches: Batches) -> Iterator[list]:
        for chunk in chunks(batches):
            vocabulary, word_codes, bounds = TokenizedBatch(
                chunk["text"]
            ).vocabularies()
            yield [
                chunk["text_id"].take(ragged.parent_indices(bounds)),
                vocabulary.take(word_codes),
            ]

    words = map_batches(
        labelled.filter("toxic").select("text_id", "text"),
        explode_words,
        "text_id long, word string",
    )
    top_term = first("word").over(
        Window.partitionBy("text_id").orderBy(*_evidence_sort_order())
    )
    with_top_term = join_narrow_table(words, candidates, ["word"]).withColumn(
        "leader", top_term
    )
    is_top_term = expr("max(leader = word)")
    has_multiple_top_terms = expr("max(leader) > min(leader)")
    is_needed = is_top_term | has_multiple_top_terms & (
        col("evidence") >= _AMPLE_EVIDENCE
    )
    flagged_df = with_top_term.groupBy("word", "evidence").agg(
        is_needed.alias("is_needed")
    )
    terms_df = saved(flagged_df.filter("is_needed").drop("is_needed"), "terms")
    trimmed_df = terms_df.withColumn(
        "bare", nullif(btrim("word", lit(LETTER_SUBSTITUTES)), col("word"))
    )
    return join_narrow_table(
        trimmed_df, terms_df.selectExpr("word bare"), ["bare"], "left_anti"
    ).drop("bare")


def _collect_lexicon(terms_df: DataFrame, max_terms: int) -> list[str]:
    """Collect terms by descending evidence. Raise if they exceed ``max_terms``, since every worker holds a copy."""
    terms = [
        row.word
        for row in terms_df.orderBy(*_evidence_sort_order()).take(max_terms + 1)
    ]
    if len(terms) > max_terms:
        raise ValueError(
            f"the labels call for {terms_df.count()} terms, but max_terms is {max_terms}"
        )
    return terms


def _evidence_sort_order() -> list[Column]:
    return [desc("evidence"), length("word"), col("word")]
