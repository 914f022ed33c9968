"""Word-level language identification, which also detects where a text switches language.

Training labels are only available per document, so the conditional random field (CRF) learns its transitions from
synthetic code-switched sequences, built by concatenating short word runs from documents in different languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from lakemirror.llm import ragged
from lakemirror.llm.batches import (
    CHUNK_BYTES,
    Batches,
    chunks,
    map_batches,
    map_texts,
    sanitize_text,
)
from lakemirror.llm.crf import WordCrf
from lakemirror.llm.tables import saved, deterministic_uniform
from lakemirror.llm.words import Words, split_words

UNDETERMINED = "und"
# The model uses one megabyte per language.
MAX_LANGUAGES = 500

_PREDICTION = "lang_pred string, score double, spans array<struct<lang string, start long, n_words long>>"
_RUNS_PER_SEQUENCE = 3
_SEQUENCES_PER_STEP = 40
_LONGEST_RUN = 40


@dataclass(frozen=True)
class LanguageIdentifier:
    """A CRF that tags each word with one of ``languages``."""

    languages: tuple[str, ...]
    crf: WordCrf

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        sample_docs: int = 8000,
        n_steps: int = 200,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Train on ``docs_df`` (text, lang), skipping rows with no language label or no letters.

        The model is fitted on word runs from random positions in at most ``sample_docs`` distinct texts, roughly
        balanced across languages. With no training data, it predicts every text as undetermined.
        """
        runs = _sample_word_runs(
            _sample_documents(docs_df, sample_docs, seed),
            n_steps * _SEQUENCES_PER_STEP * _RUNS_PER_SEQUENCE,
            seed,
        )
        if not len(runs):
            return cls((UNDETERMINED,), WordCrf.fit([], 1))
        languages, labels = np.unique(runs["lang"].to_numpy(), return_inverse=True)
        minibatches = _generate_minibatches(
            split_words(runs["run"].combine_chunks()),
            labels,
            n_steps,
            np.random.default_rng(seed),
        )
        return cls(tuple(languages), WordCrf.fit(minibatches, len(languages)))

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Return doc_id, lang_pred, score and spans for every row of ``docs_df``, based only on its full text.

        ``lang_pred`` is the language with the highest expected word share (ties broken by name), and ``score`` is that share.
        ``spans`` are runs of words with the same most likely language. Words without letters are not labelled, and a null
        text or one without letters is ``und``, with score 0 and no spans. Duplicate rows are preserved, other columns
        are ignored, and empty input produces empty output. Time and memory per text are linear in its word count.
        """
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(self)
        texts_df = docs_df.select("doc_id", sanitize_text())
        # CRF message passing uses memory per word and language, so use smaller chunks for more languages.
        chunk_bytes = CHUNK_BYTES * 4 // max(4, len(self.languages))
        return map_texts(
            texts_df,
            lambda chunk: broadcast_model.value.label(chunk),
            _PREDICTION,
            chunk_bytes,
        )

    def label(self, texts: pa.Array) -> list:
        """Compute the prediction columns of :meth:`predict` for a chunk of texts."""
        words, positions = _filter_words_with_letters(split_words(texts))
        marginals = self.crf.marginals(words)
        n_words = np.diff(words.bounds)
        lang_shares = (
            ragged.segment_sums(marginals, words.bounds)
            / np.maximum(n_words, 1)[:, None]
        )
        languages = np.array(self.languages, object)
        predicted = np.where(
            n_words > 0, languages[lang_shares.argmax(axis=1)], UNDETERMINED
        )
        score = np.where(
            predicted == UNDETERMINED, 0, np.minimum(lang_shares.max(axis=1), 1)
        )

        labels = marginals.argmax(axis=1)
        span_bounds = np.union1d(words.bounds, np.flatnonzero(np.diff(labels)) + 1)
        start = positions[span_bounds[:-1]]
        end = positions[span_bounds[1:] - 1] + 1
        fields = {
            "lang": pa.array(languages[labels[span_bounds[:-1]]], pa.string()),
            "start": start,
            "n_words": end - start,
        }
        spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return [
            predicted,
            score,
            ragged.to_list_array(spans, np.searchsorted(span_bounds, words.bounds)),
        ]


def _filter_words_with_letters(words: Words) -> tuple[Words, np.ndarray]:
    """Return the words that contain a letter, and each one's original word position in its text."""
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.codes]
    filtered_words = Words(
        words.distinct,
        words.codes[has_letter],
        ragged.lengths_to_bounds(has_letter)[words.bounds],
    )
    return filtered_words, ragged.places(words.bounds)[has_letter]


def _sample_documents(docs_df: DataFrame, n_docs: int, seed: int) -> DataFrame:
    """Return a sample of full texts stratified by ``lang``, independent of row order and ids."""
    labelled_df = docs_df.filter("lang is not null and text is not null").select(
        col("lang").cast("string"), sanitize_text()
    )
    lang_counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    lang_counts_df = docs_df.sparkSession.createDataFrame(
        lang_counts, "lang string, n_docs long"
    )
    # Approximate rank of a document in a random ordering of the documents in its language.
    rank = deterministic_uniform("text", lit(seed)) * col("n_docs")
    ranked_df = labelled_df.join(broadcast(lang_counts_df), "lang").withColumn(
        "rank", rank
    )
    is_sampled = (col("rank") * len(lang_counts) < n_docs) & col("text").rlike(r"\pL")
    sample_df = saved(ranked_df.filter(is_sampled).distinct(), "sample")
    # The sample may slightly exceed n_docs, so trim it by rank.
    (max_rank,) = (
        sample_df.select("rank")
        .orderBy("rank")
        .limit(n_docs)
        .agg(F.max("rank"))
        .first()
    )
    return sample_df.filter(col("rank") <= lit(max_rank)).select("lang", "text")


def _sample_word_runs(sample_df: DataFrame, n_runs: int, seed: int) -> pa.Table:
    """Sample about ``n_runs`` word runs (lang, run), evenly across texts. Only the runs are collected to the driver."""
    runs_per_text = -(-n_runs // max(sample_df.count(), 1))

    def sample_runs(batches: Batches) -> Iterator[list]:
        for chunk in chunks(batches):
            words = _filter_words_with_letters(split_words(chunk["text"]))[0]
            text_indices, run_indices = np.divmod(
                np.flatnonzero(np.repeat(np.diff(words.bounds), runs_per_text)),
                runs_per_text,
            )
            keys = ragged.mix64(
                (chunk["key"].to_numpy()[text_indices] + run_indices).view(np.uint64)
            ) >> np.uint64(1)
            raw_offsets, raw_lengths = np.divmod(keys.view(np.int64), _LONGEST_RUN)
            n_words = np.diff(words.bounds)[text_indices]
            lengths = np.minimum(raw_lengths + 1, n_words)
            codes = words.codes[
                ragged.concat_ranges(
                    words.bounds[text_indices] + raw_offsets % (n_words - lengths + 1),
                    lengths,
                )
            ]
            runs = ragged.to_list_array(
                words.distinct.take(codes).cast(pa.string()),
                ragged.lengths_to_bounds(lengths),
            )
            yield [chunk["lang"].take(text_indices), keys, pc.binary_join(runs, " ")]

    keyed_df = sample_df.withColumn("key", xxhash64(lit(seed), "text"))
    runs = map_batches(
        keyed_df, sample_runs, "lang string, key long, run string"
    ).toArrow()
    return runs.sort_by([(name, "ascending") for name in runs.column_names])


def _generate_minibatches(
    runs: Words, labels: np.ndarray, n_steps: int, rng: np.random.Generator
) -> Iterator[tuple[Words, np.ndarray]]:
    """Yield minibatches of sequences built from randomly sampled ``runs``, with a label for each word."""
    for _ in range(n_steps):
        run_indices = rng.integers(
            len(labels), size=_RUNS_PER_SEQUENCE * _SEQUENCES_PER_STEP
        )
        lengths = runs.bounds[run_indices + 1] - runs.bounds[run_indices]
        codes = runs.codes[ragged.concat_ranges(runs.bounds[run_indices], lengths)]
        sequences = Words.encode(
            runs.distinct.take(codes),
            ragged.lengths_to_bounds(lengths)[::_RUNS_PER_SEQUENCE],
        )
        yield sequences, np.repeat(labels[run_indices], lengths)
