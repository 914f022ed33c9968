"""An exact prefix filter (Xiao, Wang, Lin and Yu, 2008) for large groups of documents that share boilerplate.

Sort all shingles globally by ascending document frequency. In both documents of a pair, the first shared shingle
precedes all other shared ones. If the pair matches at threshold t, that shingle and those after it therefore make up
at least t of each document and at least 2t / (1 + t) of the smaller one. That is, it lies in the *prefix* (probing
prefix) of both and in the *head* (indexing prefix) of the smaller.

Boilerplate sorts last. A document with enough unique text has no boilerplate in its head, so it can only be the
smaller document of a matching pair if the two share a rare shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, row_number, sort_array

from lakemirror.llm import ragged, shingles
from lakemirror.llm.batches import Batches, chunks, map_batches
from lakemirror.llm.tables import saved


@dataclass(frozen=True)
class RareShingles:
    """Prefix filter result: ``distinctive`` documents (doc_id) and candidate ``groups`` (doc_ids).

    A group lists the documents that have the same rare shingle in their prefix. Two distinctive documents from
    different components can only match if they share a group.
    """

    distinctive: DataFrame
    groups: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, width: int, threshold: Fraction, max_group: int
    ) -> RareShingles:
        """Build the filter for ``docs`` (doc_id, component, text). Rare shingles occur in at most ``max_group`` of them."""
        prefixes = saved(
            _select_prefix_shingles(_explode_shingles(docs, width), threshold),
            "prefixes",
        )
        is_rare = col("n_docs") <= max_group
        boilerplate_docs = (
            prefixes.filter(col("in_head") & ~is_rare).select("doc_id").distinct()
        )
        doc_ids = sort_array(collect_list("doc_id")).alias("doc_ids")
        groups = (
            prefixes.filter(is_rare)
            .groupBy("shingle")
            .agg(doc_ids, F.max("in_head").alias("in_head"))
        )
        return cls(
            docs.select("doc_id").join(boilerplate_docs, "doc_id", "left_anti"),
            groups.filter("in_head and size(doc_ids) > 1").select("doc_ids").distinct(),
        )


def _explode_shingles(docs: DataFrame, width: int) -> DataFrame:
    def explode_batches(batches: Batches) -> Iterator[list]:
        for chunk in chunks(batches):
            hashes, bounds = shingles.shingle_sets(chunk["text"], width)
            doc_index = ragged.parent_indices(bounds)
            yield [
                chunk["doc_id"].take(doc_index),
                chunk["component"].take(doc_index),
                np.diff(bounds)[doc_index],
                hashes.view(np.int64),
            ]

    return map_batches(
        docs,
        explode_batches,
        "doc_id long, component long, n_shingles long, shingle long",
    )


def _select_prefix_shingles(occurrences: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (doc_id, shingle) for every prefix shingle, with its document frequency ``n_docs`` and an ``in_head`` flag.

    Shingles confined to one component cannot connect anything new. They are treated as sorting first and are omitted.
    """
    spans_components = (F.min("component") < F.max("component")).alias("spans")
    counts = occurrences.groupBy("shingle").agg(
        count("*").alias("n_docs"), spans_components
    )
    # Materialize the counts so that adaptive query execution can split join partitions skewed by hot shingles.
    shared = occurrences.join(
        saved(counts.filter("spans").drop("spans"), "shared-shingles"), "shingle"
    )
    descending_window = Window.partitionBy("doc_id").orderBy(
        desc("n_docs"), desc("shingle")
    )
    ranked = shared.withColumn(
        "n_left", row_number().over(descending_window).cast("long")
    )
    n_left, n_shingles, (numerator, denominator) = (
        col("n_left"),
        col("n_shingles"),
        threshold.as_integer_ratio(),
    )
    in_head = (n_left * (denominator + numerator) >= n_shingles * 2 * numerator).alias(
        "in_head"
    )
    return ranked.filter(n_left * denominator >= n_shingles * numerator).select(
        "doc_id", "shingle", "n_docs", in_head
    )
