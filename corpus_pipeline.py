"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. Its result is checkpointed to shared storage, so
losing an executor only requires recomputing the current stage.

Every stage handles very long texts without truncation and returns empty output for empty input. All stages but the
last pass extra columns through unchanged, regardless of their names; the last ignores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from lakemirror.llm.exact_dedup import drop_exact_duplicates
from lakemirror.llm.jobs import (
    byte_pair_encoding,
    build_standard_mix,
    train_toxicity_model,
)
from lakemirror.llm.near_dedup import drop_near_duplicates
from lakemirror.llm.packing import pack_documents
from lakemirror.llm.tables import read_corpus_table, saved


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the corpus labels. Null and empty texts are kept."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the highest id. Ignores ASCII case and treats null as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target share. Texts with no words are dropped."""
    return build_standard_mix(docs).documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and sequence positions. Duplicate rows are packed separately."""
    return pack_documents(docs, byte_pair_encoding(end_id=1)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of the corpus at ``sf_dir``. Empty input yields empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
