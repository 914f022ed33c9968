"""Jobs that run each corpus operator on a folder with ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each job returns one row per document, chunk or page so that its decisions can be audited. Jobs that train a model
exclude one fold of the documents and mark it ``held_out``, so the output can also be used for evaluation.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from lakemirror.llm.exact_dedup import ExactDeduplicator
from lakemirror.llm.fingerprints import fingerprint_documents
from lakemirror.llm.hard_negatives import mine_hard_negatives
from lakemirror.llm.language import LanguageIdentifier
from lakemirror.llm.lattice import PieceModel
from lakemirror.llm.likelihood import score_documents
from lakemirror.llm.merkle import build_manifest, verify_documents
from lakemirror.llm.mixing import Inventory, Mix, compute_capped_targets, mix_sources
from lakemirror.llm.near_dedup import find_near_duplicates
from lakemirror.llm.packing import split_into_chunks, assign_chunks_to_sequences
from lakemirror.llm.piece_codec import encode_documents, round_trip
from lakemirror.llm.tables import read_corpus_table
from lakemirror.llm.token_store import read_token_store, write_token_store
from lakemirror.llm.tokens import Encoding
from lakemirror.llm.toxicity import ToxicityModel
from lakemirror.llm.url_filter import RULES_SCHEMA, apply_url_rules
from lakemirror.storage.filesystem import literal_glob
from lakemirror.storage.scratch import new_folder

# Default URL filter rules, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold`` of ``n_folds``. Null ids are in no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The folder defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def byte_pair_encoding(end_id: int, tokenizer_dir: str | None = None) -> Encoding:
    return Encoding(get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id)


def build_standard_mix(
    docs_df: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget_ratio: float = 1.5,
    max_epochs: float = 2,
) -> Mix:
    """Build a mix of ``budget_ratio`` times the corpus word count, cycling ``weights`` over sources in name order."""
    inventory = Inventory.of(docs_df)
    sizes = inventory.source_sizes
    targets = compute_capped_targets(
        sizes,
        dict(zip(sizes, cycle(weights))),
        budget_ratio * sum(sizes.values()),
        max_epochs,
    )
    return mix_sources(inventory, targets)


def train_toxicity_model(
    spark: SparkSession, data_dir: str, held_out: Column | None = None
) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding rows that match ``held_out``."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    train_labels_df = labels_df if held_out is None else labels_df.filter(~held_out)
    return ToxicityModel.train(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and slots in the standard mix, along with its source's target."""
    usage_df = build_standard_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).usage()
    return usage_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "slots"
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each document to the retained copy of its text. Reruns with the same ``out_dir`` read only new files."""
    state_dir = out_dir or new_folder(spark, "dedup")
    return (
        ExactDeduplicator(spark, f"{data_dir}/documents.parquet", state_dir)
        .catch_up()
        .decisions()
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest hashes of each document's Lempel-Ziv phrases, for comparing texts without reading them."""
    return fingerprint_documents(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest id in its connected component (Jaccard similarity >= 0.75 on 5-word shingles)."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def subword_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability over all subword segmentations, and under a word-count model."""
    model = PieceModel.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), model, held_out=in_fold(2, 7)
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. URLs that match no rule are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        spark.createDataFrame(rules, RULES_SCHEMA),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dominant language, that language's share of the words, and the language spans."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions_df = LanguageIdentifier.train(docs_df.filter(~held_out)).predict(
        docs_df
    )
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", "spans")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed 2048-token sequences, with a checksum instead of its token ids."""
    chunks_df = split_into_chunks(
        read_corpus_table(spark, data_dir, "documents"),
        byte_pair_encoding(1, tokenizer_dir),
    )
    return assign_chunks_to_sequences(
        chunks_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, length and checksum."""
    store_dir = out_dir or new_folder(spark, "token-store")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        store_dir,
        byte_pair_encoding(2, tokenizer_dir),
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and contributing mentions."""
    held_out = in_fold(2, 4)
    scored_df = train_toxicity_model(spark, data_dir, held_out).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored_df.select("doc_id", held_out, "score", "predicted", "mentions")


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_step: int = 50
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets. Anchors are embeddings with ids divisible by ``anchor_step``."""
    return mine_hard_negatives(
        read_corpus_table(spark, data_dir, "embeddings"),
        col("vec_id") % anchor_step == 0,
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids."""
    model_path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return encode_documents(read_corpus_table(spark, data_dir, "documents"), model_path)


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, for comparison with another encoder."""
    model_path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return round_trip(
        read_corpus_table(spark, data_dir, "documents"), model_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Merkle root of the documents, with each document's leaf hash and inclusion proof."""
    return build_manifest(read_corpus_table(spark, data_dir, "documents"))


def verified_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str, root: str
) -> DataFrame:
    """Verify documents against a saved manifest and a trusted root, and report manifest entries with no document."""
    manifest_df = spark.read.parquet(literal_glob(manifest_dir))
    return verify_documents(
        read_corpus_table(spark, data_dir, "documents"), manifest_df, root
    )
