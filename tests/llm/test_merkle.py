"""Tests for the Merkle manifest against reference trees built level by level."""

import pytest
from pyspark.sql.functions import lit

from lakemirror.llm import jobs
from lakemirror.llm.merkle import (
    Accumulator,
    build_manifest,
    compute_root_from_witness,
    verify_documents,
)
from tests.llm import plain_merkle as plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    write_corpus,
)
from tests.support.rows import assert_rows


def assert_manifest(spark, rows, **options):
    extra_columns = dict.fromkeys(
        ["leaf", "root", "witness", "_tree", "_index", "_digest", "_block"],
        lit("extra"),
    )
    manifest = build_manifest(
        documents(spark, rows).withColumns(extra_columns), **options
    )
    assert manifest.columns == ["doc_id", "leaf", "witness", "subroot", "root"]
    expected = [
        (row.get("doc_id"), *proof, proof[-1])
        for row, *proof in plain.build_reference_manifest(rows)
    ]
    assert_rows(
        manifest.withColumn("folded", compute_root_from_witness("leaf")), expected
    )


@pytest.mark.parametrize("n_leaves", [*range(1, 19), 64, 65, 100])
def test_accumulator_root_and_witnesses_match_reference_tree(n_leaves):
    leaves = [plain.digest(str(n)) for n in range(n_leaves)]
    tree = Accumulator()
    for leaf in leaves:
        tree.append(leaf)
    root, witnesses = tree.close()
    assert (
        root,
        [[tree.steps[step] for step in witness] for witness in witnesses],
    ) == plain.build_tree(leaves)


def test_manifest_handles_group_sizes_around_block_and_tier_boundaries(
    spark, as_if_large
):
    sizes = {None: 3, "": 1, "Z": 4, "a": 5, "é": 16, "\uffff": 17, "🙂": 70}
    rows = [
        {"doc_id": 40 - n, "text": str(n), "lang": lang}
        for lang, size in sizes.items()
        for n in range(size)
    ]
    assert_manifest(spark, rows, block_height=2)


def test_manifest_handles_edge_case_rows_and_20mb_document(spark):
    assert_manifest(
        spark,
        [
            *EDGE_CASE_ROWS,
            {"doc_id": 30, "text": "é" * 10_000_000, "n_chars": 10_000_000},
        ],
    )


def test_manifest_handles_single_row_and_empty_input(spark):
    assert_manifest(spark, make_document_rows(["alone"]))
    assert build_manifest(documents(spark, [])).collect() == []


def test_detects_modified_added_and_missing_rows_and_forged_entries(spark, tmp_path):
    rows = make_document_rows("abcde", lang="en")
    manifest_path = str(tmp_path / "manifest")
    jobs.dataset_manifest(spark, write_corpus(tmp_path, rows)).write.parquet(
        manifest_path
    )
    root = spark.read.parquet(manifest_path).first().root
    received = [rows[0], rows[1] | {"text": "B"}, rows[3], rows[4], {"doc_id": 9}]
    actual = jobs.verified_documents(
        spark, write_corpus(tmp_path, received), manifest_path, root
    ).drop("leaf")
    verified = [(doc_id, "verified") for doc_id in (0, 3, 4)]
    unproven = [(1, "unproven"), (9, "unproven")]
    assert_rows(actual, [*verified, *unproven, (1, "missing"), (2, "missing")])

    forged = spark.read.parquet(manifest_path).replace(
        plain.leaf_of(rows[1]), plain.leaf_of(received[1]), "leaf"
    )
    actual = verify_documents(documents(spark, received), forged, root).drop("leaf")
    assert_rows(actual, [*verified, *unproven, (2, "missing")])
