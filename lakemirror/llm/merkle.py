"""Merkle manifests for datasets: a root hash that commits to all rows, plus a witness (inclusion proof) per row.

Digests are hex-encoded SHA-256. A parent is the hash of its two children's concatenated digests; a trailing node with
no sibling is hashed alone. Each group of rows forms a tree, and the group roots (subroots) form a top-level tree.

Nodes are appended left to right to an :class:`Accumulator`, which extends the witnesses whenever sibling subtrees
merge. A task does this for an aligned block of leaves, and the block roots are then combined recursively in the same
way. Only digests propagate up and only one witness per block propagates down, so group size and group count are
unbounded and leaf witnesses are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    transform,
)
from pyspark.sql.types import StructType

from lakemirror.llm import ragged
from lakemirror.llm.tables import saved
from lakemirror.operators.keyed import skew_join, union_by_name, anti_join
from lakemirror.operators.ordered import with_row_number
from lakemirror.session import ship_package

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_HEIGHT = 10

_NODE_SCHEMA = "_tree string, _index long, _digest string"
_PROOF_SCHEMA = (
    "witness array<struct<before string, after string>>, subroot string, root string"
)
_WITNESS_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<value>``, or as ``-`` if it is null."""
    values = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    prefixes = [
        coalesce(concat(octet_length(value).cast("string"), lit(":")), lit("-"))
        for value in values
    ]
    return sha2(concat_ws("", *chain.from_iterable(zip(prefixes, values))), 256)


def compute_root_from_witness(
    leaf: Column | str, witness: Column | str = "witness"
) -> Column:
    """Recompute the Merkle root from a leaf and its witness."""
    return aggregate(
        witness,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def concat_sibling_digests(witness: Column | str = "witness") -> Column:
    """Concatenate a witness's sibling digests in leaf-to-root order."""
    return array_join(
        transform(witness, lambda step: concat(step["before"], step["after"])), ""
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    group_col: str = "lang",
    keep: Sequence[Column | str] = (),
    block_height: int = BLOCK_HEIGHT,
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns, ``leaf``, ``witness``, ``subroot`` and ``root`` for each row.

    A witness has one step per level, holding the left (``before``) or right (``after``) sibling, if there is one.
    Leaves are sorted by doc_id and groups bytewise by name, both ascending with nulls first. Ties on doc_id are broken
    by leaf digest, and each duplicate row gets its own leaf. Null and empty fields hash differently. Text of any length
    is hashed before any shuffle. Other columns are ignored, and empty input yields an empty manifest.
    """
    if block_height < 1:
        raise ValueError("a block needs at least one level")
    ship_package(docs.sparkSession)
    tree_key = coalesce(concat(lit("="), col(group_col).cast("string")), lit("")).alias(
        "_tree"
    )
    leaves = docs.select(
        "doc_id", *keep, tree_key, leaf_digest(fields).alias("_digest")
    )
    # A unique tiebreaker in the sort key lets row numbering be split across tasks even for duplicate rows.
    leaves = saved(leaves.withColumn("_copy", monotonically_increasing_id()), "leaves")
    trees = _TieredTrees(block_height)

    def add_root_proof(root_df: DataFrame) -> DataFrame:
        proof_cols = {
            "witness": array(),
            "subroot": col("_digest"),
            "root": col("_digest"),
        }
        return root_df.withColumns(proof_cols).to(
            StructType.fromDDL(f"{_NODE_SCHEMA}, {_PROOF_SCHEMA}")
        )

    def build_subroot_proofs(subroots: DataFrame) -> DataFrame:
        group_leaves = subroots.select(
            col("_tree").alias("_group"), lit("").alias("_tree"), "_digest"
        )
        proofs = trees.prove(_with_node_index(group_leaves, "_group"), add_root_proof)
        return proofs.selectExpr(
            "_group _tree", "0L _index", "witness", "_digest subroot", "root"
        )

    proofs = trees.prove(
        _with_node_index(leaves, "doc_id", "_digest", "_copy").drop("_copy"),
        build_subroot_proofs,
    )
    return proofs.drop("_tree", "_index").withColumnRenamed("_digest", "leaf")


def verify_documents(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Verify rows against a stored manifest and a trusted ``root``, returning (doc_id, leaf, status).

    A row is ``verified`` if its leaf and a witness reproduce the root, and ``unproven`` otherwise. A manifest entry
    with no matching row is ``missing``, so a modified row is both unproven and missing. Duplicates get the same status.
    """
    leaves = saved(docs.select("doc_id", leaf_digest(fields).alias("leaf")), "leaves")
    verified = (
        manifest.filter(compute_root_from_witness("leaf") == root)
        .select("leaf", lit("verified").alias("status"))
        .distinct()
    )
    missing = anti_join(manifest.select("doc_id", "leaf"), leaves, ["leaf"]).withColumn(
        "status", lit("missing")
    )
    doc_statuses = skew_join(leaves, verified, ["leaf"], "left").fillna(
        "unproven", "status"
    )
    return union_by_name(doc_statuses, missing).select("doc_id", "leaf", "status")


class _Subtree(NamedTuple):
    height: int
    digest: str
    witnesses: list[list[int]]


class Accumulator:
    """An append-only Merkle tree that tracks its unmerged subtrees and the partial witnesses of their leaves.

    A witness is a list of indices into :attr:`steps`, since all leaves of a subtree share the steps above its root.
    """

    def __init__(self) -> None:
        self.steps: list[tuple[str, str]] = []
        self._open: list[_Subtree] = []

    def append(self, digest: str, witnessed: bool = True) -> None:
        node = _Subtree(0, digest, [[]] if witnessed else [])
        while self._open and self._open[-1].height == node.height:
            node = self._parent(node)
        self._open.append(node)

    def close(self, min_height: int = 0) -> tuple[str, list[list[int]]]:
        """Finalize the tree to at least ``min_height``. Return the root digest and the witnesses in leaf order."""
        node = self._open.pop()
        while self._open or node.height < min_height:
            node = self._parent(node)
        return node.digest, node.witnesses

    def _parent(self, node: _Subtree) -> _Subtree:
        """Build the parent of the rightmost subtree, merging it with its sibling if it has one."""
        has_sibling = self._open and self._open[-1].height == node.height
        sibling = self._open.pop() if has_sibling else _Subtree(node.height, "", [])
        for subtree, step in (
            (sibling, ("", node.digest)),
            (node, (sibling.digest, "")),
        ):
            for witness in subtree.witnesses:
                witness.append(len(self.steps))
            self.steps.append(step)
        digest = hashlib.sha256((sibling.digest + node.digest).encode()).hexdigest()
        return _Subtree(node.height + 1, digest, sibling.witnesses + node.witnesses)


def _with_node_index(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Add each node's zero-based ``_index`` within its tree."""
    return saved(
        with_row_number(nodes, ["_tree"], order_by, "_index").withColumn(
            "_index", col("_index") - 1
        ),
        "nodes",
    )


class _TieredTrees(NamedTuple):
    """Merkle trees partitioned into tiers of blocks, each spanning ``height`` levels."""

    height: int

    def prove(
        self, nodes: DataFrame, build_root_proofs: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add an inclusion proof to each node, using ``build_root_proofs`` for the roots of their trees."""
        blocks = nodes.withColumn("_block", shiftright("_index", self.height))
        digests = blocks.select("_tree", "_block", "_index", "_digest").groupBy(
            "_tree", "_block"
        )
        roots = saved(
            digests.applyInArrow(lambda block: self._root(block), _NODE_SCHEMA), "nodes"
        )
        is_top_tier = roots.filter("_index > 0").isEmpty()
        proofs = (
            build_root_proofs(roots)
            if is_top_tier
            else self.prove(roots, build_root_proofs)
        )

        proof_schema = StructType.fromDDL(_PROOF_SCHEMA)
        block_proofs = proofs.select(
            "_tree", col("_index").alias("_block"), *proof_schema.names
        )
        cogrouped = blocks.groupBy("_tree", "_block").cogroup(
            block_proofs.groupBy("_tree", "_block")
        )
        return cogrouped.applyInArrow(
            lambda block, proof: self._proven(block, proof),
            StructType([*nodes.schema, *proof_schema]),
        )

    def _root(self, block: pa.Table) -> pa.Table:
        digest, _ = self._appended(
            Accumulator(), block.sort_by("_index"), witnessed=False
        )
        return pa.table(
            {
                "_tree": block["_tree"][:1],
                "_index": block["_block"][:1],
                "_digest": [digest],
            }
        )

    def _proven(self, block: pa.Table, proof: pa.Table) -> pa.Table:
        """Return a block's nodes with full witnesses: the path within the block, then the block root's ``proof``."""
        block = block.sort_by("_index")
        tree = Accumulator()
        _, witnesses = self._appended(tree, block, witnessed=True)
        steps = pa.concat_arrays(
            [
                pa.array(tree.steps, _WITNESS_STEP_TYPE),
                proof["witness"][0].values.cast(_WITNESS_STEP_TYPE),
            ]
        )
        shared_suffix = list(range(len(tree.steps), len(steps)))
        step_indices = np.array(
            [witness + shared_suffix for witness in witnesses], np.int32
        )
        full_witnesses = ragged.to_list_array(
            steps.take(step_indices.ravel()),
            np.arange(len(block) + 1) * step_indices.shape[1],
        )
        result = block.drop_columns("_block").append_column("witness", full_witnesses)
        for name in ("subroot", "root"):
            result = result.append_column(name, pa.repeat(proof[name][0], len(block)))
        return result

    def _appended(
        self, tree: Accumulator, block: pa.Table, witnessed: bool
    ) -> tuple[str, list[list[int]]]:
        for digest in block["_digest"].to_pylist():
            tree.append(digest, witnessed)
        # A partial first block is the entire tree. Later blocks must be padded to the full block height.
        return tree.close(self.height if block["_block"][0].as_py() else 0)
