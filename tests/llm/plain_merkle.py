"""In-memory reference implementation of the Merkle manifest, built level by level."""

import hashlib
from itertools import groupby

from lakemirror.llm.merkle import LEAF_FIELDS


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    values = (row.get(name) for name in LEAF_FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_tree(nodes):
    """Return the Merkle root and each node's inclusion proof as a list of (left sibling, right sibling) pairs."""
    proofs, height = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            pos = leaf_index >> height
            proof.append(
                (nodes[pos - 1], "")
                if pos % 2
                else ("", "".join(nodes[pos + 1 : pos + 2]))
            )
        nodes, height = [
            digest(*nodes[pos : pos + 2]) for pos in range(0, len(nodes), 2)
        ], height + 1
    return nodes[0], proofs


def build_reference_manifest(rows):
    """Yield each row with its leaf hash, inclusion proof, language subtree root and overall root."""

    def language_key(row):
        return row.get("lang") is not None, (row.get("lang") or "").encode()

    sorted_rows = sorted(
        rows,
        key=lambda r: (
            language_key(r),
            r.get("doc_id") is not None,
            r.get("doc_id") or 0,
            leaf_of(r),
        ),
    )
    groups = [list(group) for _, group in groupby(sorted_rows, language_key)]
    trees = [build_tree(list(map(leaf_of, group))) for group in groups]
    root, subroot_proofs = build_tree([subroot for subroot, _ in trees])
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for row, proof in zip(group, proofs):
            yield row, leaf_of(row), proof + subroot_proof, subroot, root
