"""Near-duplicate detection with a Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each document is routed down several trees by its MinHash tokens, so similar documents tend to collide in a node. Small
nodes are compared by brute force. Large nodes are split again, unless their members are so similar that splitting
would only replicate them; those are also compared by brute force, in tiles. Nodes are never truncated, and every match
is verified against the full shingle sets.

Only connected components are needed, so pairs within a known component are skipped. Documents are first compared with
a pivot, which connects a cluster of near duplicates with one comparison per document. A node then counts as small if
few of its members are outside its largest component.

Shared boilerplate fills nodes with documents that are too similar to split but still below the match threshold. An
exact prefix filter on their rare shingles avoids comparing them all pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from lakemirror.llm import ragged, shingles
from lakemirror.llm.batches import (
    Batches,
    chunks,
    map_batches,
    map_texts,
    sanitize_text,
)
from lakemirror.llm.in_place import join_without_shuffle
from lakemirror.llm.rare_shingles import RareShingles
from lakemirror.llm.shingles import N_TOKENS, TOKEN_TYPE
from lakemirror.llm.tables import join_narrow_table, n_partitions, saved
from lakemirror.operators.graphs import connected_components
from lakemirror.operators.keyed import (
    aggregate_min_max,
    max_per_key,
    skew_join,
    union_by_name,
)

_TOKENS_PER_STEP = 3
# Node size is measured by weight: a document counts once per this many shingles, rounded up.
_SHINGLES_PER_WEIGHT = 256


@dataclass(frozen=True)
class ChosenPathJoinConfig:
    """Match criteria and target recall for the similarity join.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.
    ``recall`` is the target for a pair exactly at the threshold, at any tree depth; it is much higher for more similar
    pairs. A node is small if the weight outside its largest component is at most ``leaf_size``, where a short document
    has weight 1.
    """

    threshold: float = 0.75
    width: int = 5
    recall: float = 0.999
    leaf_size: int = 128
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and self.width > 0
            and self.leaf_size > 0
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and width and leaf_size be positive"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def tile_size(self) -> int:
        """Approximate size of a tile, in short documents. A task compares two tiles at a time."""
        return 4 * self.leaf_size

    @property
    def fan_out(self) -> int:
        """Branches per node, chosen so that a matching pair shares more than one child on average."""
        return math.ceil(1.25 / self.threshold**_TOKENS_PER_STEP)

    @property
    def n_trees(self) -> int:
        """Trees needed for a matching pair to collide at any depth in at least one, with probability ``recall``."""
        collision_prob = self.threshold**_TOKENS_PER_STEP
        survival_prob = 1.0
        for _ in range(100):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** self.fan_out
        return math.ceil(
            math.log(1 - self.recall) / math.log(1 - collision_prob * survival_prob)
        )

    @property
    def min_equal_tokens(self) -> int:
        """Minimum number of equal tokens for a pair to be verified. The cutoff adds up to 1% of the target miss rate."""
        p = self.threshold
        cdf = accumulate(
            math.comb(N_TOKENS, k) * p**k * (1 - p) ** (N_TOKENS - k)
            for k in range(N_TOKENS + 1)
        )
        return sum(prob <= (1 - self.recall) / 100 for prob in cdf)


def find_near_duplicates(
    docs: DataFrame, join: ChosenPathJoinConfig = ChosenPathJoinConfig()
) -> DataFrame:
    """Cluster near duplicates and return doc_id, n_shingles, component_id and kept for each document.

    ``component_id`` is the smallest doc_id in the connected component, and ``kept`` is true for that document.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle counts as a single
    shingle. Null texts, texts without words and null ids never match. Rows that share an id are treated as one
    document, represented by a deterministic choice of their texts. Other columns are ignored, and empty input gives
    empty output. Each text is held in memory in full, so time and memory are linear in its word count.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text()).withColumn(
        "text_key", xxhash64("doc_id", "text")
    )
    sketches = saved(_compute_sketches(texts, join), "sketches")
    has_duplicate_ids = (
        sketches.groupBy("doc_id").count().filter("count > 1").count() > 0
    )
    if has_duplicate_ids:
        sketches = saved(
            max_per_key(
                sketches, ["doc_id"], "text_key", "n_shingles", "digest", "tokens"
            ),
            "sketches",
        )
    eligible = sketches.filter("n_shingles > 0 and doc_id is not null")
    # Identical shingle sets always match, so only the first document per digest enters the join.
    distinct_sets = aggregate_min_max(
        eligible,
        ["digest"],
        F.min(struct("doc_id", "text_key", "n_shingles", "tokens")).alias("first"),
    )
    distinct_sets = saved(distinct_sets.select("digest", "first.*"), "sets")

    # Most documents have no collisions, so their texts aren't needed again.
    nodes = _find_node_collisions(_build_root_nodes(distinct_sets, join))
    if has_duplicate_ids:
        candidate_sets = distinct_sets.join(nodes, "doc_id", "left_semi")
        candidate_texts = join_without_shuffle(
            texts, candidate_sets, ["text_key"], "left_semi"
        ).dropDuplicates(["doc_id"])
    else:
        candidate_texts = join_without_shuffle(texts, nodes, ["doc_id"], "left_semi")
    candidate_texts = saved(candidate_texts.select("doc_id", "text"), "met-texts")

    components = _with_components(
        distinct_sets.select("digest", "doc_id"),
        _find_components(nodes, distinct_sets, candidate_texts, join),
    )
    labeled = skew_join(
        sketches, components.select("digest", "component"), ["digest"], "left"
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    is_representative = component_id.eqNullSafe(col("doc_id"))
    return labeled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, join: ChosenPathJoinConfig = ChosenPathJoinConfig()
) -> DataFrame:
    """Return the rows of ``docs`` whose ids :func:`find_near_duplicates` marks as ``kept``."""
    duplicates = find_near_duplicates(docs, join).filter("not kept")
    keyed = docs.select("doc_id", struct("*").alias("doc"))
    return join_without_shuffle(keyed, duplicates, ["doc_id"], "left_anti").select(
        "doc.*"
    )


def _compute_sketches(texts: DataFrame, join: ChosenPathJoinConfig) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> list:
        hashes, bounds = shingles.shingle_sets(chunk, join.width)
        matrices = shingles.set_digests(hashes, bounds), shingles.minhash_tokens(
            hashes, bounds, join.seed
        )
        return [
            np.diff(bounds),
            *([row.tobytes() for row in matrix] for matrix in matrices),
        ]

    return map_texts(
        texts, sketch_chunk, "n_shingles long, digest binary, tokens binary"
    )


def _find_components(
    nodes: DataFrame, sketches: DataFrame, texts: DataFrame, join: ChosenPathJoinConfig
) -> DataFrame:
    """Expand all trees from their root ``nodes`` and return the components (node, least) of the verified matches."""
    # Pivot chains rarely exceed two hops, and a partially merged component only costs extra comparisons.
    edges = saved(
        _confirm(_pair_with_frequent_pivots(nodes), texts, join), "pivot-links"
    )
    components = saved(
        _with_components(edges.toDF("a", "doc_id"), edges.toDF("node", "least")),
        "pivot-links",
    )
    components = components.selectExpr("a as node", "component as least")
    members = _filter_unresolved_nodes(
        _with_components(nodes.drop("pivot"), components)
    )
    leaves = _split_into_leaves(
        saved(
            skew_join(members, sketches.select("doc_id", "tokens"), ["doc_id"]),
            "members",
        ),
        join,
    )

    # Retry oversized leaves with new pivots as long as each round resolves at least half of their outside members.
    is_oversized = col("n_outside") > 4 * join.tile_size
    n_previous = math.inf
    while (
        0
        < (n_unresolved := leaves.filter(is_oversized).filter("is_outside").count())
        <= n_previous / 2
    ):
        edges = _confirm(
            _pair_with_nearest_pivots(leaves.filter(is_oversized), seed=n_unresolved),
            texts,
            join,
        )
        components = connected_components(edges.union(components))
        n_previous = n_unresolved
        members = _with_components(
            leaves.select("node", "doc_id", "weight", "tokens"), components
        )
        leaves = saved(_filter_unresolved_nodes(members), "members")
    candidates = _find_candidate_groups(_prune_leaves(leaves, texts, join), join)
    return connected_components(_confirm(candidates, texts, join).union(components))


def _split_into_leaves(members: DataFrame, join: ChosenPathJoinConfig) -> DataFrame:
    """Split large nodes level by level wherever that lowers the cost of brute-force comparison."""
    # Each term is proportional to the average number of tile pairs that a member of the node appears in.
    cost = F.sum(join.tile_size + 2 * col("n_outside").cast("double"))
    is_large = col("n_outside") > join.leaf_size
    leaves = []
    # Each level costs several shuffles, so continue only while some node needs more than one outside tile.
    while not members.filter(col("n_outside") > join.tile_size).isEmpty():
        large_nodes = members.filter(is_large)
        children = saved(
            _filter_unresolved_nodes(_children(large_nodes, join)), "members"
        )
        costs = large_nodes.groupBy(col("node").alias("parent")).agg(
            cost.alias("whole")
        )
        costs = costs.join(
            children.groupBy("parent").agg(cost.alias("branched")), "parent"
        )
        dense_nodes = saved(
            costs.filter("branched > 0.9 * whole").select("parent"), "dense"
        )
        leaves += [
            members.filter(~is_large),
            join_narrow_table(
                large_nodes, dense_nodes.toDF("node"), ["node"], "left_semi"
            ),
        ]
        members = join_narrow_table(
            children, dense_nodes, ["parent"], "left_anti"
        ).drop("parent")
    return union_by_name(*leaves, members)


def _prune_leaves(
    leaves: DataFrame, texts: DataFrame, join: ChosenPathJoinConfig
) -> DataFrame:
    """Prune candidate pairs from ``leaves`` where many documents share boilerplate, without losing any match.

    Distinctive documents are grouped into a small leaf per rare shingle and need no comparison with each other
    elsewhere. If their weight exceeds that of the largest component, they replace it as the inside of the leaf.
    """
    # Counting a document's shingles only pays off if it would be compared with many documents of its own length.
    n_comparisons = col("n_outside") / col("weight")
    if leaves.filter(n_comparisons > join.tile_size).isEmpty():
        return leaves
    costly_docs = (
        leaves.filter(n_comparisons > join.leaf_size)
        .select("doc_id", "component", "weight", "tokens")
        .distinct()
    )
    costly_docs = saved(costly_docs, "crowd")
    docs = texts.join(costly_docs.select("doc_id", "component"), "doc_id").repartition(
        n_partitions(texts), "doc_id"
    )
    prefix_filter = RareShingles.of(
        docs, join.width, join.exact_threshold, max_group=join.tile_size
    )
    shingle_leaves = prefix_filter.groups.select(
        xxhash64("doc_ids").alias("node"), explode("doc_ids").alias("doc_id")
    )

    distinctive = saved(
        prefix_filter.distinctive.withColumn("is_common", lit(False)), "distinctive"
    )
    flagged = leaves.join(distinctive, "doc_id", "left").fillna(True, ["is_common"])
    common_weights = (
        flagged.filter("is_common")
        .groupBy("node")
        .agg(F.sum("weight").alias("n_common"))
    )
    n_outside = least("n_common", "n_outside")
    updated_columns = {
        "is_outside": expr("if(n_common < n_outside, is_common, is_outside)"),
        "n_inside": col("n_inside") + col("n_outside") - n_outside,
        "n_outside": n_outside,
    }
    pruned = (
        join_narrow_table(flagged, saved(common_weights, "common"), ["node"])
        .withColumns(updated_columns)
        .select(leaves.columns)
    )
    return union_by_name(
        pruned,
        _filter_unresolved_nodes(skew_join(shingle_leaves, costly_docs, ["doc_id"])),
    )


def _token_at(place: Column, tokens: str = "tokens") -> Column:
    return substring(tokens, place * TOKEN_TYPE.itemsize + 1, TOKEN_TYPE.itemsize)


def _build_root_nodes(sketches: DataFrame, join: ChosenPathJoinConfig) -> DataFrame:
    """Assign each document a root node per tree. For independence, trees use disjoint tokens until those run out."""
    start = col("tree") * _TOKENS_PER_STEP
    sampled = _sample_token_positions(col("tree"), lit(join.seed))
    has_own_tokens = start + _TOKENS_PER_STEP <= N_TOKENS
    path = [
        _token_at(when(has_own_tokens, start + step).otherwise(position))
        for step, position in enumerate(sampled)
    ]
    trees = sketches.withColumn(
        "tree", explode(sequence(lit(0), lit(join.n_trees - 1)))
    )
    weight = ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight")
    return trees.select(xxhash64("tree", *path).alias("node"), "doc_id", weight)


def _children(members: DataFrame, join: ChosenPathJoinConfig) -> DataFrame:
    """Sample token positions for each branch of a node and bucket its members into child nodes by those tokens."""
    path = map(_token_at, _sample_token_positions(col("node"), col("branch")))
    branches = members.withColumn(
        "branch", explode(sequence(lit(1), lit(join.fan_out)))
    )
    child = xxhash64("node", "branch", *path).alias("node")
    return branches.select(
        child, col("node").alias("parent"), "doc_id", "weight", "component", "tokens"
    )


def _sample_token_positions(*seeds: Column) -> list[Column]:
    return [
        pmod(F.hash(*seeds, lit(step)), lit(N_TOKENS))
        for step in range(_TOKENS_PER_STEP)
    ]


def _find_node_collisions(nodes: DataFrame) -> DataFrame:
    """Keep the (node, doc_id) rows of nodes with multiple members, adding the smallest doc_id as ``pivot``."""
    collisions = (
        nodes.groupBy("node")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    return saved(
        join_narrow_table(nodes, saved(collisions.drop("size"), "pivots"), ["node"]),
        "nodes",
    )


def _pair_with_frequent_pivots(nodes: DataFrame) -> DataFrame:
    """Pair each document with its most frequent pivot, ignoring single collisions, which may be due to chance."""
    collision_counts = (
        nodes.filter("doc_id != pivot")
        .groupBy("doc_id", "pivot")
        .agg(count("*").alias("promise"))
    )
    return _select_best_pairs(collision_counts.filter("promise > 1"))


def _pair_with_nearest_pivots(members: DataFrame, seed: int) -> DataFrame:
    """Sample a pivot per node and pair each outside document with the pivot that shares the most tokens with it."""
    sample_key = struct(
        xxhash64("node", "doc_id", lit(seed)), "doc_id", "component", "tokens"
    )
    pivots = members.groupBy("node").agg(F.min(sample_key).alias("drawn"))
    pairs = skew_join(members.filter("is_outside"), pivots, ["node"]).filter(
        "component != drawn.component"
    )
    equal_positions = F.filter(
        sequence(lit(0), lit(N_TOKENS - 1)),
        lambda i: _token_at(i) == _token_at(i, "drawn.tokens"),
    )
    return _select_best_pairs(
        pairs.select(
            "doc_id",
            col("drawn.doc_id").alias("pivot"),
            size(equal_positions).alias("promise"),
        )
    )


def _select_best_pairs(candidates: DataFrame) -> DataFrame:
    """Return one ``group`` to verify per document: its ``doc_ids`` pair it with its top pivot by ``promise`` score."""
    best = candidates.groupBy("doc_id").agg(
        F.min(struct(-col("promise"), "pivot")).pivot.alias("pivot")
    )
    return best.selectExpr(
        "doc_id as group", "array(pivot, doc_id) as doc_ids", "hash(doc_id) as task"
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(
        rows,
        components.select(col("node").alias("doc_id"), "least"),
        ["doc_id"],
        "left",
    )
    return joined.withColumn("component", coalesce("least", "doc_id")).drop("least")


def _filter_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Keep members of nodes that span multiple components, adding the weight inside and outside the largest one."""
    weights = members.groupBy("node", "component").agg(F.sum("weight").alias("n"))
    sizes = weights.groupBy("node").agg(
        F.max(struct("n", "component")).alias("top"), F.sum("n").alias("n")
    )
    sizes = sizes.selectExpr(
        "node",
        "top.component as largest",
        "top.n as n_inside",
        "n - top.n as n_outside",
    )
    joined = skew_join(members, sizes.filter("n_outside > 0"), ["node"])
    return joined.withColumn("is_outside", expr("component != largest")).drop("largest")


def _find_candidate_groups(leaves: DataFrame, join: ChosenPathJoinConfig) -> DataFrame:
    """Compare the MinHash tokens of all cross-component pairs in each leaf and return candidate groups to verify.

    A leaf's inside and outside members are partitioned into tiles. Each outside tile is paired with every other tile.
    """
    min_equal = join.min_equal_tokens

    def compare_tiles(batches: Batches) -> Iterator[list]:
        for batch in batches:
            *columns, tokens = batch["members"].flatten().flatten()
            tokens = ragged.flat_bytes(tokens)[0].view(TOKEN_TYPE).reshape(-1, N_TOKENS)
            split_points = np.cumsum(batch["members"].value_lengths())[:-1]
            tile_pairs = zip(
                *(
                    np.split(np.asarray(column), split_points)
                    for column in (*columns, tokens)
                ),
                strict=True,
            )
            yield [
                [
                    group
                    for tile_pair in tile_pairs
                    for group in _group_similar_documents(*tile_pair, min_equal)
                ]
            ]

    n_outside_tiles, n_inside_tiles = (
        ceil(col(name) / join.tile_size) for name in ("n_outside", "n_inside")
    )
    is_outside = col("is_outside")
    doc_hash = xxhash64("doc_id")
    own_tile = when(is_outside, pmod(doc_hash, n_outside_tiles)).otherwise(
        n_outside_tiles + pmod(doc_hash, n_inside_tiles)
    )
    other_tiles = array_remove(
        sequence(
            lit(0), n_outside_tiles + when(is_outside, n_inside_tiles).otherwise(0) - 1
        ),
        own_tile,
    )
    tiled = leaves.withColumn("other", explode(other_tiles)).withColumn(
        "tiles", sort_array(array(own_tile, "other"))
    )
    members = collect_list(struct("doc_id", "component", "is_outside", "tokens")).alias(
        "members"
    )
    tile_members = (
        tiled.repartition(n_partitions(leaves), "node", "tiles")
        .groupBy("node", "tiles")
        .agg(members)
    )
    groups = map_batches(
        tile_members.select("members"), compare_tiles, "doc_ids array<long>"
    ).distinct()
    # Assign groups round-robin in size order to spread the large ones across tasks.
    numbered = groups.orderBy(size("doc_ids"), "doc_ids").withColumn(
        "group", monotonically_increasing_id()
    )
    return numbered.withColumn("task", col("group"))


def _group_similar_documents(
    doc_ids: np.ndarray,
    components: np.ndarray,
    is_outside: np.ndarray,
    tokens: np.ndarray,
    min_equal: int,
) -> list[list[int]]:
    """Return candidate pairs with an outside member, or one group of all their documents if there are more pairs than documents."""
    is_similar = np.zeros((len(tokens), len(tokens)), bool)
    for i in np.flatnonzero(is_outside):
        is_similar[i] = (tokens[i] == tokens).sum(axis=1, dtype=np.uint8) >= min_equal
    pairs = doc_ids[
        np.argwhere((is_similar | is_similar.T) & (components[:, None] < components))
    ]
    if not len(pairs):
        return []
    unique_ids = np.unique(pairs)
    # Pairs that recur in other trees are deduplicated before verification, whereas groups rarely repeat exactly.
    return (
        np.sort(pairs).tolist()
        if len(pairs) <= len(unique_ids)
        else [unique_ids.tolist()]
    )


def _confirm(
    groups: DataFrame, texts: DataFrame, join: ChosenPathJoinConfig
) -> DataFrame:
    """Verify ``groups`` on full shingle sets and return edges from each document ``a`` to its smallest connected id ``b``."""
    threshold = join.exact_threshold

    def iter_members(batches: Batches) -> Iterator[tuple[int, int, np.ndarray]]:
        for chunk in chunks(batches):
            hashes, bounds = shingles.shingle_sets(chunk["text"], join.width)
            sets = np.split(hashes, bounds[1:-1])
            yield from zip(
                chunk["group"].to_pylist(),
                chunk["doc_id"].to_pylist(),
                sets,
                strict=True,
            )

    def iter_edges(batches: Batches) -> Iterator[tuple[int, int]]:
        for _, group in groupby(iter_members(batches), itemgetter(0)):
            _, doc_ids, sets = zip(*group, strict=True)
            min_ids = (
                doc_ids[label] for label in shingles.cluster_by_jaccard(sets, threshold)
            )
            yield from (
                edge
                for edge in zip(doc_ids, min_ids, strict=True)
                if edge[0] != edge[1]
            )

    def verify_batches(batches: Batches) -> Iterator[list]:
        return (
            list(zip(*edges, strict=True))
            for edges in batched(iter_edges(batches), 10_000)
        )

    n_tasks = n_partitions(groups)
    task = pmod("task", lit(n_tasks)).cast("int").alias("task")
    rows = skew_join(
        groups.select("group", task, explode("doc_ids").alias("doc_id")),
        texts,
        ["doc_id"],
    )
    partitioned = rows.repartitionById(n_tasks, "task").sortWithinPartitions(
        "group", "doc_id"
    )
    return map_batches(partitioned, verify_batches, "a long, b long")
