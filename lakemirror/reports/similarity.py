"""Near-duplicate schema detection, to find likely copies and backups that don't need to be mirrored.

A table's signature is the set of its lower-cased column names, and similarity is the Jaccard index of two
signatures. Signatures are deduplicated first, so even a schema shared by a third of all tables is compared only
once. Prefix filtering then limits comparisons to signatures that share two of their rarest names, which any
sufficiently similar pair must (Wang, Li and Feng, 2012). This prunes pairs that share only boilerplate columns or
a single coincidental name, with no false negatives.

False-positive candidates still grow quadratically with catalog size, especially among wide tables. Each signature
therefore has a bitmap sketch, in which every name toggles one bit. The Hamming distance between two sketches is a
lower bound on the number of names in which their signatures differ. This prunes nearly all false positives within
the candidate join, before they are materialized or shuffled, again with no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lower,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lakemirror.operators.graphs import connected_components
from lakemirror.operators.keyed import skew_join, tile_count, tiled_join
from lakemirror.storage.scratch import materialize

MIN_NAMES = 5
MIN_SIMILARITY = Fraction(4, 5)

# 512 bits distinguish unrelated signatures of up to about 1,000 names. Longer ones rely on the exact comparison.
_SKETCH_WORDS = 8


def find_similar_schemas(
    tables: DataFrame, min_similarity: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return every pair of tables with similar schemas, with the smaller id first.

    The output is quadratic in the size of the largest family; :func:`find_schema_families` avoids this.
    """
    members, signatures = _build_signatures(tables)
    exact = signatures.filter("n_tables > 1").selectExpr(
        "id a", "id b", "1D similarity", "n_tables n_a", "n_tables n_b"
    )
    buckets = _assign_buckets(signatures, min_similarity)
    candidates = _find_candidate_pairs(
        buckets, buckets, signatures, min_similarity
    ).filter("a < b")
    pairs = exact.unionByName(_similar(candidates, signatures, min_similarity)).select(
        "a",
        "b",
        "similarity",
        tile_count(col("n_a")).alias("left_tiles"),
        tile_count(col("n_b")).alias("right_tiles"),
    )
    pairs = materialize(pairs)
    left = _shuffle_join(members.selectExpr("id a", "table_id one"), pairs, ["a"])
    right = _shuffle_join(
        members.selectExpr("id b", "table_id other"), pairs.drop("similarity"), ["b"]
    )
    return (
        tiled_join(left, right.hint("merge"), ["a", "b"])
        .filter("a != b or one < other")
        .selectExpr(
            "least(one, other) table_a", "greatest(one, other) table_b", "similarity"
        )
    )


def find_schema_families(
    tables: DataFrame, min_similarity: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Group tables into families, the connected components of the similarity graph. Singletons are omitted.

    ``family_id`` is the smallest table id in the family, and ``is_oldest`` marks the likely original.
    """
    members, signatures = _build_signatures(tables)
    labels = _find_components(signatures, min_similarity).withColumnRenamed(
        "node", "id"
    )
    assigned = _shuffle_join(members, labels, ["id"], "left").selectExpr(
        "table_id", "coalesce(least, id) family_id"
    )
    assigned = materialize(
        _shuffle_join(
            assigned, tables.select("table_id", "db", "tbl", "created_at"), ["table_id"]
        )
    )
    creation_order = struct(isnull("created_at"), "created_at", "table_id")
    oldest = min_by("table_id", creation_order).alias("oldest")
    families = assigned.groupBy("family_id").agg(
        count("*").alias("family_size"), oldest
    )
    return _shuffle_join(
        assigned, families.filter("family_size > 1"), ["family_id"]
    ).selectExpr(
        "table_id",
        "db",
        "tbl",
        "family_id",
        "family_size",
        "table_id = oldest is_oldest",
    )


def _shuffle_join(
    rows: DataFrame, other: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`skew_join` with a sort-merge hint to prevent a broadcast.

    All inputs here grow with the catalog, but Spark estimates the size of checkpointed ones from their compressed
    source files. Broadcasting would collect the same signatures to the driver again for each join.
    """
    return skew_join(rows, other.hint("merge"), keys, how)


def _build_signatures(tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each table's signature ``id`` and the distinct signatures. A signature's id is its smallest table id."""
    names = sort_array(array_distinct(transform("cols.name", lambda name: lower(name))))
    column_sets = tables.select("table_id", names.alias("names")).filter(
        size("names") >= MIN_NAMES
    )
    signatures = column_sets.groupBy("names").agg(
        F.min("table_id").alias("id"), count("*").alias("n_tables")
    )
    signatures = materialize(signatures.withColumn("sketch", _bitmap_sketch()))
    return (
        _shuffle_join(column_sets, signatures, ["names"]).select("table_id", "id"),
        signatures,
    )


def _bitmap_sketch() -> Column:
    """Build a bitmap of 64-bit words by toggling the bit that each entry of ``names`` hashes to."""
    bits = f"transform(names, name -> int(pmod(xxhash64(name), {64 * _SKETCH_WORDS})))"
    toggle = "(words, bit) -> transform(words, (word, i) -> if(bit div 64 = i, word ^ shiftleft(1L, bit % 64), word))"
    return expr(f"aggregate({bits}, array_repeat(0L, {_SKETCH_WORDS}), {toggle})")


def _with_sketch(rows: DataFrame, side: str, signatures: DataFrame) -> DataFrame:
    """Add the size and the sketch of the signature whose id is in the column ``side``."""
    sketches = signatures.selectExpr(
        f"id {side}", f"size(names) size_{side}", f"sketch sketch_{side}"
    )
    return _shuffle_join(rows, sketches, [side])


def _may_be_similar(min_similarity: Fraction) -> Column:
    """Return a predicate that is false if the sizes or sketches of ``a`` and ``b`` rule out ``min_similarity``.

    Requires the columns added by :func:`_with_sketch`.
    """
    numer, denom = min_similarity.as_integer_ratio()
    hamming_distance = " + ".join(
        f"bit_count(sketch_a[{word}] ^ sketch_b[{word}])"
        for word in range(_SKETCH_WORDS)
    )
    within_bound = f"* {denom + numer}L <= (size_a + size_b) * {denom - numer}L"
    return expr(
        f"abs(size_a - size_b) {within_bound} and ({hamming_distance}) {within_bound}"
    )


def _assign_buckets(signatures: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return (bucket, id) rows such that any two similar signatures share a bucket. Singleton buckets are dropped."""
    if not 0 < min_similarity <= 1:
        raise ValueError("the least similarity must lie above 0 and be at most 1")
    numer, denom = min_similarity.as_integer_ratio()
    tokens = signatures.select("id", explode("names").alias("name"))
    ranked = (
        _shuffle_join(
            tokens, tokens.groupBy("name").agg(count("*").alias("uses")), ["name"]
        )
        .groupBy("id")
        .agg(sort_array(collect_list(struct("uses", "name"))).alias("ranked"))
    )
    # Append a sentinel to every signature, so a pair shares two tokens even when one real name meets the threshold.
    padded = "array_append(transform(ranked, r -> if(r.uses > 1, xxhash64(r.name), null)), 0L)"
    prefix = f"array_compact(slice({padded}, 1, int(size(ranked) * {denom - numer}L div {denom}) + 2))"
    exploded = ranked.selectExpr("id", f"{prefix} rarest").select(
        "*", posexplode("rarest").alias("index", "first")
    )
    token_pairs = exploded.selectExpr(
        "id", "first", "explode(slice(rarest, index + 2, size(rarest))) second"
    )
    buckets = materialize(
        token_pairs.select(xxhash64("first", "second").alias("bucket"), "id")
    )
    return materialize(
        _shuffle_join(
            buckets,
            buckets.groupBy("bucket").count().filter("count > 1").drop("count"),
            ["bucket"],
        )
    )


def _find_components(signatures: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Find connected components of similar signatures without comparing every pair of near-duplicates.

    Each signature is first compared with the lowest-id signature in each of its buckets, which links near-duplicates.
    After that, only cross-component pairs matter, and each includes a signature outside its bucket's largest component.
    """
    buckets = _assign_buckets(signatures, min_similarity)
    min_ids = buckets.groupBy("bucket").agg(F.min("id").alias("a"))
    seed_pairs = _shuffle_join(
        buckets.withColumnRenamed("id", "b"), min_ids, ["bucket"]
    ).filter("a < b")
    seed_pairs = _with_sketch(
        _with_sketch(seed_pairs, "a", signatures), "b", signatures
    ).filter(_may_be_similar(min_similarity))
    seed_components = connected_components(
        _similar(seed_pairs, signatures, min_similarity)
    )

    labelled = _shuffle_join(
        buckets, seed_components.withColumnRenamed("node", "id"), ["id"], "left"
    )
    labelled = labelled.selectExpr("bucket", "id", "coalesce(least, id) component")
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    stats = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest, count("*").alias("n"))
    )
    labelled = materialize(_shuffle_join(labelled, stats.filter("n > 1"), ["bucket"]))
    non_largest = labelled.filter("component != largest").selectExpr(
        "bucket", "id", "component own"
    )
    pairs = _find_candidate_pairs(
        non_largest,
        labelled.select("bucket", "id", "component"),
        signatures,
        min_similarity,
    )
    cross_component = pairs.filter("own != component")
    edges = _similar(
        cross_component.selectExpr("least(a, b) a", "greatest(a, b) b"),
        signatures,
        min_similarity,
    )
    return connected_components(edges.select("a", "b").union(seed_components))


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, signatures: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return id pairs (``a`` from ``left``, ``b`` from ``right``) that share a bucket and may be similar."""
    sides = {"left_tiles": left, "right_tiles": right}
    counts = [
        side.groupBy("bucket").agg(tile_count(count("*")).alias(name))
        for name, side in sides.items()
    ]
    tiles = counts[0].join(counts[1].hint("merge"), "bucket")
    left, right = (_shuffle_join(side, tiles, ["bucket"]) for side in (left, right))
    left = _with_sketch(left.withColumnRenamed("id", "a"), "a", signatures)
    right = _with_sketch(right.withColumnRenamed("id", "b"), "b", signatures)
    return tiled_join(left, right.hint("merge"), ["bucket"]).filter(
        _may_be_similar(min_similarity)
    )


def _similar(
    candidates: DataFrame, signatures: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the candidate pairs (a, b) that meet the threshold, with their exact ``similarity`` and table counts."""
    numer, denom = min_similarity.as_integer_ratio()
    candidates = candidates.select("a", "b").distinct()
    for side in ("a", "b"):
        side_signatures = signatures.selectExpr(
            f"id {side}", f"names names_{side}", f"n_tables n_{side}"
        )
        candidates = _shuffle_join(candidates, side_signatures, [side])
    return (
        candidates.withColumn("common", size(array_intersect("names_a", "names_b")))
        .withColumn("either", expr("size(names_a) + size(names_b) - common"))
        .filter(f"common * {denom}L >= either * {numer}L")
        .selectExpr("a", "b", "common / either similarity", "n_a", "n_b")
    )
