"""Skew-tolerant joins, upserts and aggregations by key.

A single table often accounts for a large share of a catalog's partitions, files and events.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, lit, pmod, sequence, struct

_HASH = "_hash"
_TILE_ROWS = 1000


def _hash_keys(keys: Sequence[str]) -> Column:
    return expr(f"xxhash64({', '.join(keys)}) as {_HASH}")


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split the hot keys of ``rows``.

    Spark splits a skewed join only if both sides come directly from their own shuffle and nothing downstream
    relies on its partitioning. An aggregation on the same keys, upstream or downstream, would prevent that.
    Adding a hash of the keys as an extra join key gives the join a partitioning that no other operator shares.
    """
    key_hash = _hash_keys(keys)
    return (
        rows.withColumn(_HASH, key_hash)
        .join(other.withColumn(_HASH, key_hash), [_HASH, *keys], how)
        .drop(_HASH)
    )


def aggregate_min_max(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``rows.groupBy(*keys).agg(*aggregates)``, optimized for min and max over strings and structs.

    These use sort-based aggregation, which is fast only if keys differ in their first eight bytes. Paths and table
    names rarely do, so a hash of the keys is prepended. :func:`skew_join` puts its hash first for the same reason.
    """
    return rows.groupBy(_hash_keys(keys), *keys).agg(*aggregates).drop(_HASH)


def max_per_key(rows: DataFrame, keys: Sequence[str], *fields: str) -> DataFrame:
    """Return the keys and ``fields`` of the maximum row per key, comparing ``fields`` in order."""
    return aggregate_min_max(
        rows, keys, F.max(struct(*fields)).alias("_greatest")
    ).select(*keys, "_greatest.*")


def anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return the rows whose keys have no match in ``other``.

    AQE can't split hot keys in ``other``, so its keys are deduplicated unless they are already ``unique``.
    """
    return skew_join(
        rows, other if unique else other.select(*keys).distinct(), keys, "left_anti"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert(rows: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates``, which must have one row per key, into ``rows``. Missing columns are filled with null."""
    return union_by_name(anti_join(rows, updates, keys, unique=True), updates)


def tile_count(n_rows: Column) -> Column:
    """Return the number of tiles (salt buckets) that :func:`tiled_join` should use for ``n_rows`` rows."""
    return ceil(n_rows / _TILE_ROWS).cast("int")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted many-to-many join, splitting large groups into tiles that are joined by separate tasks.

    AQE detects skew from a join's input size, so it misses groups where only the output is large.
    Both sides must have ``left_tiles`` and ``right_tiles``: the :func:`tile_count` of each side of their group.
    """

    def add_salt(rows: DataFrame, side: str, other: str) -> DataFrame:
        return rows.select(
            *(
                name
                for name in rows.columns
                if name not in ("left_tiles", "right_tiles")
            ),
            pmod(F.hash(*rows.columns), col(f"{side}_tiles")).alias(f"_{side}"),
            explode(sequence(lit(0), col(f"{other}_tiles") - 1)).alias(f"_{other}"),
        )

    salt_cols = ["_left", "_right"]
    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), [*keys, *salt_cols])
        .drop(*salt_cols)
    )
