"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    from_json,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lakemirror.operators.keyed import skew_join
from lakemirror.storage.filesystem import literal_glob
from lakemirror.storage.scratch import new_folder

# A hash table with this many rows of a few numeric columns takes about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus file or directory ``<name>.parquet``."""
    return spark.read.parquet(literal_glob(f"{data_dir}/{name}.parquet"))


def saved(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared scratch storage, so the result survives executor loss."""
    path = new_folder(rows.sparkSession, label)
    rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_glob(path))


def n_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_narrow_table(
    wide_df: DataFrame, narrow_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide text rows to a materialized table with a few fixed-width columns.

    Counts ``narrow_df`` and, if it is small, broadcasts it to avoid shuffling the text. Otherwise shuffles both sides.
    """
    if narrow_df.count() <= MAX_BROADCAST_ROWS:
        return wide_df.join(broadcast(narrow_df), list(keys), how)
    return skew_join(wide_df, narrow_df, keys, how)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_below(sorted_values: Sequence, element_type: str, key: Column) -> Column:
    """Count the ascending ``sorted_values`` less than ``key`` using binary search. Return zero for a null key."""
    values = constant_array(sorted_values, element_type)
    steps = constant_array(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))], "int"
    )

    def advance(n_below: Column, step: Column) -> Column:
        return when(get(values, n_below + step - 1) < key, n_below + step).otherwise(
            n_below
        )

    return aggregate(steps, lit(0), advance)


def compute_range_boundaries(
    rows: DataFrame, key: Column, samples_per_partition: int = 30
) -> list:
    """Sample sorted ``key`` boundaries that split ``rows`` into even ranges, roughly one per shuffle partition."""
    sample_size = n_partitions(rows) * samples_per_partition
    keys = rows.select(key.alias("key")).filter("key is not null")
    sample_df = (
        keys.filter(deterministic_uniform("key") * keys.count() < sample_size)
        .distinct()
        .limit(2 * sample_size)
    )
    return sorted(row.key for row in sample_df.collect())[
        samples_per_partition::samples_per_partition
    ]
