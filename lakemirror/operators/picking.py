"""Late materialization: filtering wide stored rows by join and aggregation results without shuffling them.

A change event includes its table's full definition, but filtering needs only a few narrow columns. Only those columns
are shuffled, along with the row's position in its file. The selected positions are joined back as bitmaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitmap_construct_agg, lit, struct, xxhash64

from lakemirror.storage.scratch import materialize

POSITION = "_position"

# Capacity of one 4 KB Spark bitmap, at one bit per row.
_BLOCK_ROWS = 32768
# 32 MB, or about a quarter of a billion rows. Above this many bitmaps, fall back to a shuffle hash join.
_MAX_BROADCAST_BLOCKS = 8192


def with_row_position(df: DataFrame) -> DataFrame:
    """Add the :data:`POSITION` column to ``df``, which must be a Parquet scan or an empty table."""
    if not df.inputFiles():
        return df.withColumn(
            POSITION, lit(None).cast("struct<file bigint, row bigint>")
        )
    metadata = df.metadataColumn("_metadata")
    position = struct(
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row"),
    )
    return df.withColumn(POSITION, position)


def filter_by_position(rows: DataFrame, selected: DataFrame) -> DataFrame:
    """Filter ``rows`` from :func:`with_row_position` to the positions in ``selected``, dropping the position column."""
    block_exprs = [f"{POSITION}.file _file", f"{POSITION}.row div {_BLOCK_ROWS} _block"]
    bit_expr = f"{POSITION}.row % {_BLOCK_ROWS} _bit"
    blocks = selected.selectExpr(*block_exprs, bit_expr).groupBy("_file", "_block")
    bitmaps = materialize(blocks.agg(bitmap_construct_agg("_bit").alias("_set")))
    join_strategy = (
        "broadcast" if bitmaps.count() <= _MAX_BROADCAST_BLOCKS else "shuffle_hash"
    )
    return (
        rows.selectExpr("*", *block_exprs, bit_expr)
        .join(bitmaps.hint(join_strategy), ["_file", "_block"])
        .filter(
            "getbit(int(conv(hex(substring(_set, int(_bit div 8) + 1, 1)), 16, 10)), int(_bit % 8)) = 1"
        )
        .select(rows.drop(POSITION).columns)
    )
