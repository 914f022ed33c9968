"""Match paths to their ancestor locations using an equi-join on path prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode_outer, expr

from lakemirror.functions.locations import path_depth
from lakemirror.operators.keyed import skew_join


def join_enclosing(df: DataFrame, path_col: str, locations: DataFrame) -> DataFrame:
    """Join each row to every row of ``locations`` whose ``place`` is an ancestor of the path in ``path_col``.

    ``place`` holds a location without trailing slashes. Prefixes are generated only at depths that occur in
    ``locations``, so the few prefixes common to all paths, such as the bucket, usually aren't shuffled.
    """
    depths = locations.agg(collect_set(path_depth("place"))).scalar()
    ancestors = (
        df.withColumns({"_depths": depths, "_own_depth": path_depth(path_col)})
        .withColumn("_depth", explode_outer("_depths"))
        .filter("_depth < _own_depth")
        .select(
            *df.columns,
            expr(f"substring_index({path_col}, '/', _depth)").alias("place"),
        )
    )
    return skew_join(ancestors, locations, ["place"])
