"""Schema evolution. Columns are tracked by name only; type and order changes are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    collect_list,
    concat,
    isnotnull,
    size,
    sort_array,
    struct,
    when,
)

from lakemirror.functions import events as log
from lakemirror.functions.definitions import dropped_column_names, coalesce_array
from lakemirror.operators.keyed import skew_join, union_by_name
from lakemirror.schemas import TABLE_KEY


def diff_schemas(events: DataFrame) -> DataFrame:
    """Classify each alter table event as ``rename``, ``touch``, ``add``, ``drop`` or ``mixed``.

    ``added`` and ``dropped`` list the column names in declared order; both are empty for a rename.
    """
    old_def = F.col("old_def")
    new_def = F.col("new_def")
    is_rename = F.col("old_tbl") != F.col("tbl")
    has_adds = size("added") > 0
    has_drops = size("dropped") > 0
    change_type = (
        when(is_rename, "rename")
        .when(has_adds & has_drops, "mixed")
        .when(has_adds, "add")
        .when(has_drops, "drop")
    )
    return (
        events.filter(
            log.is_committed(log.ALTER_TABLE)
            & F.col("old_tbl").isNotNull()
            & old_def.isNotNull()
        )
        .withColumn(
            "added",
            coalesce_array(when(~is_rename, dropped_column_names(new_def, old_def))),
        )
        .withColumn(
            "dropped",
            coalesce_array(when(~is_rename, dropped_column_names(old_def, new_def))),
        )
        .select(
            "seq",
            *TABLE_KEY,
            change_type.otherwise("touch").alias("change"),
            "added",
            "dropped",
        )
        .distinct()
    )


def evolve_columns(tables: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` (db, tbl, seq, dropped, added) to the ``cols`` of mirror tables, as if in seq order.

    Each change drops columns by name, then appends any missing bound columns. This needs no sequential replay:
    a stored column is retained if it is never dropped; otherwise the first addition after the last drop is used.
    Only a table's net changes per column name are collected in one task, never its full change history.
    """
    column_key = [*TABLE_KEY, "name"]
    drops = changes.selectExpr(*TABLE_KEY, "seq", "explode(dropped) name")
    last_drops = drops.groupBy(*column_key).agg(F.max("seq").alias("dropped_at"))
    additions = changes.selectExpr(*TABLE_KEY, "seq", "posexplode(added) as (pos, col)")
    net_additions = (
        skew_join(
            additions.withColumn("name", F.col("col.name")),
            last_drops,
            column_key,
            "left",
        )
        .filter("dropped_at is null or seq > dropped_at")
        .groupBy(*column_key)
        .agg(F.min(struct("seq", "pos", "col")).alias("addition"))
    )
    net_changes = (
        union_by_name(net_additions, last_drops)
        .groupBy(*TABLE_KEY)
        .agg(
            collect_list(when(isnotnull("dropped_at"), F.col("name"))).alias(
                "_dropped"
            ),
            sort_array(collect_list("addition"))["col"].alias("_added"),
        )
    )

    def exclude_columns(columns: str, names: str) -> Column:
        return F.filter(
            coalesce_array(columns),
            lambda col: ~array_contains(coalesce_array(names), col["name"]),
        )

    return (
        tables.join(net_changes, TABLE_KEY, "left")
        .withColumn("cols", exclude_columns("cols", "_dropped"))
        .withColumn("cols", concat("cols", exclude_columns("_added", "cols.name")))
        .select(*tables.columns)
    )
