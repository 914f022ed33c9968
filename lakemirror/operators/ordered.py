"""Row numbering and running aggregates over skewed keys.

A window partitioned by table would send all partitions or events of the busiest table to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from lakemirror.storage.scratch import materialize

# An aggregate function (F.sum, F.min or F.max) and its input column.
RunningAggregate = tuple[Callable[[Column], Column], Column]

_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-tolerant window over rows ordered within each key.

    Rows are range-partitioned by (keys, order) into slices of similar size. Each running aggregate is computed
    within a slice, then combined with the aggregate of the key's preceding slices.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    partitioned_by_slice: bool = False

    @classmethod
    def by(
        cls, df: DataFrame, keys: Sequence[str], *order_by: Column | str
    ) -> SlicedWindow:
        """Create a window over ``df``. Keys must be non-null, and ``order_by`` must have no ties within a key."""
        sliced = df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
        # Slice boundaries are sampled, so materialize to fix them before anything depends on them.
        return cls(materialize(sliced), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def within(self, group_col: str) -> SlicedWindow:
        """Reset running aggregates when ``group_col`` changes. Its values must be non-null and form contiguous runs."""
        return replace(self, keys=[*self.keys, group_col])

    def across(self, *group_cols: str) -> SlicedWindow:
        """Undo :meth:`within` by removing ``group_cols`` from the window keys."""
        return replace(self, keys=[key for key in self.keys if key not in group_cols])

    def running(
        self, *, include_row: bool = True, **aggregates: RunningAggregate
    ) -> SlicedWindow:
        """Add a column per aggregate, computed over the key's preceding rows and, by default, the current row."""
        slice_keys = [*self.keys, _SLICE]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        slice_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_row else -1
        )
        local_aggs = {
            name: agg_func(value).over(slice_window)
            for name, (agg_func, value) in aggregates.items()
        }
        combined_aggs = {
            name: _combine(agg_func, col(name), col(f"_carried.{name}"))
            for name, (agg_func, _) in aggregates.items()
        }
        # Only the first key of a slice can have earlier slices, so at most one row per slice is broadcast.
        joined = (
            self._slice_per_task()
            .withColumns(local_aggs)
            .join(broadcast(self._carried(aggregates)), slice_keys, "left")
        )
        return replace(
            self,
            sliced=joined.withColumns(combined_aggs).drop("_carried"),
            partitioned_by_slice=True,
        )

    def _slice_per_task(self) -> DataFrame:
        if self.partitioned_by_slice:
            return self.sliced
        n_slices = int(
            self.sliced.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return self.sliced.repartitionById(n_slices, _SLICE)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Aggregate the preceding slices for each key and slice, omitting each key's first slice."""
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        cumulative = struct(
            *(
                agg_func(name).over(preceding).alias(name)
                for name, (agg_func, _) in aggregates.items()
            )
        )
        return (
            self.sliced.groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    agg_func(value).alias(name)
                    for name, (agg_func, value) in aggregates.items()
                )
            )
            .select(
                *self.keys,
                _SLICE,
                when(count("*").over(preceding) > 0, cumulative).alias("_carried"),
            )
            .filter("_carried is not null")
        )


def _combine(
    agg_func: Callable[[Column], Column], local_agg: Column, preceding_agg: Column
) -> Column:
    if agg_func is F.sum:
        return coalesce(local_agg + preceding_agg, local_agg, preceding_agg)
    return {F.min: least, F.max: greatest}[agg_func](local_agg, preceding_agg)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each key, ordered by ``order_by``."""
    return (
        SlicedWindow.by(df, keys, *order_by)
        .running(**{output_col: (F.sum, lit(1))})
        .rows
    )
