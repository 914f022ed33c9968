"""Partition pruning based on the filters that Spark pushes down to a data source.

Partitions can have arbitrary locations, so Spark can't prune them from the directory layout. Instead, the query is
first planned, but not executed, against a placeholder table that captures the filters pushed down to each scan.
"""

from __future__ import annotations

import pickle
import uuid
import warnings
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyarrow import ArrowException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import call_function, col, isnotnull, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from lakemirror.session import ship_package
from lakemirror.storage.filesystem import Folder, arrow_location
from lakemirror.storage.scratch import new_folder, get_shared_folder

# Spark rejects a Python data source that implements filter pushdown unless this is enabled.
_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
_PLACEHOLDER_MARKER = "_stand_in"

_COMPARISONS = {
    ds.EqualTo: "==",
    ds.EqualNullSafe: "<=>",
    ds.GreaterThan: ">",
    ds.GreaterThanOrEqual: ">=",
    ds.LessThan: "<",
    ds.LessThanOrEqual: "<=",
    ds.StringStartsWith: "startswith",
    ds.StringEndsWith: "endswith",
    ds.StringContains: "contains",
}


def can_capture_filters(spark: SparkSession) -> bool:
    """Return whether Spark's data source planning process can access the shared folder, and warn if it can't."""
    try:
        arrow_location(Folder(spark, get_shared_folder(spark)).url("."))
    except (OSError, ArrowException) as error:
        warnings.warn(
            f"filters in SQL select no partitions, as Arrow can't reach the shared folder: {error}"
        )
        return False
    return True


class PlaceholderTable:
    """A schema-only table that captures pushed-down filters during query planning."""

    def __init__(self, spark: SparkSession, schema: StructType):
        ship_package(spark)
        spark.conf.set(_PUSHDOWN_SETTING, True)
        spark.dataSource.register(_FilterCaptureSource)
        self._notes = Folder(spark, new_folder(spark, "filters"))
        schema_with_marker = StructType(
            [*schema, StructField(_PLACEHOLDER_MARKER, BooleanType())]
        )
        source = spark.read.load(
            format=_FilterCaptureSource.name(),
            schema=schema_with_marker,
            notes=self._notes.url("."),
        )
        # Filter on the marker to force pushdown. Otherwise an unfiltered scan, which needs every row, isn't captured.
        self.rows: DataFrame = source.filter(isnotnull(_PLACEHOLDER_MARKER)).drop(
            _PLACEHOLDER_MARKER
        )

    def condition(self, columns: Iterable[str]) -> Column:
        """Return a predicate on ``columns`` that matches every row needed by any of the planned scans."""
        column_paths = {(name,) for name in columns}
        filters_per_scan = (
            pickle.loads(self._notes.read_bytes(name))
            for name, *_ in self._notes.walk()
        )
        predicates_per_scan = (
            [
                _filter_to_column(f)
                for f in filters
                if _get_filter_attribute(f) in column_paths
            ]
            for filters in filters_per_scan
        )
        return reduce(
            or_,
            (reduce(and_, predicates, lit(True)) for predicates in predicates_per_scan),
            lit(False),
        )


class _FilterCaptureSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "lakemirror_stand_in"

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        return _FilterCaptureReader(self.options["notes"])


class _FilterCaptureReader(ds.DataSourceReader):
    def __init__(self, notes: str):
        self._notes = notes

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        filesystem, folder = arrow_location(self._notes)
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(f"{folder}/{uuid.uuid4().hex}") as stream:
            stream.write(pickle.dumps(filters))
        return filters

    def read(self, partition: ds.InputPartition) -> Iterator[tuple]:
        raise RuntimeError(
            "the statement can't be planned without reading a mirrored table"
        )


def _get_filter_attribute(pushed_filter: ds.Filter) -> tuple[str, ...]:
    return (
        _get_filter_attribute(pushed_filter.child)
        if isinstance(pushed_filter, ds.Not)
        else pushed_filter.attribute
    )


def _filter_to_column(pushed_filter: ds.Filter) -> Column:
    column = col("`" + _get_filter_attribute(pushed_filter)[0].replace("`", "``") + "`")
    match pushed_filter:
        case ds.Not():
            return ~_filter_to_column(pushed_filter.child)
        case ds.IsNull():
            return column.isNull()
        case ds.IsNotNull():
            return column.isNotNull()
        case ds.In():
            return column.isin(*map(_to_literal, pushed_filter.value))
    return call_function(
        f"`{_COMPARISONS[type(pushed_filter)]}`",
        column,
        _to_literal(pushed_filter.value),
    )


def _to_literal(value: object) -> Column:
    """Convert a filter value to a literal. Datetimes are cast from strings to avoid applying the local time zone."""
    return (
        lit(str(value)).cast("timestamp_ntz")
        if isinstance(value, datetime)
        else lit(value)
    )
