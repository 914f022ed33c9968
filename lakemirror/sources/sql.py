"""Query mirrored tables by name with Spark SQL.

Spark analyzes the statement and reports the position of each unresolved table reference. The name is looked up in the
mirror and replaced with a temporary view, so only referenced tables are opened, however many the mirror contains.
"""

from __future__ import annotations

import re
import uuid
from contextlib import ExitStack

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, lower
from pyspark.sql.types import StructField, StructType, VariantType

from lakemirror.mirror import Mirror
from lakemirror.sources.definition import ReadOptions, TableDefinition
from lakemirror.sources.external import read_files, get_visible_files
from lakemirror.sources.pushdown import PlaceholderTable, can_capture_filters

_NAME_PART = re.compile(r"`(?:[^`]|``)*`|[^\s.`]+")


def query_mirror(
    mirror: Mirror,
    statement: str,
    options: ReadOptions | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run a Spark SQL query that references mirrored tables as ``db.tbl``, or just ``tbl`` for those in ``database``.

    Names are resolved by :func:`find_table`. Qualify columns with ``tbl`` or an alias. The session's existing views
    and tables can be used alongside mirrored tables and take precedence over them.

    Comparisons between a partition column and constants prune partitions, even through a join, and files in pruned
    partitions are never listed or opened. Other predicates on partition columns skip files only when few partitions
    remain; use :func:`~.external.read_table` to prune by an arbitrary predicate.
    """
    spark = mirror.version.store.spark
    options = options or ReadOptions(column_casing=mirror.settings.column_casing)
    statement = statement.strip().removesuffix(";")
    views: dict[tuple[str, str], _MirrorView] = {}
    with ExitStack() as cleanup:
        while name_span := _find_unresolved_table(spark, statement):
            table = find_table(mirror, statement[name_span], database)
            if table[:2] not in views:
                views[table[:2]] = view = _MirrorView(mirror, table, options)
                cleanup.callback(spark.catalog.dropTempView, view.name)
            statement = _replace_table_with_view(
                spark, statement, name_span, views[table[:2]].name
            )

        if partitioned_views := [view for view in views.values() if view.stand_in]:
            (plan,) = spark.sql(f"explain {_parenthesize(statement)}").first()
            # If planning failed partway through, some scans' filters won't have been captured.
            if not plan.startswith("== Physical Plan =="):
                raise ValueError(plan)
            for view in partitioned_views:
                view.read_selected()
        return spark.sql(statement)


def find_table(mirror: Mirror, name: str, database: str | None = None) -> Row:
    """Resolve a SQL identifier to a mirrored table, raising ``LookupError`` unless exactly one matches.

    Unquoted parts are case-insensitive, and backtick-quoted parts must match exactly. `` `db.tbl` `` may also
    be quoted as a whole.
    """

    def matches_identifier(column: Column, part: str) -> Column:
        return (
            column == part[1:-1].replace("``", "`")
            if part.startswith("`")
            else lower(column) == lower(lit(part))
        )

    *qualifiers, table_name = _NAME_PART.findall(name)
    db, tbl = F.col("db"), F.col("tbl")
    predicate = (
        lit(False)
        if qualifiers
        else matches_identifier(concat_ws(".", db, tbl), table_name)
    )
    if len(qualifiers) == 1 or (database and not qualifiers):
        predicate |= matches_identifier(
            db, qualifiers[0] if qualifiers else database
        ) & matches_identifier(tbl, table_name)
    matches = mirror.tables.filter(predicate).take(2)
    if len(matches) != 1:
        raise LookupError(
            f"the mirror has {'several tables' if matches else 'no table'} {name}"
        )
    return matches[0]


class _MirrorView:
    """A temporary view of a mirrored table. Partitioned tables start as a :class:`~.pushdown.PlaceholderTable`."""

    def __init__(self, mirror: Mirror, table: Row, options: ReadOptions):
        self.name = f"mirrored_{uuid.uuid4().hex}"
        self.stand_in = None
        self._definition = TableDefinition.from_row(table)
        self._options = options
        self._files = get_visible_files(mirror, table.db, table.tbl, self._definition)
        self._keys = [key.name for key in self._definition.partition_keys]
        if self._keys and can_capture_filters(self._files.sparkSession):
            types = [options.data_type(col) for col in self._definition.cols] or [
                VariantType()
            ]
            types += [self._files.schema[key].dataType for key in self._keys]
            schema = StructType(
                list(map(StructField, self._definition.all_names, types))
            )
            self.stand_in = PlaceholderTable(self._files.sparkSession, schema)
        df = (
            self.stand_in.rows
            if self.stand_in
            else read_files(self._files, self._definition, options)
        )
        df.createTempView(self.name)

    def read_selected(self) -> None:
        files = self._files.filter(self.stand_in.condition(self._keys))
        read_files(files, self._definition, self._options).createOrReplaceTempView(
            self.name
        )


def _parenthesize(statement: str) -> str:
    """Wrap a statement in parentheses so that commands fail to parse instead of executing during name resolution."""
    return f"({statement}\n)"


def _find_unresolved_table(spark: SparkSession, statement: str) -> slice | None:
    """Return the span of a table reference that the session can't resolve, or ``None`` if there is none."""
    try:
        spark.sql(_parenthesize(statement))
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        query_context = error.getQueryContext()[0]
        return slice(query_context.startIndex() - 1, query_context.stopIndex())
    return None


def _replace_table_with_view(
    spark: SparkSession, statement: str, name_span: slice, view_name: str
) -> str:
    """Replace a table reference with a view. Unless it already has an alias, the table name still qualifies columns."""
    before = statement[: name_span.start]
    after = statement[name_span.stop :]
    aliased_statement = (
        f"{before} {view_name} as {_NAME_PART.findall(statement[name_span])[-1]}{after}"
    )
    try:
        _find_unresolved_table(spark, aliased_statement)
    except ParseException:
        return f"{before} {view_name} {after}"
    return aliased_statement
