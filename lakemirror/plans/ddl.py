"""Generate the DDL statements that sync the warehouse with the source.

Nothing is executed: statements are returned as rows to inspect, store or replay. They never contain credentials.
Statements for whole events are commented out if :mod:`~lakemirror.functions.hazards` flags them as unsafe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    isnull,
    lag,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from lakemirror.functions import events as log, statements as sql
from lakemirror.functions.definitions import file_format, partition_key_count
from lakemirror.functions.hazards import (
    comment_out_if_unsafe,
    event_unsafe_reason,
    table_unsafe_reason,
)
from lakemirror.functions.partitions import BATCH_SIZE, batch_count
from lakemirror.functions.sql_text import escape_identifier
from lakemirror.operators.admission import accepted, get_rejections, validate_events
from lakemirror.operators.keyed import skew_join
from lakemirror.operators.ordered import with_row_number
from lakemirror.operators.placement import Warehouse, dedicated_root_name
from lakemirror.settings import RootMode, Settings

_STEP_FIELDS = ["statement_kind", "statement"]
# Table DDL is rendered once per bucket of this many seq numbers, which spreads a hot table across tasks.
_STRETCH = 10_000


def with_sql_names(validated: DataFrame, settings: Settings) -> DataFrame:
    """Add the escaped table and root identifiers shared by a row's statements."""
    return validated.withColumns(
        {
            "_table": escape_identifier("tbl"),
            "_own_root": escape_identifier(dedicated_root_name(settings)),
        }
    )


def _step(kind: Column | str, statement: Column) -> Column:
    return struct(lit(kind).alias("statement_kind"), statement.alias("statement"))


def explode_steps(df: DataFrame, steps: Column) -> DataFrame:
    """Explode ``steps`` into rows with a 1-based ``step``, ``statement_kind`` and ``statement``."""
    exploded = df.select("*", posexplode(steps).alias("_index", "_step"))
    return exploded.selectExpr("*", "_index + 1 step", "_step.*")


def _root_statement(settings: Settings, replace: Column) -> Column:
    return sql.create_root(
        col("_own_root"), col("definition.location"), settings, replace
    )


def _table_statement(settings: Settings, replace: Column) -> Column:
    location = sql.stage_location(
        coalesce("shared_root", "_own_root"), col("root_rel_path")
    )
    return sql.create_table(
        col("_table"),
        col("definition"),
        col("file_format"),
        location,
        settings,
        replace,
    )


def _definition_steps(settings: Settings, replace: Column) -> Column:
    """Build the steps that create the root (unless shared), create the table, and refresh it if unpartitioned."""
    action = when(replace, "replace").otherwise("ensure")
    steps = [
        _step(concat(action, lit("_table")), _table_statement(settings, replace)),
        when(
            partition_key_count(col("definition")) == 0,
            _step("refresh", sql.refresh(col("_table"))),
        ),
    ]
    if settings.root_mode is not RootMode.SHARED:
        steps.insert(
            0, _step(concat(action, lit("_root")), _root_statement(settings, replace))
        )
    return array(*steps)


def _column_steps(settings: Settings) -> Column:
    table = col("_table")
    new_format = coalesce(file_format(col("new_def")), "file_format")
    add_statement = sql.add_columns(
        table, col("added"), new_format, settings.column_casing
    )
    return array(
        when(
            size("dropped") > 0,
            _step("drop_columns", sql.drop_columns(table, col("dropped"))),
        ),
        when(size("added") > 0, _step("add_columns", add_statement)),
    )


def _batch_step(table: Column, clauses: Column, location: Column) -> Column:
    kind = when(size(clauses) > 0, "add_partitions").otherwise("noop")
    return _step(kind, sql.add_partitions(table, clauses, location))


def _registration_steps() -> Column:
    """Build one statement per batch of an event's partitions. Invalid partitions are filtered out after batching."""
    keys = sql.partition_key_names(col("definition"))
    location = col("definition.location")

    def build_clauses(start: Column) -> Column:
        valid_partitions = F.filter(
            F.slice("partitions", start, BATCH_SIZE), lambda p: p["problem"].isNull()
        )
        return transform(
            valid_partitions,
            lambda p: sql.partition_clause(keys, p["vals"], p["rel_location"]),
        )

    batches = transform(
        sequence(lit(1), size("partitions"), lit(BATCH_SIZE)), build_clauses
    )
    steps = transform(
        batches, lambda batch: _batch_step(col("_table"), batch, location)
    )
    return when(size("partitions") > 0, steps).otherwise(array())


def _drop_steps() -> Column:
    """Build the statements for a drop event, with null for each partition outside the table location."""
    table = col("_table")
    location = col("definition.location")

    def build_drop_step(partition: Column) -> Column:
        statement = sql.drop_partition(table, partition["rel_location"], location)
        return when(
            partition["rel_location"].isNotNull(), _step("drop_partition", statement)
        )

    table_steps = [
        _step("drop_table", sql.drop_table(table)),
        _step("drop_root", sql.drop_root(col("_own_root"))),
    ]
    return when(log.is_kind(log.DROP_TABLE), array(*table_steps)).otherwise(
        transform("partitions", build_drop_step)
    )


def root_statements(
    tables: DataFrame, settings: Settings, replace: bool = False
) -> DataFrame:
    """Return the statement that creates each accepted table's dedicated root. Root names aren't deduplicated."""
    return with_sql_names(
        accepted(tables).filter("shared_root is null"), settings
    ).select(
        "table_id",
        col("_own_root").alias("root_name"),
        _root_statement(settings, lit(replace)).alias("statement"),
    )


def table_statements(
    tables: DataFrame, settings: Settings, replace: bool = False
) -> DataFrame:
    """Return the create statement and target namespace for each accepted table."""
    statement = _table_statement(settings, lit(replace)).alias("statement")
    return with_sql_names(accepted(tables), settings).select(
        "table_id", "db", "tbl", "target_namespace", statement
    )


def definition_statements(tables: DataFrame, settings: Settings) -> DataFrame:
    """Return all statements needed to ensure that each accepted table exists, numbered by ``step``."""
    steps = array_compact(_definition_steps(settings, lit(False)))
    return explode_steps(with_sql_names(accepted(tables), settings), steps).select(
        "table_id", "step", *_STEP_FIELDS
    )


def partition_statements(tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return the statements that register the validated ``partitions`` of accepted tables, batched in ID order.

    Invalid partitions are filtered out after batching, so validity doesn't affect batch assignment.
    """
    definition = col("definition")
    deduplicated = partitions.select(
        "table_id", "partition_id", "vals", "rel_location", "reason"
    ).distinct()
    ranked = with_row_number(deduplicated, ["table_id"], ["partition_id"], "rank")
    valid_partition = when(
        col("reason").isNull(), struct("partition_id", "vals", "rel_location")
    )
    batches = ranked.groupBy(
        "table_id", batch_count(col("rank")).cast("int").alias("batch_no")
    ).agg(sort_array(collect_list(valid_partition)).alias("batch"))
    table_metadata = accepted(tables).select(
        "table_id",
        "location",
        escape_identifier("tbl").alias("_table"),
        sql.partition_key_names(definition).alias("keys"),
    )
    clauses = transform(
        "batch",
        lambda p: sql.partition_clause(col("keys"), p["vals"], p["rel_location"]),
    )
    return (
        skew_join(batches, table_metadata, ["table_id"])
        .withColumn("clauses", clauses)
        .withColumn("step", _batch_step(col("_table"), col("clauses"), col("location")))
        .select("table_id", "batch_no", size("batch").alias("n_partitions"), "step.*")
    )


def column_statements(events: DataFrame, settings: Settings) -> DataFrame:
    """Return the statements that drop and then add columns for each accepted ALTER TABLE event."""
    alter_events = with_sql_names(
        accepted(events).filter(log.is_kind(log.ALTER_TABLE)), settings
    )
    steps = explode_steps(alter_events, array_compact(_column_steps(settings)))
    return steps.select("seq", "step", "db", "tbl", *_STEP_FIELDS)


def drop_statements(events: DataFrame, settings: Settings) -> DataFrame:
    """Return the statements for each accepted drop event. A partition's ``step`` is its position in the event."""
    drop_events = accepted(events).filter(log.is_kind(*log.DROPPING_KINDS))
    steps = explode_steps(with_sql_names(drop_events, settings), _drop_steps())
    return steps.filter("statement is not null").select("seq", "step", "statement")


def find_unsafe_tables(tables: DataFrame) -> DataFrame:
    """Return rejections for accepted tables whose statements are unsafe to run."""
    return get_rejections(accepted(tables).withColumn("reason", table_unsafe_reason()))


def find_unsafe_events(events: DataFrame) -> DataFrame:
    """Return rejections for accepted events whose statements are unsafe to run."""
    return get_rejections(accepted(events).withColumn("reason", event_unsafe_reason()))


def filter_events_with_steps(events: DataFrame, settings: Settings) -> DataFrame:
    """Return the validated events that have :func:`event_steps`, including renames, which produce a no-op."""
    return with_sql_names(
        events.filter("coalesce(reason, 'rename') = 'rename'"), settings
    )


def event_steps(
    settings: Settings, registering: bool = True, definitions: Column | None = None
) -> Column:
    """Build an event's statements as an ordered array of (statement_kind, statement).

    Every change except a drop first ensures that its table exists, so a log can be replayed from any point. Pass
    ``definitions`` to reuse those statements if they are already rendered. Set ``registering`` to False to omit
    partition registration statements.
    """
    registrations = [_registration_steps()] if registering else []
    if definitions is None:
        definitions = _definition_steps(settings, log.is_kind(log.CREATE_TABLE))
    change_steps = concat(definitions, *registrations, _column_steps(settings))
    return array_compact(
        when(log.is_unsupported_rename(), array(_step("noop", lit(sql.NO_ALTERATION))))
        .when(log.is_kind(*log.DROPPING_KINDS), _drop_steps())
        .otherwise(change_steps)
    )


def _with_definitions(events: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate events and add ``hazard`` and ``_definitions``, the statements that define the table.

    These columns dominate the cost and are identical for most of a table's events, so they are computed only for
    the first event with the same inputs and forward-filled to the rest.
    """
    hash_inputs = struct(
        "kind",
        "reason",
        "tbl",
        "definition",
        "added",
        "target_namespace",
        "root_rel_path",
    )
    hashed_events = events.withColumn("_alike", sha2(to_json(hash_inputs), 256))
    window = Window.partitionBy("_alike", "tbl", "_stretch").orderBy("seq")
    definitions = _definition_steps(settings, log.is_kind(log.CREATE_TABLE))
    shared_cols = {"hazard": event_unsafe_reason(), "_definitions": definitions}
    return (
        hashed_events.withColumn("_previous", lag("seq").over(window))
        .withColumns(
            {
                name: when(isnull("_previous"), value)
                for name, value in shared_cols.items()
            }
        )
        .withColumns(
            {
                name: first(name).over(window.rowsBetween(Window.unboundedPreceding, 0))
                for name in shared_cols
            }
        )
        .filter("not _previous <=> seq")
    )


def event_statements(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return one row per statement of each log event, numbered by ``step``. Duplicate events are ignored."""
    settings = warehouse.settings
    # Do the only shuffle up front: the log compresses so well that its scan has too few tasks for validation.
    repartitioned = events.withColumn(
        "_stretch", expr(f"seq div {_STRETCH}")
    ).repartition("tbl", "_stretch")
    events_with_ddl = _with_definitions(
        filter_events_with_steps(validate_events(repartitioned, warehouse), settings),
        settings,
    )
    steps = explode_steps(
        events_with_ddl, event_steps(settings, definitions=col("_definitions"))
    )
    statement = comment_out_if_unsafe(col("statement"), col("hazard")).alias(
        "statement"
    )
    return steps.select(
        "seq",
        "step",
        "db",
        "tbl",
        "kind",
        "target_namespace",
        "statement_kind",
        statement,
        "hazard",
    )


def with_mergeable_steps(events: DataFrame, settings: Settings) -> DataFrame:
    """Add ``steps`` to validated events, keeping partition registrations in ``clauses`` for :func:`merged_steps`.

    There is one clause per partition, which is null unless the partition is valid and the event ``is_runnable``.
    """
    is_accepted = isnull("reason")
    unsafe_reason = col("hazard")
    keys = sql.partition_key_names(col("definition"))
    is_runnable = is_accepted & unsafe_reason.isNull()

    def build_clause(partition: Column) -> Column:
        clause = sql.partition_clause(
            keys, partition["vals"], partition["rel_location"]
        )
        return when(is_runnable & partition["problem"].isNull(), clause)

    def disable_if_unsafe(step: Column) -> Column:
        return step.withField(
            "statement", comment_out_if_unsafe(step["statement"], unsafe_reason)
        )

    steps = transform(event_steps(settings, registering=False), disable_if_unsafe)
    is_empty_drop = log.is_kind(log.DROP_PARTITION) & (
        size(array_compact("partitions.rel_location")) == 0
    )
    noop_statement = when(
        ~is_accepted & ~log.is_unsupported_rename(), sql.NOT_SUPPORTED
    ).when(is_empty_drop, sql.NO_DROPS)
    return with_sql_names(
        events.withColumn("hazard", event_unsafe_reason()), settings
    ).withColumns(
        {
            "location": col("definition.location"),
            "is_runnable": is_runnable,
            "steps": when(noop_statement.isNull(), steps).otherwise(
                array(_step("noop", noop_statement))
            ),
            "clauses": transform("partitions", build_clause),
        }
    )


def merged_steps() -> Column:
    """Return one event's ``steps`` followed by a single statement for the ``clauses`` merged from several events."""
    return array_append(
        "steps",
        _batch_step(
            escape_identifier("tbl"), array_compact("clauses"), col("location")
        ),
    )
