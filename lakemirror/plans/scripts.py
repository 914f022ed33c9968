"""Build warehouse SQL scripts that replay the change log or run a full sync.

A script is a DataFrame with one row per statement. Statements containing a name or type that would make them invalid
or change their meaning are flagged in ``hazard`` and commented out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, isnull, lit, struct

from lakemirror.functions import events as log, statements as sql
from lakemirror.functions.hazards import (
    comment_out_if_unsafe,
    event_unsafe_reason,
    table_unsafe_reason,
)
from lakemirror.functions.sql_text import escape_identifier
from lakemirror.operators.admission import (
    accepted,
    filter_in_scope,
    deduplicate_events,
    validate_events,
)
from lakemirror.operators.batching import compact_partition_batches
from lakemirror.operators.keyed import skew_join, union_by_name
from lakemirror.operators.ordered import with_row_number
from lakemirror.operators.placement import Warehouse
from lakemirror.operators.stale import filter_stale_directories
from lakemirror.plans.ddl import (
    definition_statements,
    event_steps,
    explode_steps,
    partition_statements,
    filter_events_with_steps,
)
from lakemirror.plans.sync import SyncPlan
from lakemirror.schemas import TABLE_KEY
from lakemirror.settings import Settings
from lakemirror.storage.scratch import materialize

# Sort keys for each script type.
REPLAY_ORDER = ["seq", "batch_no", "step"]
SYNC_ORDER = [*TABLE_KEY, "step"]


def _statement_columns() -> list[Column | str]:
    statement = comment_out_if_unsafe(col("statement"), col("hazard")).alias(
        "statement"
    )
    return [
        "target_namespace",
        "statement_kind",
        statement,
        isnull("hazard").alias("is_safe"),
        "hazard",
    ]


def _use_namespace_columns() -> list[Column]:
    statement = sql.use_namespace(col("target_namespace"))
    return [lit("use_namespace").alias("statement_kind"), statement.alias("statement")]


def build_replay_commands(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the validated in-scope events, with each table's consecutive partition additions merged into batches.

    A batch takes the ``seq`` and definition of the first event in its run and has a 1-based ``batch_no``.
    Other events have a ``batch_no`` of 0.
    """
    in_scope = filter_in_scope(events, warehouse.settings).drop(
        "event_time", "received_at"
    )
    unbatched = deduplicate_events(
        in_scope.filter(~log.is_kind(*log.REGISTERING_KINDS))
    ).withColumn("batch_no", lit(0))
    batched = compact_partition_batches(in_scope, "new_def").selectExpr(
        *TABLE_KEY,
        "run_seq seq",
        "batch_no",
        f"'{log.ADD_PARTITION}' kind",
        "true ok",
        "new_def",
        "partitions partition_list",
    )
    return validate_events(materialize(union_by_name(unbatched, batched)), warehouse)


def build_replay_script(commands: DataFrame, settings: Settings) -> DataFrame:
    """Build the statements for the output of :func:`build_replay_commands`, to be run in :data:`REPLAY_ORDER`.

    Each command starts by selecting its namespace.
    """
    steps = concat(array(struct(*_use_namespace_columns())), event_steps(settings))
    statements = explode_steps(
        filter_events_with_steps(commands, settings).withColumn(
            "hazard", event_unsafe_reason()
        ),
        steps,
    )
    return statements.select(*REPLAY_ORDER, *TABLE_KEY, *_statement_columns())


def build_sync_script(plan: SyncPlan, settings: Settings) -> DataFrame:
    """Build the statements for a full sync, to be run in :data:`SYNC_ORDER`.

    For each table: select the namespace, create the root and table if missing, drop stale directories, and add
    partitions in batches.
    """
    tables = accepted(plan.tables).select(
        "table_id",
        *TABLE_KEY,
        "location",
        "target_namespace",
        table_unsafe_reason().alias("hazard"),
    )
    drops = skew_join(
        filter_stale_directories(plan.uncovered), tables, TABLE_KEY
    ).select(
        "table_id",
        "rel_dir",
        lit("drop_partition").alias("statement_kind"),
        sql.drop_partition(
            escape_identifier("tbl"), col("rel_dir"), col("location")
        ).alias("statement"),
    )
    phases = [
        tables.select("table_id", *_use_namespace_columns()),
        definition_statements(plan.tables, settings).withColumnRenamed("step", "rank"),
        drops,
        partition_statements(plan.tables, plan.partitions).withColumnRenamed(
            "batch_no", "rank"
        ),
    ]
    statements = materialize(
        union_by_name(
            *(df.withColumn("phase", lit(phase)) for phase, df in enumerate(phases))
        )
    )
    steps = with_row_number(
        statements, ["table_id"], ["phase", "rank", "rel_dir"], "step"
    )
    return skew_join(steps, tables, ["table_id"]).select(
        *TABLE_KEY, col("step").cast("int"), *_statement_columns()
    )


def write_script_text(script: DataFrame, order_by: Sequence[str], path: str) -> None:
    """Write a script as text files, to be run in filename order."""
    script.orderBy(*order_by).select("statement").write.text(path)
