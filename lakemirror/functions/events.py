"""Expressions that interpret change log events for the mirror. They reference the log's columns by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when

from lakemirror.functions.definitions import coalesce_array
from lakemirror.settings import Settings

CREATE_TABLE = "create_table"
DROP_TABLE = "drop_table"
ALTER_TABLE = "alter_table"
ADD_PARTITION = "add_partition"
DROP_PARTITION = "drop_partition"
ALTER_PARTITION = "alter_partition"
# A change committed in the source whose details can't be read from the log.
UNREADABLE = "unreadable_message"

KNOWN_KINDS = (
    CREATE_TABLE,
    DROP_TABLE,
    ALTER_TABLE,
    ADD_PARTITION,
    DROP_PARTITION,
    ALTER_PARTITION,
)
# Event kinds that supersede all earlier events for a table.
RESETTING_KINDS = (CREATE_TABLE, DROP_TABLE)
REGISTERING_KINDS = (ADD_PARTITION, ALTER_PARTITION)
DROPPING_KINDS = (DROP_TABLE, DROP_PARTITION)
PARTITION_KINDS = (ADD_PARTITION, DROP_PARTITION, ALTER_PARTITION)


def is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def is_committed(*kinds: str) -> Column:
    """Return whether the event is one of ``kinds`` and succeeded in the source."""
    return col("ok") & is_kind(*kinds)


def _matches_fully(col_name: str, pattern: str | None) -> Column:
    return lit(False) if pattern is None else col(col_name).rlike(rf"\A(?:{pattern})\z")


def exclusion_reason(settings: Settings) -> Column:
    """Return ``table_excluded`` or ``db_excluded`` for any row with ``db`` and ``tbl``, or null if it is in scope."""
    return when(_matches_fully("tbl", settings.exclude_tables), "table_excluded").when(
        _matches_fully("db", settings.exclude_databases), "db_excluded"
    )


def in_scope(settings: Settings) -> Column:
    return exclusion_reason(settings).isNull()


def is_unsupported_rename() -> Column:
    """Match ALTER TABLE events whose old table name is different or unknown. The mirror doesn't apply these."""
    return is_kind(ALTER_TABLE) & ~col("old_tbl").eqNullSafe(col("tbl"))


def is_table_rename() -> Column:
    """Match ALTER TABLE events that rename a known table or move it to another database."""
    has_old_name = col("old_db").isNotNull() & col("old_tbl").isNotNull()
    name_changed = (col("old_db") != col("db")) | (col("old_tbl") != col("tbl"))
    return is_kind(ALTER_TABLE) & has_old_name & name_changed


def effective_definition() -> Column:
    """Return the definition used to create a missing table: ``old_def`` for ALTER TABLE, otherwise ``new_def``."""
    return when(is_kind(ALTER_TABLE), col("old_def")).otherwise(col("new_def"))


def effective_database() -> Column:
    """Return the database an event applies to. A moved table stays mirrored under its old database."""
    return coalesce(when(is_kind(ALTER_TABLE), col("old_db")), col("db"))


def affected_partitions() -> Column:
    """Return the partitions that an event registers or drops.

    Altering a partition is treated as a refresh: it is re-registered as it was before the change.
    """
    refreshed = array_compact(array("old_partition"))
    added_or_dropped = when(
        is_kind(ADD_PARTITION, DROP_PARTITION), col("partition_list")
    )
    return coalesce_array(added_or_dropped.when(is_kind(ALTER_PARTITION), refreshed))
