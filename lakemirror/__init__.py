"""Mirror a data lake's catalog into a warehouse and query the mirrored tables with Spark."""

from lakemirror.mirror import Mirror
from lakemirror.operators.maintenance import touch_table
from lakemirror.operators.placement import Warehouse
from lakemirror.plans.sync import Snapshot, publish_tables, sync_catalog
from lakemirror.settings import Settings
from lakemirror.sources.definition import Field, ReadOptions, TableDefinition, fields
from lakemirror.sources.export import Export
from lakemirror.sources.external import (
    read_table,
    scan_in_waves,
    scan_location_in_waves,
)
from lakemirror.sources.formats import follow_table, scan_table, stream_table
from lakemirror.sources.integrity import damaged_files
from lakemirror.sources.listing import list_storage, walk_storage
from lakemirror.sources.quarantine import RecordQuarantine, scan_rejects
from lakemirror.sources.sql import query_mirror
from lakemirror.streaming.journal import ChangeJournal
from lakemirror.streaming.replication import Replicator
from lakemirror.streaming.statements import Outbox
from lakemirror.streaming.tables import TableCopy, TableTotals
from lakemirror.version import __version__

__all__ = [
    "ChangeJournal",
    "Export",
    "Field",
    "Mirror",
    "Outbox",
    "ReadOptions",
    "RecordQuarantine",
    "Replicator",
    "Settings",
    "Snapshot",
    "TableCopy",
    "TableDefinition",
    "TableTotals",
    "Warehouse",
    "__version__",
    "damaged_files",
    "fields",
    "follow_table",
    "list_storage",
    "publish_tables",
    "query_mirror",
    "read_table",
    "scan_in_waves",
    "scan_location_in_waves",
    "scan_rejects",
    "scan_table",
    "stream_table",
    "sync_catalog",
    "touch_table",
    "walk_storage",
]
