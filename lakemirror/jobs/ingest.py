"""Jobs that build an export from a Hive metastore dump, stored as one ``<NAME>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemirror.mirror import Mirror
from lakemirror.sources import metastore, notifications
from lakemirror.sources.export import Export
from lakemirror.storage.filesystem import literal_glob
from lakemirror.storage.scratch import materialize, write_table


def _make_dump_loader(spark: SparkSession, dump_dir: str) -> metastore.Loader:
    return lambda name: spark.read.parquet(literal_glob(f"{dump_dir}/{name}.parquet"))


def export_metastore_catalog(
    spark: SparkSession, dump_dir: str, out_dir: str
) -> DataFrame:
    """Write ``catalog_tables`` and ``catalog_partitions`` from a metastore dump and return ``catalog_tables``."""
    loader = _make_dump_loader(spark, dump_dir)
    write_table(
        metastore.catalog_partitions(loader), f"{out_dir}/catalog_partitions.parquet"
    )
    return write_table(
        metastore.catalog_tables(loader), f"{out_dir}/catalog_tables.parquet"
    )


def export_metastore_log(
    spark: SparkSession,
    dump_dir: str,
    out_dir: str,
    earlier_dir: str | None = None,
    mirror_dir: str | None = None,
) -> DataFrame:
    """Append new notifications from a dump to ``catalog_events`` and return all events.

    Run this on every new dump; replication picks up the appended files. For dropped partitions that predate the log,
    locations are resolved from the mirror in ``mirror_dir`` or a previous export in ``earlier_dir``. Unresolved drops
    and malformed messages are appended to ``lost_changes`` with the reason.
    """
    export = Export(spark, out_dir)
    events = notifications.parse_notifications(
        _make_dump_loader(spark, dump_dir)("NOTIFICATION_LOG")
    )
    known_locations = (
        [Export(spark, earlier_dir)["catalog_partitions"]] if earlier_dir else []
    )
    if mirror_dir:
        known_locations.append(
            notifications.get_mirrored_locations(Mirror.open(spark, mirror_dir))
        )
    if export.has("catalog_events"):
        events = events.join(export["catalog_events"], "seq", "left_anti")
        known_locations.append(notifications.mentions(export["catalog_events"]))
    events = materialize(notifications.resolve_drop_locations(events, *known_locations))
    notifications.find_unreplicable_events(events).write.mode("append").parquet(
        f"{out_dir}/lost_changes.parquet"
    )
    events.write.mode("append").parquet(export.path("catalog_events"))
    return export["catalog_events"]
