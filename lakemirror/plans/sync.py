"""One-way full sync: create missing tables, drop stale partitions and register the source partitions.

A sync never drops a table or changes a definition; ``table_drift`` reports the remaining differences.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, greatest, lit

from lakemirror.functions.locations import trim_trailing_slashes
from lakemirror.mirror import Mirror
from lakemirror.operators.admission import (
    accepted,
    get_rejections,
    vet_partitions,
    validate_tables,
)
from lakemirror.operators.keyed import max_per_key, union_by_name, anti_join
from lakemirror.operators.maintenance import drop_tables, ensure_tables
from lakemirror.operators.manifest import (
    FILE_COLUMNS,
    exclude_files_at_locations,
    list_files,
    prune_listing,
    get_table_locations,
)
from lakemirror.operators.ordered import with_row_number
from lakemirror.operators.placement import Warehouse
from lakemirror.operators.stale import (
    filter_outside_directories,
    filter_stale_directories,
    find_uncovered_directories,
    with_directory,
)
from lakemirror.schemas import LOCATION_KEY, PARTITION_KEY, TABLE_KEY
from lakemirror.storage.scratch import materialize

_IS_PARTITIONED = "size(partition_keys) > 0"
_DIRECTORY_KEY = [*TABLE_KEY, "directory"]


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the source: its catalog ``tables`` and ``partitions``, and a storage ``listing``.

    ``as_of_seq`` is the last log event included in the snapshot. If set, replication of tables created by a sync
    starts after that event. Otherwise it starts at the beginning of the log.
    """

    tables: DataFrame
    partitions: DataFrame
    listing: DataFrame
    as_of_seq: int | None = None


@dataclass(frozen=True)
class SyncPlan:
    """The validated source ``tables`` and ``partitions``, and the mirror's ``uncovered`` directories."""

    tables: DataFrame
    partitions: DataFrame
    uncovered: DataFrame


def plan_sync(
    files: DataFrame, tables: DataFrame, partitions: DataFrame, warehouse: Warehouse
) -> SyncPlan:
    """Compare a mirror's registered ``files`` with a catalog export.

    The export must be at least as recent as the files, or partitions added in between would be treated as stale.
    """
    tables, partitions = _validate_catalog(tables, partitions, warehouse)
    directories = with_directory(files).select(*_DIRECTORY_KEY).distinct()
    return SyncPlan(
        tables,
        partitions,
        find_uncovered_directories(directories, accepted(tables), partitions),
    )


def _validate_catalog(
    tables: DataFrame, partitions: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    tables = materialize(validate_tables(tables, warehouse))
    return tables, materialize(
        vet_partitions(partitions, accepted(tables).filter(_IS_PARTITIONED))
    )


def list_sync_actions(plan: SyncPlan) -> DataFrame:
    """Return one row per planned ``action``, numbered by ``step`` within each table."""
    table_actions = accepted(plan.tables).selectExpr(
        *TABLE_KEY,
        f"explode(if({_IS_PARTITIONED}, array('ensure_table'), array('ensure_table', 'refresh'))) action",
    )
    drop_actions = filter_stale_directories(plan.uncovered).selectExpr(
        *TABLE_KEY, "'drop_partition' action", "rel_dir rel_location"
    )
    add_actions = accepted(plan.partitions).selectExpr(
        *TABLE_KEY, "'add_partition' action", "rel_location", "partition_id"
    )
    phase = array_position(
        lit(["ensure_table", "refresh", "drop_partition", "add_partition"]),
        col("action"),
    )
    actions = union_by_name(
        table_actions, drop_actions, add_actions.distinct()
    ).withColumn("phase", phase)
    steps = with_row_number(
        actions, TABLE_KEY, ["phase", "partition_id", "rel_location"], "step"
    )
    return steps.select(
        *TABLE_KEY, col("step").cast("int"), "action", "rel_location", "partition_id"
    )


def apply_sync(
    mirror: Mirror, plan: SyncPlan, listing: DataFrame, as_of_seq: int | None = None
) -> Mirror:
    """Apply the plan and return the updated mirror.

    Its quarantine lists rejected records and the tables whose removals were cancelled.
    """
    additions = _compute_additions(
        ensure_tables(mirror, plan.tables, as_of_seq),
        plan.tables,
        plan.partitions,
        listing,
    )
    stale = filter_stale_directories(plan.uncovered).withColumnRenamed(
        "rel_dir", "rel_location"
    )

    # Most existing mirror rows are superseded, so remove those first to shrink the input to later steps.
    partitions = anti_join(
        mirror.partitions, additions.partitions, PARTITION_KEY, unique=True
    )
    partitions = anti_join(partitions, stale, LOCATION_KEY, unique=True)
    orphaned_locations = anti_join(mirror.partitions, partitions, LOCATION_KEY)
    files = anti_join(
        exclude_files_at_locations(mirror.files, additions.places),
        union_by_name(stale, orphaned_locations),
        LOCATION_KEY,
    )
    files = anti_join(with_directory(files), stale, _DIRECTORY_KEY, unique=True).drop(
        "directory"
    )

    cancelled = (
        filter_outside_directories(plan.uncovered)
        .groupBy(*TABLE_KEY)
        .agg(F.min("directory").alias("location"))
    )
    # Deduplicate by table and path: a newly listed file replaces its previous registration at any location.
    candidate_files = union_by_name(
        files, additions.files.withColumn("is_listed", lit(True))
    )
    files = max_per_key(
        candidate_files,
        [*TABLE_KEY, "path"],
        "is_listed",
        "rel_location",
        "modified",
        "size",
    )
    synced = additions.mirror.changed(
        partitions=union_by_name(partitions, additions.partitions),
        files=files.select(*FILE_COLUMNS),
    )
    cancelled = get_rejections(
        cancelled.withColumn("reason", lit("removals_cancelled"))
    )
    return synced.changed(quarantine=synced.quarantine.unionByName(cancelled))


def sync_catalog(mirror: Mirror, source: Snapshot, warehouse: Warehouse) -> Mirror:
    """Plan and apply a sync of ``source`` into ``mirror``. The comparison is skipped for a new mirror."""
    if not mirror.is_new:
        plan = plan_sync(mirror.files, source.tables, source.partitions, warehouse)
        return apply_sync(mirror, plan, source.listing, source.as_of_seq)
    tables, partitions = _validate_catalog(source.tables, source.partitions, warehouse)
    additions = _compute_additions(
        ensure_tables(mirror, tables, source.as_of_seq),
        tables,
        partitions,
        source.listing,
    )
    return additions.beside(mirror.partitions, mirror.files)


def publish_tables(mirror: Mirror, source: Snapshot, warehouse: Warehouse) -> Mirror:
    """Register the tables in ``source`` from scratch, with their definitions, valid partitions and current files.

    Unlike a sync, this overwrites their existing state in the mirror. Other tables are unchanged. A table's
    ``last_seq`` never decreases, since replication would then undo this by replaying already processed events.
    """
    tables = materialize(validate_tables(source.tables, warehouse))
    reset_mirror = ensure_tables(
        drop_tables(mirror, accepted(tables)), tables, source.as_of_seq
    )
    with_previous_seq = reset_mirror.tables.join(
        mirror.tables.selectExpr(*TABLE_KEY, "last_seq seen"), TABLE_KEY, "left"
    )
    reset_mirror = reset_mirror.changed(
        tables=with_previous_seq.withColumn(
            "last_seq", greatest("last_seq", "seen")
        ).drop("seen")
    )
    partitions = vet_partitions(source.partitions, accepted(tables))
    listing = prune_listing(
        source.listing,
        accepted(tables).select(trim_trailing_slashes("location").alias("place")),
    )
    additions = _compute_additions(reset_mirror, tables, partitions, listing)
    return additions.beside(reset_mirror.partitions, reset_mirror.files)


@dataclass(frozen=True)
class _Additions:
    """Source data to add to ``mirror``: the ``partitions``, and the ``files`` under the locations in ``places``."""

    mirror: Mirror
    partitions: DataFrame
    places: DataFrame
    files: DataFrame

    def beside(self, partitions: DataFrame, files: DataFrame) -> Mirror:
        """Return the mirror with these additions appended to the given existing partitions and files."""
        return self.mirror.changed(
            partitions=union_by_name(partitions, self.partitions),
            files=union_by_name(files, self.files),
        )


def _compute_additions(
    mirror: Mirror, tables: DataFrame, partitions: DataFrame, listing: DataFrame
) -> _Additions:
    """Select the latest partition per set of values, and list the files of those and of unpartitioned tables."""
    latest_partitions = materialize(
        max_per_key(
            accepted(partitions),
            PARTITION_KEY,
            "partition_id",
            "rel_location",
            "location",
        )
    )
    partition_locations = latest_partitions.select(
        *LOCATION_KEY, trim_trailing_slashes("location").alias("place")
    ).distinct()
    unpartitioned_tables = mirror.tables.join(
        accepted(tables).filter(f"not {_IS_PARTITIONED}"), TABLE_KEY, "left_semi"
    )
    locations = materialize(
        partition_locations.unionByName(get_table_locations(unpartitioned_tables))
    )
    mirror = mirror.changed(
        quarantine=mirror.quarantine.unionByName(get_rejections(partitions).distinct())
    )
    return _Additions(
        mirror,
        latest_partitions.drop("location"),
        locations,
        list_files(listing, locations),
    )
