"""Read a mirrored table from its registered files only, adding their partition values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    col,
    expr,
    get,
    lit,
    max_by,
    octet_length,
    row_number,
    size,
    struct,
)
from pyspark.sql.types import StringType, VariantType

from lakemirror.functions.locations import folder
from lakemirror.functions.types import parse_text_as, is_nested, spark_type
from lakemirror.mirror import Mirror
from lakemirror.operators.keyed import skew_join
from lakemirror.operators.ordered import SlicedWindow, with_row_number
from lakemirror.sources.definition import Field, ReadOptions, TableDefinition
from lakemirror.sources.formats import (
    SOURCE_FILE,
    parse_records,
    read_framed_records,
    needs_framing,
    scan_files,
)
from lakemirror.sources.framing import is_read_by_tasks
from lakemirror.sources.listing import list_storage
from lakemirror.storage.filesystem import normalize_path
from lakemirror.storage.scratch import materialize, new_folder
from lakemirror.storage.store import Store

# Approximate size of each broadcast chunk of the folder-to-partition-values lookup. Each chunk gets its own file scan.
BROADCAST_BYTES = 32 << 20
# Up to this many partitions are scanned separately, with their values added as literals to avoid a join.
SMALL_PARTITION_COUNT = 4

_PATH = "_path"
_SIZE = "_size"
_LOCATION = "_rel_location"
_VALS = "_vals"
_FOLDER = "_folder"
_SCAN = "_scan"
_WAVE = "_wave"


def filter_by_table(rows: DataFrame, db: str, tbl: str) -> DataFrame:
    return rows.filter((col("db") == db) & (col("tbl") == tbl))


def get_table_definition(mirror: Mirror, db: str, tbl: str) -> TableDefinition:
    row = filter_by_table(mirror.tables, db, tbl).first()
    if row is None:
        raise LookupError(f"the mirror has no table {db}.{tbl}")
    return TableDefinition.from_row(row)


def get_partition_files(
    mirror: Mirror, db: str, tbl: str, one_owner: bool = False
) -> DataFrame:
    """Return the ``path``, ``size``, ``rel_location`` and ``vals`` of each visible file in a partitioned table.

    A file registered under nested partitions is assigned to the innermost one. Files in a shared location are returned
    for every partition at that location, or only for the latest partition if ``one_owner`` is set.
    """
    partitions = filter_by_table(mirror.partitions, db, tbl)
    if one_owner:
        latest_vals = max_by("vals", struct("seq", "partition_id", "vals"))
        partitions = partitions.groupBy("rel_location").agg(latest_vals.alias("vals"))
    partitions = partitions.select("rel_location", "vals")
    registered_files = skew_join(
        filter_by_table(mirror.files, db, tbl),
        partitions,
        ["rel_location"],
        "left_semi",
    )
    unique_files = registered_files.groupBy("path").agg(
        *(F.max(name).alias(name) for name in ("rel_location", "size"))
    )
    return skew_join(unique_files, partitions, ["rel_location"]).select(
        "path", "size", "rel_location", "vals"
    )


def partition_value(position: int, key: Field, vals: Column | str = "vals") -> Column:
    """Parse a partition key's registered value into a typed column. Missing or malformed values become null."""
    data_type = spark_type(key.type)
    if is_nested(data_type) or isinstance(data_type, VariantType):
        data_type = StringType()
    return parse_text_as(get(vals, position), data_type).alias(key.name)


def get_visible_files(
    mirror: Mirror, db: str, tbl: str, definition: TableDefinition
) -> DataFrame:
    """Return the metadata :func:`read_files` needs for each registered file, with typed partition columns."""
    if not definition.partition_keys:
        return (
            filter_by_table(mirror.files, db, tbl)
            .groupBy("path")
            .agg(F.max("size"))
            .toDF(_PATH, _SIZE)
        )
    files = get_partition_files(mirror, db, tbl).toDF(_PATH, _SIZE, _LOCATION, _VALS)
    return files.select("*", *_partition_values(definition, col(_VALS)))


def _partition_values(definition: TableDefinition, vals: Column) -> list[Column]:
    return [
        partition_value(position, key, vals)
        for position, key in enumerate(definition.partition_keys)
    ]


def read_table(
    mirror: Mirror,
    db: str,
    tbl: str,
    where: Column | str | None = None,
    options: ReadOptions | None = None,
) -> DataFrame:
    """Read a mirrored table as a DataFrame of typed data columns followed by typed partition columns.

    Files added after the last touch or refresh are not visible. A missing registered file
    fails the read instead of silently producing incomplete results.

    Args:
        where: Partition pruning predicate. Files in other partitions are never opened. Filtering the result gives
            the same rows but may read every file; :func:`~.sql.query_mirror` derives the predicate automatically.
        options: Read options. Derived from the mirror's settings by default.
    """
    return read_files(*_select_files(mirror, db, tbl, where, options))


def scan_in_waves(
    mirror: Mirror,
    db: str,
    tbl: str,
    step: Callable[[DataFrame], DataFrame],
    where: Column | str | None = None,
    options: ReadOptions | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply ``step`` to a table one batch of files (wave) at a time and return the union of the results.

    Use this instead of :func:`read_table` when the file list is too large for one process. Each wave has up to
    ``options.files_per_scan`` files. Its result is written before the next wave is planned, so ``step`` should filter,
    project or aggregate. Rerunning with the same ``out_dir`` resumes after the last committed wave, using the original
    file list.
    """
    return _process_in_waves(
        *_select_files(mirror, db, tbl, where, options), step, out_dir
    )


def scan_location_in_waves(
    spark: SparkSession,
    definition: TableDefinition,
    step: Callable[[DataFrame], DataFrame],
    options: ReadOptions = ReadOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Scan an unmirrored table like :func:`scan_in_waves`, reading the data columns of all files under its location.

    File listing runs on the executors, so unlike :func:`~.formats.scan_table`, no single process holds every path.
    """
    files = (
        list_storage(spark, definition.location)
        .select("path", "size")
        .toDF(_PATH, _SIZE)
    )
    return _process_in_waves(
        files, replace(definition, partition_keys=()), options, step, out_dir
    )


def _select_files(
    mirror: Mirror,
    db: str,
    tbl: str,
    where: Column | str | None,
    options: ReadOptions | None,
) -> tuple[DataFrame, TableDefinition, ReadOptions]:
    definition = get_table_definition(mirror, db, tbl)
    files = get_visible_files(mirror, db, tbl, definition)
    options = options or ReadOptions(column_casing=mirror.settings.column_casing)
    return files if where is None else files.filter(where), definition, options


def read_files(
    files: DataFrame, definition: TableDefinition, options: ReadOptions
) -> DataFrame:
    """Read exactly the given files from :func:`get_visible_files`, adding partition values without shuffling data rows.

    Spark plans a file scan from a list of paths. If there are more than ``options.files_per_scan``, the files are read
    in waves and the rows are staged in the shared folder. Files framed directly by tasks need no path list.
    """
    files = materialize(files)
    is_framed_by_tasks = is_read_by_tasks(
        files.sparkSession, col(_PATH)
    ) & needs_framing(definition, options)
    if files.filter(~is_framed_by_tasks).count() <= options.files_per_scan:
        return _read_single_pass(files, definition, options)
    return _process_in_waves(files, definition, options, lambda rows: rows)


def _process_in_waves(
    files: DataFrame,
    definition: TableDefinition,
    options: ReadOptions,
    step: Callable[[DataFrame], DataFrame],
    out_dir: str | None = None,
) -> DataFrame:
    """Apply ``step`` to each wave, checkpointing progress in a versioned store.

    The first version holds the plan, and each later version appends the result of one wave.
    """
    spark = files.sparkSession
    plan_schema = f"{files.schema.toNullable().toDDL()}, {_WAVE} bigint"
    store = Store(spark, out_dir or new_folder(spark, "waves"), {"plan": plan_schema})
    version = store.latest()
    if not version.number:
        version = version.commit(
            {"plan": _assign_waves(materialize(files), options.files_per_scan)}
        )
    plan = version.read("plan")
    n_waves = (plan.agg(F.max(_WAVE)).first()[0] or 0) + 1
    for wave_id in range(min(version.number, n_waves) - 1, n_waves):
        result_df = step(
            _read_single_pass(
                plan.filter(col(_WAVE) == wave_id).drop(_WAVE), definition, options
            )
        )
        # Use positional column names because Parquet can't store names that differ only in case.
        renamed_df = result_df.toDF(
            *(f"c{position}" for position in range(len(result_df.columns)))
        )
        store.schemas["rows"] = renamed_df.schema.toNullable().toDDL()
        if version.number <= n_waves:
            version = version.commit(appended={"rows": renamed_df})
    return version.read("rows").toDF(*result_df.columns)


def _assign_waves(files: DataFrame, paths_per_wave: int) -> DataFrame:
    """Assign a wave ID to each file and order the files by wave."""
    if files.count() <= paths_per_wave:
        return files.withColumn(_WAVE, lit(0).cast("bigint"))
    paths = with_row_number(files.select(_PATH).distinct(), [], [_PATH], _WAVE)
    return files.join(
        paths.withColumn(_WAVE, expr(f"({_WAVE} - 1) div {paths_per_wave}")), _PATH
    ).orderBy(_PATH)


def _read_single_pass(
    files: DataFrame, definition: TableDefinition, options: ReadOptions
) -> DataFrame:
    spark = files.sparkSession
    vals = col(_VALS) if definition.partition_keys else array().cast("array<string>")
    if needs_framing(definition, options):
        unique_files = (
            files.select(_PATH, _SIZE, vals).toDF("path", "size", _VALS).distinct()
        )
        rows = parse_records(
            read_framed_records(unique_files, definition, options),
            definition,
            options,
            keep=[_VALS],
        )
        return rows.select("*", *_partition_values(definition, col(_VALS))).drop(_VALS)

    partitions = files.select(vals).distinct()
    collected_vals = (
        [row[0] for row in partitions.take(SMALL_PARTITION_COUNT + 1)]
        if definition.partition_keys
        else [[]]
    )
    if len(collected_vals) <= SMALL_PARTITION_COUNT:
        partition_literals = lit(collected_vals).cast("array<array<string>>")
        files = files.withColumn(_SCAN, array_position(partition_literals, vals) - 1)

        def add_partition_columns(rows: DataFrame, scan_id: int) -> DataFrame:
            return rows.select(
                "*", *_partition_values(definition, get(partition_literals, scan_id))
            )

    else:
        files = _assign_scans(
            files.withColumn(_FOLDER, folder(normalize_path(spark, col(_PATH))))
        )

        def add_partition_columns(rows: DataFrame, scan_id: int) -> DataFrame:
            lookup_df = (
                files.filter(col(_SCAN) == scan_id)
                .drop(_PATH, _SIZE, _SCAN)
                .distinct()
                .drop(_LOCATION, _VALS)
            )
            return (
                rows.withColumn(_FOLDER, folder(SOURCE_FILE))
                .join(broadcast(lookup_df), _FOLDER)
                .drop(_FOLDER)
            )

    scan_paths = defaultdict(set)
    for scan_id, path in files.select(_SCAN, _PATH).toLocalIterator(
        prefetchPartitions=True
    ):
        scan_paths[scan_id].add(path)
    scan_dfs = (
        add_partition_columns(
            scan_files(spark, definition, sorted(scan_paths[n]), options), n
        )
        for n in sorted(scan_paths) or [0]
    )
    return reduce(DataFrame.union, scan_dfs).drop(SOURCE_FILE)


def _assign_scans(files: DataFrame) -> DataFrame:
    """Assign a scan ID to each file, keeping each scan's partition values small enough to broadcast.

    A folder registered under several locations gets one layer per location. No scan spans two layers, so each folder
    appears at most once per scan.
    """
    n_bytes = (
        octet_length(_FOLDER)
        + octet_length(array_join(_VALS, ""))
        + 16 * (size(_VALS) + 2)
    )
    partitions = files.select(_FOLDER, _LOCATION, _VALS).distinct()
    locations = partitions.groupBy(_FOLDER, _LOCATION).agg(
        F.sum(n_bytes).alias("n_bytes")
    )
    locations = locations.withColumn(
        "layer", row_number().over(Window.partitionBy(_FOLDER).orderBy(_LOCATION))
    )
    n_layers, total_bytes = (
        locations.agg(F.max("layer"), F.sum("n_bytes")).fillna(0).first()
    )
    if n_layers <= 1 and total_bytes <= BROADCAST_BYTES:
        return files.withColumn(_SCAN, lit(0))
    locations = (
        SlicedWindow.by(locations, ["layer"], _FOLDER)
        .running(include_row=False, before=(F.sum, col("n_bytes")))
        .rows
    )
    scan_id = expr(f"coalesce(before, 0) div {BROADCAST_BYTES}") * n_layers + col(
        "layer"
    )
    return materialize(
        skew_join(
            files,
            locations.select(_FOLDER, _LOCATION, scan_id.alias(_SCAN)),
            [_FOLDER, _LOCATION],
        )
    )
