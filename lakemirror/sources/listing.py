"""List files directly from storage, for stores that don't provide an inventory.

Pending directories are tracked in a table. Executors list them in parallel and write the results to the shared scratch
directory, and the subdirectories they find become the next level's table. No process holds more than one directory's
entries, and losing an executor only requires recomputing its share of one level.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Iterator
from itertools import batched, count

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, lit, timestamp_millis

from lakemirror.functions.locations import is_data_file, trim_trailing_slashes
from lakemirror.functions.times import to_utc_ntz
from lakemirror.operators.keyed import anti_join
from lakemirror.operators.prefixes import join_enclosing
from lakemirror.session import ship_package
from lakemirror.storage.filesystem import (
    Folder,
    arrow_location,
    normalize_path,
    supports_direct_access,
    literal_glob,
)
from lakemirror.storage.scratch import materialize, new_folder, write_table

# Time budget for a task to recurse into subdirectories, so a small or narrow tree doesn't need one job per level.
DESCENT_SECONDS = 1.0

_FOLDERS_PER_TASK = 1000
_PAGE_ENTRIES = 10_000
# File entries have a size and modification time; pending directory entries have a URL.
_ENTRY_SCHEMA = "path string, size bigint, millis bigint, url string"
_ENTRY_ARROW_TYPE = pa.struct(
    {"path": pa.string(), "size": pa.int64(), "millis": pa.int64(), "url": pa.string()}
)


def list_storage(spark: SparkSession, location: str) -> DataFrame:
    """List the data files under a single location. See :func:`walk_storage`."""
    return _list_recursively(
        spark.range(0, 1, 1, 1).select(lit(location.rstrip("/")).alias("path"))
    )


def walk_storage(locations_df: DataFrame) -> DataFrame:
    """Recursively list the data files under each ``location`` as (path, size, modified), without reading them.

    Paths keep the location prefix as given, so they match the catalog's. Locations are literal paths, not globs.
    They may be null, duplicated, nested or missing from storage, and no file is listed twice.
    """
    prefixes_df = materialize(
        locations_df.select(trim_trailing_slashes("location").alias("place"))
        .dropna()
        .distinct()
    )
    folders_df = prefixes_df.toDF("path")
    return _list_recursively(
        materialize(
            anti_join(
                folders_df, join_enclosing(folders_df, "path", prefixes_df), ["path"]
            )
        )
    )


def _list_recursively(roots_df: DataFrame) -> DataFrame:
    spark = roots_df.sparkSession
    scratch_dir = new_folder(roots_df.sparkSession, "listing")
    budget_seconds = DESCENT_SECONDS
    ship_package(spark)
    is_direct = supports_direct_access(spark, col("url"))
    pending_df = roots_df.withColumn(
        "url", normalize_path(spark, concat("path", lit("/")))
    )
    for level in count():
        n_direct, n_indirect = pending_df.agg(
            count_if(is_direct), count_if(~is_direct)
        ).first()
        if n_indirect:
            _list_through_hadoop(pending_df.filter(~is_direct), f"{scratch_dir}/paged")
        if level and not n_direct:
            break
        n_tasks = max(
            n_direct // _FOLDERS_PER_TASK + 1,
            min(n_direct, spark.sparkContext.defaultParallelism),
        )
        entries_df = (
            pending_df.filter(is_direct)
            .repartition(n_tasks)
            .mapInArrow(
                lambda batches: _list_folder_batches(batches, budget_seconds),
                _ENTRY_SCHEMA,
            )
        )
        pending_df = (
            write_table(entries_df, f"{scratch_dir}/{level}")
            .filter("url is not null")
            .select("path", "url")
        )

    listing_df = (
        spark.read.schema(_ENTRY_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(literal_glob(scratch_dir))
    )
    modified = to_utc_ntz(timestamp_millis("millis")).alias("modified")
    return listing_df.filter(is_data_file("path", col("size"))).select(
        "path", "size", modified
    )


def _list_folder_batches(
    batches: Iterator[pa.RecordBatch], budget_seconds: float
) -> Iterator[pa.RecordBatch]:
    def iter_entries() -> Iterator[tuple]:
        queue = deque(
            (folder["path"], folder["url"], True)
            for batch in batches
            for folder in batch.to_pylist()
        )
        deadline = time.monotonic() + budget_seconds
        while queue:
            path, url, is_assigned = queue.popleft()
            if not is_assigned and time.monotonic() >= deadline:
                yield path, None, None, url
                continue
            for entry in _children(url):
                if entry.type == FileType.Directory:
                    queue.appendleft(
                        (f"{path}/{entry.base_name}", f"{url}{entry.base_name}/", False)
                    )
                elif entry.is_file:
                    yield f"{path}/{entry.base_name}", entry.size, entry.mtime_ns // 10**6, None

    for page in batched(iter_entries(), _PAGE_ENTRIES):
        yield pa.RecordBatch.from_struct_array(pa.array(page, _ENTRY_ARROW_TYPE))


def _children(url: str) -> list:
    filesystem, path = arrow_location(url)
    try:
        return filesystem.get_file_info(FileSelector(path, allow_not_found=True))
    except NotADirectoryError:
        return []


def _list_through_hadoop(folders_df: DataFrame, target: str) -> None:
    """List storage that only Spark's Hadoop file systems can access, on the driver, one page of entries at a time."""
    spark = folders_df.sparkSession
    entries = (
        (f"{path}/{name}", size, millis, None)
        for path, url in folders_df.toLocalIterator()
        for name, size, millis in Folder(spark, url).walk()
    )
    for page in batched(entries, _PAGE_ENTRIES):
        spark.createDataFrame(list(page), _ENTRY_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(target)
