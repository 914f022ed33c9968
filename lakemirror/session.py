"""Spark session setup with the recommended configuration. Job correctness doesn't depend on these settings."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from lakemirror.storage.filesystem import Folder
from lakemirror.storage.scratch import get_shared_folder

RECOMMENDED_CONFIG = {
    # Let adaptive query execution split skewed join partitions at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints so they don't accumulate in long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch runs the same few hundred stages, so cache their generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Readers receive explicit file lists and would otherwise launch one task per file just to get its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

_shipped_to = weakref.WeakSet()


def session_builder(app_name: str) -> SparkSession.Builder:
    """A builder with :data:`RECOMMENDED`. The master and ``spark.checkpoint.dir`` come from the cluster."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONFIG)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so they can import it even if it is installed only on the driver."""
    package = Path(__file__).resolve().parent
    # If the package isn't a directory, it came from a --py-files archive, which executors already receive.
    if spark.sparkContext in _shipped_to or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    folder = Folder(spark, get_shared_folder(spark))
    archive_name = f"{package.name}-{uuid.uuid4().hex}.zip"
    folder.publish_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.url(archive_name))
    _shipped_to.add(spark.sparkContext)
