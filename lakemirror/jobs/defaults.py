"""Default settings and output directories for jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from lakemirror.settings import STANDARD
from lakemirror.storage.scratch import new_folder

# For jobs that process all input, including temporary tables.
UNFILTERED = replace(STANDARD, exclude_tables=None, exclude_databases=None)
# For jobs that resolve table locations against their namespace's named storage root.
SHARED_ROOT = replace(STANDARD, integration=None, shared_root="lake_root")
# Pin the tool name and version so statements that are stored and compared over time stay stable across releases.
MIRROR_SIGNATURE_SETTINGS = replace(UNFILTERED, tool="mirror", tool_version="1.0")


def resolve_output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_folder(spark, label)
