"""Persist intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakemirror.storage.filesystem import literal_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_SCRATCH_VARIABLE = "LAKEMIRROR_LOCAL_SCRATCH"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session that lacks the setting may name a folder in the environment, as ``LAKEMIRROR_LOCAL_SCRATCH``.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder and re.fullmatch(r"local(\[.*\])?", sc.master):
        folder = os.environ.get(LOCAL_SCRATCH_VARIABLE)
    if not folder:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_glob(path))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so that joins with it are optimized away."""
    return (
        spark.range(1)
        .selectExpr(f"inline(cast(null as array<struct<{schema}>>))")
        .limit(0)
    )
