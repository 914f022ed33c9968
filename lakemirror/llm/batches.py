"""Helpers for applying NumPy and Arrow functions to text columns in batches of a few megabytes."""

from __future__ import annotations

import ctypes
import string
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from lakemirror.session import ship_package

CHUNK_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]

_worker_cache = {}
# malloc_trim is only available in glibc.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def get_or_build_on_worker[T](factory: Callable[..., T], *args: Hashable) -> T:
    """Return ``factory(*args)``, cached on the Python worker for later tasks.

    Workers outlive jobs, so the cache holds a single entry: each operator's value evicts the previous one.
    """
    key = factory, args
    if key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[key] = factory(*args)
    return _worker_cache[key]


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 repaired, as all operators expect."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster than ``translate``, but only safe for all-ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of columns (Arrow arrays, NumPy arrays or lists)."""
    ship_package(df.sparkSession)
    _limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
            _release_freed_memory()

    return df.mapInArrow(process_batches, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES`` unless the session already configures a limit.

    The default allows 64 MB per batch. The executor holds several off-heap copies, the Python worker holds another,
    and their allocators retain that memory in later stages. Plans are evaluated lazily, so the setting is not restored.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def _release_freed_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS, so the worker doesn't retain it across later jobs."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


def _to_arrow_array(column: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    added_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``added_schema``, computed by ``func`` for each chunk of texts."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]

    def process_batches(batches: Batches) -> Iterator[list]:
        for chunk in chunks(batches, size=chunk_bytes):
            yield [
                *(chunk[field.name] for field in passthrough_fields),
                *func(chunk["text"]),
            ]

    return map_batches(
        df,
        process_batches,
        StructType([*passthrough_fields, *StructType.fromDDL(added_schema)]),
    )


def chunks(batches: Batches, column: str = "text", size: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks in which ``column`` holds at most ``size`` bytes plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // size, prepend=-1))
        for start, end in pairwise([*starts.tolist(), len(sizes)]):
            yield batch.slice(start, end - start)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str | DataType
) -> Callable[..., Column]:
    """Create a scalar Arrow UDF from a function that maps Arrow arrays to an array of the same length."""
    ship_package(SparkSession.active())
    return arrow_udf(lambda *arrays: func(*arrays), return_type)
