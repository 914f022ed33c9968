"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Several Spark date functions convert through the session time zone, which shifts nonexistent local times
such as those in a DST gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, unix_micros

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"


def _micros_to_interval(micros: Column) -> Column:
    return expr("interval '0.000001' second") * micros


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def floor_time(ts: Column, step: timedelta) -> Column:
    """Round a timestamp down to the start of its interval of length ``step``."""
    return ts - _micros_to_interval(
        pmod(micros_between(expr(_EPOCH), ts), lit(step // timedelta(microseconds=1)))
    )


def to_utc_ntz(ts: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return expr(_EPOCH) + _micros_to_interval(unix_micros(ts))
