"""Expressions for storage locations and file paths.

Locations are compared verbatim, ignoring trailing slashes. Object stores treat case, dots, repeated
slashes and percent-encoding as part of the object key, so none of them is normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    endswith,
    lit,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    startswith,
    substr,
    substring,
    substring_index,
    when,
)

# Hadoop URL patterns and their warehouse equivalents.
URL_REWRITES = (
    (r"\As3[^:]*:", "s3:"),
    (r"\Ags[^:]*:", "gcs:"),
    (r"\Awasb[^:]*://([^@]+)@([^.]+\.[^/]+)", "azure://$2/$1"),
)


def trim_trailing_slashes(location: Column | str) -> Column:
    location = col(location) if isinstance(location, str) else location
    slash = lit("/")
    # rtrim decodes the whole string, so only call it when there is a trailing slash.
    return when(endswith(location, slash), rtrim(location, slash)).otherwise(location)


def _strip_prefix(text: Column | str, prefix: Column) -> Column:
    """Drop the length of ``prefix`` from the start of ``text``. Bytes are far cheaper to count than characters."""
    return substr(call_function("binary", text), octet_length(prefix) + 1).cast(
        "string"
    )


def path_under(base: Column | str, path: Column | str) -> Column:
    """Return the part of ``path`` after ``base`` and a slash, or null if it doesn't have that prefix."""
    prefix = concat(trim_trailing_slashes(base), lit("/"))
    return when(startswith(path, prefix), _strip_prefix(path, prefix))


def relative_location(base: Column | str, location: Column | str) -> Column:
    """Return ``location`` relative to ``base``: empty if they are the same, null if it is outside ``base``."""
    slash = lit("/")
    prefix = concat(trim_trailing_slashes(base), slash)
    return when(
        startswith(concat(location, slash), prefix),
        _strip_prefix(trim_trailing_slashes(location), prefix),
    )


def absolute_location(base: Column | str, rel_location: Column | str) -> Column:
    """Resolve ``rel_location`` against ``base``. The inverse of :func:`relative_location`."""
    return trim_trailing_slashes(
        concat(trim_trailing_slashes(base), lit("/"), rel_location)
    )


def file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def _strip_file_name(path: Column | str, less: int) -> Column:
    n_bytes = octet_length(path) - octet_length(file_name(path)) - less
    return substring(call_function("binary", path), 1, n_bytes).cast("string")


def folder(path: Column | str) -> Column:
    """Return the directory part of a path, including the trailing slash."""
    return _strip_file_name(path, less=0)


def parent_directory(path: Column | str) -> Column:
    """Return the directory part of a path, without the trailing slash."""
    return _strip_file_name(path, less=1)


def path_depth(location: Column | str) -> Column:
    """Count the slash-separated segments, including empty ones."""
    return octet_length(location) - octet_length(replace(location, lit("/"))) + 1


def is_data_file(path: Column | str, size: Column) -> Column:
    """Return false for empty files and hidden files (``_`` or ``.`` prefix), such as markers and checksums."""
    return (size > 0) & ~substring(file_name(path), 1, 1).isin("_", ".")


def warehouse_url(location: Column | str) -> Column:
    """Convert a location to the warehouse's URL format. Schemes not in :data:`URL_REWRITES` are unchanged."""
    for pattern, replacement in URL_REWRITES:
        location = regexp_replace(location, pattern, replacement)
    return location
