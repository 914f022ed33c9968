"""Match URLs against allow and block rules that may be too numerous to broadcast.

With its labels reversed, a host is a prefix of all its subdomains, and keys sharing a prefix form a contiguous range
in sort order. Rules and URLs are therefore sorted together and matched in a linear scan: first by host, then by path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from lakemirror.llm.batches import Batches, ascii_lower, map_batches, sanitize_text
from lakemirror.llm.tables import count_below, compute_range_boundaries, saved
from lakemirror.operators.keyed import skew_join, union_by_name

RULES_SCHEMA = "host string, path string, verdict string"

_AFTER_SCHEME = "://([^/?#]*)([^?#]*)"
_CUT_CHARS = 256


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return page_id, host, path, the best matching rule and its verdict for each row of ``pages`` (page_id, url).

    A rule (host, path, verdict) matches its host and all subdomains, ignoring ASCII case, if its path is a prefix of
    the URL's path. The longest combined host and path takes precedence, then the longer host, then block over allow.
    If no rule matches, the rule is null and the verdict is ``default``. A URL that is null or lacks ``://`` has an
    empty host and path. A rule without a path matches all paths; one without a host or verdict is ignored. Duplicate
    pages are preserved.
    """
    url = sanitize_text("url")
    host, path = (regexp_extract(url, _AFTER_SCHEME, group) for group in (1, 2))
    parsed_urls = saved(
        pages.select("page_id", ascii_lower(host).alias("host"), path.alias("path")),
        "urls",
    )
    rules = rules.select(
        ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path"),
        "verdict",
    )
    rules = rules.filter(
        "host != '' and not contains(host, '/') and verdict is not null"
    )
    rules = saved(
        rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")), "rules"
    )

    hosts = (
        parsed_urls.select("host").distinct().withColumn("key", _reverse_host("host"))
    )
    rule_hosts = rules.select(
        col("host").alias("rule_host"), _reverse_host("host").alias("key")
    ).distinct()
    host_matches = skew_join(
        parsed_urls.select("host", "path").distinct(),
        prefix_join(hosts, rule_hosts),
        ["host"],
    )

    rule = concat("host", "path")
    lengths = length(rule).alias("length"), length("host").alias("host_length")
    precedence = struct(*lengths, rule.alias("rule"), "verdict")
    rule_matches = prefix_join(
        host_matches.select(
            "host", "path", concat("rule_host", lit("/"), "path").alias("key")
        ),
        rules.select(
            precedence.alias("standing"), concat("host", lit("/"), "path").alias("key")
        ),
    )
    best_matches = rule_matches.groupBy("host", "path").agg(
        F.max("standing").alias("winner")
    )
    urls_with_rules = skew_join(parsed_urls, best_matches, ["host", "path"], "left")
    verdict = coalesce("winner.verdict", lit(default))
    return urls_with_rules.select(
        "page_id", "host", "path", "winner.rule", verdict.alias("verdict")
    )


def _reverse_host(host: str) -> Column:
    """``www.example.com`` as ``com.example.www.``; the last dot keeps ``com.example.`` off ``com.examples.``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row of ``points`` to all ``prefixes`` that its key starts with, returning the non-key columns.

    Both inputs have a string ``key``, which must be unique in ``prefixes``. Keys are range-partitioned roughly evenly,
    and each prefix is replicated to every partition its range overlaps. A task holds only its current key's prefixes.
    """
    point_columns = points.drop("key").columns
    prefix_columns = prefixes.drop("key").columns
    tagged_dfs = points.withColumn("is_point", lit(True)), prefixes.withColumn(
        "is_point", lit(False)
    )
    union_df = saved(union_by_name(*tagged_dfs), "keys")
    boundaries = compute_range_boundaries(union_df, substring("key", 1, _CUT_CHARS))
    first_partition = count_below(boundaries, "string", col("key"))
    interval_end = concat("key", lit(chr(0x10FFFF) * (_CUT_CHARS + 1)))
    last_partition = count_below(boundaries, "string", interval_end)
    partition_ids = when(col("is_point"), array(first_partition)).otherwise(
        sequence(first_partition, last_partition)
    )
    sorted_df = (
        union_df.withColumn("slice", explode(partition_ids))
        .repartitionById(len(boundaries) + 1, "slice")
        .sortWithinPartitions("key", "is_point")
    )

    def match_prefixes(batches: Batches) -> Iterator[list]:
        prefix_stack: list[dict] = []
        for batch in batches:
            prefix_rows = iter(batch.filter(pc.invert(batch["is_point"])).to_pylist())
            point_indices, matched_prefixes = [], []
            keys = batch["key"].to_pylist()
            point_flags = batch["is_point"].to_pylist()
            for i, (key, is_point) in enumerate(zip(keys, point_flags, strict=True)):
                while prefix_stack and not key.startswith(prefix_stack[-1]["key"]):
                    prefix_stack.pop()
                if is_point:
                    point_indices += [i] * len(prefix_stack)
                    matched_prefixes += prefix_stack
                else:
                    prefix_stack.append(next(prefix_rows))
            if point_indices:
                prefix_values = [
                    [prefix[name] for prefix in matched_prefixes]
                    for name in prefix_columns
                ]
                yield [
                    *batch.select(point_columns).take(point_indices).columns,
                    *prefix_values,
                ]

    return map_batches(
        sorted_df,
        match_prefixes,
        StructType([union_df.schema[name] for name in point_columns + prefix_columns]),
    )
