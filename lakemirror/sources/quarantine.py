"""Read text tables without silent data loss: every record is accepted or quarantined with its file and reason.

A record is rejected if a scan would produce no row for it: ``bad_json`` (not a single well-formed object), ``bad_xml``
(not a single well-formed element with the table's row tag) or ``bad_quote`` (an unterminated or mid-field quote).
Missing, extra and mistyped fields don't cause rejection, since a scan reads them as null or ignores them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    md5,
    octet_length,
    struct,
    to_json,
    when,
)

from lakemirror.functions import delimited, json_records, xml_records
from lakemirror.operators.keyed import max_per_key, skew_join, anti_join
from lakemirror.schemas import TABLE_KEY
from lakemirror.sources.definition import MAX_RECORD_BYTES, ReadOptions, TableDefinition
from lakemirror.sources.formats import SOURCE_FILE, read_framed_records
from lakemirror.sources.framing import read_records
from lakemirror.sources.layouts import SPARK_FORMATS
from lakemirror.sources.listing import list_storage
from lakemirror.sources.record_texts import quoted_dialect, select_text_tables
from lakemirror.storage.store import Store

_FILE_KEY = [*TABLE_KEY, "path"]
_FILE_STATE_COLUMNS = [*_FILE_KEY, "size", "modified"]
_FILES_SCHEMA = "db string, tbl string, path string, size bigint, modified timestamp_ntz, file_id string"
_RECORDS_SCHEMA = "db string, tbl string, path string, offset bigint, raw_text string, reason string, file_id string"


def validate_records(records: DataFrame) -> DataFrame:
    """Validate each record's ``body`` against its ``syntax`` and add a rejection ``reason``, null if it is valid."""
    body, syntax = col("body"), col("syntax")
    is_json = syntax["file_format"] == "JSON"
    is_xml = syntax["file_format"] == "XML"
    parsed = struct(
        when(is_json, json_records.preparse_record(body)).alias("json"),
        when(is_xml, xml_records.parse_record(body, syntax["row_tag"])).alias("xml"),
    )
    reason = (
        when(
            is_json & json_records.members(body, col("_read.json")).isNull(), "bad_json"
        )
        .when(is_xml & xml_records.child_elements(col("_read.xml")).isNull(), "bad_xml")
        .when(
            body.contains(syntax["quote"])
            & ~delimited.has_valid_quoting(body, quoted_dialect(syntax)),
            "bad_quote",
        )
    )
    # Use a generator (explode) so that Spark doesn't re-parse the record for each reference.
    return (
        records.withColumn("_read", explode(array(parsed)))
        .withColumn("reason", reason)
        .drop("_read")
    )


def scan_rejects(
    spark: SparkSession,
    definition: TableDefinition,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Return the records that :func:`~.formats.scan_table` skips in a text table: (path, offset, raw_text, reason)."""
    if definition.file_format in SPARK_FORMATS:
        raise ValueError(
            f"{definition.file_format} files have no text records; use damaged_files"
        )
    files = list_storage(spark, definition.location).select("path", "size")
    return select_rejected_records(
        validate_records(read_framed_records(files, definition, options))
    )


def select_rejected_records(validated_records: DataFrame) -> DataFrame:
    """Filter one table's validated records to the malformed ones, as (path, offset, raw_text, reason)."""
    return validated_records.filter("reason is not null").selectExpr(
        f"{SOURCE_FILE} path", "offset", "body raw_text", "reason"
    )


class RecordQuarantine:
    """Stores the accepted and rejected records of multiple tables in ``folder``.

    Each call validates only new or modified files, in a single scan across all tables, and writes the results in one
    atomic commit. Calls are therefore idempotent and can be interrupted without creating duplicates. A modified file's
    records replace its previous ones. Only tables returned by :func:`~.record_texts.select_text_tables` are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schemas = {
            "files": _FILES_SCHEMA,
            "outdated": "file_id string",
            "records": _RECORDS_SCHEMA,
            "rejects": _RECORDS_SCHEMA,
        }
        self.store = Store(spark, folder, schemas)

    def read_files(
        self,
        tables: DataFrame,
        files: DataFrame,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ) -> None:
        """Validate and ingest ``files`` (db, tbl, path, size, modified) of the text ``tables``, e.g. from a mirror."""
        latest_files = max_per_key(files, _FILE_KEY, "modified", "size")
        self._take(
            tables,
            latest_files,
            lambda new_files: read_records(
                new_files.drop("modified"), max_record_bytes
            ),
        )

    def take_records(self, tables: DataFrame, records: DataFrame) -> None:
        """Validate and ingest ``records`` (db, tbl, path, record_no, body), using ``record_no`` as the offset."""
        size = F.sum(octet_length("body") + 1).alias("size")
        files = records.groupBy(*_FILE_KEY).agg(
            size, lit(None).cast("timestamp_ntz").alias("modified")
        )
        non_empty_records = records.filter("body != ''").selectExpr(
            *_FILE_KEY, "record_no offset", "body"
        )
        self._take(
            tables,
            files,
            lambda new_files: skew_join(non_empty_records, new_files, _FILE_KEY),
        )

    def accepted(self) -> DataFrame:
        """Return the table key, ``path``, ``offset`` and ``raw_text`` of each accepted record."""
        return self._current("records").filter("reason is null").drop("reason")

    def rejects(self) -> DataFrame:
        """Return the rejected records, with the same columns as :meth:`accepted` plus ``reason``."""
        return self._current("rejects")

    def summary(self) -> DataFrame:
        """Count accepted records per table, and rejected records per table, reason and ``raw_text``."""
        outcomes = self._current("records").selectExpr(
            *TABLE_KEY,
            "coalesce(reason, 'accepted') outcome",
            "nvl2(reason, raw_text, null) raw_text",
        )
        return outcomes.groupBy(*outcomes.columns).agg(count("*").alias("n_records"))

    def _take(
        self,
        tables: DataFrame,
        files: DataFrame,
        load_records: Callable[[DataFrame], DataFrame],
    ) -> None:
        version = self.store.latest()
        table_syntaxes = select_text_tables(tables).select(*TABLE_KEY, "syntax")
        ingested_files = version.read("files").join(
            version.read("outdated"), "file_id", "left_anti"
        )
        file_state = to_json(struct(*_FILE_STATE_COLUMNS))
        new_files = anti_join(
            files.withColumn("state", file_state),
            ingested_files.withColumn("state", file_state),
            ["state"],
            unique=True,
        )
        new_files = new_files.withColumn(
            "file_id", md5(concat("state", lit(str(version.number))))
        )
        version = version.stage(
            appended={
                "files": skew_join(new_files, table_syntaxes, TABLE_KEY).select(
                    *_FILE_STATE_COLUMNS, "file_id"
                )
            }
        )

        new_files = version.read_appended("files")
        validated_records = validate_records(
            load_records(skew_join(new_files, table_syntaxes, TABLE_KEY))
        )
        validated_records = validated_records.selectExpr(
            *_FILE_KEY, "offset", "body raw_text", "reason", "file_id"
        )
        outdated_file_ids = ingested_files.join(
            new_files, _FILE_KEY, "left_semi"
        ).select("file_id")
        version = version.stage(
            appended={"records": validated_records, "outdated": outdated_file_ids}
        )
        version.commit(
            appended={
                "rejects": version.read_appended("records").filter("reason is not null")
            }
        )

    def _current(self, table_name: str) -> DataFrame:
        version = self.store.latest()
        records = version.read(table_name)
        outdated_file_ids = version.read("outdated")
        return (
            records
            if outdated_file_ids.isEmpty()
            else anti_join(records, outdated_file_ids, ["file_id"], unique=True)
        ).drop("file_id")
