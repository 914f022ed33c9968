"""Test handling of corrupt files and malformed records in mirrors and streams. All corruption is synthetic."""

import pytest
from pyspark.sql.functions import count

from lakemirror import (
    TableCopy,
    TableDefinition,
    TableTotals,
    damaged_files,
    fields,
    scan_rejects,
    scan_table,
)
from lakemirror.sources.integrity import validate_files
from lakemirror.sources.layouts import SPARK_FORMATS
from lakemirror.sources.listing import list_storage
from lakemirror.storage.filesystem import DIRECT_SCHEMES_SETTING
from tests.support.rows import assert_rows

N_ROWS = 100
FILES_SCHEMA = "path string, file_format string"


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    """Return the bytes of a valid file for each format."""
    base_dir = tmp_path_factory.mktemp("whole")
    for file_format, spark_format in SPARK_FORMATS.items():
        spark.range(0, N_ROWS, 1, 1).toDF("n").write.format(spark_format).save(
            str(base_dir / file_format)
        )
    return {
        file_format: next((base_dir / file_format).glob("part-*")).read_bytes()
        for file_format in SPARK_FORMATS
    }


@pytest.mark.parametrize("file_format", SPARK_FORMATS)
def test_detects_truncation_at_any_byte(spark, tmp_path, whole, file_format):
    content = whole[file_format]
    for length in range(len(content) + 1):
        (tmp_path / str(length)).write_bytes(content[:length])
    # A header-only Avro file is valid and has no rows.
    valid_lengths = (
        {len(content), content.index(content[-16:]) + 16}
        if file_format == "AVRO"
        else {len(content)}
    )
    expected = [
        (f"{tmp_path}/{n}", file_format, None if n in valid_lengths else "cut_short")
        for n in range(len(content) + 1)
    ]
    assert_rows(
        validate_files(
            spark.createDataFrame([row[:2] for row in expected], FILES_SCHEMA)
        ),
        expected,
    )


def test_files_are_validated_against_their_table_format(spark, tmp_path, whole):
    orc_path = str(tmp_path / "a b%3A[1]")
    missing_path = str(tmp_path / "gone")
    (tmp_path / "a b%3A[1]").write_bytes(whole["ORC"])
    formats = {"orc": "ORC", "avro": "AVRO", "text": "CSV", "unreadable": None}
    tables_df = spark.createDataFrame(
        [("db", *entry) for entry in formats.items()], ["db", "tbl", "file_format"]
    )
    manifest_rows = [
        ("db", tbl, path)
        for tbl in [*formats, "unknown"]
        for path in (orc_path, orc_path, missing_path)
    ]
    files_df = spark.createDataFrame(manifest_rows, ["db", "tbl", "path"])
    expected = [
        ("orc", missing_path, "missing"),
        ("avro", missing_path, "missing"),
        ("avro", orc_path, "wrong_format"),
    ]
    assert_rows(
        damaged_files(tables_df, files_df).select("tbl", "path", "reason"), expected
    )
    assert damaged_files(tables_df, files_df.limit(0)).isEmpty()


def test_validation_is_skipped_without_direct_storage_access(
    spark, tmp_path, configure
):
    configure({DIRECT_SCHEMES_SETTING: "s3"})
    files_df = spark.createDataFrame(
        [(str(tmp_path / "gone"), "ORC"), (None, "ORC")], FILES_SCHEMA
    )
    assert_rows(validate_files(files_df).select("reason"), [(None,), (None,)])


@pytest.mark.parametrize("file_format", SPARK_FORMATS)
def test_stream_quarantines_corrupt_files_and_ingests_them_exactly_once_after_repair(
    spark, tmp_path, whole, file_format
):
    content = whole[file_format]
    table_dir = tmp_path / "table"
    table_dir.mkdir()
    table = TableDefinition(f"file:{table_dir}", file_format, fields(n="bigint"))

    def open_totals():
        return TableTotals(
            spark,
            str(tmp_path / "totals"),
            table,
            ["n"],
            {"times": count("*")},
            quarantine=True,
        )

    (table_dir / "cut").write_bytes(content[:-20])
    totals = open_totals()
    totals.catch_up(totals.arrivals())
    assert totals.result().isEmpty()

    (table_dir / "sound").write_bytes(content)
    (table_dir / "text").write_text("1,2\n")
    totals.catch_up(totals.arrivals())
    assert_rows(totals.result(), [(n, 1) for n in range(N_ROWS)])
    assert_rows(
        totals.set_aside(),
        [
            (f"file:{table_dir}/cut", "cut_short"),
            (f"file:{table_dir}/text", "wrong_format"),
        ],
    )

    (table_dir / "cut").write_bytes(content)
    (table_dir / "text").write_bytes(content[:30])
    totals = open_totals()
    totals.retry()
    totals.apply(list_storage(spark, table.location))
    assert_rows(totals.result(), [(n, 2) for n in range(N_ROWS)])
    assert_rows(totals.set_aside(), [(f"file:{table_dir}/text", "cut_short")])


@pytest.mark.parametrize(
    ("file_format", "text", "reject", "reason"),
    [
        ("CSV", '"a\nb"\n"open\nc\n', '"open', "bad_quote"),
        ("JSON", '{"v":"a\\nb"}\n{"v";\n{"v":"c"}\n', '{"v";', "bad_json"),
        ("XML", "<r><v>a\nb</v></r><r><w></r><r><v>c</v></r>", "<r><w></r>", "bad_xml"),
    ],
)
def test_every_streamed_record_is_accepted_or_rejected(
    spark, tmp_path, file_format, text, reject, reason
):
    table_dir = tmp_path / "table"
    table_dir.mkdir()
    (table_dir / "f").write_text(text)
    serde_params = {"quoteChar": '"'}
    props = {"xml.row.tag": "r"}
    table = TableDefinition(
        f"file:{table_dir}", file_format, fields(v="string"), (), serde_params, props
    )
    table_copy = TableCopy(spark, str(tmp_path / "copy"), table, quarantine=True)
    table_copy.catch_up(table_copy.arrivals())
    table_copy.apply(list_storage(spark, table.location))
    assert_rows(table_copy.result(), [("a\nb",), ("c",)])
    assert_rows(table_copy.result(), scan_table(spark, table))
    assert_rows(
        table_copy.rejects(),
        [(f"file:{table_dir}/f", text.index(reject), reject, reason)],
    )


def test_scan_rejects_raises_for_binary_format(spark, tmp_path):
    with pytest.raises(ValueError, match="damaged_files"):
        scan_rejects(spark, TableDefinition(str(tmp_path), "ORC"))
