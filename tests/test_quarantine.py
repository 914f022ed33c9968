"""Tests that every record is stored as either accepted or rejected. The malformed records are synthetic."""

from datetime import datetime

import pytest

from lakemirror import RecordQuarantine
from tests.support.rows import NOON, assert_rows, make_dataframe, table

TABLES = [
    table("json", serde="JsonSerDe"),
    table("xml", serde="XmlSerDe", props={"xml.row.tag": "r"}),
    table("quoted", serde_params={"quoteChar": "'", "separatorChar": ";"}),
    table("plain"),
    table("typed", serde="OrcSerde"),
]
TEXTS = {
    "json": '{"a":1}\n[1]\n\n{"a":\n{"a":"not a number"}',
    "xml": "<all><r><a>1</a></r><q>1</q>junk <r><a></r><r>cut\n<r/></all>",
    "quoted": "'a;\nb';c\nx'y\n'open\nlast\n",
    "plain": "it's\r\n\"fine\n",
    "typed": "never opened",
}


@pytest.fixture
def read(spark, tmp_path):
    def read_files(file_contents, modified=NOON):
        files = []
        for name, text in file_contents.items():
            (tmp_path / name).write_text(text)
            files += [
                {
                    "db": "sales",
                    "tbl": name,
                    "path": str(tmp_path / name),
                    "size": 1,
                    "modified": modified,
                }
            ] * 2
        quarantine = RecordQuarantine(spark, str(tmp_path / "quarantine"))
        quarantine.read_files(
            make_dataframe(spark, "catalog_tables", *TABLES),
            make_dataframe(spark, "mirror_files", *files),
        )
        return quarantine

    return read_files


def test_every_record_is_accepted_or_rejected_with_offset_and_reason(read, tmp_path):
    quarantine = read(TEXTS)
    rejects = {
        "json": ["[1]", '{"a":\n'],
        "xml": ["<q>1</q>", "junk", "<r><a></r>", "<r>cut"],
        "quoted": ["x'y", "'open"],
    }
    reasons = {"json": "bad_json", "xml": "bad_xml", "quoted": "bad_quote"}
    expected = [
        (
            "sales",
            name,
            str(tmp_path / name),
            TEXTS[name].index(text),
            text.strip(),
            reasons[name],
        )
        for name in rejects
        for text in rejects[name]
    ]
    assert_rows(quarantine.rejects(), expected)
    accepted = [
        '{"a":1}',
        '{"a":"not a number"}',
        "<r><a>1</a></r>",
        "<r/>",
        "'a;\nb';c",
        "last",
        "it's",
        '"fine',
    ]
    assert_rows(quarantine.accepted().select("raw_text"), zip(accepted))


def test_rerun_reads_only_changed_files_and_replaces_their_records(read):
    read({"json": "bad\nbad\n{}", "quoted": "'open"})
    unchanged_df = (
        read({"json": "not read again", "quoted": "not read again"})
        .summary()
        .drop("db")
    )
    json_summary = [("json", "bad_json", "bad", 2), ("json", "accepted", None, 1)]
    assert_rows(unchanged_df, [*json_summary, ("quoted", "bad_quote", "'open", 1)])
    updated_quarantine = read({"quoted": "'closed'"}, datetime(2025, 2, 1))
    assert_rows(
        updated_quarantine.summary().drop("db"),
        [*json_summary, ("quoted", "accepted", None, 1)],
    )
    assert updated_quarantine.rejects().count() == 2


def test_dataframe_ingestion_applies_same_validation_and_is_idempotent(spark, tmp_path):
    bodies = [
        ("xml", " <r/> "),
        ("xml", "<r/><r/>"),
        ("json", "{\n}"),
        ("json", ""),
        ("unknown", "x"),
    ]
    rows = [
        dict(path=tbl, record_no=n, db="sales", tbl=tbl, body=body)
        for n, (tbl, body) in enumerate(bodies)
    ]
    quarantine = RecordQuarantine(spark, str(tmp_path))
    for _ in range(2):
        quarantine.take_records(
            make_dataframe(spark, "catalog_tables", *TABLES),
            make_dataframe(spark, "file_records", *rows),
        )
    assert_rows(
        quarantine.rejects(), [("sales", "xml", "xml", 1, "<r/><r/>", "bad_xml")]
    )
    assert quarantine.accepted().count() == 2
