"""Tests for reading files from multiple tables in a single scan. The malformed records are synthetic."""

import pytest

from lakemirror.sources.record_texts import scan_csv_texts, scan_xml_texts
from tests.support.rows import assert_rows, columns, make_dataframe, table


@pytest.fixture
def scan(spark, tmp_path):
    def scan_tables(reader, *tables):
        files = [
            (n, str(tmp_path / f"file {n}%"), len(text))
            for n, (_, text) in enumerate(tables)
        ]
        for table_id, (_, text) in enumerate(tables):
            (tmp_path / f"file {table_id}%").write_bytes(text.encode())
        catalog = [
            table(f"t{table_id}", table_id, **overrides)
            for table_id, (overrides, _) in enumerate(tables)
        ]
        files_df = spark.createDataFrame(files, "table_id long, path string, size long")
        return reader(make_dataframe(spark, "catalog_tables", *catalog), files_df)

    return scan_tables


def test_scans_xml_tables_with_and_without_row_tag_and_columns(scan):
    text = "<r k='1'>loose<b> 2 </b>\n<a><![CDATA[<&>]]></a><B/></r>\n<r><a>cut\n<s><a>3</a></s>\n<s/>\n<s/><s/>\n"
    xml_serde = {"serde": "XmlSerDe"}
    result_df = scan(
        scan_xml_texts,
        (
            xml_serde
            | {
                "cols": columns(b="int", A="int", a="int"),
                "props": {"xml.row.tag": "r"},
            },
            text,
        ),
        (xml_serde, text),
        ({"serde": "JsonSerDe"}, text),
    )
    assert_rows(
        result_df,
        [(0, 2, "b=2;a=<&>"), (1, 2, "a=<&>;b=2"), (1, 1, "a=3"), *[(1, 0, "")] * 3],
    )


def test_scans_schemaless_quoted_csv_with_per_table_dialects(scan):
    result_df = scan(
        scan_csv_texts,
        ({"serde_params": {"quoteChar": '"'}}, 'a,"b,\n\\",\nx"y\n\n c \n'),
        (
            {
                "serde_params": {
                    "quoteChar": "'",
                    "separatorChar": "|",
                    "escapeChar": "^",
                    "line.delim": "\r\n",
                }
            },
            "'^'\r\n'|^\r\n",
        ),
        ({"serde_params": {"quoteChar": ","}}, "a\n"),
        ({"serde_params": {"quoteChar": '"'}, "cols": columns(a="int")}, "a\n"),
    )
    assert_rows(
        result_df,
        [(0, 3, "c1=a;c2=b,\n\\;c3="), (0, 1, "c1= c "), (1, 2, "c1='\r\n;c2=^")],
    )


@pytest.mark.parametrize("reader", [scan_csv_texts, scan_xml_texts])
def test_empty_catalog_returns_no_rows(scan, reader):
    assert scan(reader).collect() == []
