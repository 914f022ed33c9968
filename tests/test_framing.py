"""Test record boundary detection across file blocks. All test files, including the malformed ones, are synthetic."""

import bz2
import gzip
import random
import time
import zlib
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, spark_partition_id

from lakemirror import ReadOptions, TableDefinition, fields, scan_rejects, scan_table
from lakemirror.sources.cutters import (
    NO_LIMIT,
    RecordCursor,
    XmlElementSplitter,
    LineSplitter,
    QuotedRecordSplitter,
    ByteBuffer,
    create_splitter,
)
from lakemirror.storage.filesystem import DIRECT_SCHEMES_SETTING
from tests.support.rows import assert_rows

QUOTED = {"quoteChar": '"', "escapeChar": "\\"}
ESCAPED_SERDE_PARAMS = {"field.delim": "|", "escape.delim": "\\", "line.delim": "\n"}
ROW_TAG = {"xml.row.tag": "row"}
COLUMNS = fields(n="int", s="string")
RECORD_BYTE_LIMIT = 1 << 20

XML_CONTENTS = [
    *(
        "text",
        "é &amp; ",
        "\n",
        "  ",
        ">",
        "<x/>",
        "<rows>1</rows>",
        "<row k='/>'><row/></row>",
    ),
    *(
        "<![CDATA[one\n<row> two]]>",
        "<![CDATA[</row><!--]]>",
        "<!--\n<row><n>-1</n></row>\n-->",
        "<!-- </row> -->",
    ),
    *("<!--<![CDATA[-->", "<?note </row> ?>"),
]
XML_GAPS = [
    "",
    "\n",
    "\r\n\t",
    "\n<!--\n<row><n>-2</n></row>\n-->\n",
    "<?note <row> ?>",
]


def iter_records(splitter, text, chunk_bytes=7, start=0):
    data = text.encode()
    buffer = ByteBuffer(
        (
            data[offset : offset + chunk_bytes]
            for offset in range(start, len(data), chunk_bytes)
        ),
        start,
    )
    while start < len(data):
        span = splitter.cut(buffer, start)
        assert span[2] > start
        start = span[2]
        if record := buffer.take(*span):
            yield record.decode(errors="replace")


def make_quoted_splitter(escape=b"\\", patience=RECORD_BYTE_LIMIT):
    return QuotedRecordSplitter((b"\r\n", b"\n"), b",", escape, b'"', patience)


@pytest.fixture
def table(tmp_path):
    def write_table(text, file_format, serde_params=None, props=None):
        (tmp_path / "data").write_bytes(text.encode())
        return TableDefinition(
            str(tmp_path), file_format, COLUMNS, (), serde_params or {}, props or {}
        )

    return write_table


@pytest.fixture
def small_blocks(configure):
    configure({"spark.sql.files.maxPartitionBytes": "37k"})


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(XML_GAPS), st.lists(st.sampled_from(XML_CONTENTS)))
    ),
    st.booleans(),
)
def test_xml_splitter_finds_elements_regardless_of_content_and_layout(
    parts, is_wrapped
):
    records = [f"<row a='>'\n>{''.join(contents)}</row >" for _, contents in parts]
    text = "".join(gap + record for (gap, _), record in zip(parts, records))
    document = f'<?xml version="1.0"?><!DOCTYPE all [<!ENTITY e "<row>">]><all><rows k="1">{text}</rows></all>'
    assert len(ElementTree.fromstring(document)[0]) == len(records)
    splitter = XmlElementSplitter(b"row" if is_wrapped else None, RECORD_BYTE_LIMIT)
    assert list(iter_records(splitter, document if is_wrapped else text)) == records


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.text('aé,"\\\r\n'), min_size=1)), st.sampled_from('\\"'))
def test_well_formed_quoted_records_round_trip(rows, escape):
    def quote_field(text):
        return (
            '"'
            + "".join(escape + char if char in ('"', escape) else char for char in text)
            + '"'
        )

    records = [",".join(map(quote_field, row)) for row in rows]
    assert (
        list(iter_records(make_quoted_splitter(escape.encode()), "\n".join(records)))
        == records
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<row>",
                "</row>",
                "<a>",
                "</a>",
                "<row/>",
                "<!--",
                "-->",
                "<",
                "'",
                "\n",
                "x" * 700,
            ]
        )
    ),
    st.sampled_from([b"row", None]),
)
def test_splitting_from_boundary_is_independent_of_preceding_bytes(parts, row_tag):
    data = "".join(parts).encode()
    splitter, buffer, boundary = (
        XmlElementSplitter(row_tag, 2048),
        ByteBuffer(iter([data])),
        0,
    )
    while boundary < len(data):
        expected_span = XmlElementSplitter(row_tag, 2048).cut(
            ByteBuffer((bytes([byte]) for byte in data[boundary:]), boundary), boundary
        )
        assert splitter.cut(buffer, boundary) == expected_span
        assert expected_span[2] > boundary
        boundary = expected_span[2]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *'a,;"\\\r\n <>/',
                "<row>",
                "</row>",
                "<rows>",
                "</rows>",
                "<row/>",
                "<!--",
                "-->",
            ]
        )
    ),
    st.fixed_dictionaries(
        {
            "file_format": st.sampled_from(["CSV", "XML"]),
            "delimiter": st.sampled_from([None, ";;", "\r\n"]),
            "separator": st.just(","),
            "escape": st.sampled_from([None, "\\", '"']),
            "quote": st.sampled_from([None, '"']),
            "row_tag": st.sampled_from([None, "row"]),
        }
    ),
    st.integers(0, 30),
)
def test_bulk_splitting_matches_record_by_record_splitting(parts, syntax, pause_offset):
    text = "".join(parts * 3)
    cursor = RecordCursor(iter([text.encode()]), 0, syntax, RECORD_BYTE_LIMIT)
    bulk_records = [
        record.decode()
        for target in (pause_offset, NO_LIMIT)
        for batch in cursor.advance(target)
        for _, record in batch
    ]
    assert list(filter(None, bulk_records)) == list(
        iter_records(create_splitter(syntax, RECORD_BYTE_LIMIT), text)
    )


@pytest.mark.parametrize(
    "later", ["3,plain", '3,"quoted"', '3,""', '3,",x"', '"3",first', '3,"two\nlines"']
)
@pytest.mark.parametrize("escape", [b"\\", b'"', None])
def test_unclosed_quote_affects_only_its_own_line(later, escape):
    records = ['1,"open', "2,plain", later, "4,last"]
    assert (
        list(iter_records(make_quoted_splitter(escape), "\n".join(records))) == records
    )


def test_overlong_name_is_not_parsed_as_tag():
    records = ["<" + "x" * 2000 + ">", "<row/>"]
    assert (
        list(
            iter_records(
                XmlElementSplitter(b"row", RECORD_BYTE_LIMIT), "".join(records)
            )
        )
        == records
    )


def test_supports_multibyte_delimiters_quotes_and_escapes():
    splitter = QuotedRecordSplitter(
        ("¶".encode(),), "§".encode(), "¬".encode(), "«".encode(), RECORD_BYTE_LIMIT
    )
    assert list(iter_records(splitter, "©§«a¶¬«b«¶°")) == ["©§«a¶¬«b«", "°"]
    assert list(
        iter_records(LineSplitter((b"||",), "¬".encode()), "a|b¬||c¬¬||d¬")
    ) == ["a|b¬||c¬¬", "d¬"]


@pytest.mark.parametrize(
    "damaged", ["<row><n>1</n>", "<row><s><![CDATA[cut", "<row><!-- cut"]
)
def test_file_with_only_malformed_records_is_split_in_linear_time(damaged):
    start = time.process_time()
    assert (
        list(
            iter_records(
                XmlElementSplitter(b"row", 100_000), f"{damaged}\n" * 20_000, 4096
            )
        )
        == [damaged] * 20_000
    )
    assert time.process_time() - start < 10


@pytest.mark.parametrize(
    ("cutter", "opening", "record"),
    [
        (make_quoted_splitter(patience=4096), b'1,"open\n', b"2,plain\n"),
        (XmlElementSplitter(b"row", 4096), b"<all><row><!--", b"<row/>"),
    ],
)
def test_unclosed_quote_or_comment_does_not_buffer_rest_of_file(
    cutter, opening, record
):
    chunks = iter([opening, *[record] * 100_000])
    buffer, boundary = ByteBuffer(chunks), 0
    for _ in range(10):
        boundary = cutter.cut(buffer, boundary)[2]
    assert len(list(chunks)) > 98_000


@pytest.mark.parametrize(
    ("props", "around"),
    [(ROW_TAG, "\ufeff<?xml version='1.0'?><all>{}</all>"), ({}, "{}")],
)
def test_xml_read_in_small_blocks_matches_reference_parser(
    spark, table, small_blocks, props, around
):
    rng = random.Random(5)
    fragments = [text for text in XML_CONTENTS if not text.startswith(("<x", "<row"))]
    records = [
        f"<row><n>{n}</n><s>{''.join(rng.choices(fragments, k=4))}</s></row>"
        for n in range(3000)
    ]
    # The CDATA section and the comment each span several blocks. A reader starting inside one would see false records.
    false_records = "<row><n>-3</n></row>\n" * 10_000
    records[1000] = f"<row><n>1000</n><s><![CDATA[{false_records}<row><!--]]></s></row>"
    records[2000] += f"<!--{false_records}<![CDATA[-->"
    text = "".join(rng.choice(XML_GAPS) + record for record in records)
    expected = [
        (int(n.text), (s.text or "").strip() or None)
        for n, s in ElementTree.fromstring(f"<a>{text}</a>")
    ]
    assert_rows(
        scan_table(
            spark,
            table(around.format(text), "XML", props=props),
            ReadOptions(strict=True),
        ),
        expected,
    )


def test_single_line_xml_document_is_split_across_tasks(spark, table, small_blocks):
    text = "<all>" + "".join(f"<row><n>{n}</n></row>" for n in range(20_000)) + "</all>"
    df = scan_table(
        spark, table(text, "XML", props=ROW_TAG), ReadOptions(max_record_bytes=4096)
    )
    task_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("count"), F.sum("n").alias("sum"))
        .collect()
    )
    assert sum(task["sum"] for task in task_stats) == sum(range(20_000))
    assert max(task["count"] for task in task_stats) < 4000


def test_oversized_record_raises_instead_of_being_dropped(spark, table):
    definition = table(
        f"<row><s>{'x ' * 3000}</s></row>;<row><s>&lt;</s></row>;",
        "XML",
        {"line.delim": ";"},
        ROW_TAG,
    )
    assert_rows(
        scan_table(spark, definition, ReadOptions(strict=True)).select(length("s")),
        [(5999,), (1,)],
    )
    with pytest.raises(
        PySparkException, match="/data has a record of more than 4096 bytes"
    ):
        scan_table(spark, definition, ReadOptions(max_record_bytes=4096)).collect()


def test_unclosed_quote_in_large_file_rejects_one_record_or_raises_in_strict_mode(
    spark, table, small_blocks
):
    lines = [f"{n},plain" for n in range(50_000)]
    lines[1] = '1,"open'
    definition = table("\n".join(lines), "CSV", QUOTED)
    assert_rows(
        scan_table(spark, definition), [(n, "plain") for n in range(50_000) if n != 1]
    )
    assert_rows(
        scan_rejects(spark, definition),
        [(f"{definition.location}/data", 8, '1,"open', "bad_quote")],
    )
    with pytest.raises(
        PySparkException, match='malformed record in file:.*/data: 1,"open'
    ):
        scan_table(spark, definition, ReadOptions(strict=True)).collect()


def test_resolves_ambiguous_quote_state_at_block_boundaries(spark, table, small_blocks):
    df = scan_table(spark, table(',"\n,"\n' * 50_000, "CSV", QUOTED))
    assert_rows(df.groupBy("n", "s").count(), [(None, "\n,", 50_000)])


def test_escaped_newlines_are_preserved_across_blocks(spark, table, small_blocks):
    rng = random.Random(6)
    values = [
        "".join(rng.choices('aé|"\\\r\n', k=rng.randint(1, 40))) for _ in range(3000)
    ]
    values[1000:1003] = (
        "\\" * 100_001,
        "7|looks like a record\n" * 10_000,
        "\n" * 100_000,
    )
    escaped = (
        "".join("\\" + char if char in "\\|\r\n" else char for char in value)
        for value in values
    )
    text = "".join(f"{n}|{value}\n" for n, value in enumerate(escaped))
    assert_rows(
        scan_table(spark, table(text, "CSV", ESCAPED_SERDE_PARAMS)), enumerate(values)
    )


def test_compressed_files_are_decompressed_on_read(spark, table, tmp_path):
    for extension, compress in {
        "gz": gzip.compress,
        "bz2": bz2.compress,
        "deflate": zlib.compress,
    }.items():
        (tmp_path / f"packed.{extension}").write_bytes(
            compress(f'1,"{extension}\n"\n2,"open\n3,x\n'.encode())
        )
    expected = [(1, "gz\n"), (1, "bz2\n"), (1, "deflate\n"), *[(3, "x")] * 4]
    assert_rows(scan_table(spark, table("3,x", "CSV", QUOTED)), expected)


def test_read_without_direct_storage_access_returns_same_rows(spark, table, configure):
    configure({DIRECT_SCHEMES_SETTING: "s3", "spark.sql.files.maxPartitionBytes": "5k"})
    text = (
        "<all>"
        + "".join(
            f"<row><n>{n}</n><s><![CDATA[a\n<row>]]></s></row>" for n in range(1000)
        )
        + "</all>"
    )
    df = scan_table(spark, table(text, "XML", props=ROW_TAG), ReadOptions(strict=True))
    assert_rows(df, [(n, "a\n<row>") for n in range(1000)])
