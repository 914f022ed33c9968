"""Tests for parsing raw records into columns, checked against a character-by-character reference parser."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    explode_outer,
    length,
    lit,
    repeat,
    transform,
)

from lakemirror import TableDefinition, fields
from lakemirror.functions import delimited, json_records
from lakemirror.functions.types import (
    fits_type,
    parse_text_as,
    spark_type,
    build_type_rule,
    warehouse_type,
)
from lakemirror.jobs import records as jobs
from lakemirror.operators import records
from lakemirror.sources.formats import parse_records
from tests.support.odd_lake import FIELD_TEXTS, TYPES
from tests.support.plain_catalog import file_format
from tests.support.plain_records import (
    get_field,
    extract_json_fields,
    split_into_fields,
    parse_typed_value,
    extract_xml_fields,
)
from tests.support.rows import assert_rows, columns, make_dataframe, read_export, table


def tables_with_records(lake, dataset):
    bodies_by_table = defaultdict(list)
    for record in read_export(lake, "file_records"):
        if record["body"]:
            bodies_by_table[record["db"], record["tbl"]].append(
                ((record["path"], record["record_no"]), record["body"])
            )
    return [
        (row, bodies_by_table[row["db"], row["tbl"]])
        for row in read_export(lake, dataset)
    ]


def reference_separator(table_def):
    serde_params = table_def["serde_params"] or {}
    if file_format(table_def) == "CSV" and not serde_params.keys() & {
        "quoteChar",
        "escapeChar",
        "escape.delim",
    }:
        return (
            serde_params.get("field.delim") or serde_params.get("separatorChar") or ","
        )
    return None


def test_projects_csv_columns_by_position(spark, lake):
    expected = []
    for table_def, bodies in tables_with_records(lake, "mirror_tables"):
        params = table_def["serde_params"] or {}
        separator = params.get("field.delim", params.get("separatorChar", ","))
        dialect = [
            separator,
            params.get("escape.delim", params.get("escapeChar")),
            params.get("quoteChar"),
        ]
        chars = [char for char in dialect if char is not None]
        if file_format(table_def) == "CSV" and len(
            {char for char in chars if len(char) == 1}
        ) == len(chars):
            for key, body in bodies:
                if (values := split_into_fields(body, *dialect)) is not None:
                    expected += [
                        (*key, col["name"], get_field(values, col["src_pos"]))
                        for col in table_def["cols"]
                    ]
    assert expected
    assert_rows(jobs.project_by_position(spark, lake), expected)


def test_projects_json_columns_by_declared_upper_and_lower_case_name(spark, lake):
    expected = [
        (
            *key,
            name,
            values.get(name),
            values.get(name.upper()),
            values.get(name.lower()),
        )
        for table_def, bodies in tables_with_records(lake, "catalog_tables")
        if file_format(table_def) == "JSON"
        for key, body in bodies
        if (values := extract_json_fields(body)) is not None
        for name in [col["name"] for col in table_def["cols"]]
    ]
    assert expected
    assert_rows(jobs.project_by_name(spark, lake), expected)


def test_counts_cast_failures(spark, lake):
    expected = []
    for table_def, bodies in tables_with_records(lake, "catalog_tables"):
        if bodies and (separator := reference_separator(table_def)):
            for position, col in enumerate(table_def["cols"], start=1):
                values = [
                    text
                    for _, body in bodies
                    if (text := get_field(body.split(separator), position))
                ]
                n_failed = sum(
                    parse_typed_value(value, col["type"]) is None for value in values
                )
                expected.append(
                    (table_def["table_id"], col["name"], len(values), n_failed)
                )
    assert expected
    assert_rows(jobs.cast_declared_types(spark, lake), expected)


def test_schemaless_tables_return_all_fields(spark, lake):
    expected = []
    for table_def, bodies in tables_with_records(lake, "catalog_tables"):
        for key, body in [] if table_def["cols"] else bodies:
            if separator := reference_separator(table_def):
                expected += [
                    (*key, f"c{i}", text or None)
                    for i, text in enumerate(body.split(separator), start=1)
                ]
            elif file_format(table_def) == "JSON":
                expected += [
                    (*key, *entry)
                    for entry in (extract_json_fields(body) or {}).items()
                ]
    assert expected
    assert_rows(jobs.scan_schemaless_records(spark, lake), expected)


@pytest.mark.parametrize("in_quotes_only", [False, True])
def test_splitting_random_records_matches_reference_parser(spark, in_quotes_only):
    rng = random.Random(7)
    dialects = [
        (",", "\\", '"'),
        ("\\", ",", None),
        ("^", None, '"'),
        ("&", "^", "]"),
        ("\n", None, None),
    ]
    cases = [
        (
            "".join(rng.choices(',\\"^&]\na😀', k=rng.randint(1, 9))),
            *rng.choice(dialects),
        )
        for _ in range(20_000)
    ]
    df = spark.createDataFrame(
        cases, "body string, separator string, escape string, quote string"
    )
    dialect = delimited.build_dialect(df.separator, df.escape, df.quote, in_quotes_only)
    values = transform(
        delimited.split_raw_fields(df.body, dialect),
        lambda raw: delimited.unquote_field(raw, dialect),
    )
    assert_rows(
        df.withColumn("texts", values),
        [(*case, split_into_fields(*case, in_quotes_only)) for case in cases],
    )


def mutate_text(rng, text, fragments):
    """Return the text with up to two random mutations. The result may or may not be well-formed."""
    for _ in range(rng.randint(0, 2)):
        start = rng.randint(0, len(text))
        text = text[:start] + rng.choice(fragments) + text[start + rng.randint(0, 2) :]
    return text


def test_parsing_fuzzed_json_matches_strict_parser(spark):
    rng = random.Random(11)
    seeds = [
        '{"a":1.50,"b":[1,{"c":"]"}],"d":"x\\"y"}',
        '{ "a" : null , "":true}',
        "{}",
        '{"a":-2e+3,"b":{}}',
    ]
    fragments = [
        *'{}[]",:\\ \n\t\x0c01.-e',
        "",
        "null",
        '"k":2',
        "\\u0041",
        "//",
        "\ufeff",
        "\x00",
        "é",
    ]
    bodies = {mutate_text(rng, rng.choice(seeds), fragments) for _ in range(40_000)}
    parsed_df = records.parse_json_objects(
        spark.createDataFrame([(body,) for body in bodies], "body string")
    )
    exploded_df = parsed_df.withColumn(
        "key", explode_outer(array_distinct("members.keys"))
    )
    text = json_records.text_at(
        exploded_df.members,
        json_records.find_key_index(exploded_df.members, exploded_df.key),
    )
    expected = [
        (body, *entry)
        for body in bodies
        if (values := extract_json_fields(body)) is not None
        for entry in values.items() or [(None, None)]
    ]
    assert_rows(exploded_df.select("body", "key", text), expected)


def test_parsing_fuzzed_xml_matches_strict_parser(spark):
    rng = random.Random(13)
    seeds = [
        "<r><a>1 &lt; 2</a> <b k='v'><![CDATA[x]]></b></r>",
        '<r k=">"><b/><a>y</a></r>',
        "<r/>",
        "<r></r>",
    ]
    fragments = [*"<>/&;'= \nx!", "", "<!--c-->", "<?p?>", "&#65;", "]]>", "\x01", "é"]
    bodies = {mutate_text(rng, rng.choice(seeds), fragments) for _ in range(20_000)}
    table_def = TableDefinition(
        "", "XML", fields(a="string", b="string"), props={"xml.row.tag": "r"}
    )
    parsed_df = parse_records(
        spark.createDataFrame([(body,) for body in bodies], "body string"),
        table_def,
        keep=["body"],
    )
    expected = {body: extract_xml_fields(body, "r") for body in bodies}
    assert_rows(
        parsed_df,
        [
            (body, values.get("a"), values.get("b"))
            for body, values in expected.items()
            if values is not None
        ],
    )


def test_field_with_one_million_escapes_is_not_truncated(spark):
    dialect = delimited.build_dialect(lit(","), lit("\\"), lit('"'))
    body = concat(F.col("id"), lit(',"'), repeat(lit('a\\"'), 1_000_000), lit('"'))
    text = delimited.unquote_field(F.col("fields")[1], dialect)
    df = spark.range(1).select(
        delimited.split_raw_fields(body, dialect).alias("fields")
    )
    assert df.select(length(text)).first()[0] == 2_000_000


def test_parses_only_valid_literals_for_each_type(spark):
    type_names = [
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "double",
        "boolean",
        "date",
        "timestamp",
        "decimal(4,2)",
    ]
    df = spark.createDataFrame([(text,) for text in FIELD_TEXTS], "text string")
    parsed_df = df.select(
        "text", *(parse_text_as(df.text, spark_type(name)) for name in type_names)
    )
    assert_rows(
        parsed_df,
        [
            (text, *(parse_typed_value(text, name) for name in type_names))
            for text in FIELD_TEXTS
        ],
    )


def test_per_row_type_validation_matches_reference_parser(spark):
    rng = random.Random(3)
    numbers = [
        "".join(rng.choices("0999945", k=rng.randint(1, 3)))
        + rng.choice(["", "." + "".join(rng.choices("0999945", k=rng.randint(1, 5)))])
        + rng.choice(["", "", "e1", "E-1", "e+2", "e-3"])
        for _ in range(1500)
    ]
    cases = [
        (text, name)
        for name in TYPES
        for text in FIELD_TEXTS + (numbers if "(" in name else [])
    ]
    df = spark.createDataFrame(cases, "text string, declared string")
    validated_df = df.withColumn(
        "fits", fits_type(df.text, build_type_rule(warehouse_type(df.declared)))
    )
    assert_rows(
        validated_df, [(*case, parse_typed_value(*case) is not None) for case in cases]
    )


def test_extreme_exponents_parse_to_zero_or_null_without_hanging(spark):
    df = spark.createDataFrame(
        [("1e-999999999",), ("1e999999999",), ("0e99999999999",)], "text string"
    )
    assert_rows(
        df.select(parse_text_as(df.text, spark_type("decimal(5,2)"))),
        [(0,), (None,), (0,)],
    )


def json_table(spark, *bodies, **column_types):
    rows = [
        {"path": "f", "record_no": i, "db": "sales", "tbl": "t1", "body": body}
        for i, body in enumerate(bodies)
    ]
    tables_df = make_dataframe(
        spark, "catalog_tables", table(serde="Json", cols=columns(**column_types))
    )
    return make_dataframe(spark, "file_records", *rows), tables_df


def test_deeply_nested_json_is_preserved_verbatim(spark):
    nested = '[{"k": ' * 400 + "1.50" + "}]" * 400
    result_df = records.project_by_name(
        *json_table(spark, f'{{"a":{nested},"b":2}}', a="variant", b="int")
    )
    assert_rows(
        result_df.select("column_name", "as_declared"), [("a", nested), ("b", "2")]
    )


def test_duplicate_json_key_counts_once_and_keeps_first_value(spark):
    inputs = json_table(spark, '{"a":1,"a":"two"}')
    assert_rows(records.scan_schemaless_records(*inputs), [("f", 0, "a", "1")])
    assert_rows(records.find_undeclared_keys(*inputs), [(1, "a", 1, 1, False)])


@pytest.mark.parametrize(
    ("declared", "expected"),
    [
        ("Double Precision", "double"),
        ("varchar", "string"),
        ("CHAR(3)", "string"),
        ("numeric", "decimal(10,0)"),
        ("numeric(12,2)", "decimal(12,2)"),
        ("timestamp", "timestamp_ntz"),
        ("map<int,int>", "map<int,int>"),
        (
            "struct<timestamp:timestamp,char:array<varchar(5)>>",
            "struct<timestamp:timestamp_ntz,char:array<string>>",
        ),
        ("uniontype<int,string>", "variant"),
        ("timestamp with local time zone", "variant"),
        ("interval day", "variant"),
        ("decimal(50,2)", "variant"),
        ("", "variant"),
    ],
)
def test_declared_types_map_to_spark_types(spark, declared, expected):
    assert spark_type(declared).simpleString() == expected
