"""Tests for the exact text and order of generated warehouse SQL statements."""

import re
from dataclasses import replace
from pathlib import Path

from lakemirror import Settings, Warehouse, __version__
from lakemirror.jobs import changes_sql, ddl as jobs, sync_sql
from lakemirror.jobs.defaults import UNFILTERED
from lakemirror.operators.admission import validate_tables
from lakemirror.plans import ddl, scripts
from lakemirror.settings import STANDARD
from tests.support.plain_catalog import (
    file_format,
    get_ordered_handled_events,
    is_supported,
)
from tests.support.rows import (
    BASE_LOCATION,
    assert_rows,
    catalog_partition,
    columns,
    definition,
    event,
    make_dataframe,
    partition,
    read_export,
    run_sql,
    stored,
    table,
    write_export,
)

SETTINGS = Settings(
    default_namespace="landing", warehouse_db='"dw"', integration="reader"
)
SHARED = replace(SETTINGS, integration=None, shared_root="common")

VERSION_COMMENT = f" COMMENT='Generated with lakemirror (version={__version__}).';"
TABLE_LOCATION_COMMENT = f" /* TABLE LOCATION = '{BASE_LOCATION}' */;"
PARTITION_KEYS_DDL = (
    "day INT as (parse_json(metadata$external_table_partition):DAY::INT),"
    "site STRING as (parse_json(metadata$external_table_partition):SITE::STRING))"
    "partition by (day,site)partition_type=user_specified"
)
CREATE_ROOT_STAGE_SQL = f"CREATE STAGE IF NOT EXISTS dw__t1 URL='s3://bucket/path/to/table'\nSTORAGE_INTEGRATION=reader{VERSION_COMMENT}"


def build_create_table_sql(
    schema_ddl=f"({PARTITION_KEYS_DDL}", options="TYPE=CSV", place="@dw__t1"
):
    storage_clause = f"location={place} file_format=({options}) AUTO_REFRESH=false"
    return f"CREATE EXTERNAL TABLE IF NOT EXISTS t1{schema_ddl} {storage_clause}{VERSION_COMMENT}"


def build_validated_tables(spark, table_overrides, warehouse):
    rows = [
        table(table_id=i, **overrides) for i, overrides in enumerate(table_overrides)
    ]
    return validate_tables(make_dataframe(spark, "catalog_tables", *rows), warehouse)


def collect_statements(statements_df, *sort_cols):
    return [row.statement for row in statements_df.orderBy(*sort_cols).collect()]


def test_table_statements(spark):
    two_cols = columns(a="integer", b="string")
    parquet = {"serde": "x.ParquetSerDe"}
    cases = [
        ({}, build_create_table_sql()),
        ({"partition_keys": []}, build_create_table_sql("partition_type=implicit")),
        (
            {"cols": two_cols},
            build_create_table_sql(
                f"(a INT as (VALUE:c1::INT),b STRING as (VALUE:c2::STRING),{PARTITION_KEYS_DDL}"
            ),
        ),
        (
            {"cols": two_cols, **parquet},
            build_create_table_sql(
                f"(a INT as (VALUE:a::INT),b STRING as (VALUE:b::STRING),{PARTITION_KEYS_DDL}",
                "TYPE=PARQUET",
            ),
        ),
        (
            {
                "cols": columns(a="varchar(200)", b="decimal(38,0)", c="numeric(3,1)"),
                "partition_keys": [],
            },
            build_create_table_sql(
                "(a VARCHAR(200) as (VALUE:c1::VARCHAR(200)),b DECIMAL(38,0) as (VALUE:c2::DECIMAL(38,0)),"
                "c VARIANT as (VALUE:c3::VARIANT))partition_type=implicit"
            ),
        ),
        (
            {
                "serde_params": {
                    "field.delim": ",",
                    "line.delim": "\n",
                    "escape.delim": "$",
                }
            },
            build_create_table_sql(
                options=r"RECORD_DELIMITER='\n',FIELD_DELIMITER=',',TYPE=CSV,ESCAPE='$'"
            ),
        ),
        (
            {
                "serde_params": {
                    "separatorChar": "\x01",
                    "escapeChar": "\\",
                    "quoteChar": '"',
                }
            },
            build_create_table_sql(
                options=r"""FIELD_DELIMITER='\u0001',TYPE=CSV,ESCAPE='\\',FIELD_OPTIONALLY_ENCLOSED_BY='\"'"""
            ),
        ),
        (
            {**parquet, "serde_params": {"parquet.compression": "gzip"}},
            build_create_table_sql(options="TYPE=PARQUET"),
        ),
        (
            {**parquet, "props": {"parquet.compression": "snappy"}},
            build_create_table_sql(options="SNAPPY_COMPRESSION=TRUE,TYPE=PARQUET"),
        ),
        (
            {**parquet, "props": {"parquet.compression": "None"}},
            build_create_table_sql(options="SNAPPY_COMPRESSION=FALSE,TYPE=PARQUET"),
        ),
        (
            {"serde": "x.JsonSerDe", "serde_params": {"field.delim": ","}},
            build_create_table_sql(options="TYPE=JSON"),
        ),
        ({**parquet, "props": {"parquet.compression": "gzip"}}, None),
        ({"serde": "x.Unknown", "input_format": "x.Unknown"}, None),
    ]
    tables_df = build_validated_tables(
        spark, [overrides for overrides, _ in cases], Warehouse(SETTINGS)
    )
    assert collect_statements(
        ddl.table_statements(tables_df, SETTINGS), "table_id"
    ) == [sql for _, sql in cases if sql]


def test_column_casing_applies_to_record_key(spark):
    settings = replace(SETTINGS, column_casing="upper")
    tables_df = build_validated_tables(
        spark, [{"serde": "Orc", "cols": columns(userId="int")}], Warehouse(settings)
    )
    assert (
        "(userId INT as (VALUE:USERID::INT),"
        in ddl.table_statements(tables_df, settings).first().statement
    )


def test_table_statements_with_shared_root(spark):
    root = {
        "root_id": 1,
        "root_namespace": "LANDING",
        "root_name": "COMMON",
        "url": "s3://bucket/path/",
    }
    namespaces_df = make_dataframe(spark, "listed_namespaces", {"entry": "web"})
    warehouse = Warehouse(
        SHARED, namespaces_df, make_dataframe(spark, "storage_roots", root)
    )
    locations = [
        BASE_LOCATION,
        "s3a://bucket/path",
        "s3://bucket/path/it's here",
        "s3://bucket/path2",
    ]
    tables_df = build_validated_tables(
        spark,
        [*({"location": location} for location in locations), {"db": "web"}],
        warehouse,
    )

    stage_paths = ["@common/to/table", "@common/", "'@common/it''s here'"]
    assert collect_statements(ddl.table_statements(tables_df, SHARED), "table_id") == [
        build_create_table_sql(place=path) for path in stage_paths
    ]
    assert [row.reason for row in tables_df.orderBy("table_id").collect()][3:] == [
        "outside_root",
        "no_root",
    ]
    assert ddl.root_statements(tables_df, SHARED).isEmpty()


def test_integration_overrides_shared_root_and_is_omitted_for_ambient_access(spark):
    both_settings = replace(SETTINGS, shared_root="common")
    ambient_settings = replace(SETTINGS, integration=None, ambient_access=True)
    both_sql, ambient_sql = (
        ddl.root_statements(
            build_validated_tables(spark, [{}], Warehouse(settings)), settings
        )
        .first()
        .statement
        for settings in (both_settings, ambient_settings)
    )
    assert both_sql == CREATE_ROOT_STAGE_SQL
    assert ambient_sql == CREATE_ROOT_STAGE_SQL.replace(
        "\nSTORAGE_INTEGRATION=reader", ""
    )


def test_root_urls(spark):
    urls = {
        "s3://b/t": "s3://b/t",
        "s3a://b/t": "s3://b/t",
        "gs://b/t": "gcs://b/t",
        "wasb://box@acct.blob.example/a/t": "azure://acct.blob.example/box/a/t",
        "wasbs://box@acct.blob.example": "azure://acct.blob.example/box",
        "wasbs:///t": "wasbs:///t",
        "other://b/t": "other://b/t",
    }
    tables_df = build_validated_tables(
        spark, [{"location": location} for location in urls], Warehouse(SETTINGS)
    )
    statements = collect_statements(
        ddl.root_statements(tables_df, SETTINGS), "table_id"
    )
    assert [statement.split("'")[1] for statement in statements] == list(urls.values())


def test_statements_for_each_event_kind(spark):
    first = partition("sub/path", "1", "it's")
    second = partition("sub/😀/", "2", "ü")
    default = partition("sub/null", "1", "__HIVE_DEFAULT_PARTITION__")
    add_first = "PARTITION(day='1',site='it''s') LOCATION 'sub/path'"
    add_second = r"PARTITION(day='2',site='\u00FC') LOCATION 'sub/\uD83D\uDE00'"
    old_def = definition(cols=columns(o1="int", o2="int"))
    new_def = definition(cols=columns(n1="int", n2="string"))
    create_ddl = [CREATE_ROOT_STAGE_SQL, build_create_table_sql()]
    unpartitioned_def = definition(partition_keys=[])
    create_old_ddl = [
        CREATE_ROOT_STAGE_SQL,
        build_create_table_sql(
            f"(o1 INT as (VALUE:c1::INT),o2 INT as (VALUE:c2::INT),{PARTITION_KEYS_DDL}"
        ),
    ]
    unpartitioned_ddl = [
        CREATE_ROOT_STAGE_SQL,
        build_create_table_sql("partition_type=implicit"),
        "ALTER EXTERNAL TABLE t1 REFRESH;",
    ]
    add_new_cols = "ALTER TABLE t1 ADD COLUMN n1 INT as (VALUE:c1::INT), COLUMN n2 STRING as (VALUE:c2::STRING);"
    drop_old_cols = "ALTER TABLE t1 DROP COLUMN o1, o2;"
    extended_def = definition(cols=columns(o1="int", n="date", o2="int"))
    cases = [
        (
            event(1, "create_table"),
            [
                re.sub("CREATE (.*) IF NOT EXISTS", r"CREATE OR REPLACE \1", s)
                for s in create_ddl
            ],
        ),
        (
            event(2, "drop_table"),
            ["DROP EXTERNAL TABLE IF EXISTS t1;", "DROP STAGE IF EXISTS dw__t1;"],
        ),
        (
            event(3, "add_partition", first, default, second),
            [
                *create_ddl,
                f"ALTER EXTERNAL TABLE t1 ADD {add_first}, {add_second}{TABLE_LOCATION_COMMENT}",
            ],
        ),
        (
            event(4, "add_partition", default),
            [*create_ddl, "SELECT NULL /* No partitions to add. */;"],
        ),
        (
            event(5, "add_partition", *[first] * 102),
            [
                *create_ddl,
                *(
                    f"ALTER EXTERNAL TABLE t1 ADD {', '.join([add_first] * n)}{TABLE_LOCATION_COMMENT}"
                    for n in (100, 2)
                ),
            ],
        ),
        (
            event(6, "alter_partition", second, old_partition=first),
            [
                *create_ddl,
                f"ALTER EXTERNAL TABLE t1 ADD {add_first}{TABLE_LOCATION_COMMENT}",
            ],
        ),
        (
            event(
                7,
                "drop_partition",
                first,
                {"vals": [], "location": "s3://elsewhere"},
                first,
            ),
            [
                f"ALTER EXTERNAL TABLE t1 DROP PARTITION LOCATION 'sub/path'{TABLE_LOCATION_COMMENT}"
            ]
            * 2,
        ),
        (event(8, "alter_table"), create_ddl),
        (
            event(
                9, "alter_table", old_def=unpartitioned_def, new_def=unpartitioned_def
            ),
            unpartitioned_ddl,
        ),
        (event(10, "alter_table", new_def=new_def), [*create_ddl, add_new_cols]),
        (event(11, "alter_table", old_def=old_def), [*create_old_ddl, drop_old_cols]),
        (
            event(12, "alter_table", old_def=old_def, new_def=new_def),
            [*create_old_ddl, drop_old_cols, add_new_cols],
        ),
        (
            event(13, "alter_table", old_def=old_def, new_def=extended_def),
            [*create_old_ddl, "ALTER TABLE t1 ADD COLUMN n DATE as (VALUE:c3::DATE);"],
        ),
        (
            event(14, "alter_table", old_tbl="t0"),
            ["SELECT NULL /* Received no-op alter table command. */;"],
        ),
        (event(15, "create_table", ok=False), []),
        (event(16, "insert"), []),
    ]
    events_df = make_dataframe(spark, "catalog_events", *(row for row, _ in cases))
    expected = [
        (row["seq"], step, sql)
        for row, statements in cases
        for step, sql in enumerate(statements, start=1)
    ]
    assert_rows(
        ddl.event_statements(events_df, Warehouse(SETTINGS)).select(
            "seq", "step", "statement"
        ),
        expected,
    )


def read_script(output_dir):
    return "".join(
        path.read_text() for path in sorted(Path(output_dir, "script").glob("part-*"))
    )


def test_replay_script_merges_events_routes_schemas_and_comments_out_unsafe_sql(
    spark, tmp_path
):
    events = [
        event(1, "add_partition", partition("a", "1", "x")),
        event(2, "drop_table", tbl="x;DROP/**/DATABASE/**/dw", db="web"),
        *[event(3, "alter_partition", partition("b", "2", "x"))] * 2,
        event(4, "drop_partition", partition("a")),
        event(5, "create_table", new_def=definition(serde=None)),
    ]
    export_dir = write_export(
        tmp_path / "export",
        catalog_events=events,
        listed_namespaces=[{"entry": '"SALES"'}],
    )
    jobs.export_ddl_script(spark, export_dir, str(tmp_path), SETTINGS)

    partition_clauses = "PARTITION(day='1',site='x') LOCATION 'a', PARTITION(day='2',site='x') LOCATION 'b'"
    assert read_script(tmp_path).split(";\n")[:-1] == [
        statement.removesuffix(";")
        for statement in [
            'USE SCHEMA "sales";',
            CREATE_ROOT_STAGE_SQL,
            build_create_table_sql(),
            f"ALTER EXTERNAL TABLE t1 ADD {partition_clauses}{TABLE_LOCATION_COMMENT}",
            "-- USE SCHEMA landing;",
            "-- DROP EXTERNAL TABLE IF EXISTS x;DROP/**/DATABASE/**/dw;",
            "-- DROP STAGE IF EXISTS dw__x;DROP/**/DATABASE/**/dw;",
            'USE SCHEMA "sales";',
            f"ALTER EXTERNAL TABLE t1 DROP PARTITION LOCATION 'a'{TABLE_LOCATION_COMMENT}",
        ]
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "rejected")).select("reason"),
        [("unsafe_name",), ("unsupported",)],
    )


def test_sync_script_creates_table_then_drops_then_adds_partitions(spark, tmp_path):
    export_dir = write_export(
        tmp_path / "export",
        catalog_tables=[table()],
        catalog_partitions=[
            catalog_partition(1, "to/p1", "1", "x"),
            catalog_partition(2, "to/p2", "2", "x"),
        ],
        mirror_files=[
            {"db": "sales", "tbl": "t1", **stored(path)}
            for path in ("to/p2/file", "to/p3/file")
        ],
    )
    partition_clauses = "PARTITION(day='1',site='x') LOCATION 'to/p1', PARTITION(day='2',site='x') LOCATION 'to/p2'"
    expected = [
        "USE SCHEMA landing;",
        CREATE_ROOT_STAGE_SQL,
        build_create_table_sql(),
        f"ALTER EXTERNAL TABLE t1 DROP PARTITION LOCATION 'to/p3'{TABLE_LOCATION_COMMENT}",
        f"ALTER EXTERNAL TABLE t1 ADD {partition_clauses}{TABLE_LOCATION_COMMENT}",
    ]
    assert (
        collect_statements(
            jobs.export_sync_script(spark, export_dir, str(tmp_path), SETTINGS),
            *scripts.SYNC_ORDER,
        )
        == expected
    )
    assert read_script(tmp_path) == "".join(f"{statement}\n" for statement in expected)


def test_every_supported_table_is_created_with_all_its_columns(spark, lake):
    expected = [
        (
            row["table_id"],
            len(row["cols"]),
            len(row["partition_keys"]),
            file_format(row),
        )
        for row in read_export(lake, "catalog_tables")
        if is_supported(row)
    ]
    actual = [
        (
            row.table_id,
            sql.count("(VALUE:"),
            sql.count("(parse_json("),
            re.search(r"TYPE=(\w+)", sql)[1],
        )
        for row in jobs.ddl_create_tables(spark, lake).collect()
        if (sql := row.statement).isascii()
    ]
    assert_rows(actual, expected)


def test_every_column_change_is_rendered(spark, lake):
    expected = []
    for row in get_ordered_handled_events(read_export(lake, "catalog_events")):
        if (
            row["kind"] == "alter_table"
            and row["old_tbl"] == row["tbl"]
            and is_supported(row["old_def"])
        ):
            old, new = (
                {col["name"] for col in row[def_key]["cols"] or []}
                for def_key in ("old_def", "new_def")
            )
            counts = [
                (kind, len(names))
                for kind, names in [("DROP", old - new), ("ADD", new - old)]
                if names
            ]
            expected += [
                (row["seq"], step, *count) for step, count in enumerate(counts, start=1)
            ]
    actual = [
        (
            row.seq,
            row.step,
            row.statement.split()[3],
            row.statement.count("(VALUE:") or row.statement.count(", ") + 1,
        )
        for row in jobs.ddl_alter_columns(spark, lake, settings=STANDARD).collect()
    ]
    assert_rows(actual, expected)


def test_replay_script_includes_all_events_and_merged_batches(spark, lake):
    script_df = jobs.export_ddl_script(spark, lake, settings=UNFILTERED)
    events_by_seq = {row["seq"]: row for row in read_export(lake, "catalog_events")}

    plan = (
        jobs.export_ddl_plan(spark, lake, settings=UNFILTERED)
        .select("seq", "step", "statement")
        .collect()
    )
    unmerged = [
        row
        for row in plan
        if events_by_seq[row.seq]["kind"] not in ("add_partition", "alter_partition")
    ]
    assert_rows(
        script_df.filter("batch_no = 0 and step > 1").selectExpr(
            "seq", "step - 1", "statement"
        ),
        unmerged,
    )

    batches = run_sql(
        lake, f"select run_seq, batch_no from ({changes_sql.PARTITION_BATCHES})"
    )[1]
    additions_df = script_df.filter(
        "batch_no > 0 and statement_kind in ('add_partitions', 'noop')"
    )
    supported = [
        (seq, batch_no)
        for seq, batch_no in batches
        if is_supported(events_by_seq[seq]["new_def"])
    ]
    assert_rows(additions_df.select("seq", "batch_no"), supported)


def test_sync_script_matches_sync_plan(spark, lake):
    expected = run_sql(
        lake,
        f'select db, tbl, "action", count(*) from ({sync_sql.SYNC_ACTIONS}) group by all',
    )[1]
    script_df = jobs.export_sync_script(spark, lake)
    actions_df = script_df.filter(
        "statement_kind not in ('use_namespace', 'ensure_root', 'noop')"
    ).selectExpr(
        "db",
        "tbl",
        "rtrim('s', statement_kind) action",
        r"greatest(1, regexp_count(statement, 'PARTITION\\(')) n",
    )
    assert_rows(actions_df.groupBy("db", "tbl", "action").sum("n"), expected)
