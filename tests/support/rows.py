"""Helpers for building catalog test rows, loading them into Spark and comparing results."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lakemirror.sources.export import EXPORT_SCHEMAS

BASE_LOCATION = "s3n://bucket/path/to/table"
TEXT_INPUT_FORMAT = "org.apache.hadoop.mapred.TextInputFormat"
NOON = datetime(2025, 1, 1, 12)

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_COLUMNS = pa.list_(pa.struct({"name": _TEXT, "type": _TEXT}))
_BOUND_COLUMNS = pa.list_(
    pa.struct({"name": _TEXT, "type": _TEXT, "src_pos": pa.int32()})
)
_PARTITION = {"vals": pa.list_(_TEXT), "location": _TEXT}
_NAME = {"db": _TEXT, "tbl": _TEXT}
_FILE = {"path": _TEXT, "size": _LONG, "modified": _TIME}
_DEFINITION = {
    **dict.fromkeys(["location", "input_format", "serde"], _TEXT),
    **dict.fromkeys(["serde_params", "props"], pa.map_(_TEXT, _TEXT)),
    **dict.fromkeys(["cols", "partition_keys"], _COLUMNS),
}
ARROW_SCHEMAS = {
    "catalog_tables": {"table_id": _LONG, **_NAME, **_DEFINITION, "created_at": _TIME},
    "catalog_partitions": {
        "partition_id": _LONG,
        **_NAME,
        **_PARTITION,
        "created_at": _TIME,
    },
    "catalog_events": {
        **{
            "seq": _LONG,
            "event_time": _TIME,
            "received_at": _TIME,
            "kind": _TEXT,
            "ok": pa.bool_(),
        },
        **{**_NAME, "new_def": pa.struct(_DEFINITION)},
        **{"old_db": _TEXT, "old_tbl": _TEXT, "old_def": pa.struct(_DEFINITION)},
        **{
            "partition_list": pa.list_(pa.struct(_PARTITION)),
            "old_partition": pa.struct(_PARTITION),
        },
    },
    "mirror_tables": {
        **_NAME,
        **_DEFINITION,
        "cols": _BOUND_COLUMNS,
        "shared_root": _TEXT,
        "last_seq": _LONG,
    },
    "mirror_partitions": {**_NAME, "vals": pa.list_(_TEXT), "rel_location": _TEXT},
    "mirror_files": {**_NAME, "rel_location": _TEXT, **_FILE},
    "storage_objects": _FILE,
    "file_records": {"path": _TEXT, "record_no": _LONG, **_NAME, "body": _TEXT},
    "listed_namespaces": {"entry": _TEXT},
    "storage_roots": {
        "root_id": _LONG,
        "root_namespace": _TEXT,
        "root_name": _TEXT,
        "url": _TEXT,
    },
}


def columns(**column_types):
    return [
        {"name": name, "type": data_type} for name, data_type in column_types.items()
    ]


def definition(**overrides):
    """Build a table definition, defaulting to a text table with two partition keys and no data columns."""
    return {
        "location": BASE_LOCATION,
        "input_format": TEXT_INPUT_FORMAT,
        "serde": "org.example.PlainSerDe",
        "serde_params": {},
        "props": {},
        "cols": [],
        "partition_keys": columns(day="int", site="string"),
        **overrides,
    }


def table(tbl="t1", table_id=1, db="sales", **overrides):
    return {"table_id": table_id, "db": db, "tbl": tbl, **definition(**overrides)}


def partition(rel_location, *vals):
    return {"vals": list(vals), "location": f"{BASE_LOCATION}/{rel_location}"}


def catalog_partition(partition_id, rel_location, *vals, tbl="t1"):
    return {
        "partition_id": partition_id,
        "db": "sales",
        "tbl": tbl,
        **partition(rel_location, *vals),
    }


def event(seq, kind, *partitions, tbl="t1", **overrides):
    row = {
        "seq": seq,
        "event_time": NOON,
        "received_at": NOON,
        "kind": kind,
        "ok": True,
        "db": "sales",
        "tbl": tbl,
    }
    row |= {"new_def": definition(), "partition_list": list(partitions)}
    if kind == "alter_table":
        row |= {"old_db": "sales", "old_tbl": tbl, "old_def": definition()}
    if kind == "alter_partition":
        row["old_partition"] = partitions[0]
    return row | overrides


def stored(rel_path, size=1, modified=NOON):
    return {"path": f"{BASE_LOCATION}/{rel_path}", "size": size, "modified": modified}


def arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(ARROW_SCHEMAS[table_name]))


def make_dataframe(spark, table_name, *rows):
    """Create a DataFrame with the schema of the exported table ``table_name``."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), EXPORT_SCHEMAS[table_name]
    )


def write_export(folder, **tables):
    """Write all exported tables as Parquet files. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in ARROW_SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            Path(folder, f"{table_name}.parquet"),
        )
    return str(folder)


def read_export(folder, table_name):
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist(
        maps_as_pydicts="strict"
    )


def run_sql(folder, sql):
    """Run a DuckDB query over the Parquet tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""

    def to_hashable(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(to_hashable, value))
        if isinstance(value, dict):
            return tuple(sorted(value.items()))
        return value

    return Counter(
        map(to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def _is_close(left, right):
    """Compare values, matching floats to 12 significant digits because float sums depend on summation order."""
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right


def assert_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    while extra and (
        matched_row := next((row for row in missing if _is_close(row, extra[0])), None)
    ):
        missing.remove(matched_row)
        del extra[0]
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(result_df, folder, sql):
    expected_columns, expected_rows = run_sql(folder, sql)
    assert result_df.columns == expected_columns
    assert expected_rows, "the input doesn't exercise this job"
    assert_rows(result_df, expected_rows)
