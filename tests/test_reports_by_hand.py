"""Small test cases with hand-computed expected rows, for jobs that are otherwise only checked against SQL."""

from datetime import timedelta

import pytest

from lakemirror.jobs import catalog, drift, sync
from tests.support.rows import (
    BASE_LOCATION,
    NOON,
    assert_rows,
    catalog_partition,
    columns,
    definition,
    event,
    partition,
    stored,
    table,
    write_export,
)

LATER = NOON + timedelta(hours=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *args, **tables: job(
        spark, write_export(tmp_path / "export", **tables), *args
    )


def make_bound_columns(**positions):
    return [
        {"name": name, "type": "int", "src_pos": position}
        for name, position in positions.items()
    ]


def registered(rel_location, *vals, tbl="t1"):
    return {"db": "sales", "tbl": tbl, "vals": list(vals), "rel_location": rel_location}


def registered_file(rel_path, tbl="t1", **facts):
    return {"db": "sales", "tbl": tbl, **stored(rel_path, **facts)}


def test_table_drift(run):
    source = [
        table("same", 1, cols=columns(b="INT", a="int"), location=f"{BASE_LOCATION}//"),
        table("moved", 2, location=None, serde="JsonSerDe"),
        table(
            "reshaped",
            3,
            cols=columns(a="date", B="int"),
            partition_keys=columns(site="string", day="int"),
        ),
        table("missing", 4),
    ]
    bound_cols = make_bound_columns(a=1, b=2)
    mirrored = [
        table("same", cols=bound_cols),
        table("moved"),
        table("reshaped", cols=bound_cols),
        table("extra"),
    ]
    assert_rows(
        run(drift.table_drift, catalog_tables=source, mirror_tables=mirrored).drop(
            "db"
        ),
        [
            ("moved", "changed", True, True, False, False, False),
            ("reshaped", "changed", False, False, True, True, True),
            ("missing", "missing", *[None] * 5),
            ("extra", "extra", *[None] * 5),
        ],
    )


def test_partition_drift(run):
    source = [
        *(catalog_partition(n, f"p{n}", str(n), "x") for n in (1, 2, 3)),
        catalog_partition(4, "newer", "2", "x"),
        catalog_partition(5, "invalid", "5"),
    ]
    mirrored = [
        registered("p1", "1", "x"),
        registered("also", "1", "x"),
        registered("p2", "2", "x"),
    ]
    mirrored += [
        registered("invalid", "5"),
        registered("twice", "5"),
        registered("p", "1", tbl="unknown"),
    ]
    tables = {
        "catalog_tables": [table()],
        "catalog_partitions": source * 2,
        "mirror_partitions": mirrored,
    }
    drift_df = run(drift.partition_drift, **tables)
    assert_rows(
        drift_df, [("sales", "t1", 1, 1, 1, 1), ("sales", "unknown", 0, 0, 0, 1)]
    )


def test_manifest_drift(run):
    files = [
        *map(registered_file, ["same", "emptied", "touched", "gone", "gone"]),
        registered_file("gone", tbl="t2"),
    ]
    listing = [stored("same"), stored("same", 0), stored("touched", 1, LATER)]
    listing += [stored("emptied"), stored("emptied", 0, LATER)]
    assert_rows(
        run(
            drift.manifest_drift,
            mirror_files=files,
            storage_objects=[*listing, stored("GONE")],
        ).drop("db"),
        [
            ("t1", f"{BASE_LOCATION}/emptied", "changed", 1, 0, LATER),
            ("t1", f"{BASE_LOCATION}/touched", "changed", 1, 1, LATER),
            *(
                (tbl, f"{BASE_LOCATION}/gone", "vanished", 1, None, None)
                for tbl in ("t1", "t2")
            ),
        ],
    )


def test_misbound_columns(run):
    source_cols = columns(a="int", b="int", c="int")
    source = [table(cols=source_cols), table("by_name", 2, cols=source_cols)]
    mirrored = [
        table(cols=make_bound_columns(a=1, b=1, c=4, B=3)),
        table("by_name", cols=make_bound_columns(c=1), serde="JsonSerDe"),
    ]
    misbound_df = run(
        drift.misbound_columns, catalog_tables=source, mirror_tables=mirrored
    )
    assert_rows(
        misbound_df, [("sales", "t1", "b", 1, 2, "a"), ("sales", "t1", "c", 4, 3, None)]
    )


def test_find_unsafe_names(run):
    tables = [
        table("a-b", cols=columns(**{"unit price": "int", "Day": "int", "1st": "int"})),
        table("my table$", 2),
    ]
    assert_rows(
        run(catalog.find_unsafe_names, catalog_tables=tables).select(
            "pos", "role", "name", "problem"
        ),
        [
            (0, "table", "a-b", "not_an_identifier"),
            (2, "column", "Day", "ambiguous"),
            (3, "column", "1st", "not_an_identifier"),
            (4, "partition_key", "day", "ambiguous"),
        ],
    )


def test_repair_drifted_tables(run):
    repaired_df = run(
        sync.repair_drifted_tables,
        catalog_tables=[table(), table("sound", 2), table("never_mirrored", 3)],
        catalog_partitions=[
            catalog_partition(1, "a", "1", "x"),
            catalog_partition(2, "a", "1", "x", tbl="sound"),
        ],
        mirror_tables=[table(location="s3://old/home"), table("sound")],
        mirror_partitions=[registered("old", "9", "x")],
        storage_objects=[stored("a/f", 3), stored("a/g", 4), stored("old/f")],
    )
    assert_rows(repaired_df, [("sales", "t1", 1, 2, 7)])
