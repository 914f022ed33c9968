"""End-to-end tests for querying external table files through a mirror."""

from datetime import date
from unittest.mock import Mock
from urllib.parse import unquote

import pytest
from pyspark.errors import AnalysisException, ParseException, PySparkException

from lakemirror import (
    Mirror,
    Snapshot,
    Warehouse,
    list_storage,
    publish_tables,
    query_mirror,
    read_table,
    sync_catalog,
)
from lakemirror.operators import maintenance
from lakemirror.settings import STANDARD
from lakemirror.sources import external
from lakemirror.sources.definition import ReadOptions
from tests.support.rows import assert_rows, columns, event, make_dataframe, table

WAREHOUSE = Warehouse(STANDARD)
FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)
SPECIAL_CHARS_DIRECTORY = "a b/%3A+[1]{x,y}*é#?"


class MirroredTextTable:
    """Test helper that manages an on-disk text table and its mirror."""

    def __init__(self, spark, folder, prefix=""):
        self.spark, self.folder = spark, folder
        self.location = f"{prefix}{folder}/table"
        self.table = table(
            location=self.location,
            cols=columns(n="int"),
            partition_keys=columns(day="date"),
        )

    def write(self, **files):
        for rel_path, content in files.items():
            path = self.folder / "table" / rel_path
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(f"{content}\n")

    def partition(self, rel_location, day):
        return {"vals": [str(day)], "location": f"{self.location}/{rel_location}"}

    def listing(self):
        return list_storage(self.spark, self.location)

    def mirror(self):
        return Mirror.open(self.spark, str(self.folder / "mirror"))

    def sync(self, *partitions, through=sync_catalog):
        rows = [
            {"partition_id": i, "db": "sales", "tbl": "t1", **self.partition(*p)}
            for i, p in enumerate(partitions)
        ]
        catalog_dfs = make_dataframe(
            self.spark, "catalog_tables", self.table
        ), make_dataframe(self.spark, "catalog_partitions", *rows)
        return through(
            self.mirror(), Snapshot(*catalog_dfs, self.listing()), WAREHOUSE
        ).publish()

    def touch(self, rel_location, day):
        touch_event = event(
            1, "alter_partition", self.partition(rel_location, day), new_def=self.table
        )
        mirror = self.mirror()
        pending_events = maintenance.get_pending_events(
            mirror,
            make_dataframe(self.spark, "catalog_events", touch_event),
            WAREHOUSE,
            "alter_partition",
        )
        maintenance.register_partitions(
            mirror, pending_events, self.listing()
        ).publish()

    def read(self, where=None):
        return read_table(self.mirror(), "sales", "t1", where)


@pytest.fixture(scope="module")
def synced(spark, tmp_path_factory):
    lake = MirroredTextTable(spark, tmp_path_factory.mktemp("lake"))
    lake.write(
        **{
            "day=1999-09-09/f": 1,
            "day=1999-09-09/deep/er/f": 2,
            f"{SPECIAL_CHARS_DIRECTORY}/f g": 3,
        }
    )
    lake.write(**{"day=1999-09-09/_SUCCESS": 7, "unregistered/f": 8, "f": 9})
    lake.sync(("day=1999-09-09", FIRST), (SPECIAL_CHARS_DIRECTORY, SECOND))
    lake.write(**{"day=1999-09-09/late": 4})
    return lake


def get_input_files(df):
    return sorted(
        unquote(url).split("/table/")[1] for url in df.inputFiles() if "/table/" in url
    )


def test_reads_only_registered_files_with_registered_partition_values(synced):
    df = synced.read()
    assert df.dtypes == [("n", "int"), ("day", "date")]
    assert_rows(df, [(1, FIRST), (2, FIRST), (3, SECOND)])


def test_filter_prunes_partitions(synced):
    df = synced.read("day > date '2025-01-01'")
    assert_rows(df, [(3, SECOND)])
    assert get_input_files(df) == [f"{SPECIAL_CHARS_DIRECTORY}/f g"]


def test_filter_matching_no_partitions_returns_no_rows(synced):
    assert synced.read("day is null").collect() == []


def test_partition_values_over_broadcast_limit_are_split_across_scans(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(external, "BROADCAST_BYTES", 10)
    lake = MirroredTextTable(spark, tmp_path, prefix="file://")
    lake.write(**{"a/f": 1, "a/g": 2, "a/b/f": 3, "unregistered/f": 9})
    lake.sync(("a", FIRST), ("a/b", SECOND))
    lake.write(**{"a/late": 8})
    df = lake.read()
    assert_rows(df, [(1, FIRST), (2, FIRST), (3, SECOND)])
    assert get_input_files(df) == ["a/b/f", "a/f", "a/g"]
    assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()


def test_read_planning_collects_only_scan_and_path_columns(spark, synced, monkeypatch):
    dataframe_cls = type(spark.range(0))
    collected_columns = []
    original_to_local_iterator = dataframe_cls.toLocalIterator

    def spy_to_local_iterator(df, **kwargs):
        collected_columns.append(df.columns)
        return original_to_local_iterator(df, **kwargs)

    monkeypatch.setattr(dataframe_cls, "toLocalIterator", spy_to_local_iterator)
    synced.read()
    assert collected_columns == [["_scan", "_path"]]


def test_read_semantics_hold_with_many_partition_directories(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.openCostInBytes": "1k"})
    lake = MirroredTextTable(spark, tmp_path)
    n_partitions = 10_050
    lake.write(
        **{f"p{n}/f": n for n in range(n_partitions)},
        **{"other/f": -1, "unregistered/f": -2},
    )
    lake.sync(
        *(
            (f"p{n}", date.fromordinal(FIRST.toordinal() + n))
            for n in range(n_partitions)
        ),
        ("other", "1999-01-01"),
    )
    df = lake.read("day > date '2000-01-01'")
    assert get_input_files(df) == sorted(f"p{n}/f" for n in range(n_partitions))
    assert df.filter(f"date_add(date '{FIRST}', n) = day").count() == n_partitions
    (tmp_path / "table" / "p77" / "f").unlink()
    with pytest.raises(AnalysisException, match="p77"):
        lake.read()


def test_sql_filter_prunes_partitions(spark, synced):
    df = query_mirror(
        synced.mirror(),
        "select n from `sales.t1` t where dayofmonth(t.day) = 2 and n > 0;",
    )
    assert_rows(df, [(3,)])
    assert get_input_files(df) == [f"{SPECIAL_CHARS_DIRECTORY}/f g"]
    assert not [view for view in spark.catalog.listTables() if "t1" in view.name]


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        (
            "select a.n + b.n from `sales.t1` a, `sales.t1` b where day(a.day) = 1 and day(b.day) = 2",
            [4, 5],
        ),
        ("select n from `sales.t1` where day = '2025-01-02' or n = 1", [1, 3]),
        (
            "select n from `sales.t1` where day = '2025-01-01' and n + 1 = (select max(n) from `sales.t1`)",
            [2],
        ),
        (
            "select n from `sales.t1` where day = (select max(day) from `sales.t1` where n < 3)",
            [1, 2],
        ),
        ("select count(*) from `sales.t1` where false", [0]),
    ],
)
def test_sql_pruning_keeps_files_for_every_table_reference(synced, statement, expected):
    assert_rows(
        query_mirror(synced.mirror(), statement), [(value,) for value in expected]
    )


def test_sql_rejects_unknown_tables_and_non_query_statements(synced):
    with pytest.raises(LookupError, match="sales.t2"):
        query_mirror(
            synced.mirror(), "select * from `sales.t1` union select * from `sales.t2`"
        )
    with pytest.raises(ParseException):
        query_mirror(synced.mirror(), "create table copied as select * from `sales.t1`")


@pytest.fixture(scope="module")
def daily(spark, tmp_path_factory):
    """Mirror a table with mixed-type partition keys and too many partitions to scan individually.

    The last two partitions share a location.
    """
    lake = MirroredTextTable(spark, tmp_path_factory.mktemp("daily"))
    lake.table["partition_keys"] = columns(
        Day="date", at="timestamp", rate="decimal(4,1)", **{"a.b": "string"}
    )
    lake.write(**{f"p{n}/f": n for n in range(1, 21)})
    partitions = [
        {
            **{
                "partition_id": n,
                "db": "sales",
                "tbl": "t1",
                "location": f"{lake.location}/p{min(n, 20)}",
            },
            "vals": [
                f"2025-03-{n:02}",
                f"2025-03-{n:02} 02:30:00",
                f"{n}.5" if n > 1 else "none",
                f"v{n}",
            ],
        }
        for n in range(1, 22)
    ]
    catalog_dfs = make_dataframe(spark, "catalog_tables", lake.table), make_dataframe(
        spark, "catalog_partitions", *partitions
    )
    return sync_catalog(
        lake.mirror(), Snapshot(*catalog_dfs, lake.listing()), WAREHOUSE
    ).publish()


@pytest.mark.parametrize(
    ("condition", "days"),
    [
        (
            "day between '2025-03-03' and '2025-03-14' and day != '2025-03-04'",
            [3, *range(5, 15)],
        ),
        (
            "at in (timestamp_ntz '2025-03-09 02:30:00', timestamp_ntz '2025-03-10 02:30:00') and rate < 10.5",
            [9],
        ),
        ("`a.b` like 'v1%' and rate is null and `a.b` <=> 'v1'", [1]),
    ],
)
def test_comparison_predicates_prune_table_with_many_partitions(daily, condition, days):
    df = query_mirror(daily, f"select n from sales.t1 where {condition}")
    assert_rows(df, zip(days))
    assert get_input_files(df) == sorted(f"p{day}/f" for day in days)


def test_join_key_filter_prunes_both_sides(daily):
    df = query_mirror(
        daily,
        "select b.n from sales.t1 a join sales.t1 b using (day) where a.day < '2025-03-07'",
    )
    assert_rows(df, zip(range(1, 7)))
    assert get_input_files(df) == [f"p{day}/f" for day in range(1, 7)]


def test_sql_warns_and_falls_back_to_full_scan_when_pushdown_fails(daily, monkeypatch):
    monkeypatch.setattr(
        "lakemirror.sources.pushdown.arrow_location",
        Mock(side_effect=OSError("no client library")),
    )
    with pytest.warns(UserWarning, match="no client library"):
        df = query_mirror(daily, "select n from sales.t1 where day = '2025-03-05'")
    assert_rows(df, [(5,)])
    assert len(get_input_files(df)) == 20


def test_scan_in_waves_limits_files_per_batch_and_resumes_after_interruption(
    daily, tmp_path
):
    file_batches = []
    options = ReadOptions(files_per_scan=7)

    def process_batch(batch_df):
        file_batches.append(get_input_files(batch_df))
        if len(file_batches) == 2:
            raise InterruptedError
        return batch_df.select("n", "day")

    with pytest.raises(InterruptedError):
        external.scan_in_waves(
            daily, "sales", "t1", process_batch, options=options, out_dir=str(tmp_path)
        )
    for _ in range(2):
        df = external.scan_in_waves(
            daily, "sales", "t1", process_batch, options=options, out_dir=str(tmp_path)
        )
        assert_rows(df, [(min(n, 20), date(2025, 3, n)) for n in range(1, 22)])
    assert max(map(len, file_batches)) == 7
    assert file_batches.count(file_batches[0]) == 1


def test_read_exceeding_files_per_scan_returns_same_rows(daily):
    df = read_table(daily, "sales", "t1", options=ReadOptions(files_per_scan=19))
    assert not get_input_files(df)
    assert df.dtypes == read_table(daily, "sales", "t1").dtypes
    assert_rows(df, read_table(daily, "sales", "t1"))


@pytest.fixture(scope="module")
def named(spark, tmp_path_factory):
    """Mirror unpartitioned tables with similar names. Each has a single row containing the table's index."""
    lake = MirroredTextTable(spark, tmp_path_factory.mktemp("named"))
    names = [("web", "Logs"), ("a", "t"), ("a", "T"), ("b c", "é")]
    lake.write(**{f"{n}/f": n for n in range(len(names))})
    tables = [
        table(
            tbl,
            n,
            db,
            location=f"{lake.location}/{n}",
            cols=columns(n="int"),
            partition_keys=[],
        )
        for n, (db, tbl) in enumerate(names)
    ]
    snapshot = Snapshot(
        make_dataframe(spark, "catalog_tables", *tables),
        make_dataframe(spark, "catalog_partitions"),
        lake.listing(),
    )
    sync_catalog(lake.mirror(), snapshot, WAREHOUSE).publish()
    return lake


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        (
            "select '🙂 from web.logs', LOGS.n from WEB . logs -- web.other",
            ("🙂 from web.logs", 0),
        ),
        ("select x.n, y.n from logs x, web.Logs as y", (0, 0)),
        ("with logs as (select n + 7 n from web.logs) select n from logs", (7,)),
        (
            "select (select n from a.`t`), (select n from A.`T`), `é`.n from `b c`.`é`",
            (1, 2, 3),
        ),
    ],
)
def test_unquoted_table_names_resolve_case_insensitively(named, statement, expected):
    assert_rows(query_mirror(named.mirror(), statement, database="Web"), [expected])


@pytest.mark.parametrize(
    ("name", "complaint"),
    [("a.t", "several"), ("logs", "no table"), ("`WEB`.logs", "no table")],
)
def test_ambiguous_or_unresolved_table_name_raises(named, name, complaint):
    with pytest.raises(LookupError, match=complaint):
        query_mirror(named.mirror(), f"select * from {name}")


def test_touch_table_registers_late_files_for_that_table_only(named):
    named.write(**{"0/late": 8, "3/late": 9})
    touched_mirror = maintenance.touch_table(
        named.mirror(), "web", "Logs", named.listing()
    )
    assert_rows(
        query_mirror(
            touched_mirror, "select * from web.logs union all select * from `b c`.`é`"
        ),
        [(0,), (8,), (3,)],
    )
    assert_rows(
        maintenance.touch_table(touched_mirror, "web", "Logs", named.listing()).files,
        touched_mirror.files,
    )


def test_framed_files_are_read_from_manifest_without_collecting_paths(
    spark, tmp_path, monkeypatch
):
    lake = MirroredTextTable(spark, tmp_path)
    lake.table |= {
        "serde_params": {"quoteChar": '"'},
        "cols": columns(path="string", offset="int"),
    }
    lake.write(
        **{"a/f": '"x\ny",1', f"{SPECIAL_CHARS_DIRECTORY}/f": "z,2", "c/f": "gone,3"}
    )
    lake.sync(("a", FIRST), (SPECIAL_CHARS_DIRECTORY, SECOND), ("c", "1999-01-01"))
    (tmp_path / "table" / "c" / "f").unlink()
    monkeypatch.setattr(type(spark.range(0)), "toLocalIterator", None)
    assert_rows(lake.read("year(day) = 2025"), [("x\ny", 1, FIRST), ("z", 2, SECOND)])
    with pytest.raises(PySparkException, match="table/c/f"):
        lake.read().collect()


def test_touch_publishes_late_files_without_duplicating_nested_partition_files(
    spark, tmp_path
):
    lake = MirroredTextTable(spark, tmp_path)
    lake.write(**{"a/f": 1, "a/b/f": 2})
    lake.sync(("a", FIRST), ("a/b", SECOND), ("c", "2025-01-03"))
    lake.write(**{"a/late": 3, "c/late": 4})
    lake.touch("a", FIRST)
    assert_rows(lake.read(), [(1, FIRST), (2, SECOND), (3, FIRST)])


def test_files_in_same_directory_can_belong_to_different_partitions(spark, tmp_path):
    lake = MirroredTextTable(spark, tmp_path)
    lake.write(**{"a/b/f": 1})
    lake.sync(("a", FIRST), ("a/b", SECOND))
    lake.write(**{"a/b/late": 2})
    lake.touch("a", FIRST)
    assert_rows(lake.read(), [(1, SECOND), (2, FIRST)])


def test_republish_drops_stale_partitions_and_is_idempotent(spark, tmp_path):
    lake = MirroredTextTable(spark, tmp_path)
    lake.write(**{"a/f": 1, "b/f": 2})
    lake.sync(("a", FIRST), ("b", SECOND), through=publish_tables)
    first_run, second_run = (
        lake.sync(("a", FIRST), ("a", "someday"), through=publish_tables)
        for _ in range(2)
    )
    assert_rows(lake.read(), [(1, FIRST), (1, None)])
    for attr in ("tables", "partitions", "files"):
        assert_rows(getattr(second_run, attr), getattr(first_run, attr))


def test_unpartitioned_table_changes_only_on_refresh(spark, tmp_path):
    lake = MirroredTextTable(spark, tmp_path)
    lake.table["partition_keys"] = []
    lake.write(f=1, gone=2)
    lake.sync()
    lake.write(**{"sub/late": 3})
    assert_rows(lake.read(), [(1,), (2,)])

    (tmp_path / "table" / "gone").unlink()
    with pytest.raises(AnalysisException, match="gone"):
        lake.read()
    maintenance.refresh_file_manifest(lake.mirror(), lake.listing()).publish()
    assert_rows(lake.read(), [(1,), (3,)])


def test_reading_unknown_table_raises(synced):
    with pytest.raises(LookupError, match="sales.T1"):
        read_table(synced.mirror(), "sales", "T1")


def test_listing_missing_location_returns_no_rows(spark, tmp_path):
    assert list_storage(spark, str(tmp_path / "absent")).collect() == []
