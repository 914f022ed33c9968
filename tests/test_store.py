import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from lakemirror.storage import scratch
from lakemirror.storage.store import ConcurrentCommitError, Store

SCHEMAS = {"a": "id bigint", "b": "id bigint"}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "odd [name] 100%"), SCHEMAS)


def ids(version, table_name):
    return sorted(row.id for row in version.read(table_name).collect())


def test_new_store_is_empty(store):
    assert (store.latest().number, ids(store.latest(), "a")) == (0, [])


def test_commit_preserves_previous_version_and_unchanged_tables(spark, store):
    first_version = store.latest().commit({"a": spark.range(2), "b": spark.range(1)})
    first_version.commit({"a": spark.range(5, 6)})
    assert (
        ids(first_version, "a"),
        ids(store.latest(), "a"),
        ids(store.latest(), "b"),
    ) == ([0, 1], [5], [0])


def test_staged_tables_are_not_visible_until_commit(spark, store):
    staged = store.latest().stage({"a": spark.range(2)})
    assert (ids(staged, "a"), ids(store.latest(), "a")) == ([0, 1], [])
    staged.commit()
    assert ids(store.latest(), "a") == [0, 1]


def test_commit_is_atomic_when_one_write_fails(spark, store):
    first_version = store.latest().commit({"a": spark.range(1)})
    with pytest.raises(PySparkException):
        first_version.commit(
            {
                "a": spark.range(9),
                "b": spark.range(1).select(expr("1 div id").alias("id")),
            }
        )
    assert (store.latest().number, ids(store.latest(), "a")) == (1, [0])


def test_concurrent_commit_is_rejected(spark, store):
    base_version = store.latest()
    base_version.commit({"a": spark.range(1)})
    with pytest.raises(ConcurrentCommitError):
        base_version.commit({"a": spark.range(2)})
    assert ids(store.latest(), "a") == [0]


def test_repeated_appends_are_compacted(spark, store):
    for i in range(30):
        version = store.latest().commit(appended={"a": spark.range(i, i + 1, 1, 1)})
        assert version.number == i + 1
    assert ids(version, "a") == list(range(30))
    assert [row.id for row in version.read_appended("a").collect()] == [29]
    assert len(version.parts["a"]) < 10


def test_small_change_rewrites_only_affected_bucket(spark, tmp_path):
    store = Store(spark, str(tmp_path), SCHEMAS, bucket_bytes=4000)
    version = store.latest().commit({"a": spark.range(0, 4000, 1, 1)})
    for new_id in range(4000, 4004):
        previous_version = version
        new_df = spark.range(new_id, new_id + 1)
        pruned_version = version.touching(new_df, ["id"], ["a"])
        version = pruned_version.commit({"a": pruned_version.read("a").union(new_df)})

    assert ids(version, "a") == list(range(4004))
    assert len(version.parts["a"]) >= 4
    assert len(set(version.parts["a"]) - set(previous_version.parts["a"])) == 1
    unused = store.unused_folders(keep_versions=1)
    assert unused
    assert not any(
        folder.split("/")[-1] in file
        for folder in unused
        for file in version.read("a").inputFiles()
    )


def test_scratch_folders_are_under_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: "file:/shared/place/")
    assert scratch.new_folder(spark, "job").startswith("file:/shared/place/job-")


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)
