"""Test distributed file listing on the executors."""

import os
from datetime import datetime

import pytest

from lakemirror import list_storage, walk_storage
from lakemirror.sources import listing
from lakemirror.storage.filesystem import DIRECT_SCHEMES_SETTING
from tests.support.rows import assert_rows, table

DATA_FILES = ["t/f", "t/a/b/c/d/f", "t/_hidden/.deep/f", "t/x:y/%3A+ é", "v*/[1]/f"]
OTHER_FILES = ["t/_SUCCESS", "t/.f.crc", "t2/f", "T/f", "vv/1/f", "file"]
# This time falls in New York's daylight saving time gap.
MODIFIED = datetime(2025, 3, 9, 2, 30, 0, 5000)
EPOCH_NANOS = 1_741_487_400_005_000_000


@pytest.fixture
def root(tmp_path):
    for rel_path in [*DATA_FILES, *OTHER_FILES, "t/empty"]:
        path = tmp_path / "lake" / rel_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("" if rel_path == "t/empty" else "12")
        os.utime(path, ns=(EPOCH_NANOS, EPOCH_NANOS))
    return tmp_path / "lake"


@pytest.mark.parametrize(
    ("seconds", "schemes"), [(0, "file"), (60, "file"), (60, "none")]
)
def test_lists_each_data_file_once_across_overlapping_locations(
    spark, root, monkeypatch, configure, seconds, schemes
):
    monkeypatch.setattr(listing, "DESCENT_SECONDS", seconds)
    configure({DIRECT_SCHEMES_SETTING: schemes})
    rel_paths = ["t", "t//", "t/a/b", "v*/[1]", "absent", "file", "file/below"]
    locations_df = spark.createDataFrame(
        [(None,), *((f"file://{root}/{rel_path}",) for rel_path in rel_paths)],
        "location string",
    )
    assert_rows(
        walk_storage(locations_df),
        [(f"file://{root}/{rel_path}", 2, MODIFIED) for rel_path in DATA_FILES],
    )


def test_listing_reads_executor_output_instead_of_data_files(spark, root):
    listing_df = list_storage(spark, f"{root}/t/")
    assert listing_df.count() == 4
    assert not any(str(root) in url for url in listing_df.inputFiles())
