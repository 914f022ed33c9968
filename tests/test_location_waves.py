"""Tests for scanning an unmirrored table in batches with a bounded number of files."""

from lakemirror import (
    ReadOptions,
    TableDefinition,
    fields,
    scan_location_in_waves,
    scan_table,
)
from tests.support.rows import assert_rows


def test_batched_scan_matches_full_scan_and_respects_file_limit(spark, tmp_path):
    for n in range(7):
        (tmp_path / f"day={n % 2}" / f"[{n}]").mkdir(parents=True)
        (tmp_path / f"day={n % 2}" / f"[{n}]" / "f").write_text(f"{n}\n{n}\n")
    (tmp_path / "_SUCCESS").write_text("9\n")
    table = TableDefinition(str(tmp_path), "CSV", fields(n="int"), fields(day="int"))
    file_counts = []

    def record_file_count(batch_df):
        file_counts.append(len(batch_df.inputFiles()))
        return batch_df

    result_df = scan_location_in_waves(
        spark, table, record_file_count, ReadOptions(files_per_scan=3)
    )
    assert_rows(result_df, scan_table(spark, table))
    assert (result_df.count(), file_counts) == (14, [3, 3, 1])


def test_location_without_files_returns_no_rows(spark, tmp_path):
    table = TableDefinition(str(tmp_path / "absent"), "PARQUET", fields(n="int"))
    result_df = scan_location_in_waves(spark, table, lambda df: df)
    assert (result_df.columns, result_df.count()) == (["n"], 0)
