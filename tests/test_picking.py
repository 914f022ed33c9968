"""Tests for filtering stored rows by their position in the source files."""

import pytest

from lakemirror.operators import picking
from lakemirror.storage.scratch import empty_dataframe, write_table
from tests.support.rows import assert_rows


@pytest.mark.parametrize("max_blocks", [0, 100])
def test_filter_by_position_returns_exactly_the_selected_rows(
    spark, tmp_path, monkeypatch, max_blocks
):
    monkeypatch.setattr(picking, "_MAX_BROADCAST_BLOCKS", max_blocks)
    df = picking.with_row_position(
        write_table(spark.range(0, 140_000, 1, 2), str(tmp_path / "rows"))
    )
    selected_df = df.filter("hash(id) % 11 = 0 or id between 32750 and 32790")
    assert_rows(
        picking.filter_by_position(df.filter("id > 5"), selected_df.union(selected_df)),
        selected_df.filter("id > 5").select("id"),
    )


def test_filter_by_position_returns_no_rows_for_table_without_files(spark):
    df = picking.with_row_position(empty_dataframe(spark, "id bigint"))
    assert picking.filter_by_position(df, df).collect() == []
