"""Tests for reading records from many small files."""

import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from lakemirror.sources.framing import read_records
from lakemirror.sources.record_texts import select_text_tables
from tests.support.rows import assert_rows, make_dataframe, table


def test_small_files_are_packed_into_tasks_without_mixing_records(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    n_cores = spark.sparkContext.defaultParallelism
    paths = [tmp_path / f"{n:05}" for n in range(10 * n_cores)]
    sizes = [path.write_text(f"{path.name}\n\nlast") for path in paths]
    files_df = spark.createDataFrame(
        pa.table({"path": list(map(str, paths)), "size": sizes})
    )
    syntax_df = select_text_tables(
        make_dataframe(spark, "catalog_tables", table())
    ).select("syntax")
    records = (
        read_records(files_df.crossJoin(syntax_df))
        .select("path", "offset", "body", spark_partition_id())
        .collect()
    )
    expected = [
        (str(path), *record)
        for path in paths
        for record in [(0, path.name), (7, "last")]
    ]
    assert_rows([row[:3] for row in records], expected)
    assert len({row[3] for row in records}) <= 4 * n_cores
