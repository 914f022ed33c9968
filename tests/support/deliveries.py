"""A file stream source for tests that writes an exported table's rows as one Parquet file per batch."""

import pyarrow.parquet as pq

from lakemirror.sources.arrivals import file_stream
from lakemirror.sources.export import EXPORT_SCHEMAS
from tests.support.rows import arrow_table


class FileStreamSource:
    def __init__(self, spark, folder, name):
        self.spark = spark
        self.folder = folder
        self.name = name
        folder.mkdir()

    def add(self, *batches):
        for rows in batches:
            pq.write_table(
                arrow_table(self.name, rows),
                self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            )
        return self

    def stream(self):
        return (
            file_stream(self.spark, files_per_batch=1)
            .schema(EXPORT_SCHEMAS[self.name])
            .parquet(str(self.folder))
        )
