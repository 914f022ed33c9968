"""Prebuilt jobs that run on a directory of exported tables (see :class:`~lakemirror.sources.export.Export`).

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``out_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with
equivalent DuckDB SQL queries, which the tests use to compute the expected results.
"""
