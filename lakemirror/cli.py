"""CLI with one subcommand per job, subcommands for mirrored tables, and ``unused`` for old store versions."""

from __future__ import annotations

import argparse
import inspect
import tomllib
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakemirror.jobs import (
    catalog,
    changes,
    ddl,
    drift,
    ingest,
    maintenance,
    records,
    storage,
    streams,
    sync,
)
from lakemirror.mirror import Mirror
from lakemirror.operators.maintenance import touch_table
from lakemirror.session import session_builder
from lakemirror.settings import STANDARD, Settings
from lakemirror.sources.external import filter_by_table, read_table
from lakemirror.sources.integrity import damaged_files
from lakemirror.sources.listing import list_storage
from lakemirror.sources.quarantine import RecordQuarantine
from lakemirror.sources.sql import find_table, query_mirror
from lakemirror.storage.store import Store
from lakemirror.version import VERSION_LABEL

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingest,
        sync,
        streams,
        maintenance,
        ddl,
        catalog,
        drift,
        changes,
        storage,
        records,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def _settings_file(path: str) -> Settings:
    try:
        return Settings(**tomllib.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


# CLI options, keyed by the name of the job parameter they set.
_OPTIONS = {
    "out_dir": {"metavar": "FOLDER", "help": "where the job keeps what it stores"},
    "as_of_seq": {
        "metavar": "SEQ",
        "type": int,
        "help": "the last event that the export reflects",
    },
    "earlier_dir": {
        "metavar": "FOLDER",
        "help": "an export from before the log begins",
    },
    "mirror_dir": {"metavar": "FOLDER", "help": "the mirror that the log is for"},
    "settings": {
        "metavar": "FILE",
        "type": _settings_file,
        "help": "TOML file with the fields of Settings",
    },
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "db": {"help": "the table's database"},
    "tbl": {"help": "the table's name"},
    "where": {"metavar": "SQL", "help": "a condition on the partition columns"},
    "database": {
        "metavar": "DB",
        "help": "the database of the tables that are named without one",
    },
}


def _read(
    spark: SparkSession,
    mirror_dir: str,
    db: str,
    tbl: str,
    where: str | None = None,
    settings: Settings = STANDARD,
) -> DataFrame:
    """Read a mirrored table from its registered files."""
    return read_table(Mirror.open(spark, mirror_dir, settings), db, tbl, where)


def _sql(
    spark: SparkSession,
    mirror_dir: str,
    statement: str,
    database: str | None = None,
    settings: Settings = STANDARD,
) -> DataFrame:
    """Run a SQL query over mirrored tables, referenced as db.tbl (case-insensitive)."""
    return query_mirror(
        Mirror.open(spark, mirror_dir, settings), statement, database=database
    )


def _touch(
    spark: SparkSession, mirror_dir: str, name: str, settings: Settings = STANDARD
) -> DataFrame:
    """Refresh an unpartitioned table from storage and list its registered files."""
    mirror = Mirror.open(spark, mirror_dir, settings)
    table = find_table(mirror, name)
    if table.partition_keys:
        raise ValueError(f"{name} has partitions, each of which is touched on its own")
    refreshed = touch_table(
        mirror, table.db, table.tbl, list_storage(spark, table.location)
    ).publish()
    return filter_by_table(refreshed.files, table.db, table.tbl)


def _quarantine(spark: SparkSession, mirror_dir: str, out_dir: str) -> DataFrame:
    """Ingest new files from all mirrored text tables, store records as accepted or rejected, and report counts."""
    mirror = Mirror.open(spark, mirror_dir)
    quarantine = RecordQuarantine(spark, out_dir)
    quarantine.read_files(mirror.tables, mirror.files)
    return quarantine.summary()


def _verify(spark: SparkSession, mirror_dir: str) -> DataFrame:
    """List the registered Parquet, ORC and Avro files that are missing, incomplete or in the wrong format."""
    mirror = Mirror.open(spark, mirror_dir)
    return damaged_files(mirror.tables, mirror.files)


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]], summary: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakemirror", description=summary)
    parser.add_argument("--version", action="version", version=VERSION_LABEL)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name)
            elif parameter.name in _OPTIONS:
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag, default=argparse.SUPPRESS, **_OPTIONS[parameter.name]
                )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result there instead of showing its top",
        )
        command.set_defaults(run=_run_job, job=job)

    unused_command = subparsers.add_parser(
        "unused",
        help="List the folders of a store that its newest versions don't read.",
    )
    unused_command.add_argument("folder")
    unused_command.add_argument("--keep-versions", type=int, default=10, metavar="N")
    unused_command.set_defaults(run=_list_unused)
    return parser


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    save: str | None,
    **arguments: object,
) -> None:
    result = job(spark, **arguments)
    if save:
        result.write.parquet(save)
    else:
        result.show(truncate=80)


def _list_unused(spark: SparkSession, folder: str, keep_versions: int) -> None:
    for path in Store(spark, folder, {}).unused_folders(keep_versions):
        print(path)


def run_command(
    jobs: Mapping[str, Callable[..., DataFrame]],
    summary: str,
    argv: Sequence[str] | None = None,
) -> None:
    """Parse the command line and run the selected job from ``jobs`` with the parsed arguments."""
    arguments = vars(_build_parser(jobs, summary).parse_args(argv))
    handler = arguments.pop("run")
    handler(
        SparkSession.getActiveSession() or session_builder("lakemirror").getOrCreate(),
        **arguments,
    )


def main(argv: Sequence[str] | None = None) -> None:
    mirror_commands = {
        "read": _read,
        "sql": _sql,
        "touch": _touch,
        "quarantine": _quarantine,
        "verify": _verify,
    }
    run_command(
        JOBS | mirror_commands, "Mirror a data lake's catalog with Spark.", argv
    )
