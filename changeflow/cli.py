"""Change-data-capture and ELT jobs for Apache Spark, one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from changeflow import commands
from changeflow.model import LoadRefused, UnknownTable
from changeflow.operators.sheets import CellRange
from changeflow.plans.validating import ValidationFailed
from changeflow.runtime import apply_required_settings, scratch_scope, session_builder

logger = logging.getLogger(__name__)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def days(text: str) -> timedelta:
    return timedelta(days=float(text))


def json_file(path: str) -> dict:
    return json.loads(Path(path).read_text())


COMMANDS = (
    commands.capture,
    commands.ingest,
    commands.roll,
    commands.follow,
    commands.monitor,
    commands.merge,
    commands.validate,
    commands.daily,
    commands.bootstrap,
    commands.replicate,
    commands.replicate_files,
    commands.replicate_frames,
    commands.migrate,
    commands.load_sheets,
    commands.load_csv,
    commands.export_csv,
    commands.compact,
    commands.consolidate,
    commands.unused,
    commands.check_registry,
)

# A command's options are derived from its parameter names; those without a default are required.
CLI_OPTIONS = {
    "archive": {"help": "folder to move landed files to"},
    "as_of": {
        "type": instant,
        "help": "the instant that copies reflect; a database gives its own",
    },
    "catalog": {"help": "Parquet dump of the source databases' columns"},
    "cell_range": {
        "flag": "--range",
        "type": CellRange.parse,
        "help": "cells, like A2:J1000",
    },
    "cluster_by": {"nargs": "+", "help": "columns to sort each file by"},
    "column_types": {
        "type": json_file,
        "help": 'JSON file like {"tags": "ARRAY<STRING>"}',
    },
    "copied_at": {"type": instant, "help": "the instant that the copy reflects"},
    "cutoff": {
        "type": instant,
        "help": "apply the changes committed up to this instant",
    },
    "database": {"help": "source database, as named in the registry"},
    "databases": {"nargs": "+", "help": "source databases, as named in the registry"},
    "day_column": {"help": "date or timestamp column to partition by"},
    "every": {"type": seconds, "help": "keep running, a batch this many seconds apart"},
    "file_format": {"choices": ["parquet", "json"], "help": "format of the input"},
    "file_silence": {
        "type": seconds,
        "help": "seconds without a change file that earn a warning",
    },
    "frame_silence": {
        "type": seconds,
        "help": "seconds without a frame that earn a warning",
    },
    "frames": {"help": "folder of Parquet files with replication frames"},
    "horizon": {
        "type": instant,
        "help": "the earliest instant whose state is still needed",
    },
    "input_path": {"flag": "--input", "help": "folder to read"},
    "keys": {"flag": "--key", "nargs": "+", "help": "primary key columns"},
    "log": {
        "help": "a warehouse log, or any folder of Parquet files with typed changes"
    },
    "lookback": {"type": days, "help": "days before the last cutoff to read again"},
    "max_bytes": {"type": int, "help": "about how much input to take per batch"},
    "max_files": {"type": int, "help": "how many input files to take per batch"},
    "max_records": {"type": int, "help": "records per file"},
    "mode": {
        "choices": ["overwrite", "append", "replace"],
        "help": "replace allows a new schema",
    },
    "now": {"type": instant, "help": "warn up to this instant, instead of the present"},
    "output": {"help": "folder to write"},
    "progress": {"help": "folder in which a stream records how far it got"},
    "registry": {"help": "Parquet table of the tables set up for merging"},
    "run_time": {"type": instant, "help": "the instant that the source tables reflect"},
    "schema": {"help": "columns and types, like 'id bigint, name string'"},
    "settling_time": {
        "type": seconds,
        "help": "seconds to wait for a live source's changes",
    },
    "sheets": {"nargs": "+", "help": "sheets to load, by default all"},
    "source": {
        "help": "JDBC URL, where {database} is filled in, or folder of Parquet copies"
    },
    "source_options": {
        "type": json_file,
        "help": "JSON file with JDBC credentials and options",
    },
    "table": {"help": "source table, as database.schema.table"},
    "target": {"help": "folder of the stored table"},
    "warehouse": {"help": "folder that holds the logs, main tables and reports"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="changeflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 1 for a rejected load, a missing table or a failed validation."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = apply_required_settings(
        spark or session_builder(f"changeflow {command.__name__}").getOrCreate()
    )
    try:
        with scratch_scope(spark):
            command(spark, **options)
    except (LoadRefused, UnknownTable, ValidationFailed) as error:
        logger.error("%s", error)
        return 1
    return 0


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        settings = dict(CLI_OPTIONS[name])
        flag = settings.pop("flag", f"--{name.replace('_', '-')}")
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            flag, dest=name, required=is_required, default=argparse.SUPPRESS, **settings
        )
