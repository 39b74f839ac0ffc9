"""Command-line interface with one subcommand per job, so any scheduler can orchestrate them."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from trendstar import commands
from trendstar.errors import TrendstarError
from trendstar.jobs.compact import ROWS_PER_FILE
from trendstar.session import start_session
from trendstar.streaming.summaries import NUM_BUCKETS, PERIOD_START_TEMPLATES, SUMMARIES

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    if args.command == "queries":
        for name, query in commands.discover_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(start_session(f"trendstar {args.command}", dict(args.conf)), args)
    except TrendstarError as error:
        log.error("%s", error)
        return 1
    return 0


def _parse_key_value(setting: str) -> tuple[str, str]:
    key, separator, value = setting.partition("=")
    if not separator:
        # Omit the input from the error message because it may contain a password.
        raise argparse.ArgumentTypeError("settings are written KEY=VALUE")
    return key.strip(), value.lstrip()


def _read_properties_file(path: str) -> dict[str, str]:
    try:
        lines = Path(path).read_text(encoding="utf-8").splitlines()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return dict(
        _parse_key_value(line) for line in lines if line.strip() and line[0] != "#"
    )


def _required_option(help_text: str) -> dict:
    return {"required": True, "help": help_text}


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


OPTIONS = {
    "--conf": {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting, such as the object store's or the metastore's address",
    },
    "--landing": _required_option(
        "the folder that has a folder of deliveries for each region"
    ),
    "--region": {
        "action": "append",
        "help": "only this region; may be given several times",
    },
    "--table": {
        "default": "cleaned_videos",
        "help": "the cleaned table's name in the catalog",
    },
    "--location": {
        "help": "the cleaned table's folder, unless the catalog knows it already"
    },
    "--by-header": _flag_option(
        "take fields by each file's header, and refuse files that lack one"
    ),
    "--rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "the most rows in a file",
    },
    "--is-deduped": _flag_option(
        "the target has no repeated rows, as after a merge; skip the search"
    ),
    "--checkpoint": _required_option(
        "the folder in which the stream keeps its progress"
    ),
    "--every": {
        "help": "keep running, and look for files this often, such as '10 minutes'"
    },
    "--folder": _required_option("the folder whose content the result replaces"),
    "--summary": {
        **_required_option("which summary to keep"),
        "choices": list(SUMMARIES),
    },
    "--period": {
        "choices": list(PERIOD_START_TEMPLATES),
        "default": "month",
        "help": "what the summary is partitioned by, and so the least that a batch rewrites",
    },
    "--buckets": {
        "type": int,
        "default": NUM_BUCKETS,
        "help": "hash partitions within each period",
    },
    "--releases": _required_option("the folder that holds the star's releases"),
    "--number": {**_required_option("the release's number"), "type": int},
    "--channel": _required_option("the channel's exact title"),
    "--into": {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "metavar": "FOLDER=TABLE",
        "help": "load only this folder, into this table; may be given several times",
    },
    "--star": _required_option("the folder that holds the star's six CSV folders"),
    "--by-title": _flag_option(
        "each title of a renamed video keeps only its own days and peaks"
    ),
    "--jdbc-url": _required_option("the warehouse's address"),
    "--jdbc-properties": {
        "type": _read_properties_file,
        "default": {},
        "metavar": "FILE",
        "help": "a local file with Spark's JDBC options, such as user and password, as KEY=VALUE",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "the most writers to one table",
    },
    "--allow-faults": _flag_option(
        "load tables with nulls or repeated keys, without constraints"
    ),
    "--journal": _required_option("the folder that records what this run has done"),
    "--regions-per-pass": {
        "type": int,
        "help": "record progress after so many regions",
    },
    "--dataset": _required_option(
        "the folder that holds each stage's rows as a Parquet table"
    ),
    "--database": {
        "default": "default",
        "help": "the catalog database of the star's tables",
    },
    "--since": {"type": date.fromisoformat, "help": "the first trending date to merge"},
    "--output": {
        "help": "a new folder for the result as Parquet; else its first rows are shown"
    },
}

_TABLE_OPTIONS = ("--table", "--location")
_LANDING_OPTIONS = ("--landing", "--region", "--by-header")
_LAKE_OPTIONS = ("--dataset", "--database")
_STREAM_OPTIONS = ("--checkpoint", "--every")
_WAREHOUSE_OPTIONS = ("--jdbc-url", "--jdbc-properties", "--connections")

# Maps each command name to its handler, followed by its options.
COMMANDS = {
    "clean": (commands.run_clean, *_LANDING_OPTIONS, *_TABLE_OPTIONS),
    "merge": (commands.run_merge, *_LANDING_OPTIONS, *_TABLE_OPTIONS, "--is-deduped"),
    "compact": (commands.run_compact, *_TABLE_OPTIONS, "--rows-per-file"),
    "follow": (commands.run_follow, "--landing", *_TABLE_OPTIONS, *_STREAM_OPTIONS),
    "track": (
        commands.run_track,
        *_TABLE_OPTIONS,
        "--summary",
        "--folder",
        "--period",
        "--buckets",
        *_STREAM_OPTIONS,
    ),
    "quarantine": (commands.run_quarantine, *_LANDING_OPTIONS, "--folder"),
    "archive": (commands.run_archive, "--landing", "--by-header", "--dataset"),
    "export": (commands.run_export, *_TABLE_OPTIONS, "--folder"),
    "publish-csv": (commands.run_publish_csv, *_TABLE_OPTIONS, "--star", "--by-title"),
    "publish-warehouse": (
        commands.run_publish_warehouse,
        *_TABLE_OPTIONS,
        *_WAREHOUSE_OPTIONS,
        "--by-title",
    ),
    "load": (
        commands.run_load,
        "--star",
        *_WAREHOUSE_OPTIONS,
        "--allow-faults",
        "--into",
    ),
    "release": (commands.run_release, *_TABLE_OPTIONS, "--releases", "--by-title"),
    "roll-back": (commands.run_roll_back, "--releases", "--number"),
    "refresh": (
        commands.run_refresh,
        "--landing",
        "--by-header",
        *_TABLE_OPTIONS,
        "--star",
        *_WAREHOUSE_OPTIONS,
    ),
    "resume": (
        commands.run_resume,
        "--landing",
        *_TABLE_OPTIONS,
        "--star",
        "--journal",
        "--regions-per-pass",
    ),
    "merge-star": (
        commands.run_merge_star,
        *_TABLE_OPTIONS,
        *_LAKE_OPTIONS,
        "--since",
        "--is-deduped",
    ),
    "repair-star": (commands.run_repair_star, *_LAKE_OPTIONS, "--journal"),
    "purge": (
        commands.run_purge,
        "--channel",
        *_TABLE_OPTIONS,
        *_LAKE_OPTIONS,
        "--journal",
    ),
    "query": (commands.run_query, "--dataset", "--output"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trendstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, *options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--conf"):
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.choices["query"].add_argument(
        "name",
        choices=sorted(commands.discover_queries()),
        metavar="NAME",
        help="see queries",
    )
    subparsers.add_parser(
        "queries", help="List the queries, and what each one answers."
    )
    return parser
