"""Command-line interface: ``python -m rollbook JOB --sources FOLDER --target FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from numbers import Number
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rollbook.catalog import Job, discover_jobs
from rollbook.errors import RollbookError
from rollbook.functions.text import EXACT, IGNORE_CASE, with_collation
from rollbook.session import build_session
from rollbook.settings import DEFAULTS, FIRST_TERM, Programs, Settings
from rollbook.sources.database import DatabaseTable
from rollbook.sources.inputs import CatalogTable, Location, get_input_locations
from rollbook.sources.sqlite import SCHEME, SqliteTable
from rollbook.sources.tables import VersionedTable

log = logging.getLogger("rollbook")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on a ``RollbookError``."""
    args = _build_parser(discover_jobs()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = _run_job(args, spark or build_session())
    except RollbookError as error:
        log.error("%s", error)
        return 1
    if args.show:
        result_df.show(args.show)
    return 0


def run_command(argv: Sequence[str], spark: SparkSession) -> DataFrame:
    """Run a CLI command in an existing session (e.g. from a scheduler) and return its result."""
    return _run_job(_build_parser(discover_jobs()).parse_args(argv), spark)


def _run_job(args: argparse.Namespace, spark: SparkSession) -> DataFrame:
    job = discover_jobs()[args.job]
    options = {name: getattr(args, name) for name in _get_job_options(job)}
    log.info("running %s with run time %s", args.job, args.run_time.isoformat())
    result_df = job(
        spark, _locations(args), args.target, _build_settings(args), **options
    )
    result_df = with_collation(result_df, EXACT)
    if not args.save_as:
        return result_df
    table = VersionedTable(spark, f"{args.target}/{args.save_as}")
    return table.read(table.replace(result_df))


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add = common_parser.add_argument
    add("--sources", help="folder that holds <table>.parquet for each input")
    add(
        "--locations",
        type=_load_json_arg,
        default={},
        help="JSON that places inputs, as in databases",
    )
    add("--target", required=True, help="folder of the tables that jobs write")
    add(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    add("--strict", action="store_true", help="stop on a figure that cannot be written")
    add(
        "--ignore-case",
        action="store_true",
        help="ignore case and trailing spaces in text",
    )
    add(
        "--attribute-group",
        default=DEFAULTS.attribute_group,
        help="the group to maintain",
    )
    add(
        "--mapping",
        type=_load_json_arg,
        default={},
        help="JSON that maps letter fields to attribute ids",
    )
    add(
        "--current-term",
        default=FIRST_TERM,
        help="the term given to students who have none",
    )
    add(
        "--programs",
        nargs="+",
        default=DEFAULTS.programs.names,
        help="programs to show as one",
    )
    add(
        "--merged-program",
        default=DEFAULTS.programs.merged_name,
        help="the name they then get",
    )
    add("--trigger-interval", help="keep a stream running, for example '5 minutes'")
    add(
        "--save-as",
        metavar="TABLE",
        help="also publish the result as this table of the target",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print this many rows of the result",
    )

    parser = argparse.ArgumentParser(prog="rollbook")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        for option, default in _get_job_options(job).items():
            _add_option(job_parser, f"--{option.replace('_', '-')}", default)
    return parser


def _get_job_options(job: Job) -> dict[str, Any]:
    """Return the job's keyword-only options that the CLI can parse, with their defaults."""
    defaults = inspect.getfullargspec(job).kwonlydefaults or {}
    return {name: default for name, default in defaults.items() if _reader(default)}


def _add_option(parser: argparse.ArgumentParser, flag: str, default: Any) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": _reader(default),
            "nargs": "+" if isinstance(default, tuple) else None,
        }
    parser.add_argument(flag, default=default, help=f"default: {default}", **kwargs)


def _reader(default: Any) -> Callable[[str], Any] | None:
    if isinstance(default, tuple):
        return _reader(default[0])
    if isinstance(default, date | time):
        return type(default).fromisoformat
    return type(default) if isinstance(default, Number | str) else None


def _build_settings(args: argparse.Namespace) -> Settings:
    settings = Settings(
        run_time=args.run_time,
        strict=args.strict,
        collation=IGNORE_CASE if args.ignore_case else EXACT,
        attribute_group=args.attribute_group,
        programs=Programs(tuple(args.programs), args.merged_program),
        trigger_interval=args.trigger_interval,
    )
    return settings.in_term(args.current_term).with_attribute_ids(args.mapping)


def _load_json_arg(argument: str) -> dict[str, Any]:
    """Load a JSON object from an inline string or a file path."""
    try:
        return json.loads(
            argument if argument.startswith("{") else Path(argument).read_text()
        )
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _locations(args: argparse.Namespace) -> dict[str, Location]:
    locations = get_input_locations(args.sources) if args.sources else {}
    for name, location in args.locations.items():
        if isinstance(location, dict) and location.get("url", "").startswith(SCHEME):
            location = SqliteTable(**location)
        elif isinstance(location, dict):
            location = (
                DatabaseTable(**location)
                if "url" in location
                else CatalogTable(**location)
            )
        locations[name] = location
    return locations
