"""Command-line interface with one subcommand per job and options derived from its signature."""

from __future__ import annotations

import inspect
import json
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame

from visitloom.clock import Clock, LiveClock
from visitloom.jobs import COMMANDS
from visitloom.rules import STANDARD_RULES, Rules
from visitloom.session import create_session
from visitloom.sources import SchemaError, Warehouse
from visitloom.sources.schemas import SCHEMAS
from visitloom.sources.spelling import with_normalized_labels
from visitloom.storage import SettingsChanged
from visitloom.streaming.runner import StreamOptions

_ARG_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    job = COMMANDS[args.job]
    job_kwargs = _build_job_kwargs(job, args)
    spark = create_session(f"visitloom {args.job}")
    tables = Warehouse(spark, args.source, **dict(args.table))
    if args.any_case:
        tables = with_normalized_labels(tables, job_kwargs.get("rules", STANDARD_RULES))
    try:
        result_df = job(spark, tables, **job_kwargs)
    except (SchemaError, SettingsChanged) as error:
        raise SystemExit(f"visitloom: {error}") from error
    if args.output:
        result_df.write.save(args.output, format=args.format, header=True)
    else:
        result_df.show(args.show, truncate=60)
    if args.fail_on and not result_df.filter(args.fail_on).isEmpty():
        raise SystemExit(f"visitloom: {args.job} has rows where {args.fail_on}")


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = ArgumentParser(
        prog="visitloom", description="Outpatient analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_common_options(subparser)
        _add_job_options(subparser, job)
    return parser


def _add_common_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--source",
        metavar="FOLDER",
        help="folder that holds <table>.parquet for each source",
    )
    add(
        "--table",
        metavar="NAME=LOCATION",
        type=_parse_table_location,
        action="append",
        default=[],
        help="a source's own Parquet path, or table:<catalog name>; can be repeated",
    )
    add(
        "--any-case",
        action="store_true",
        help="ignore case and trailing spaces in labels",
    )
    add("--output", metavar="FOLDER", help="new folder to write the result to")
    add("--format", default="parquet", help="format of --output (default: parquet)")
    add(
        "--fail-on",
        metavar="SQL",
        help="end with an error if any result row meets the condition",
    )
    add(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="how many rows to show (default: 20)",
    )


def _add_job_options(parser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    add = parser.add_argument
    hints = get_type_hints(job)
    for name, parameter in _get_job_parameters(job).items():
        flag = f"--{name.replace('_', '-')}"
        if name == "clock":
            is_streaming = "pace" in hints
            help_text = (
                "must be the same on every run" if is_streaming else "default: now"
            )
            add(
                "--as-of",
                type=datetime.fromisoformat,
                required=is_streaming,
                help=help_text,
            )
            add(
                "--lookback-months",
                type=int,
                default=Clock.lookback_months,
                help="default: 36",
            )
            add(
                "--future-bookings-only",
                action="store_true",
                help="ignore bookings in the past",
            )
        elif name == "since":
            add(
                flag,
                metavar="TIME",
                type=datetime.fromisoformat,
                help="as-of time of the base",
            )
        elif name == "rules":
            add(
                flag,
                metavar="FILE",
                type=_load_rules,
                default=STANDARD_RULES,
                help="JSON overrides",
            )
        elif name == "pace":
            add(
                "--files-per-batch",
                type=int,
                default=StreamOptions.files_per_batch,
                help="default: 1000",
            )
            add(
                "--interval",
                help="keep running and look for files this often, e.g. '5 minutes'",
            )
        elif name == "target":
            add(
                flag,
                metavar="FOLDER",
                required=True,
                help="folder of the stored tables",
            )
        elif hints[name] is bool:
            add(flag, action="store_true")
        else:
            arg_type = (get_args(hints[name]) or [hints[name]])[0]
            nargs = "+" if isinstance(parameter.default, tuple) else None
            help_text = (
                None if parameter.default is None else f"default: {parameter.default}"
            )
            add(
                flag,
                type=_ARG_PARSERS[arg_type],
                nargs=nargs,
                default=parameter.default,
                help=help_text,
            )


def _build_job_kwargs(job: Callable[..., DataFrame], args: Namespace) -> dict[str, Any]:
    kwargs = {name: getattr(args, name, None) for name in _get_job_parameters(job)}
    if "clock" in kwargs:
        as_of = args.as_of or datetime.now()
        is_live = (
            args.as_of is None and _get_job_parameters(job)["clock"].default is None
        )
        clock_cls = LiveClock if is_live else Clock
        kwargs["clock"] = clock_cls(
            as_of, args.lookback_months, args.future_bookings_only
        )
    if kwargs.get("since"):
        kwargs["since"] = replace(kwargs["clock"], as_of=args.since)
    if "pace" in kwargs:
        kwargs["pace"] = StreamOptions(args.files_per_batch, args.interval)
    return kwargs


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameters[name] for name in parameters if name not in ("spark", "source")
    }


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in SCHEMAS or not location:
        raise ArgumentTypeError(
            f"expected NAME=LOCATION, with a NAME among {', '.join(SCHEMAS)}"
        )
    return name, location


def _load_rules(path: str) -> Rules:
    try:
        return Rules(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error
