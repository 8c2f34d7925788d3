"""Command-line interface. Each job is a subcommand, with its function parameters as options."""

from __future__ import annotations

import inspect
import logging
import re
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from ledgerwatch.catalog import JOBS
from ledgerwatch.model import DIMENSIONS, Dimension
from ledgerwatch.operators.timeline import DaySpan
from ledgerwatch.session import build_session

OPTION_HELP = {
    "data_dir": "the warehouse, or folder of exported tables, to read",
    "target_dir": "the warehouse to write; a job that is given none makes a trial run",
    "warehouse_dir": "the warehouse to work on",
    "cold_dir": "the cold storage that belongs to the warehouse",
    "source": "a JDBC address, or a folder with the exported source tables",
    "inbox_dir": "the folder in which delivered files wait",
    "archive_dir": "where files go once they are loaded, on the inbox's file system",
    "arrivals": "the folder under which the stream's Parquet files arrive",
    "sheets": "the folder under which blacklist rows arrive as Parquet files",
    "every": "keep running and look for input at this interval, such as 5m",
    "ranges": "days such as 2024-03-01, or ranges such as 2024-03-01..2024-03-09",
}
DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def _parse_duration(text: str) -> timedelta:
    if not (match := re.fullmatch("([0-9]+)([smhd])", text)):
        raise ArgumentTypeError(
            f"{text!r} is not a duration such as 30s, 20m, 1h or 14d"
        )
    return timedelta(**{DURATION_UNITS[match[2]]: int(match[1])})


def _parse_dimension(text: str) -> Dimension:
    by_name = {dimension.name: dimension for dimension in DIMENSIONS}
    if text not in by_name:
        raise ArgumentTypeError(f"{text!r} is none of {', '.join(by_name)}")
    return by_name[text]


def _parse_day_span(text: str) -> DaySpan:
    first, _, last = text.partition("..")
    try:
        return DaySpan(date.fromisoformat(first), date.fromisoformat(last or first))
    except ValueError as error:
        raise ArgumentTypeError(
            f"{text!r} is not a day or a range FIRST..LAST"
        ) from error


PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    timedelta: _parse_duration,
    Dimension: _parse_dimension,
    DaySpan: _parse_day_span,
}


def _add_option(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter.

    Business dates never have a default, so that a scheduled run cannot use a stale date.
    """
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    is_sequence = get_origin(parameter.annotation) is Sequence
    default = parameter.default
    required = default is parameter.empty or (
        arg_type in (date, DaySpan) and default is not None
    )
    label = default.name if isinstance(default, Dimension) else default
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=PARSERS[arg_type],
        nargs="+" if is_sequence else None,
        required=required,
        default=default,
        help=(
            f"default: {label}"
            if default and not required
            else OPTION_HELP.get(parameter.name)
        ),
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ledgerwatch", description="Run a job on a card warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.partition("\n")[0],
            description=docstring,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the whole result to this new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, and write its result as Parquet or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerwatch").setLevel(logging.INFO)
    result = job(spark or build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
