"""Command-line interface: ``python -m clickledger JOB --data-dir FOLDER [options]``.

Each job's options are generated from its function's keyword arguments. On any error the process
exits with a non-zero status.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.catalog import Job, jobs
from clickledger.session import build_session


class _KeyValueAction(argparse.Action):
    """Collect ``KEY=VALUE`` arguments into a dict."""

    def __call__(self, parser, namespace, pairs, option_string=None):
        setattr(namespace, self.dest, dict(pairs))


def _build_key_value_settings(value_type: type) -> dict[str, object]:
    def pair(text: str) -> tuple[str, object]:
        key, value = text.split("=", 1)
        return key, value_type(value)

    return {
        "type": pair,
        "action": _KeyValueAction,
        "nargs": "*",
        "metavar": "KEY=VALUE",
    }


_DATE_ARGUMENT_SETTINGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENT_SETTINGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    date: _DATE_ARGUMENT_SETTINGS,
    date | None: _DATE_ARGUMENT_SETTINGS,
    Sequence[date]: {**_DATE_ARGUMENT_SETTINGS, "nargs": "+"},
    Mapping[str, int]: _build_key_value_settings(int),
    Mapping[str, str]: _build_key_value_settings(str),
    Mapping[str, str] | None: _build_key_value_settings(str),
}

_OPTION_HELP = {
    "data_dir": "the folder with the input tables",
    "warehouse_dir": "the folder with the stored tables; without it, nothing is kept",
    "run_date": "the day of the run; the last finished day is the one before",
    "run_dates": "the days of the runs to make up for",
    "days": "the lookback in days",
    "first_day": "the first day to take",
    "last_day": "the last day to take",
    "paid_since": "the earliest payment day to repair",
    "strict": "fail on a broken id instead of reading it as null",
    "stage": "the staging table to read",
    "url": "the JDBC address of the database",
    "table": "the database table to append to",
    "tables": "the feeds to load with their table names, such as slot=slots; by default all",
    "currencies": "the currencies to convert with their rate ids (default: USD=3)",
    "app_regions": "countries that belong to another app region than usual, such as IRL=UK",
    "new_currencies": "further currencies to convert, with their rate ids",
    "new_app_regions": "countries to move to another app region",
    "level_days": "how many of the last days give a campaign's level",
    "pattern_days": "how many of the last days give the weekday pattern",
    "adgroup_dir": "where the ad-group CSV files land",
    "slot_dir": "where the slot CSV files land",
    "quality_dir": "where the quality CSV files land",
    "held_out_days": "how many of the last days the forecast may not learn from",
    "include_undecided": "also score the signups whose outcome is still open",
    "landing_dir": "where streamed files land, if not in the data folder",
    "files_per_batch": "the most files that one batch takes of a table",
    "every": "keep running at this interval, such as '5 minutes'",
}

# Scheduled runs must pass their run date explicitly, even if the function has a default.
_ALWAYS_REQUIRED = ("run_date", "run_dates")


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "spark"]


def _has_default_factory(function: Callable, name: str) -> bool:
    return is_dataclass(function) and not hasattr(function, name)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for option in _get_cli_parameters(function):
        if is_dataclass(option.annotation):
            _add_options(parser, option.annotation)
            continue
        settings = dict(
            _ARGUMENT_SETTINGS_BY_TYPE.get(option.annotation, {}),
            help=_OPTION_HELP.get(option.name, ""),
        )
        if option.default is option.empty or option.name in _ALWAYS_REQUIRED:
            settings["required"] = True
        elif option.default and not _has_default_factory(function, option.name):
            settings["default"] = option.default
            settings["help"] += " (default: %(default)s)"
        parser.add_argument("--" + option.name.replace("_", "-"), **settings)


def _collect_kwargs(function: Callable, args: argparse.Namespace) -> dict[str, object]:
    kwargs = {
        option.name: (
            option.annotation(**_collect_kwargs(option.annotation, args))
            if is_dataclass(option.annotation)
            else getattr(args, option.name)
        )
        for option in _get_cli_parameters(function)
    }
    return {name: value for name, value in kwargs.items() if value is not None}


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the paid-search jobs."""
    parser = argparse.ArgumentParser(
        prog="clickledger", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (offered or jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--output", help="a new folder to write the result to as Parquet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    result = args.function(spark, **_collect_kwargs(args.function, args))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return result


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Parse the command line and run one job in its own Spark session."""
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run(spark, args)
