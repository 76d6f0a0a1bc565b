"""Command-line interface with one subcommand per query, job, landing step and stream.

Options are generated from each command's function signature, so the two stay in sync.
"""

import inspect
import json
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from muster import queries
from muster.jobs.delivery import deliver_to_folder
from muster.jobs.landing import (
    land_chat_export,
    land_databases,
    land_hand_kept_lists,
    pull_regions,
)
from muster.session import build_session
from muster.settings import Period, Thresholds
from muster.sources.external import DatabaseDump, Databases, DatabaseServer
from muster.sources.store import publish
from muster.streaming.activity import start_activity_spells, start_weekly_activity
from muster.streaming.milestones import start_milestone_awards
from muster.streaming.overdue import close_overdue_reports, start_overdue_reports
from muster.streaming.reports import start_report_ingest
from muster.streaming.roster import start_roster_upsert
from muster.streaming.runtime import Trigger

_COMMANDS: dict[str, Callable] = {
    function.__name__: function
    for function in (
        *(getattr(queries, name) for name in queries.__all__),
        close_overdue_reports,
        deliver_to_folder,
        land_chat_export,
        land_databases,
        land_hand_kept_lists,
        pull_regions,
        start_activity_spells,
        start_milestone_awards,
        start_overdue_reports,
        start_report_ingest,
        start_roster_upsert,
        start_weekly_activity,
    )
}


def period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split("..")))


def thresholds(text: str) -> Thresholds:
    pairs = (setting.split("=") for setting in text.split(","))
    return Thresholds(**{name: int(value) for name, value in pairs})


def moments(text: str) -> list[datetime]:
    return [datetime.fromisoformat(timestamp) for timestamp in text.split(",")]


def numbers(text: str) -> list[int]:
    return [int(number) for number in text.split(",")]


def renames(text: str) -> dict[str, str]:
    return dict(pair.split("=") for pair in text.split(","))


def databases(place: str) -> Databases:
    if not place.endswith(".json"):
        return DatabaseDump(place)
    return DatabaseServer(**json.loads(Path(place).read_text(encoding="utf-8")))


# Maps a type annotation to its (parser, metavar). Parameters of other types keep their defaults.
_OPTION_TYPES: dict[object, tuple[Callable[[str], object], str | None]] = {
    str: (str, None),
    str | None: (str, None),
    int: (int, "N"),
    int | None: (int, "N"),
    Sequence[int]: (numbers, "N,..."),
    Sequence[str] | None: (lambda text: text.split(","), "NAME,..."),
    Mapping[str, str] | None: (renames, "OURS=THEIRS,..."),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    Period: (period, "FIRST..LAST"),
    Thresholds: (
        thresholds,
        ",".join(f"{field.name}=N" for field in fields(Thresholds)),
    ),
    Sequence[datetime]: (moments, "TIME,..."),
    Trigger: (lambda interval: {"processingTime": interval}, "INTERVAL"),
    Databases: (databases, "SERVER.json|DUMP_FOLDER"),
}

# Always required, so a scheduled run never defaults to the sample data's dates.
_DATE_OPTIONS = {
    "run_date",
    "year",
    "years",
    "ledger_year",
    "period",
    "cutoff",
    "cutoffs",
}


def _add_options(parser: ArgumentParser, function: Callable) -> None:
    signature = inspect.signature(function)
    if signature.return_annotation is not None:
        parser.add_argument("--output-dir", required=True)
    for name, parameter in signature.parameters.items():
        if name != "output_dir" and parameter.annotation in _OPTION_TYPES:
            parse_value, metavar = _OPTION_TYPES[parameter.annotation]
            required = parameter.default is parameter.empty or name in _DATE_OPTIONS
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag, type=parse_value, metavar=metavar, required=required
            )


def build_parser(functions: Mapping[str, Callable] = _COMMANDS) -> ArgumentParser:
    parser = ArgumentParser(
        "muster", description="Attendance analytics for workout clubs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_options(subparser, function)
    return parser


def main(
    argv: Sequence[str] | None = None, functions: Mapping[str, Callable] = _COMMANDS
) -> None:
    """Run a command. Jobs write their own tables; a query's result is published under its name."""
    parsed_args = vars(build_parser(functions).parse_args(argv))
    function = functions[parsed_args["command"]]
    parameters = inspect.signature(function).parameters
    kwargs = {
        name: parsed_args[name]
        for name in parameters
        if parsed_args.get(name) is not None
    }
    result = function(build_session(f"muster {function.__name__}"), **kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and "output_dir" not in parameters:
        publish(result, parsed_args["output_dir"], function.__name__)
