"""Command-line interface with one subcommand per job and its keyword parameters as options."""

from __future__ import annotations

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from stationlake.operators.checked import RejectedRowsError
from stationlake.plans import (
    feed,
    lake,
    models,
    places,
    readings,
    registry,
    streams,
    weather,
)
from stationlake.session import build_session, new_scratch_path

Job = Callable[..., DataFrame]

_WEATHER_MODULES = (readings, places, registry, feed, lake, weather, streams, models)
_OPTION_HELP = {
    "archive": "a folder in which to keep the raw answers",
    "as_of": "the moment to report on",
    "calls_per_minute": "the most calls a minute; without it, 600 if live and else unlimited",
    "concurrency": "the most calls under way at once",
    "count": "how many stations to find for each location",
    "day": "the day that must pass, or 'now'; without it, the newest day that has answers",
    "folders": "folders that hold a registry.json or an export",
    "lake_root": "the lake to work on; without it, a scratch lake or the table of readings is used",
    "last_refresh": "a lake without gold starts from the readings fetched before this",
    "link_km": "the distance up to which two stations are linked",
    "live": "call the weather service instead of replaying its recorded answers",
    "max_change": "the largest six-hour change, in °C, that training believes",
    "max_lag_days": "how many days back to look for an effect",
    "n_zones": "the number of zones",
    "radius_km": "the distance up to which a station is in reach",
    "rejects_to": "a new folder for the rejected rows; without it, OUTPUT_rejects is used",
    "retries": "how often to repeat a call that fails for now; without it, 3 if live and else 0",
    "run_time": "the time to stamp resolved records with; live lookups default to the real time",
    "stations_per_step": "about how many stations to poll before landing their answers",
    "strict": "fail instead of setting rows aside",
    "test_from": "the end of the training data",
    "to_gold": "carry the new readings on to silver and gold",
}


def discover_jobs(modules: Sequence[ModuleType] = _WEATHER_MODULES) -> dict[str, Job]:
    """Return the public functions defined in `modules` (from `plans` by default), keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    arguments: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, write its result or show the first rows, and report rejected row counts."""
    parser = _build_parser(jobs or discover_jobs())
    options = vars(parser.parse_args(arguments))
    job, data_dir, output = (
        options.pop(name) for name in ("job", "data_dir", "output")
    )
    spark = build_session()
    if "rejects_to" in options and not options["rejects_to"]:
        default_rejects_path = output and f"{output.rstrip('/')}_rejects"
        options["rejects_to"] = default_rejects_path or new_scratch_path(
            spark, "rejects"
        )
    try:
        result = job(spark, data_dir, **options)
    except RejectedRowsError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if output:
        result.write.parquet(output)
    else:
        result.show()
    if rejects_path := options.get("rejects_to"):
        counts = spark.read.parquet(rejects_path).groupBy("reason").count()
        for reason, count in sorted(counts.collect()):
            print(
                f"{count} rejected as {reason}, kept in {rejects_path}", file=sys.stderr
            )


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stationlake", description="Run a named job on Spark."
    )
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        summary = inspect.getdoc(job)
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument("--output", help="a new folder for the result, as Parquet")
        type_hints = typing.get_type_hints(job)
        for option, default in (job.__kwdefaults__ or {}).items():
            text = _OPTION_HELP.get(option, "") + (
                f" (default: {default})" if default else ""
            )
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag,
                default=default,
                help=text,
                **_get_argument_options(type_hints[option]),
            )
    return parser


def _get_argument_options(annotation: type) -> dict:
    """Return the `add_argument` keyword arguments for a type annotation, which may be optional."""
    if annotation is bool:
        return {"action": "store_true"}
    if annotation == Sequence[str]:
        return {"nargs": "+"}
    base_type, *_ = typing.get_args(annotation) or [annotation]
    return {"type": {datetime: _instant, date: _day}.get(base_type, base_type)}


def _instant(text: str) -> datetime:
    """Parse 'now' or an ISO 8601 timestamp, assuming UTC if no offset is given."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _day(text: str) -> date:
    return _instant(text).astimezone(UTC).date()
