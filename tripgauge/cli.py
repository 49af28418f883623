"""Command-line interface with one subcommand per job and job parameters exposed as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame

from tripgauge import plans
from tripgauge.session import build_session
from tripgauge.sources.feeds import Feed

Job = Callable[..., DataFrame]


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    """Parse an ISO timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# argparse settings by parameter type. Parameters of other types can only be set from Python.
_OPTIONS = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    timedelta: {"type": seconds, "metavar": "SECONDS"},
    timedelta | None: {"type": seconds, "metavar": "SECONDS"},
    datetime: {"type": instant, "metavar": "ISO_TIME"},
    datetime | None: {"type": instant, "metavar": "ISO_TIME"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Feed | None: {"metavar": "CONNECTOR?OPTION=VALUE&..."},
}


def find_jobs(package: ModuleType = plans) -> dict[str, Job]:
    """Find public functions in ``package`` whose first parameters are ``spark, data_dir``."""
    jobs = {}
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = function
    return jobs


def build_parser(package: ModuleType = plans) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripgauge", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(find_jobs(package).items()):
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None, package: ModuleType = plans) -> None:
    arguments = vars(build_parser(package).parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("save_to")
    spark = build_session(f"tripgauge {job.__name__}")
    for name, parameter_type in get_type_hints(job).items():
        if parameter_type == Feed | None and arguments[name]:
            arguments[name] = Feed.parse(spark, arguments[name])
    result_df = job(spark, **arguments)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument("data_dir", help="the folder that holds the input tables")
    subparser.add_argument(
        "--save-to", help="a new folder for the result, instead of a preview"
    )
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if (option_kwargs := _OPTIONS.get(type_hints[name])) is not None:
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )
