"""Command-line interface: run a job by name and show or write its result."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args

from fleetloom.jobs import JOBS, SERVICES, STREAMS, Job
from fleetloom.session import get_session

_FLEET_JOBS = JOBS | STREAMS | SERVICES
_CONVERTERS = {date: date.fromisoformat, int: int, str: str}


def _add_command(subparsers, name: str, job: Job) -> None:
    """Add a job's subcommand. Required parameters are positional; those with defaults are options."""
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=description)
    subparser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        param_type = parameter.annotation
        param_type = (
            get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
        )
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name)
        elif param_type in _CONVERTERS:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_CONVERTERS[param_type],
                default=parameter.default,
                help=None if parameter.default is None else "default: %(default)s",
            )
    subparser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )


def build_parser(jobs: Mapping[str, Job] = _FLEET_JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="fleetloom", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in jobs.items():
        _add_command(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = _FLEET_JOBS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    result = job(get_session(), **arguments)
    if output:
        result.write.parquet(output)
    else:
        result.show()
