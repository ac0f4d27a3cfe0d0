"""Command-line interface: one subcommand per job, with the job's keyword parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

from pitchlake.jobs import Job, discover_jobs
from pitchlake.session import build_session

# Option parsers, keyed by the parameter's type annotation. Mappings hold connection secrets, so they are
# loaded from a JSON file and never appear on the command line.
_ARGUMENT_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "Mapping[str, str]": lambda path: json.loads(
        Path(path).read_text(encoding="utf-8")
    ),
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the parser for ``jobs`` (default: the warehouse jobs), using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="pitchlake", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job selected by ``argv``, and write or show its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("pitchlake").setLevel(logging.INFO)

    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument("data_dir", help="folder of the input tables")
    subparser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show the first rows)",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        type_name = parameter.annotation.removesuffix(" | None")
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if type_name == "bool"
            else {"type": _ARGUMENT_PARSERS[type_name]}
        )
        if parameter.default is parameter.empty:
            kwargs.update(required=True)
        elif parameter.default is not None:
            kwargs.update(default=parameter.default, help="default: %(default)s")
        subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
