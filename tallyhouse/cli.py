"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from tallyhouse.jobs import Job, discover_jobs
from tallyhouse.plans.counting import CountRefusedError
from tallyhouse.plans.election import RunRefusedError
from tallyhouse.session import build_session
from tallyhouse.sources.store import ConcurrentCommit, WrongSource
from tallyhouse.sources.tables import SchemaError

# Maps a job parameter's type annotation to the argparse settings used to parse its option.
_OPTION_KINDS = {
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "str": {},
    "str | None": {},
    "Sequence[str]": {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job, output_path, n_rows = (options.pop(name) for name in ("job", "output", "show"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except (
        SchemaError,
        CountRefusedError,
        RunRefusedError,
        ConcurrentCommit,
        WrongSource,
    ) as error:
        parser.exit(1, f"{error}\n")
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(n_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyhouse", description="Ranked-choice elections on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "source", help="a folder of Parquet tables, or an earlier job's target"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=is_required,
            default=parameter.default,
            help=None if is_required else "default: %(default)s",
            **_OPTION_KINDS[parameter.annotation],
        )
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
