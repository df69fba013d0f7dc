"""Command-line entry point: ``python -m fitframe <job> <data_dir> <output_dir>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from dataclasses import fields, replace

from fitframe.catalog import Job, get_jobs
from fitframe.plans.budget import FULL_BUDGET, QUICK_BUDGET, Budget
from fitframe.runtime.session import build_session
from fitframe.sources.store import Store

_BUDGET_FIELDS = [field.name for field in fields(Budget)]


def build_parser(known: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options for each job's additional parameters."""
    parser = argparse.ArgumentParser(
        "fitframe", description="Run a job and store its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job_fn in known.items():
        description = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "output_dir",
            help="the folder for the result and everything else the job stores",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for param_name, param in inspect.signature(job_fn).parameters.items():
            if param.default is False:
                subparser.add_argument(_to_cli_flag(param_name), action="store_true")
            elif isinstance(param.default, (int, float, str)):
                subparser.add_argument(
                    _to_cli_flag(param_name),
                    type=type(param.default),
                    default=param.default,
                )
            elif param_name == "budget":
                subparser.add_argument(
                    "--quick",
                    action="store_true",
                    help="spend a small part of the stated effort",
                )
                for limit in _BUDGET_FIELDS:
                    subparser.add_argument(
                        _to_cli_flag(limit),
                        type=int,
                        help="change this limit of the budget",
                    )
    return parser


def main(
    argv: Sequence[str] | None = None, known: Mapping[str, Job] | None = None
) -> None:
    """Run a job, write its result under ``<output_dir>/results/<job>`` and show the first rows."""
    known = known or get_jobs()
    args = vars(build_parser(known).parse_args(argv))
    budget_overrides = {
        limit: args[limit] for limit in _BUDGET_FIELDS if args.get(limit) is not None
    }
    args["budget"] = replace(
        QUICK_BUDGET if args.get("quick") else FULL_BUDGET, **budget_overrides
    )
    job_fn = known[args["job"]]
    spark = build_session(args["master"])
    job_kwargs = {
        name: value
        for name, value in args.items()
        if name in inspect.signature(job_fn).parameters
    }
    result_store = Store(spark, f"{args['output_dir']}/results")
    result_store.write(args["job"], job_fn(spark, **job_kwargs)).show(10)
    if "budget" in job_kwargs:
        print(f"ran within {job_kwargs['budget']}")
    print(f"stored in {result_store.latest(args['job'])}")


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


if __name__ == "__main__":
    main()
