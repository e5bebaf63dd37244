"""Run a job from the command line. Options are generated from its keyword-only arguments."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from typing import Any

from stockwright.catalog import Job, all_jobs
from stockwright.session import build_session
from stockwright.sources.outputs import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stockwright").setLevel(logging.INFO)
    spark = build_session()
    result = args.job(spark, args.data, **get_job_arguments(args))
    if args.output:
        output = OutputFolder(spark, args.output)
        write = output.write_csv if args.csv else output.write_table
        result = write(f"results/{args.job.__name__}", result)
    result.show(args.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockwright", description="Forecast demand, plan stock."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(all_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", help="folder for the job's outputs and its result"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="write the result as CSV"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for option, default in _get_keyword_defaults(job).items():
            fields = (
                vars(default)
                if dataclasses.is_dataclass(default)
                else {option: default}
            )
            for field, value in fields.items():
                _add_option(subparser, field, value)
    return parser


def get_job_arguments(args: argparse.Namespace) -> dict[str, Any]:
    """Return the selected job's keyword arguments, rebuilding dataclasses from their fields."""
    parsed, job_kwargs = vars(args), {}
    for option, default in _get_keyword_defaults(args.job).items():
        if dataclasses.is_dataclass(default):
            job_kwargs[option] = type(default)(
                **{field: parsed[field] for field in vars(default)}
            )
        else:
            job_kwargs[option] = parsed[option]
    if "output_dir" in inspect.signature(args.job).parameters:
        job_kwargs["output_dir"] = args.output
    return job_kwargs


def _get_keyword_defaults(job: Job) -> dict[str, Any]:
    return inspect.getfullargspec(job).kwonlydefaults or {}


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {
            "nargs": "+",
            "type": type(default[0]) if default else str,
            "metavar": "VALUE",
        }
    elif isinstance(default, str):
        kwargs = {"metavar": "TEXT"}
    elif isinstance(default, float):
        kwargs = {"type": float, "metavar": "X"}
    else:
        kwargs = {"type": _whole_number_or_none, "metavar": "N"}
    default_label = "all" if default == () else default
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag, default=default, help=f"default: {default_label}", **kwargs
    )


def _whole_number_or_none(text: str) -> int | None:
    return None if text.lower() == "none" else int(text)
