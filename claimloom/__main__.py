"""Run a job from the command line, with ``python -m claimloom`` or ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from dataclasses import asdict, replace
from typing import Any

from claimloom.design import DEPRESSION_STUDY
from claimloom.plans.catalog import get_all_jobs, run_job
from claimloom.session import build_session
from claimloom.sources.delivery import PUBLIC_USE_LAYOUT

PREVIEW_ROWS = 50

# Job parameters whose fields become command-line options, with their defaults.
DEFAULT_SETTINGS = {"design": DEPRESSION_STUDY, "layout": PUBLIC_USE_LAYOUT}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, store its result as ``results/<job>`` and print the first rows."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)

    job_params = inspect.signature(get_all_jobs()[args.job]).parameters
    settings = {
        name: _apply_overrides(DEFAULT_SETTINGS[name], args)
        for name in DEFAULT_SETTINGS
        if name in job_params
    }
    settings["lookup_dir"] = getattr(args, "lookup_dir", None)
    result_df = run_job(build_session(), args.job, args.input, args.output, **settings)
    result_df.show(PREVIEW_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="claimloom", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        job_params = inspect.signature(job).parameters
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        input_kind = (
            "delivered CSV files" if "raw_dir" in job_params else "raw or staged tables"
        )
        subparser.add_argument("input", help=f"folder with the {input_kind}")
        subparser.add_argument(
            "output", help="folder for stored tables, reports and the result"
        )
        if "lookup_dir" in job_params:
            subparser.add_argument("--lookup-dir", help="folder with the lookup tables")
        for param_name, defaults in DEFAULT_SETTINGS.items():
            if param_name in job_params:
                _add_options(subparser, defaults)
    return parser


def _add_options(parser: ArgumentParser, defaults: Any) -> None:
    for field, default in asdict(defaults).items():
        if isinstance(default, tuple):
            kwargs = {"nargs": "+", "type": type(default[0])}
        else:
            kwargs = (
                {"action": BooleanOptionalAction}
                if default is None
                else {"type": type(default)}
            )
        flag = f"--{field.replace('_', '-')}"
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )


def _apply_overrides(defaults: Any, args: Namespace) -> Any:
    overrides = {field: getattr(args, field) for field in asdict(defaults)}
    tuple_overrides = {
        field: tuple(value)
        for field, value in overrides.items()
        if isinstance(value, list)
    }
    return replace(defaults, **overrides | tuple_overrides)


if __name__ == "__main__":
    main()
