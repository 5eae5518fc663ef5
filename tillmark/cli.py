"""CLI that exposes each function in :mod:`tillmark.plans` as a subcommand with matching options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import functions as F

from tillmark.plans import (
    attempts,
    dashboard,
    forecasts,
    marketing,
    models,
    profiling,
    refresh,
    retail,
    segmentation,
    sheets,
    streams,
    transfers,
)
from tillmark.session import build_session
from tillmark.sources.formats import FORMATS, write_dataset

_MODULES = (
    marketing,
    retail,
    profiling,
    sheets,
    segmentation,
    dashboard,
    refresh,
    attempts,
    forecasts,
    models,
    streams,
    transfers,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and write its result to ``--output``, or print the first rows if unset."""
    options = vars(build_parser().parse_args(argv))
    plan, output_path, output_format, num_rows = map(
        options.pop, ("plan", "output", "output_format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)

    result_df = plan(build_session(f"tillmark {plan.__name__}"), **options)
    if result_df is None:
        return
    if output_path:
        write_dataset(result_df, output_path, output_format)
    else:
        sort_columns = sorted(result_df.columns, key=lambda name: name != "position")
        result_df.orderBy(*map(F.asc_nulls_last, sort_columns)).show(
            num_rows, truncate=False
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per plan."""
    parser = argparse.ArgumentParser(
        prog="tillmark", description="Run a report or a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for plan in _discover_plans():
        doc = inspect.getdoc(plan).replace("``", "")
        command = subparsers.add_parser(
            plan.__name__.replace("_", "-"),
            help=doc.partition("\n")[0],
            description=doc,
        )
        command.set_defaults(plan=plan)
        _, *parameters = inspect.signature(plan, eval_str=True).parameters.values()
        for parameter in parameters:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_kwargs(parameter),
            )
        command.add_argument(
            "--output", help="a new folder to write the returned table to"
        )
        command.add_argument("--output-format", choices=FORMATS, default="parquet")
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def _discover_plans() -> Iterator[Callable]:
    for module in _MODULES:
        for name, function in vars(module).items():
            defined_in_module = (
                inspect.isfunction(function) and function.__module__ == module.__name__
            )
            if (
                defined_in_module
                and name[0] != "_"
                and "spark" in inspect.signature(function).parameters
            ):
                yield function


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.name == "as_of":
        return {"default": datetime.now().isoformat(" "), "help": "default: now"}
    # A scheduled run must never fall back to a hard-coded date or a default destination.
    has_fixed_date = (
        parameter.name in ("start", "end", "day") and parameter.default is not None
    )
    if (
        parameter.default is parameter.empty
        or has_fixed_date
        or parameter.name == "destination"
    ):
        kwargs = {"required": True}
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        kwargs = {"default": parameter.default, "help": help_text}

    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if get_origin(param_type) is Sequence:
        return {**kwargs, "nargs": "*", "type": get_args(param_type)[0]}
    if get_origin(param_type) is Mapping:
        # Reading from a file keeps passwords and keys out of process listings and shell history.
        return {
            **kwargs,
            "type": _json_file,
            "help": "a JSON file that holds one object",
        }
    return {**kwargs, "type": param_type}


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))
