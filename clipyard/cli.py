"""Command-line interface: `python -m clipyard JOB DATA_DIR [--output-dir DIR] [--OPTION VALUE ...]`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from clipyard import plans, streaming
from clipyard.session import build_session
from clipyard.sources.tables import Table

# argparse settings for job parameters, keyed by type annotation. Other types can only be set from Python.
_OPTIONS = {
    "str": dict(type=str),
    "str | None": dict(type=str),
    "int": dict(type=int),
    "float": dict(type=float),
    "bool": dict(action="store_true"),
    "int | None": dict(type=int),
    "Sequence[str]": dict(nargs="*"),
    "Sequence[str] | None": dict(nargs="*"),
    "Sequence[Mapping] | DataFrame | None": dict(type=json.loads, metavar="JSON"),
    "Mapping[str, Mapping]": dict(type=json.loads, metavar="JSON"),
    "Mapping[str, Sequence[int]] | None": dict(type=json.loads, metavar="JSON"),
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all batch and streaming jobs and return them keyed by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if "data_dir" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="clipyard", description="Run one job and show the start of its result."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit gives"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )
    parser.add_argument(
        "--save-result", metavar="DIR", help="also store the whole result as a table"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(get_jobs().items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.annotation in _OPTIONS:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **_OPTIONS[parameter.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line, logging every table it writes."""
    options = vars(build_parser().parse_args(argv))
    job, master, num_rows, result_path = (
        options.pop(name) for name in ("job", "master", "show", "save_result")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clipyard").setLevel(logging.INFO)
    spark = build_session(master)
    result_df = job(spark, **options)
    if result_path:
        result_df = Table(spark, result_path).replace(result_df)
    result_df.show(num_rows, truncate=40)
