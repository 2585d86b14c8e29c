"""Command-line interface: ``python -m lodgebook JOB TABLES_DIR [options]``. Options are derived from job parameters."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from lodgebook.config import Selector, Site
from lodgebook.plans import (
    analysis,
    extraction,
    facilities,
    fetching,
    modelling,
    parsing,
    planning,
    recording,
    routines,
    snapshots,
    upkeep,
)
from lodgebook.session import build_session
from lodgebook.sources.tables import INPUT_TASKS_SETTING
from lodgebook.streaming import cards, pages

_INGESTION_MODULES = (
    fetching,
    planning,
    recording,
    extraction,
    parsing,
    facilities,
    snapshots,
)
_DOWNSTREAM_MODULES = (upkeep, routines, analysis, modelling)
_JOB_MODULES = (*_INGESTION_MODULES, *_DOWNSTREAM_MODULES, pages, cards)


def _site_file(path: str) -> Site:
    return Site.from_json(Path(path).read_text(encoding="utf-8"))


def _selectors(text: str) -> dict[str, Selector]:
    return {name: Selector(**spec) for name, spec in json.loads(text).items()}


# argparse options keyed by type annotation. Parameters of other types can only be set from Python.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "+"},
    "Site": {"type": _site_file, "metavar": "JSON_FILE"},
    "Mapping[str, Selector]": {"type": _selectors, "metavar": "JSON"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' jobs by name: public functions whose first parameters are ``spark`` and ``tables_dir``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "tables_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="lodgebook", description="Rental listing datasets and analyses on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument("tables_dir", help="folder of the input tables")
        subparser.add_argument(
            "--master", help="Spark master, if not that of spark-submit"
        )
        subparser.add_argument(
            "--input-tasks",
            type=int,
            help="deal input of few splits out to so many tasks",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; or else its first rows are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            argument_kwargs = _ARGPARSE_OPTIONS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None")
            )
            if argument_kwargs is not None:
                # A command must never default to a hardcoded date or to a temporary directory that is deleted on exit.
                is_storage_dir = (
                    parameter.name == "data_dir"
                    and parameter.kind is not parameter.KEYWORD_ONLY
                )
                required = (
                    is_storage_dir
                    or parameter.default is parameter.empty
                    or isinstance(parameter.default, date)
                )
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option,
                    required=required,
                    default=argparse.SUPPRESS,
                    **argument_kwargs,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    master = options.pop("master")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lodgebook").setLevel(logging.INFO)
    n_tasks = options.pop("input_tasks")
    result_df = job(
        build_session(master, {INPUT_TASKS_SETTING: str(n_tasks)} if n_tasks else None),
        **options,
    )
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show()
