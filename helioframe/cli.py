"""Run the jobs from the command line: `python -m helioframe --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from helioframe.plans import (
    backtests,
    baselines,
    datasets,
    enrichment,
    evaluation,
    feeds,
    incremental,
    networks,
    preparation,
    profile,
    temporal,
    training,
    uploads,
)
from helioframe.session import session_builder
from helioframe.settings import SCALING_MODES, SPLIT_MODES

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    preparation,
    evaluation,
    feeds,
    uploads,
    profile,
    temporal,
    enrichment,
    datasets,
    training,
    baselines,
    networks,
    backtests,
    incremental,
)
_SIMPLE_TYPES = {str: str, str | None: str, int: int, int | None: int, float: float}
_CHOICES = {"split.mode": SPLIT_MODES, "scaling_mode": (*SCALING_MODES, "none")}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the available jobs by name: the public functions in `modules` that read stored tables."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and {"tables_dir", "weather_path", "prepared_dir"}
        & set(inspect.signature(function).parameters)
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add `--name` for a simple value, or one option per field for a settings dataclass."""
    flag = "--" + name.replace(".", "-").replace("_", "-")
    if is_dataclass(default):
        for field in fields(default):
            _add_option(
                parser, f"{name}.{field.name}", field.type, getattr(default, field.name)
            )
    elif annotation is bool:
        parser.add_argument(
            flag, dest=name, action=argparse.BooleanOptionalAction, default=default
        )
    elif annotation == tuple[str, ...]:
        parser.add_argument(flag, dest=name, nargs="*", default=default, metavar="STR")
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, dest=name, required=True)
    elif annotation in _SIMPLE_TYPES:
        arg_type = _SIMPLE_TYPES[annotation]
        kwargs = (
            {"choices": _CHOICES[name]}
            if name in _CHOICES
            else {"metavar": arg_type.__name__.upper()}
        )
        parser.add_argument(
            flag,
            dest=name,
            type=arg_type,
            default=default,
            help=f"default: {default}",
            **kwargs,
        )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="helioframe", description="Run a ready-made job on stored tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(
                command, parameter.name, parameter.annotation, parameter.default
            )
        command.add_argument(
            "--save-as",
            help="a new Parquet folder for the result; by default a few rows are shown",
        )
    return parser


def parse_command(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> tuple[Callable[[SparkSession], DataFrame], str | None]:
    """Return the selected job with its options bound, and the output path if any. Does not start Spark."""
    parser = _build_parser(modules)
    options = vars(parser.parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    save_as = options.pop("save_as")
    if options.get("scaling_mode") == "none":
        options["scaling_mode"] = None
    for name, parameter in inspect.signature(job).parameters.items():
        overrides = {
            key.partition(".")[2]: options.pop(key)
            for key in list(options)
            if key.startswith(f"{name}.")
        }
        if overrides:
            try:
                options[name] = replace(parameter.default, **overrides)
            except ValueError as error:
                parser.error(str(error))
    return partial(job, **options), save_as


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    job, save_as = parse_command(argv, modules)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("helioframe").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or session_builder().getOrCreate())
    if save_as:
        result.write.parquet(save_as)
    else:
        result.show()
