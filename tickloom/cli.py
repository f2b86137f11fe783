"""Command-line interface: ``python -m tickloom <command> --<parameter> <value> ...``.

Each job and query is a subcommand, with options generated from its signature and help text from its docstring.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from tickloom.plans import (
    bar_history,
    bar_series,
    feed,
    index,
    market,
    models,
    probes,
    regression,
    topics,
    trades,
    upkeep,
)
from tickloom.session import build_session
from tickloom.streaming import bars as live_bars
from tickloom.streaming import (
    board,
    bursts,
    forecast,
    ingest,
    minute_bars,
    producer,
    windows,
)
from tickloom.streaming import probes as live_probes
from tickloom.streaming import trades as live_trades
from tickloom.streaming.runner import Pace

_STREAMING_MODULES = [
    producer,
    ingest,
    live_trades,
    minute_bars,
    windows,
    board,
    bursts,
    live_bars,
    forecast,
    live_probes,
]
_BATCH_MODULES = [
    feed,
    topics,
    probes,
    index,
    trades,
    bar_history,
    bar_series,
    regression,
    market,
    models,
    upkeep,
]
_MODULES = (*_STREAMING_MODULES, *_BATCH_MODULES)
_TYPE_PARSERS = {date: date.fromisoformat, Mapping[str, str]: json.loads}


def discover_commands(
    modules: tuple[ModuleType, ...] = _MODULES,
) -> dict[str, Callable]:
    """Map command names to jobs and queries: public functions whose first parameter is ``spark``."""
    return {
        name.replace("_", "-"): func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        if next(iter(inspect.signature(func).parameters)) == "spark"
    }


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        return _get_argparse_kwargs(get_args(annotation)[0])
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) in (tuple, Sequence):
        return _get_argparse_kwargs(get_args(annotation)[0]) | {
            "nargs": (
                len(get_args(annotation)) if get_origin(annotation) is tuple else "+"
            )
        }
    return {"type": _TYPE_PARSERS.get(annotation, annotation)}


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, parameter in inspect.signature(func).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        annotation = parameter.annotation
        if annotation is Pace:
            _add_options(parser, Pace)
        elif parameter.default is not parameter.empty:
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(annotation),
            )
        elif annotation is not SparkSession:
            parser.add_argument(flag, required=True, **_get_argparse_kwargs(annotation))


@cache
def _build_parser(modules: tuple[ModuleType, ...]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Run a Spark job or query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, func in discover_commands(modules).items():
        help_text = inspect.getdoc(func).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=help_text.splitlines()[0].replace("%", "%%"),
            description=help_text,
        )
        subparser.set_defaults(function=func, save_to=None)
        _add_options(subparser, func)
        if "data_dir" in inspect.signature(func).parameters:
            subparser.add_argument(
                "--save-to",
                help="a new folder for the result as Parquet; else some rows are shown",
            )
    return parser


def run_command(
    argv: Sequence[str] | None,
    session_factory: Callable[[str], SparkSession],
    modules: tuple[ModuleType, ...] = _MODULES,
) -> None:
    """Parse ``argv`` and run the selected job or query. A Spark session starts only if parsing succeeds."""
    options = vars(_build_parser(modules).parse_args(argv))
    func = options.pop("function")
    output_path = options.pop("save_to")
    if "pace" in inspect.signature(func).parameters:
        options["pace"] = Pace(
            **{name: options.pop(name) for name in inspect.signature(Pace).parameters}
        )
    result_df = func(session_factory(f"tickloom {func.__name__}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    elif "data_dir" in options:
        result_df.show()


def main(modules: tuple[ModuleType, ...] = _MODULES) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    run_command(None, build_session, modules)
