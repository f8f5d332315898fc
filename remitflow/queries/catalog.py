"""Discovery of built-in queries by name and parsing of their string arguments."""

import inspect
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from importlib import import_module
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from remitflow import queries
from remitflow.errors import RemitflowError

Query = Callable[[SparkSession, str], DataFrame]

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Decimal: Decimal,
    int: int,
    str: str,
}


def discover_queries() -> dict[str, Query]:
    """Return every public function in this package that takes `spark` and `data_dir`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def get_argument_parsers(query: Query) -> dict[str, Callable[[str], object]]:
    """Return a parser for each optional argument that can be passed as a string. Lists are comma-separated."""
    parsers = {}
    for name, parameter in list(inspect.signature(query).parameters.items())[2:]:
        annotation = parameter.annotation
        if parser := _PARSERS.get(next(iter(get_args(annotation)), annotation)):
            parsers[name] = (
                _make_list_parser(parser)
                if get_origin(annotation) in (Sequence, tuple)
                else parser
            )
    return parsers


def _make_list_parser(item_parser: Callable[[str], object]) -> Callable[[str], tuple]:
    return lambda text: tuple(map(item_parser, text.split(",")))


def parse_arguments(query: Query, settings: Iterable[str]) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments for a query."""
    parsers = get_argument_parsers(query)
    arguments = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in parsers:
            raise RemitflowError(
                f"{query.__name__} has no setting {name!r}; it takes {sorted(parsers)}"
            )
        arguments[name] = parsers[name](raw_value)
    return arguments
