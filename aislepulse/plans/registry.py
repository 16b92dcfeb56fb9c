"""Query discovery and argument parsing for the CLI."""

import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from aislepulse.functions.times import parse_instant
from aislepulse.plans import (
    estimates,
    ingestion,
    models,
    nightly,
    products,
    quality,
    serving,
    shoppers,
    streams,
)

Query = Callable[..., DataFrame]

_MODULES = (
    ingestion,
    streams,
    nightly,
    serving,
    quality,
    products,
    shoppers,
    estimates,
    models,
)

_PARSERS = {
    int: int,
    str: str,
    str | None: str,
    date: date.fromisoformat,
    datetime: parse_instant,
    Sequence[datetime]: lambda text: [parse_instant(part) for part in text.split(",")],
    Mapping[str, int]: json.loads,
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_parameter_parsers(query: Query) -> dict[str, Callable[[str], object]]:
    """Return a string parser for each of the query's optional parameters, keyed by name."""
    return {
        name: _PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty
    }


def parse_query_arguments(
    query: Query, raw_args: Mapping[str, str]
) -> dict[str, object]:
    """Parse string values into typed keyword arguments for the query."""
    parsers = get_parameter_parsers(query)
    if unknown := sorted(raw_args.keys() - parsers.keys()):
        raise ValueError(f"{query.__name__} takes {sorted(parsers)}, not {unknown}")
    return {name: parsers[name](value) for name, value in raw_args.items()}
