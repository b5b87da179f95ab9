"""Discover the built-in queries and parse their options from strings."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

import tapewire.queries
from tapewire.functions.times import as_utc


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take `(spark, data_dir)`, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(
        tapewire.queries.__path__, "tapewire.queries."
    ):
        for name, query in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            has_query_signature = list(inspect.signature(query).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if has_query_signature and not name.startswith("_"):
                queries[name] = query
    return queries


def parse_value(kind: type, text: str) -> object:
    """Parse `text` as a value of type `kind`.

    Dates and timestamps use ISO 8601, and durations are in hours. List items are comma-separated
    and tuple items are colon-separated.
    """
    origin = get_origin(kind)
    type_args = get_args(kind)
    if origin is UnionType:
        return parse_value(type_args[0], text)
    if origin is Sequence:
        return [parse_value(type_args[0], item) for item in text.split(",")]
    if origin is tuple:
        return tuple(
            parse_value(*pair) for pair in zip(type_args, text.split(":"), strict=True)
        )
    if kind is datetime:
        return as_utc(datetime.fromisoformat(text))
    if kind is timedelta:
        return timedelta(hours=float(text))
    return date.fromisoformat(text) if kind is date else kind(text)


def parse_options(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse assignments such as `limit=3` into keyword arguments for `query`."""
    type_hints, options = get_type_hints(query), {}
    valid_options = sorted(set(query.__kwdefaults__ or ()) - {"settings"})
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in valid_options:
            raise ValueError(
                f"{query.__name__} has no option {name!r}; it has {valid_options}"
            )
        options[name] = parse_value(type_hints[name], text)
    return options
