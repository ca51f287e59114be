"""Registry of predefined queries and their SQL statements, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fullyear.plans import (
    estimation,
    files,
    maintenance,
    models,
    quality,
    reports,
    stages,
    streams,
    summaries,
    variants,
)

_MODULES = (
    estimation,
    files,
    maintenance,
    variants,
    reports,
    quality,
    streams,
    summaries,
    models,
    stages,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: value
    for module in _MODULES
    for name, value in vars(module).items()
    if inspect.isfunction(value)
    and value.__module__ == module.__name__
    and name[0] != "_"
}

STATEMENTS: dict[str, str] = {
    name.removesuffix("_SQL").lower(): value
    for module in _MODULES
    for name, value in vars(module).items()
    if name.endswith("_SQL")
}
