"""Names of the published queries and the job functions that answer them (for the command line)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricewise.jobs import analytics, demo, generation, quality, sales, scalars, warehouse

_MODULES = [warehouse, quality, analytics, generation, demo, sales, scalars]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job function, by query name (the function's own name)."""
    out: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for mod in _MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", None) == mod.__name__ and not name.startswith("_"):
                out[name] = fn
    return out
