"""Registry of built-in analyses."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pannier.plans import (
    baskets,
    businesses,
    deliveries,
    given_sets,
    learning,
    orders,
    pair_files,
    sites,
    statements,
    streams,
    updates,
    users,
)

MODULES = (
    pair_files,
    deliveries,
    baskets,
    given_sets,
    sites,
    orders,
    statements,
    businesses,
    users,
    updates,
    streams,
    learning,
)


def analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the analysis modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
