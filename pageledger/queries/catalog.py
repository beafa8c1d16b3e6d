"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pageledger.queries import (
    campaigns,
    estimates,
    pages,
    revenue,
    shares,
    streams,
    tags,
    upkeep,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions by name. Each takes ``(spark, data_dir)``; other parameters are optional."""
    return {
        name: function
        for module in (
            revenue,
            campaigns,
            tags,
            pages,
            shares,
            upkeep,
            streams,
            estimates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
