"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundloom.queries import (
    funds,
    industry,
    investors,
    overviews,
    portfolios,
    preparation,
    reports,
    warehouse,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            preparation,
            warehouse,
            reports,
            funds,
            investors,
            portfolios,
            industry,
            overviews,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
