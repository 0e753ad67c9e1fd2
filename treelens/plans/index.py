"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from treelens.plans import (
    attributes,
    estimates,
    evaluation,
    features,
    feed,
    files,
    saved_models,
    statistics,
    training,
)

MODULES = (
    files,
    features,
    statistics,
    attributes,
    training,
    evaluation,
    saved_models,
    feed,
    estimates,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
