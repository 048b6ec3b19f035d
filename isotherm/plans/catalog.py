"""Registry for looking up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from isotherm.plans import (
    archive,
    climate,
    deliveries,
    kernels,
    maintenance,
    models,
    reports,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    deliveries,
    maintenance,
    reports,
    archive,
    climate,
    kernels,
    models,
    streams,
    steps,
)


def queries() -> dict[str, Query]:
    """Return public ``(spark, data_dir)`` functions in ``TOPICS`` by name, in definition order."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
