"""Array expressions that run in near-linear time, even on very long documents."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: Any, schema: str) -> Column:
    """Build a single literal from nested lists and dicts, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside the lambda of a higher-order function, Spark would otherwise re-evaluate it per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array using the Hillis-Steele algorithm."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def build_steps(items: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))

    return let(values, lambda items: F.aggregate(build_steps(items), items, apply_step))
