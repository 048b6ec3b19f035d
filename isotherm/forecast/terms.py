"""Aggregate expressions for kernel forecasts, computed in stages one factor at a time.

A *term* is a product of a reading's distance weight ``d``, season weight ``s``, hour weight ``h``
and temperature ``t``, encoded as a string of those letters. Its sum over readings is the column
``sum_<term>``, and ``sum_1`` is the reading count. A factor that is constant within a group can be
applied after aggregation: ``sum_dst`` is ``d * sum_st``, summed over stations.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each total that a forecast can request to the terms summed to compute it.
TERMS_BY_TOTAL = {
    "n_readings": [""],
    "sum_weight": ["d", "s", "h"],
    "sum_weighted": ["dt", "st", "ht"],
    "product_weight": ["dsh"],
    "product_weighted": ["dsht"],
    "product_weighted_squares": ["dshtt"],
    "product_squared_weights": ["ddsshh"],
}


def sum_column_name(term: str) -> str:
    """Return the name of the column that holds a term's sum."""
    return f"sum_{term or 1}"


def product_sql(term: str, **factors: str) -> str:
    """Build the SQL expression for a term from the SQL of each of its factors."""
    return " * ".join(factors[symbol] for symbol in term) or "1"


def _scaled_sum_sql(factor: str, term: str) -> str:
    """Build SQL for a term's sum by applying ``factor`` to the partial sum that excludes it."""
    return " * ".join(
        [*factor * term.count(factor), sum_column_name(term.replace(factor, ""))]
    )


def _place_terms(totals: Iterable[str]) -> list[str]:
    return sorted(
        {term.replace("h", "") for total in totals for term in TERMS_BY_TOTAL[total]}
    )


def station_terms(totals: Iterable[str]) -> list[str]:
    """Return the terms in ``s`` and ``t`` that must be summed per station to compute ``totals``."""
    return sorted({term.replace("d", "") for term in _place_terms(totals)})


def season_aggregates(totals: Iterable[str]) -> list[Column]:
    """Build aggregates over readings with ``temp_c`` and a season weight ``s``."""
    return [
        F.expr(
            f"sum({product_sql(term, s='s', t='temp_c')}) AS {sum_column_name(term)}"
        )
        for term in station_terms(totals)
    ]


def distance_aggregates(totals: Iterable[str]) -> list[Column]:
    """Build aggregates over per-station sums with a distance weight ``d``."""
    terms = _place_terms(totals)
    return [
        F.expr(f"sum({_scaled_sum_sql('d', term)}) AS {sum_column_name(term)}")
        for term in terms
    ]


def hour_aggregates(totals: Iterable[str]) -> list[Column]:
    """Build aggregates for ``totals`` over a place's per-hour sums with an hour weight ``h``."""
    return [
        F.expr(
            f"sum({' + '.join(_scaled_sum_sql('h', term) for term in TERMS_BY_TOTAL[total])}) AS {total}"
        )
        for total in totals
    ]
