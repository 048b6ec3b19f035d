"""Calendar columns and circular distances for season and hour of day.

Hours are plain integers, never timestamps: hour 24 is midnight at the end of the given date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

YearRange = tuple[int, int]

# The length of the seasonal cycle. There is no leap day correction, so the phase drifts: the same
# calendar day 63 years ago is 16 days off.
SEASON_DAYS = 365
HOURS_PER_DAY = 24


def year_and_month(date_col: str = "obs_date") -> list[Column]:
    """Return the ``year`` and ``month`` columns for a date."""
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def calendar_columns(date_col: str = "obs_date") -> list[Column]:
    """Return the ``year``, ``month``, ``day`` and ``year_month`` ('yyyy-MM') columns for a date."""
    # Several times faster than ``date_format``, which first converts to a zoned timestamp.
    year_month = F.concat(
        F.lpad(F.year(date_col), 4, "0"), F.lit("-"), F.lpad(F.month(date_col), 2, "0")
    )
    return [
        *year_and_month(date_col),
        F.dayofmonth(date_col).alias("day"),
        year_month.alias("year_month"),
    ]


def in_years(years: YearRange | None, date_col: str = "obs_date") -> Column:
    """Return whether a date is in an inclusive range of years; ``None`` matches all rows.

    Compares dates rather than ``year(date_col)`` to allow predicate pushdown to Parquet scans.
    """
    if years is None:
        return F.lit(True)
    start_year, end_year = years
    return F.col(date_col).between(date(start_year, 1, 1), date(end_year, 12, 31))


def hour_label(hour_col: str) -> Column:
    """Format an hour as a time string, such as '04:00:00' or '24:00:00'."""
    return F.format_string("%02d:00:00", hour_col)


def is_late(received_at: str = "received_at", date_col: str = "obs_date") -> Column:
    """Return whether a reading was received more than one day after its observation date."""
    return F.datediff(F.col(received_at).cast("date"), date_col) > 1


def season_phase(date_col: str | Column) -> Column:
    """Return a date's position in the seasonal cycle, from 0 to 364."""
    return F.pmod(F.unix_date(date_col), F.lit(SEASON_DAYS))


def _circular_distance(difference: Column, period: int) -> Column:
    offset = F.pmod(difference, F.lit(period))
    return F.least(offset, period - offset)


def season_distance(days_apart: Column) -> Column:
    """Return the circular distance in days within the seasonal cycle, from 0 to 182."""
    return _circular_distance(days_apart, SEASON_DAYS)


def hour_distance(hours_apart: Column) -> Column:
    """Return the circular distance between two hours of the day, from 0 to 12."""
    return _circular_distance(hours_apart, HOURS_PER_DAY)
