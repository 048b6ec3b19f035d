"""Parsing, validation and quarantine for the four ';'-delimited line formats in a delivery.

Fields are read by position. There is no header and no quoting, and extra fields are ignored.
Spark's CSV reader is not used because it skips empty lines and loses the original text, and
both are needed to account for every line.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.geo import is_valid_position
from isotherm.session import run_concurrently

log = logging.getLogger(__name__)

T = TypeVar("T")

SEPARATOR = ";"

# Field validation patterns. Year 0, exponents and decimal commas are not allowed.
ANY_TEXT = "[^;]*"
STATION_ID = "[^;]+"
NUMBER = " *[+-]?[0-9]+(?:[.][0-9]+)? *"
TIME_WITH_HOUR = "[0-9]{2}[^;]*"
_DAY_OF_ANY_YEAR = (
    "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])-(?:29|30)"
    "|(?:0[13578]|1[02])-31"
)
_MULTIPLE_OF_4 = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9][0-9]{_MULTIPLE_OF_4}|{_MULTIPLE_OF_4}00"
REAL_DATE = f"(?!0000)(?:[0-9]{{4}}-(?:{_DAY_OF_ANY_YEAR})|(?:{_LEAP_YEAR})-02-29)"


class RejectedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


class ParseResult(NamedTuple):
    """Input lines split into valid and rejected rows. Each line appears in exactly one of them."""

    rows: DataFrame
    """Valid lines: the input columns, followed by the typed columns."""
    rejected: DataFrame
    """Invalid lines: the input columns, followed by the rejection ``reason``."""


class _FieldRule(NamedTuple):
    """A field's regex pattern and the rejection reason to report when it does not match."""

    pattern: str = ANY_TEXT
    fault: str | None = None


_STATION = _FieldRule(STATION_ID, "no_station")
_DATE = _FieldRule(REAL_DATE, "bad_date")
_HOUR = _FieldRule(TIME_WITH_HOUR, "no_hour")
_NUMBER = _FieldRule(NUMBER, "bad_number")
_UNCHECKED = _FieldRule()


def _get_field(index: int) -> Column:
    """Extract the field at a zero-based index. Assumes that the line has enough fields."""
    return F.substring_index(
        F.substring_index("line", SEPARATOR, index + 1), SEPARATOR, -1
    )


def _cast_field(index: int, data_type: str) -> Column:
    # Explode a one-element array so that the cast is evaluated once per line. A plain column
    # expression would be inlined into every predicate that the optimizer pushes down.
    return F.explode(F.array(_get_field(index).try_cast(data_type)))


def _matches_leading_fields(rules: Sequence[_FieldRule]) -> Column:
    """Check whether a line's leading fields match the given rules."""
    pattern = SEPARATOR.join(rule.pattern for rule in rules)
    return F.col("line").rlike(rf"^{pattern}(?:{SEPARATOR}|\z)")


class LineFormat(NamedTuple):
    """Validation rules for a line's leading fields, and the typed columns parsed from them."""

    fields: Sequence[_FieldRule]
    typed: Callable[[], Mapping[str, Column]] = dict
    within_range: Callable[[], Column] | None = None

    def is_valid(self) -> Column:
        """Check whether a line is valid, using a single regex match and an optional range check."""
        matches = _matches_leading_fields(self.fields)
        return matches & self.within_range() if self.within_range else matches

    def parse(self, lines: DataFrame) -> ParseResult:
        """Parse valid lines into typed columns and reject the rest with their first error."""
        return ParseResult(
            rows=lines.filter(self.is_valid()).select("*", *self._columns()),
            rejected=lines.filter(~self.is_valid()).withColumn(
                "reason", self._first_fault()
            ),
        )

    def judge(self, lines: DataFrame) -> DataFrame:
        """Return both outputs of :meth:`parse` in one scan. Valid lines have a null ``reason``."""
        reason = F.explode(F.array(F.when(~self.is_valid(), self._first_fault())))
        return lines.select("*", reason.alias("reason"), *self._columns())

    def _columns(self) -> list[Column]:
        return [
            column.alias(name)
            for name, column in {"station": _get_field(0), **self.typed()}.items()
        ]

    def _first_fault(self) -> Column:
        reason = F.when(
            ~_matches_leading_fields([_UNCHECKED] * len(self.fields)), "short_line"
        )
        for n_fields, rule in enumerate(self.fields, start=1):
            if rule.fault is not None:
                reason = reason.when(
                    ~_matches_leading_fields(self.fields[:n_fields]), rule.fault
                )
        return reason.otherwise("out_of_range")


def _reading_format(
    value_column: str, time_rule: _FieldRule = _UNCHECKED
) -> LineFormat:
    def build_typed_columns() -> dict[str, Column]:
        has_hour = _get_field(2).rlike(f"^{TIME_WITH_HOUR}")
        hour = F.when(has_hour, F.substring(_get_field(2), 1, 2).try_cast("int"))
        return {
            "obs_date": _cast_field(1, "date"),
            "obs_hour": hour,
            value_column: _cast_field(3, "double"),
        }

    return LineFormat([_STATION, _DATE, time_rule, _NUMBER], build_typed_columns)


def _coordinate_columns() -> dict[str, Column]:
    return {
        "lat": _get_field(3).try_cast("double"),
        "lon": _get_field(4).try_cast("double"),
    }


TEMPERATURE_LINE = _reading_format("temp_c")
PRECIPITATION_LINE = _reading_format("precip_mm")
STATION_LINE = LineFormat(
    [_STATION, _UNCHECKED, _UNCHECKED, _NUMBER, _NUMBER],
    _coordinate_columns,
    lambda: is_valid_position(**_coordinate_columns()),
)
REGION_LINE = LineFormat([_STATION])


def parse_temperature(lines: DataFrame, need_hour: bool = False) -> ParseResult:
    """Parse ``station;yyyy-MM-dd;time;degrees`` lines.

    A time that does not start with two digits yields a null hour, or is rejected if ``need_hour``.
    """
    return (_reading_format("temp_c", _HOUR) if need_hour else TEMPERATURE_LINE).parse(
        lines
    )


def parse_precipitation(lines: DataFrame) -> ParseResult:
    """Parse ``station;yyyy-MM-dd;time;millimetres`` lines. Zero and negative amounts are valid."""
    return PRECIPITATION_LINE.parse(lines)


def parse_stations(lines: DataFrame) -> ParseResult:
    """Parse the ID and coordinates from ``station;name;mast height;latitude;longitude`` lines."""
    return STATION_LINE.parse(lines)


def parse_region(lines: DataFrame) -> ParseResult:
    """Parse a region's member list, in which each line starts with a station ID."""
    return REGION_LINE.parse(lines)


def last_positions(station_rows: DataFrame) -> DataFrame:
    """Deduplicate parsed rows by station, keeping the position with the highest line number."""
    latest_position = F.max_by(F.struct("lat", "lon"), "line_no").alias("last")
    return (
        station_rows.groupBy("station").agg(latest_position).select("station", "last.*")
    )


def listed_members(region_rows: DataFrame) -> DataFrame:
    """Count the occurrences of each station in a parsed region list."""
    return region_rows.groupBy("station").agg(F.count("*").alias("n_listed"))


class InputKind(NamedTuple):
    """Configuration for loading one type of input file into a table."""

    line: LineFormat
    to_lookup: Callable[[DataFrame], DataFrame] | None = None
    """Aggregates parsed lines to one row per station. If unset, each valid line becomes a row."""
    order_matters: bool = False


INPUT_KINDS = {
    "temperature": InputKind(TEMPERATURE_LINE),
    "precipitation": InputKind(PRECIPITATION_LINE),
    "stations": InputKind(STATION_LINE, last_positions, order_matters=True),
    "region": InputKind(REGION_LINE, listed_members),
}


def raise_if_rejected(rejected_df: DataFrame) -> None:
    """Raise if any row was rejected. Strict jobs call this before writing any output."""
    if (sample_row := rejected_df.first()) is not None:
        raise RejectedInputError(f"rejected input, such as {sample_row.asDict()}"[:500])


def run_with_quarantine(
    rejected_by_path: Mapping[str, DataFrame], strict: bool, job: Callable[[], T]
) -> T:
    """Run ``job`` while concurrently writing each set of rejected rows to its quarantine path.

    If ``strict``, any rejected row raises :class:`RejectedInputError` instead, before ``job`` starts.
    """
    if strict:
        for rejected_df in rejected_by_path.values():
            raise_if_rejected(rejected_df)
        return job()
    log.info("rejected input goes to %s", ", ".join(rejected_by_path))
    spark = next(iter(rejected_by_path.values())).sparkSession
    writes = [
        partial(rejected_df.write.parquet, path)
        for path, rejected_df in rejected_by_path.items()
    ]
    return run_concurrently(spark, job, *writes)[0]
