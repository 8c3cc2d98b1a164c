"""Date keys, elapsed time and age calculations.

Timestamps are wall-clock times without a time zone. They are never converted to instants, so every
day has 24 hours and results do not depend on the session time zone.
"""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit

UNKNOWN_KEY = -1
UNKNOWN_DATE = date(1900, 1, 1)
MAX_DATE = date(9999, 12, 31)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return ``value`` as a TIMESTAMP_NTZ literal. A date is treated as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def date_literal(value: date) -> Column:
    """Return ``value`` as a DATE literal, independent of the system time zone."""
    return expr(f"DATE '{value.isoformat()}'")


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def year(cls, year: int) -> DateRange:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def month(cls, year: int, month: int) -> DateRange:
        return cls(date(year, month, 1), date(year, month, monthrange(year, month)[1]))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def month_keys(self) -> tuple[int, int]:
        """The first and last months that overlap the range, as YYYYMM keys."""
        return (
            self.first.year * 100 + self.first.month,
            self.last.year * 100 + self.last.month,
        )

    def covers(self, other: DateRange) -> bool:
        return self.first <= other.first and other.last <= self.last

    def holds(self, timestamp_col: str) -> Column:
        """Check whether a timestamp column is in the range, in a form that allows predicate pushdown."""
        end = self.last + timedelta(days=1)
        return expr(
            f"{timestamp_col} >= TIMESTAMP_NTZ '{self.first}' AND {timestamp_col} < TIMESTAMP_NTZ '{end}'"
        )


CALENDAR_RANGE = DateRange(date(2015, 1, 1), date(2034, 12, 31))


def _calendar_key(date_col: str, key_sql: str) -> Column:
    in_range = f"year({date_col}) BETWEEN {CALENDAR_RANGE.first.year} AND {CALENDAR_RANGE.last.year}"
    return expr(f"IF(NOT {in_range}, {UNKNOWN_KEY}, {key_sql})")


def _yyyymmdd(date_col: str) -> str:
    return f"(year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col}))"


def date_key(date_col: str) -> Column:
    """Return the YYYYMMDD key of a date or timestamp column.

    Dates outside ``CALENDAR_RANGE`` map to ``UNKNOWN_KEY``. Nulls stay null.
    """
    return _calendar_key(date_col, _yyyymmdd(date_col))


def month_key(date_col: str) -> Column:
    """Return the YYYYMM key of a date or timestamp column.

    Dates outside ``CALENDAR_RANGE`` map to ``UNKNOWN_KEY``. Nulls stay null.
    """
    return _calendar_key(date_col, f"year({date_col}) * 100 + month({date_col})")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return expr(f"CAST({end} - {start} AS BIGINT)")


def elapsed_hours(start: str, end: str) -> Column:
    """Return the whole hours from ``start`` to ``end``, truncated toward zero."""
    return call_function(
        "div", elapsed_seconds(start, end), lit(SECONDS_PER_HOUR)
    ).cast("int")


def calendar_days_between(start: str, end: str) -> Column:
    """Return the calendar days from ``start`` to ``end``, ignoring time of day (0 on the same date)."""
    return expr(f"datediff(CAST({end} AS DATE), CAST({start} AS DATE))")


def is_within_days_after(earlier: str, later: str, days: int) -> Column:
    """Check whether ``later`` is strictly after ``earlier`` by at most ``days`` * 24 hours. Never null."""
    gap = f"({later} - {earlier})"
    return expr(
        f"({gap} > INTERVAL 0 DAYS AND {gap} <= INTERVAL {days:d} DAYS) IS TRUE"
    )


def time_bucket(date_col: str, days: int) -> Column:
    """Return the index of the ``days``-day bucket containing ``date_col``, counted from the Unix epoch."""
    return expr(f"floor(unix_date(CAST({date_col} AS DATE)) / {days:d})")


def age_in_years(birth_date_col: str, as_of: str | date) -> Column:
    """Return the age as of a date or date column. In non-leap years, a 29 February birthday is 1 March."""
    as_of_sql = f"DATE '{as_of}'" if isinstance(as_of, date) else as_of
    return expr(
        f"CAST(({_yyyymmdd(as_of_sql)} - {_yyyymmdd(birth_date_col)}) DIV 10000 AS INT)"
    )
