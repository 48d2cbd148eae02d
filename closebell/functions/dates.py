"""Date helpers for the warehouse calendar, which covers 2018 through 2030 with integer ``yyyymmdd`` keys.

All calendar attributes are derived arithmetically from the key, so reports need no join to a date dimension and
their date filters are pushed down to the Parquet scan.
"""

import calendar
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_START = date(2018, 1, 1)
CALENDAR_END = date(2030, 12, 31)
OPEN_END_DATE = date(9999, 12, 31)

# SQL expressions over the date_key column.
YEAR = "cast(date_key div 10000 as int)"
MONTH = "cast(date_key div 100 % 100 as int)"
_DAY = "date_key % 100"
_IS_VALID_DATE = f"""
    case when {MONTH} < 1 or {MONTH} > 12 or {_DAY} < 1 then false
         when {_DAY} <= 28 then true
         else {_DAY} <= day(last_day(make_date({YEAR}, {MONTH}, 1))) end"""


def to_date_key(day: date) -> int:
    """Convert a Python date to a ``yyyymmdd`` date key."""
    return day.year * 10000 + day.month * 100 + day.day


def subtract_years(day: date, years: int) -> date:
    """Subtract ``years`` from a date, clamping 29 February to the 28th in non-leap years."""
    year = day.year - years
    return date(year, day.month, min(day.day, calendar.monthrange(year, day.month)[1]))


def year_span(first_year: int, last_year: int) -> tuple[date, date]:
    """Return the first and last date of a year range, clamping years to at most one year outside the calendar."""
    first, last = (
        min(max(year, CALENDAR_START.year - 1), CALENDAR_END.year + 1)
        for year in (first_year, last_year)
    )
    return date(first, 1, 1), date(last, 12, 31)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, which is unaffected by the session time zone."""
    return F.expr(f"timestamp_ntz'{timestamp:%Y-%m-%d %H:%M:%S.%f}'")


def is_date_key_in_range(
    first: date = CALENDAR_START, last: date = CALENDAR_END
) -> Column:
    """Check whether ``date_key`` is a valid warehouse calendar date between ``first`` and ``last``, inclusive."""
    min_key = to_date_key(max(first, CALENDAR_START))
    max_key = to_date_key(min(last, CALENDAR_END))
    return F.expr(
        f"date_key >= {min_key} and date_key <= {max_key} and {_IS_VALID_DATE}"
    )


def date_key_to_date() -> Column:
    """Convert ``date_key`` to a date, returning null for invalid keys such as 0 or 20250230."""
    return F.expr(f"if({_IS_VALID_DATE}, make_date({YEAR}, {MONTH}, {_DAY}), null)")


def date_col_to_key(date_col: str) -> Column:
    """Convert a date column to a date key, returning null for dates outside the warehouse calendar."""
    is_in_range = (
        f"{date_col} >= date'{CALENDAR_START}' and {date_col} <= date'{CALENDAR_END}'"
    )
    return F.expr(
        f"if({is_in_range}, year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col}), null)"
    )


def is_weekday(date_col: Column | str) -> Column:
    """Check whether a date falls on Monday through Friday."""
    return F.weekday(date_col) < 5


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name of a date."""
    return F.date_format(date_col, "MMMM")


def day_name(date_col: Column | str) -> Column:
    """Return the full English weekday name of a date."""
    return F.date_format(date_col, "EEEE")


def fiscal_quarter(date_col: Column | str) -> Column:
    """Return the fiscal quarter, ``Q1`` to ``Q4``. The fiscal year matches the calendar year."""
    return F.concat(F.lit("Q"), F.quarter(date_col).cast("string"))


def month_start() -> Column:
    """Return the first day of the month given by the ``year`` and ``month`` columns."""
    return F.expr("make_date(year, month, 1)")


def month_label() -> Column:
    """Format the ``year`` and ``month`` columns as ``yyyy-MM``."""
    return F.date_format(month_start(), "yyyy-MM")
