"""Calendar arithmetic on dates, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    datediff,
    last_day,
    lit,
    sequence,
    substring_index,
    trunc,
    when,
    year,
)

_EPOCH = date(1970, 1, 1)
_EPOCH_MONTH = _EPOCH.year * 12 + _EPOCH.month


def month_number(date_col: Column | str) -> Column:
    """Return the number of calendar months since January 1970, which is month 0."""
    return year(date_col) * 12 + F.month(date_col) - _EPOCH_MONTH


def month_number_of(day: date) -> int:
    """Return the ``month_number`` of a Python date."""
    return day.year * 12 + day.month - _EPOCH_MONTH


def month_start(month_num: Column | str) -> Column:
    """Return the first day of the month with the given ``month_number``."""
    return add_months(lit(_EPOCH), month_num)


def month_end(month_num: Column | str) -> Column:
    """Return the last day of the month with the given ``month_number``."""
    return last_day(month_start(month_num))


def month_range(first: Column, last: Column) -> Column:
    """Return the month numbers from ``first`` to ``last`` inclusive, or null if there are none."""
    return when(first <= last, sequence(first, last))


def trailing_months(as_of: date, count: int) -> range:
    """Return the month numbers of the last ``count`` months ending on or before ``as_of``."""
    end_exclusive = month_number_of(as_of + timedelta(days=1))
    return range(end_exclusive - count, end_exclusive)


def start_of_trailing_months(as_of: date, count: int) -> date:
    """Return the first day of the ``trailing_months`` range."""
    years, month = divmod(trailing_months(as_of, count).start, 12)
    return date(_EPOCH.year + years, month + 1, 1)


def days_before(as_of: date, date_col: Column | str) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``; negative for later dates."""
    return datediff(lit(as_of), date_col)


def calendar_diff(
    unit: Literal["day", "month"], start: Column | str, end: Column | str
) -> Column:
    """Count the day or month boundaries crossed, so 31 January to 1 February is one month."""
    if unit == "day":
        return datediff(end, start)
    if unit == "month":
        return month_number(end) - month_number(start)
    raise ValueError(f"unit must be 'day' or 'month', got {unit!r}")


def shift_date(
    date_col: Column | str, offset: Column | int, unit: Literal["day", "month"]
) -> Column:
    """Shift a date by a signed number of days or months, clamping to the end of shorter months."""
    if unit == "day":
        return date_add(date_col, offset)
    if unit == "month":
        return add_months(date_col, offset)
    raise ValueError(f"unit must be 'day' or 'month', got {unit!r}")


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring_index(trunc(date_col, "month").cast("string"), "-", 2)
