"""Exact decimal arithmetic on euro amounts, rounding half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullifzero, when

MONEY = "decimal(18,2)"


def money(amount: Column) -> Column:
    """Cast ``amount`` to the money type, rounding to the nearest cent."""
    return amount.cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to the money type, replacing null with zero."""
    return money(coalesce(amount, lit(0)))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return money(F.sum(amount))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return money_or_zero(F.sum(amount))


def prorate(annual_value: Column, months: Column | int = 1) -> Column:
    """Prorate an annual value over ``months`` months, rounding only once."""
    return money(annual_value * months / 12)


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return (amount * 100).cast("long")


def exact_share(amount: Column, part: Column, whole: Column) -> Column:
    """Return ``amount * part / whole``, rounded once.

    ``part`` and ``whole`` must be non-negative integers.
    """
    abs_cents, part, whole = (
        n.cast("decimal(19,0)") for n in (F.abs(cents(amount)), part, whole)
    )
    share = call_function("div", abs_cents * part * 2 + whole, nullifzero(whole * 2))
    return money(when(amount < 0, -share).otherwise(share).cast("decimal(19,0)") / 100)


def exact_ratio(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """Return a ratio of amounts or counts to ``places`` decimals; null for a zero denominator.

    Spark's decimal division already rounds, so the remainder is subtracted before dividing to
    avoid double rounding errors near ties.
    """
    scale = 10**places
    abs_numerator = F.abs(numerator).cast("decimal(22,2)")
    abs_denominator = nullifzero(F.abs(denominator).cast("decimal(22,2)"))
    dividend = abs_numerator * (2 * scale) + abs_denominator
    divisor = abs_denominator * 2
    quotient = (dividend - dividend % divisor) / divisor
    signed = when((numerator < 0) != (denominator < 0), -quotient).otherwise(quotient)
    return signed.cast("double") / scale
