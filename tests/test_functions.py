"""Test column expressions against exact arithmetic in Python."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from tieout.config import AuditConfig
from tieout.functions import dates
from tieout.functions.money import exact_ratio, prorate


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def round_half_away_from_zero(value: Fraction, scale: int) -> Fraction:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**scale)


def test_prorate_rounds_once_half_away_from_zero(spark):
    rng = random.Random(0)
    cents = [*range(-30, 30), *(rng.randrange(-(10**16), 10**16) for _ in range(300))]
    rows = [(Decimal(amount) / 100, rng.randrange(-3, 61)) for amount in cents]
    df = spark.createDataFrame(rows, "acv decimal(18,2), months int")
    for acv, months, due in df.withColumn("due", prorate(df.acv, df.months)).collect():
        assert due == round_half_away_from_zero(Fraction(acv) * months / 12, 2)


def test_exact_ratio_rounds_correctly_at_and_near_ties(spark):
    rng = random.Random(1)
    large_denominator = 20_000 * 10**13
    cents = [
        (1, 20_000),
        (-1, 20_000),
        (3, -20_000),
        (10**13, large_denominator + 1),
        (-1, large_denominator),
        (0, -5),
    ]
    cents += [
        (rng.randrange(-(10**9), 10**9), rng.randrange(1, 10**7)) for _ in range(300)
    ]
    rows = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cents
    ]
    df = spark.createDataFrame(rows, "a decimal(18,2), b decimal(18,2)")
    for a, b, ratio in df.withColumn("ratio", exact_ratio(df.a, df.b)).collect():
        assert repr(ratio) == repr(
            float(round_half_away_from_zero(Fraction(a) / Fraction(b), 4))
        )
    assert evaluate_expression(spark, exact_ratio(lit(1), lit(0))) is None


def test_date_arithmetic_counts_boundaries_and_clamps_to_month_end(spark):
    january = lit(date(2024, 1, 31))
    february = lit(date(2024, 2, 1))
    assert (
        evaluate_expression(spark, dates.calendar_diff("month", january, february)) == 1
    )
    assert (
        evaluate_expression(spark, dates.calendar_diff("day", february, january)) == -1
    )
    assert evaluate_expression(spark, dates.shift_date(january, 1, "month")) == date(
        2024, 2, 29
    )
    assert evaluate_expression(spark, dates.shift_date(january, -31, "day")) == date(
        2023, 12, 31
    )
    with pytest.raises(ValueError):
        dates.shift_date(january, 1, "week")


@pytest.mark.parametrize(
    "day", [date(1, 1, 31), date(1969, 12, 31), date(9999, 12, 31)]
)
def test_month_number_round_trips_for_boundary_dates(spark, day):
    date_col = lit(day.isoformat()).cast("date")
    assert evaluate_expression(
        spark, dates.month_number(date_col)
    ) == dates.month_number_of(day)
    assert (
        evaluate_expression(spark, dates.month_end(dates.month_number(date_col))) == day
    )
    assert evaluate_expression(spark, dates.year_month(date_col)) == day.isoformat()[:7]


def test_trailing_months_exclude_incomplete_month():
    assert dates.start_of_trailing_months(date(2026, 5, 31), 24) == date(2024, 6, 1)
    assert dates.start_of_trailing_months(date(2026, 5, 30), 24) == date(2024, 5, 1)


def test_config_keeps_thresholds_exact_and_rejects_negative_values():
    assert AuditConfig(tolerance=0.1).tolerance == Decimal("0.1")
    assert (
        AuditConfig(tolerance=1).as_text()
        == AuditConfig(tolerance=Decimal("1.000")).as_text()
    )
    with pytest.raises(ValueError, match="stall_days"):
        AuditConfig(stall_days=-1)
