"""Demographic tags derived from profile and supplement rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagsmith.functions.numbers import fixed_text, let, parse_decimal_number

# Age group labels with their inclusive lower bounds, youngest first.
AGE_GROUPS = [(0, "under 18"), (18, "18-24"), (25, "25-29"), (30, "30-34"), (35, "35-39"), (40, "40-49"), (50, "50+")]

# Zodiac signs: for each month, the last day that still takes that month's
# sign, and the sign. A later day takes the next month's sign; after Dec 21
# the sign is Capricorn again.
ZODIAC_CUTOFFS = [19, 18, 20, 19, 20, 21, 22, 22, 22, 23, 22, 21]
ZODIAC_SIGNS = ["摩羯座", "水瓶座", "双鱼座", "白羊座", "金牛座", "双子座",
                "巨蟹座", "狮子座", "处女座", "天秤座", "天蝎座", "射手座"]

# Household: the gender tag when neither the profile nor its supplement says.
HOUSEHOLD = "home"


def utc_date(epoch_ms: Column) -> Column:
    """Calendar date in UTC of epoch milliseconds, whatever the session's zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(epoch_ms / 86_400_000).cast("int"))


def age(birthday_ms: Column, as_of: _dt.date) -> Column:
    """Years between the birth year and the year of ``as_of``; month and day ignored."""
    return (F.lit(as_of.year) - F.year(utc_date(birthday_ms))).cast("int")


def age_group(age_col: Column) -> Column:
    """Age group label; null when the age is null."""
    expr = F.when(age_col.isNull(), F.lit(None).cast("string"))
    for lower, label in reversed(AGE_GROUPS[1:]):
        expr = expr.when(age_col >= lower, F.lit(label))
    return expr.otherwise(F.lit(AGE_GROUPS[0][1]))


def gender_tag(profile_gender: Column, supplement_gender: Column) -> Column:
    """Profile gender, else the supplement's, else household; '' counts as a value."""
    return F.coalesce(profile_gender, supplement_gender, F.lit(HOUSEHOLD))


def _measure(value: Column, unit: Column, factors: dict[str, float], divisors: dict[str, float]) -> Column:
    u = F.lower(unit)

    def convert(number: Column) -> Column:
        converted = number
        for name, factor in factors.items():
            converted = F.when(u == name, number * F.lit(factor)).otherwise(converted)
        for name, divisor in divisors.items():
            converted = F.when(u == name, number / F.lit(divisor)).otherwise(converted)
        return F.when(unit.isNotNull() & number.isNotNull(), fixed_text(converted, 1))

    return let(parse_decimal_number(value), convert)


def height_cm(value: Column, unit: Column) -> Column:
    """Height in centimetres as one-decimal text: inches x 2.54, metres x 100, other units as given."""
    return _measure(value, unit, {"in": 2.54, "m": 100.0}, {})


def weight_kg(value: Column, unit: Column) -> Column:
    """Weight in kilograms as one-decimal text: pounds x 0.453592, grams / 1000, other units as given."""
    return _measure(value, unit, {"lb": 0.453592}, {"g": 1000.0})


def constellation(date: Column) -> Column:
    """Zodiac sign of a birth date; null without a date."""
    month = F.month(date)
    day = F.dayofmonth(date)
    cutoff = F.element_at(F.array(*[F.lit(c) for c in ZODIAC_CUTOFFS]), month)
    signs = F.array(*[F.lit(s) for s in ZODIAC_SIGNS + ZODIAC_SIGNS[:1]])
    index = F.when(day <= cutoff, month).otherwise(month + 1)
    return F.when(date.isNotNull(), F.element_at(signs, index))
