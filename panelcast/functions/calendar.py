"""Calendar columns: month periods, quarters, cyclical month and season flags."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_key(year: Column, month: Column) -> Column:
    """First day of the booking month built from year and month columns."""
    return F.make_date(year, month, F.lit(1))


def quarter_of(month: Column) -> Column:
    """Quarter 1-4 of a month number."""
    return (F.floor((month - 1) / 3) + 1).cast("int")


def month_sin(month: Column) -> Column:
    """Month on the unit circle so December sits next to January (sine)."""
    return F.sin(F.lit(2 * math.pi) * month / 12)


def month_cos(month: Column) -> Column:
    return F.cos(F.lit(2 * math.pi) * month / 12)


def is_q4(month: Column) -> Column:
    """1 in October to December."""
    return F.when(month >= 10, 1).otherwise(0).cast("int")


def is_nov_dec(month: Column) -> Column:
    return F.when(month.isin(11, 12), 1).otherwise(0).cast("int")


def carried_is_q4(month: Column) -> Column:
    """Fourth-quarter flag of the legacy forecast definitions: floor(m/3)+1 == 4.

    That test is true for September to November, not October to December;
    it is kept for the carry-mode future features, which reproduce the
    legacy forecasts.
    """
    return F.when(F.floor(month / 3) + 1 == 4, 1).otherwise(0).cast("int")


def period_label(period: Column) -> Column:
    """``yyyy-MM`` label of a month period."""
    return F.date_format(period, "yyyy-MM")
