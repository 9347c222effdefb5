"""Time features: hour of day, rush hours, cyclical encodings, payroll days, month bounds."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MORNING_RUSH = (7, 9)    # inclusive hours
EVENING_RUSH = (16, 19)  # inclusive hours
PAYROLL_DAYS = (13, 17)  # inclusive mid-month days


def flag(cond: Column) -> Column:
    """1 where the condition holds, 0 where it fails or is null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def cyclical(value: Column, period: int) -> tuple[Column, Column]:
    """Sine and cosine of ``value`` placed on a cycle of length ``period``."""
    angle = F.lit(2.0 * math.pi) * value.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def in_hours(hour: Column, bounds: tuple[int, int]) -> Column:
    return flag(hour.between(bounds[0], bounds[1]))


def day_of_week(day: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(day)


def payroll_window(day: Column) -> Column:
    """1 on the first or last day of a month or on days 13 to 17."""
    dom = F.dayofmonth(day)
    return flag((dom == 1) | (day == F.last_day(day)) | dom.between(*PAYROLL_DAYS))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def month_label(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")
