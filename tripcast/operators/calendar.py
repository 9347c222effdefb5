"""The daily calendar dimension, generated from a date span and a holiday list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.timefeatures import (
    cyclical, day_of_week, flag, month_label, payroll_window,
)

CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)  # inclusive
# Columns a trip receives from the calendar, in order.
TRIP_CALENDAR_COLUMNS = ["date", "is_holiday", "is_near_holiday", "sin_dow", "cos_dow", "is_weekend",
                         "sin_month", "cos_month", "is_payroll_window", "month", "year"]


def days(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )


def calendar_dimension(spark: SparkSession, holidays: DataFrame, start: dt.date = CALENDAR_START,
                       end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day: weekday (Monday 0), weekend, holiday, near-holiday, month edges.

    A day is near a holiday when the day before or after is one and it is not one itself.
    Holiday names are ignored and repeated dates count once. The calendar is a few
    hundred rows per year, so the holiday lookups are broadcast joins.
    """
    hol = F.broadcast(holidays.select(F.col("holiday_date").cast("date").alias("h")).distinct())
    cal = days(spark, start, end)
    near = (
        hol.select(F.date_add("h", 1).alias("n"))
        .unionByName(hol.select(F.date_sub("h", 1).alias("n")))
        .distinct()
    )
    cal = (
        cal.join(hol, cal["date"] == hol["h"], "left")
        .join(F.broadcast(near), F.col("date") == near["n"], "left")
    )
    is_holiday = F.col("h").isNotNull()
    return cal.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        day_of_week(F.col("date")).alias("day_of_week"),
        flag(day_of_week(F.col("date")) >= 5).alias("is_weekend"),
        flag(is_holiday).alias("is_holiday"),
        flag(F.col("n").isNotNull() & ~is_holiday).alias("is_near_holiday"),
        flag(F.dayofmonth("date") == 1).alias("is_month_start"),
        flag(F.col("date") == F.last_day("date")).alias("is_month_end"),
    )


def with_cyclical(calendar: DataFrame) -> DataFrame:
    sin_dow, cos_dow = cyclical(F.col("day_of_week"), 7)
    sin_month, cos_month = cyclical(F.col("month"), 12)
    return calendar.select("*", sin_dow.alias("sin_dow"), cos_dow.alias("cos_dow"),
                           sin_month.alias("sin_month"), cos_month.alias("cos_month"))


def with_payroll(calendar: DataFrame) -> DataFrame:
    return calendar.withColumn("is_payroll_window", payroll_window(F.col("date")))


def trip_calendar(calendar: DataFrame) -> DataFrame:
    """The eleven calendar columns a trip receives, keyed by ``date``."""
    return with_payroll(with_cyclical(calendar)).select(*TRIP_CALENDAR_COLUMNS)


def month_bounds(calendar: DataFrame, run_prefix: str = "xgb_mae") -> DataFrame:
    """Per month of the calendar: bounds, three-months-back start, label and run name."""
    months = calendar.select(F.trunc("date", "month").alias("month_start")).distinct()
    return months.select(
        "month_start",
        F.add_months("month_start", 1).alias("next_month_start"),
        F.last_day("month_start").alias("last_day"),
        F.add_months("month_start", -3).alias("train_start"),
        month_label(F.col("month_start")).alias("month_label"),
        F.concat(F.lit(run_prefix + "_"), month_label(F.col("month_start"))).alias("run_name"),
    )
