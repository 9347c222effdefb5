"""A ready-made daily calendar, as an alternative to generating one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_CSV_SCHEMA = (
    "date date, year int, month int, day_of_week int, is_weekend int, is_holiday int, "
    "is_near_holiday int, is_month_start int, is_month_end int"
)


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a calendar with the generated calendar's columns (Monday is day 0)."""
    return spark.read.csv(path, header=True, schema=CALENDAR_CSV_SCHEMA, enforceSchema=False)


def monday_first(calendar: DataFrame) -> DataFrame:
    """A calendar that counts weekdays from Sunday 0, with the generated calendar's Monday 0.

    All other columns stay as delivered, unknown flags included.
    """
    return calendar.withColumn("day_of_week", ((F.col("day_of_week") + 6) % 7).cast("int"))
