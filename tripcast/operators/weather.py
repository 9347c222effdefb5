"""The hourly weather table: measures, threshold flags, a condition, one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions import weather as W

WEATHER_KEY = ["weather_date", "weather_hour", "borough"]
HOURLY_COLUMNS = [
    "weather_date", "weather_hour", "borough", "temperature", "precipitation", "snow", "windspeed",
    "cloudcover", "is_heavyrain", "is_snowfall", "is_highwind", "is_cold", "is_hot",
    "weather_condition", "is_bad_weather",
]


def with_flags(flat: DataFrame) -> DataFrame:
    """Add the five flags, ``is_bad_weather`` and ``weather_condition`` to flattened rows."""
    flags = W.weather_flags(F.col("temperature_2m"), F.col("precipitation"), F.col("snowfall"),
                            F.col("windspeed_10m"))
    out = flat.select("*", *[c.alias(n) for n, c in flags.items()])
    named = {n: F.col(n) for n in flags}
    return out.select("*", W.bad_weather(list(named.values())).alias("is_bad_weather"),
                      W.condition(named).alias("weather_condition"))


def weather_hourly(flat: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 15-column hourly table; ``keep`` carries extra columns (e.g. ``doc_start``)."""
    f = with_flags(flat)
    return f.select(
        F.to_date("time").alias("weather_date"),
        F.hour("time").alias("weather_hour"),
        "borough",
        F.col("temperature_2m").alias("temperature"),
        "precipitation",
        F.col("snowfall").alias("snow"),
        F.col("windspeed_10m").alias("windspeed"),
        "cloudcover",
        *W.FLAG_COLUMNS, "weather_condition", "is_bad_weather",
        *keep,
    )


def latest_per_key(hourly: DataFrame, order_cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per weather key: the row with the greatest ``order_cols`` wins.

    ``keep`` names further columns to return.

    A key is delivered at most a handful of times (bulk, monthly, overflow day), so the
    window sorts tiny groups.
    """
    w = Window.partitionBy(*WEATHER_KEY).orderBy(*[F.col(c).desc_nulls_last() for c in order_cols])
    return (
        hourly.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(*HOURLY_COLUMNS, *(keep or []))
    )


def weather_features(flat: DataFrame) -> DataFrame:
    """Unique hourly weather: the document whose first time is latest wins a key.

    A monthly delivery thus beats a bulk one and the previous month's overflow day.
    """
    hourly = weather_hourly(flat, keep=("doc_start", "file_name"))
    return latest_per_key(hourly, ["doc_start", "file_name"])
