"""Names of the landed tables and a reader for a folder that holds them as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPS = "taxi_trips"
TRIPS_LEGACY = "taxi_trips_legacy"
ZONES = "taxi_zones"
WEATHER_DOCS = "weather_docs"
WEATHER_FLAT = "weather_flat"
HOLIDAYS = "holiday_list"
DAILY_CALENDAR = "daily_calendar"
LANDED_FILES = "landed_files"
TRACKING_RUNS = "tracking_runs"
BOOSTER_SCORES = "booster_scores"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
