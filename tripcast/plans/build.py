"""Layer builders: bronze, silver, weather, calendar, route history and trip features.

Each builder takes DataFrames and returns a DataFrame; the ``write_*`` helpers store a
layer once in a shared folder (partitioned by month where later steps prune on it) so
that every later step reads a short plan instead of recomputing the lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import calendar as cal
from tripcast.operators import cleaning, features, history, joins, sampling, weather, zones
from tripcast.plans.tables import clear_partitions, overwrite_partitions, save_table, stored_months
from tripcast.sources import tables as T
from tripcast.sources import trips as S
from tripcast.sources.weather import flatten_weather
from tripcast.sources.zones import conform_zones

SILVER_COLUMNS = S.TRIP_COLUMN_NAMES + ["trip_duration_seconds"] + zones.SILVER_ZONE_COLUMNS + [
    "is_speed_suspicious"]
LEAN_COLUMNS = S.TRIP_COLUMN_NAMES + ["trip_duration_seconds", "snapshot_month"] + zones.SILVER_ZONE_COLUMNS
PICKUP_MONTH = "pickup_month"
MONTHS_AT_ONCE = 12  # whose features are written side by side, to keep a cluster busy


# ---------------------------------------------------------------- inputs of a table folder

def trips(spark: SparkSession, folder: str, profile: str = "trusted") -> DataFrame:
    return S.landed_trips(spark, folder, profile)


def zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return conform_zones(T.read_table(spark, folder, T.ZONES))


def holidays(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, T.HOLIDAYS)


def weather_docs(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, T.WEATHER_DOCS)


# ---------------------------------------------------------------- silver

def warehouse_silver(trusted_trips: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """All valid 2023-2024 trips with duration, zone context and the speed flag."""
    clean = cleaning.with_speed_flag(cleaning.clean_warehouse(trusted_trips))
    return zones.enrich_zones(clean, zone_dim).select(*SILVER_COLUMNS)


def lean_silver(trusted_trips: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Trips of each monthly file passing the lean rules, with zone context."""
    return zones.enrich_zones(cleaning.clean_lean(trusted_trips), zone_dim).select(*LEAN_COLUMNS)


def write_by_pickup_month(df: DataFrame, path: str) -> DataFrame:
    """Store trips partitioned by pickup month; returns the stored table, which may be empty.

    The rebalance hint lets adaptive execution split a heavy month over several tasks
    and merge light ones, so file sizes stay even without a hand-tuned repartition.
    """
    out = df.withColumn(PICKUP_MONTH, F.trunc("tpep_pickup_datetime", "month"))
    save_table(out.hint("rebalance", PICKUP_MONTH), path, mode="replace", partition_by=[PICKUP_MONTH])
    return df.sparkSession.read.schema(out.schema).parquet(path)


def months_per_file(trusted_trips: DataFrame) -> DataFrame:
    """The pickup months in which each delivered file has valid trips."""
    return cleaning.clean_warehouse(trusted_trips).select(
        "source_file", F.trunc("tpep_pickup_datetime", "month").alias(PICKUP_MONTH)).distinct()


def read_trips_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


# ---------------------------------------------------------------- weather and calendar

def weather_features(docs: DataFrame) -> DataFrame:
    return weather.weather_features(flatten_weather(docs))


def trip_calendar(spark: SparkSession, holiday_list: DataFrame) -> DataFrame:
    return cal.trip_calendar(cal.calendar_dimension(spark, holiday_list))


# ---------------------------------------------------------------- route history

def build_history(silver: DataFrame, start: dt.date = history.HISTORY_START,
                  end: dt.date = history.HISTORY_END) -> DataFrame:
    return history.route_history(silver, history.snapshot_months(silver, start, end))


def write_history(hist: DataFrame, path: str, refresh: bool = False) -> None:
    """Store history partitioned by snapshot month; ``refresh`` replaces only the
    snapshot partitions present in ``hist``."""
    hist = hist.hint("rebalance", "snapshot_month")
    if refresh:
        overwrite_partitions(hist, path, ["snapshot_month"])
    else:
        save_table(hist, path, mode="replace", partition_by=["snapshot_month"])


def refresh_history(silver: DataFrame, path: str, month: dt.date, last_month: dt.date | None = None,
                    end: dt.date = history.HISTORY_END) -> tuple[dt.date, dt.date]:
    """Recompute only the snapshots that changes to ``month`` through ``last_month`` affect, and replace them.

    Reads just the trips those snapshots can see (partition-pruned on pickup month).
    Returns the (first, last) snapshot months of the refreshed range.
    """
    first, last = month.replace(day=1), history.affected_snapshots(last_month or month)[1]
    last = min(last, dt.date(end.year, end.month, 1))
    visible = history.trips_for_snapshots(silver, first, last)
    snaps = history.snapshot_months(silver, history.HISTORY_START, end).filter(
        F.col("snapshot_month").between(F.lit(first), F.lit(last))
    )
    _replace_snapshots(history.route_history(visible, snaps), path, first, last)
    return first, last


def _replace_snapshots(refreshed: DataFrame, path: str, first: dt.date, last: dt.date) -> None:
    """Make ``refreshed`` the stored history's snapshots from ``first`` to ``last``."""
    refreshed = refreshed.checkpoint()
    write_history(refreshed, path, refresh=True)
    # Snapshots that lost their last trip; at most one per month of the range.
    emptied = stored_months(refreshed.sparkSession, path).filter(F.col("snapshot_month").between(F.lit(first), F.lit(last))) \
        .join(refreshed, "snapshot_month", "left_anti").collect()
    clear_partitions(refreshed.sparkSession, path, "snapshot_month", [row.snapshot_month for row in emptied])


def store_route_sums(silver: DataFrame, path: str, months: list[dt.date] | None = None) -> DataFrame:
    """Store the sums per month and route that history is made of, or replace those of ``months``.

    ``silver`` is stored by pickup month, so only the trips of these months are read.
    """
    changed = silver if months is None else silver.filter(F.col(PICKUP_MONTH).isin(months))
    sums = history.route_months(changed).checkpoint()
    overwrite_partitions(sums.hint("rebalance", "month"), path, ["month"])
    if months is not None:
        filled = {row.month for row in sums.select("month").distinct().collect()}
        clear_partitions(silver.sparkSession, path, "month", [month for month in months if month not in filled])
    return silver.sparkSession.read.schema(sums.schema).parquet(path)


def update_history(silver: DataFrame, sums_path: str, path: str, months: list[dt.date]) -> tuple[dt.date, dt.date]:
    """Bring stored history up to date after the trips of ``months`` changed.

    Reads the trips of these months and, for all others, the stored sums. Returns the (first, last)
    snapshot months that were replaced.
    """
    sums = store_route_sums(silver, sums_path, months)
    first, last = min(months), min(history.affected_snapshots(max(months))[1], history.HISTORY_END.replace(day=1))
    snapshots = silver.select(F.col(PICKUP_MONTH).alias("snapshot_month")).filter(F.col("snapshot_month").between(F.lit(first), F.lit(last)))
    seen = sums.filter((F.col("month") >= F.add_months(F.lit(first), -max(history.HORIZONS))) & (F.col("month") < F.lit(last)))
    _replace_snapshots(history.history_from_sums(seen, snapshots), path, first, last)
    return first, last


# ---------------------------------------------------------------- features

def store_features(silver: DataFrame, trip_cal: DataFrame, weather_table: DataFrame, hist: DataFrame, path: str,
                   wanted: Callable[[DataFrame], DataFrame] = lambda feats: feats) -> DataFrame:
    """Store the features of ``silver``'s trips by pickup month, or replace those of its months.

    ``wanted`` picks the rows and columns to store. Returns the stored table.

    A month's trips need only that month's snapshot of ``hist``. When all of it is too large to be sent
    to every task, the months are joined and written one by one, so the wide rows are never shuffled.
    """
    spark, pickup, months = silver.sparkSession, F.trunc("tpep_pickup_datetime", "month"), []
    if not joins.fits_broadcast(hist, features.MAX_HISTORY_BROADCAST_ROWS):
        stored_month = F.col(PICKUP_MONTH) if PICKUP_MONTH in silver.columns else pickup
        months = [row[0] for row in silver.select(stored_month).distinct().collect()]  # of two years at most
    if not months:
        feats = wanted(feature_table(silver, trip_cal, weather_table, hist).withColumn(PICKUP_MONTH, pickup))
        overwrite_partitions(feats, path, [PICKUP_MONTH])
        return spark.read.schema(feats.schema).parquet(path)

    def store(month: dt.date) -> None:
        trips = features.month_window(silver, month, 1, "tpep_pickup_datetime")
        feats = feature_table(trips, trip_cal, weather_table, hist.filter(F.col("snapshot_month") == F.lit(month)))
        feats = wanted(feats.withColumn(PICKUP_MONTH, F.lit(month))).drop(PICKUP_MONTH)
        save_table(feats, f"{path}/{PICKUP_MONTH}={month}", mode="replace")

    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        list(pool.map(store, sorted(months)))
    return spark.read.parquet(path)


def feature_table(silver: DataFrame, trip_cal: DataFrame, weather_table: DataFrame,
                  hist: DataFrame) -> DataFrame:
    return features.trip_features(silver, trip_cal, weather_table, hist)


# ---------------------------------------------------------------- lean sample

def sample_months(lean: DataFrame, n_rows: int = sampling.DEFAULT_ROWS,
                  power: float = sampling.DEFAULT_POWER, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    return sampling.stratified_sample(lean, n_rows, power, seed).select(*LEAN_COLUMNS)
