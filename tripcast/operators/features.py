"""The trip feature table: per-trip features, then calendar, weather and route history.

Every trip keeps exactly one row: the calendar and the weather are unique on their join
keys (weather is made unique before it gets here) and route history is unique per
(snapshot, route). Calendar and weather are small, bounded dimensions (days, and hours
times boroughs) and are broadcast behind a size check. Route history is bounded by
zones squared times months; when it is too large to broadcast it is joined by a salted
shuffle join, so the busiest route's trips spread over several tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions import codes
from tripcast.functions import trips as TF
from tripcast.functions.timefeatures import EVENING_RUSH, MORNING_RUSH, cyclical, in_hours
from tripcast.operators.calendar import TRIP_CALENDAR_COLUMNS
from tripcast.operators.history import ROUTE_KEYS, history_columns
from tripcast.operators.joins import fits_broadcast, maybe_broadcast
from tripcast.sources.trips import MONEY_COLUMNS
from tripcast.sources.weather import normalise_borough

PICKUP_MONTH = "pickup_month"  # the partition column of stored trips and features
LABEL = "trip_duration_minutes"
WEATHER_MEASURES = ["temperature", "precipitation", "snow", "windspeed", "cloudcover"]
WEATHER_FEATURE_COLUMNS = ["weather_condition", "is_bad_weather"] + WEATHER_MEASURES
# Numeric model inputs, in the order the model sees them.
NUMERIC_FEATURES = [
    "pickup_hour", "sin_hour", "cos_hour", "is_rush_hour_morning", "is_rush_hour_evening",
    "passenger_count", "is_airport_pu_trip", "is_airport_do_trip", "is_store_and_fwd",
    "is_same_borough", "is_near_holiday", "is_holiday", "is_same_zone",
    "sin_dow", "cos_dow", "is_weekend", "sin_month", "cos_month", "is_payroll_window",
    "temperature", "precipitation", "snow", "windspeed", "cloudcover",
    "avg_duration_min_3mo", "avg_duration_min_12mo", "avg_distance_3mo", "avg_distance_12mo",
    "avg_speed_3mo", "avg_speed_12mo", "avg_fare_3mo", "avg_fare_12mo",
    "trip_count_3mo", "trip_count_12mo",
]
# Categorical model inputs, encoded before assembly.
CATEGORICAL_FEATURES = ["vendor_name", "rate_code_type", "payment_type_str", "pu_borough", "do_borough"]
TRACE_COLUMNS = ["pickup_date", "pu_zone", "do_zone"]
MODEL_COLUMNS = [LABEL] + NUMERIC_FEATURES + CATEGORICAL_FEATURES + TRACE_COLUMNS
# The columns of a silver trip that the model columns follow from.
MODEL_TRIP_COLUMNS = ["tpep_pickup_datetime", "trip_duration_seconds", "vendorid", "ratecodeid", "payment_type", "passenger_count",
                      "store_and_fwd_flag", "pu_zone", "pu_borough", "do_zone", "do_borough"]
# Broadcast bounds, in rows, keeping each broadcast side to roughly 100 MB or less.
# Weather rows are hours times boroughs (ten columns); calendar rows are days; route
# history rows (about 250 bytes each) are routes times snapshot months.
MAX_WEATHER_ROWS = 1_000_000
MAX_CALENDAR_ROWS = 100_000
MAX_HISTORY_BROADCAST_ROWS = 300_000
# Buckets that spread one route's trips when route history is joined by a shuffle.
HISTORY_SALT_BUCKETS = 16
# A route with more than this share of all trips is too much for one task of the join.
HOT_ROUTE_SHARE = 0.001


def time_of_day(trips: DataFrame) -> DataFrame:
    """Add pickup date and hour, rush-hour flags and the hour's sine and cosine."""
    hour = F.hour("tpep_pickup_datetime")
    sin_h, cos_h = cyclical(hour, 24)
    return trips.select(
        "*",
        F.to_date("tpep_pickup_datetime").alias("pickup_date"),
        hour.alias("pickup_hour"),
        in_hours(hour, MORNING_RUSH).alias("is_rush_hour_morning"),
        in_hours(hour, EVENING_RUSH).alias("is_rush_hour_evening"),
        sin_h.alias("sin_hour"),
        cos_h.alias("cos_hour"),
    )


def trip_flags(trips: DataFrame) -> DataFrame:
    return trips.select(
        "*",
        TF.store_and_forward(F.col("store_and_fwd_flag")).alias("is_store_and_fwd"),
        TF.same(F.col("pu_borough"), F.col("do_borough")).alias("is_same_borough"),
        TF.same(F.col("pu_zone"), F.col("do_zone")).alias("is_same_zone"),
        TF.airport(F.col("pu_zone")).alias("is_airport_pu_trip"),
        TF.airport(F.col("do_zone")).alias("is_airport_do_trip"),
    )


def trip_ratios(trips: DataFrame) -> DataFrame:
    return trips.select(
        "*",
        TF.duration_minutes(F.col("trip_duration_seconds")).alias("trip_duration_minutes"),
        TF.tip_share(F.col("tip_amount"), F.col("fare_amount")).alias("tip_pct"),
        TF.speed(F.col("trip_distance"), F.col("trip_duration_seconds")).alias("speed"),
    )


def trip_part(silver: DataFrame) -> DataFrame:
    """The per-trip feature columns of a silver trip."""
    t = trip_ratios(trip_flags(time_of_day(silver)))
    return t.select(
        F.col("vendorid").alias("vendor_id"),
        codes.vendor_name(F.col("vendorid")).alias("vendor_name"),
        "tpep_pickup_datetime", "pickup_date", "pickup_hour",
        "is_rush_hour_morning", "is_rush_hour_evening", "sin_hour", "cos_hour",
        "tpep_dropoff_datetime", "passenger_count", "trip_distance",
        F.col("ratecodeid").alias("rate_code_id"),
        codes.rate_code_type(F.col("ratecodeid")).alias("rate_code_type"),
        "store_and_fwd_flag", "is_store_and_fwd",
        "pulocationid", "dolocationid",
        "pu_zone", "pu_borough", "do_zone", "do_borough",
        "is_same_borough", "is_same_zone", "is_airport_pu_trip", "is_airport_do_trip",
        "payment_type",
        codes.payment_type_str(F.col("payment_type")).alias("payment_type_str"),
        "trip_duration_seconds", "trip_duration_minutes", "is_speed_suspicious",
        *MONEY_COLUMNS, "tip_pct",
    )


def join_calendar(trips: DataFrame, trip_calendar: DataFrame) -> DataFrame:
    """Left match on pickup date; a date outside the calendar gives nulls."""
    cal = maybe_broadcast(trip_calendar.select(*TRIP_CALENDAR_COLUMNS), MAX_CALENDAR_ROWS)
    return trips.join(cal, trips["pickup_date"] == cal["date"], "left")


def join_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Left match on pickup date, hour and normalised pickup borough; no fallback."""
    w = maybe_broadcast(
        weather.select(
            F.col("weather_date").alias("_wd"), F.col("weather_hour").alias("_wh"),
            F.col("borough").alias("_wb"), *WEATHER_FEATURE_COLUMNS,
        ),
        MAX_WEATHER_ROWS,
    )
    cond = (
        (trips["pickup_date"] == w["_wd"])
        & (trips["pickup_hour"] == w["_wh"])
        & (normalise_borough(trips["pu_borough"]) == w["_wb"])
    )
    return trips.join(w, cond, "left").drop("_wd", "_wh", "_wb")


def hot_routes(trips: DataFrame, share: float = HOT_ROUTE_SHARE) -> DataFrame:
    """Months and routes (``_month``, ``_pu``, ``_do``) with more than ``share`` of all trips.

    So there are fewer than ``1 / share`` of them. Missing zones count as a route.
    """
    counts = trips.groupBy(F.trunc("tpep_pickup_datetime", "month").alias("_month"), F.col("pu_zone").alias("_pu"),
                           F.col("do_zone").alias("_do")).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.filter(F.col("_n") > total * share).drop("_n")


def join_route_history(trips: DataFrame, history: DataFrame,
                       max_broadcast_rows: int = MAX_HISTORY_BROADCAST_ROWS,
                       salt_buckets: int = HISTORY_SALT_BUCKETS, hot_share: float = HOT_ROUTE_SHARE) -> DataFrame:
    """Attach the history of the trip's own pickup month; never an older snapshot.

    Route history is at most zones squared per month. When its size check allows, it is
    broadcast. Otherwise both sides are shuffled by month and route, and only routes with more
    than ``hot_share`` of all trips are salted: their trips are spread over ``salt_buckets``
    buckets and their history is copied to each.
    """
    h = history.select(
        F.col("snapshot_month").alias("_snap"),
        F.col("pu_zone").alias("_pz"), F.col("do_zone").alias("_dz"),
        *history_columns(),
    )
    month = F.trunc("tpep_pickup_datetime", "month")
    matches = (month == F.col("_snap")) & (F.col("pu_zone") == F.col("_pz")) & (F.col("do_zone") == F.col("_dz"))
    if fits_broadcast(h, max_broadcast_rows):
        return trips.join(F.broadcast(h), matches, "left").drop("_snap", "_pz", "_dz")

    hot = F.broadcast(hot_routes(trips, hot_share).withColumn("_buckets", F.lit(salt_buckets)))

    def with_buckets(rows: DataFrame, *keys: Column) -> DataFrame:
        same = [key.eqNullSafe(F.col(name)) for key, name in zip(keys, ("_month", "_pu", "_do"))]
        return rows.join(hot, same, "left").drop("_month", "_pu", "_do").fillna(1, ["_buckets"])

    salted = with_buckets(trips, month, F.col("pu_zone"), F.col("do_zone")) \
        .withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.col("_buckets"))).drop("_buckets")
    copies = with_buckets(h, F.col("_snap"), F.col("_pz"), F.col("_dz")) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))).drop("_buckets")
    return salted.join(copies, matches & (F.col("_salt") == F.col("_copy")), "left") \
        .drop("_snap", "_pz", "_dz", "_salt", "_copy")


def trip_features(silver: DataFrame, trip_calendar: DataFrame, weather: DataFrame,
                  history: DataFrame) -> DataFrame:
    """One row per silver trip: trip features, calendar, weather and route history."""
    t = trip_part(silver)
    t = join_calendar(t, trip_calendar)
    t = join_weather(t, weather)
    return join_route_history(t, history)


def trip_columns(features: DataFrame) -> list[str]:
    """The feature columns that come from the trip itself; they determine all others."""
    attached = {*history_columns(), *WEATHER_FEATURE_COLUMNS, *TRIP_CALENDAR_COLUMNS}
    return [c for c in features.columns if c not in attached]


def complete_cases(features: DataFrame) -> DataFrame:
    """Rows with a label, every model input, a pickup date and both zones."""
    return features.dropna(how="any", subset=MODEL_COLUMNS)


def month_window(rows: DataFrame, first_month, months: int, date_col: str = "pickup_date") -> DataFrame:
    """Rows whose date lies in ``months`` months starting at ``first_month``."""
    start = (first_month if isinstance(first_month, Column) else F.lit(first_month)).cast("date")
    end = F.add_months(start, months)
    return in_months(rows, start, end).filter((F.col(date_col) >= start) & (F.col(date_col) < end))


def picked_up_in(trips: DataFrame, months: list[dt.date]) -> DataFrame:
    """Trips of the given pickup months.

    A plain range reaches the files' statistics; the months between the first and last are then sorted out.
    """
    pickup, after = F.col("tpep_pickup_datetime"), F.add_months(F.lit(max(months)), 1)
    near = trips.filter((pickup >= F.lit(min(months)).cast("timestamp_ntz")) & (pickup < after.cast("timestamp_ntz")))
    return near.filter(F.trunc(pickup, "month").isin(months))


def in_months(rows: DataFrame, start: Column, end: Column) -> DataFrame:
    """Read only the month partitions in [start, end) of a table stored by pickup month."""
    if PICKUP_MONTH not in rows.columns:
        return rows
    return rows.filter((F.col(PICKUP_MONTH) >= F.trunc(start, "month")) & (F.col(PICKUP_MONTH) < end))


def rolling_split(rows: DataFrame, test_month, train_months: int = 3) -> tuple[DataFrame, DataFrame]:
    """Train on the ``train_months`` months before ``test_month``; test on that month."""
    start = F.add_months(F.lit(test_month).cast("date"), -train_months)
    return month_window(rows, start, train_months), month_window(rows, test_month, 1)


__all__ = [
    "LABEL", "NUMERIC_FEATURES", "CATEGORICAL_FEATURES", "TRACE_COLUMNS", "ROUTE_KEYS",
    "time_of_day", "trip_flags", "trip_ratios", "trip_part", "join_calendar", "join_weather",
    "join_route_history", "trip_features", "complete_cases", "rolling_split", "month_window",
]
