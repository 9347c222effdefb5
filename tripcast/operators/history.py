"""Point-in-time route history over several look-back horizons.

For snapshot month ``s`` and horizon ``h`` months, a trip is in the window when
``s - h months <= pickup < s``; the snapshot's own month is never used, which keeps the
label of a trip picked up in ``s`` out of its features. Routes are directed and keyed by
zone name, so location ids that share a name pool.

Every window boundary is a month start, so the history never needs a range join over
trips. Trips are first reduced to one row per (pickup month, route) with sums and
non-null counts. Each route-month is then fanned out to the (at most 12) snapshots that
can see it, and a second aggregation adds up the route-months with ``lag <= h`` for each
horizon. The fan-out touches route-months, not trips: its size is bounded by zones
squared times months whatever the number of trips, both aggregations combine map-side
(so a hot route collapses before the shuffle), and the plan has no nested-loop join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.trips import duration_minutes, speed

HORIZONS = (3, 6, 9, 12)
HISTORY_START = dt.date(2023, 1, 1)
HISTORY_END = dt.date(2024, 12, 31)  # inclusive, the whole day
ROUTE_KEYS = ["pu_zone", "do_zone"]
# Measures averaged over each horizon, with the per-trip value they average.
MEASURES = ("fare", "distance", "duration_min", "speed")


def history_columns(horizons=HORIZONS) -> list[str]:
    cols = [f"trip_count_{h}mo" for h in horizons]
    for m in MEASURES:
        cols += [f"avg_{m}_{h}mo" for h in horizons]
    return cols


def _measure_values(trips: DataFrame) -> dict[str, Column]:
    return {
        "fare": F.col("fare_amount").cast("double"),
        "distance": F.col("trip_distance").cast("double"),
        "duration_min": duration_minutes(F.col("trip_duration_seconds")),
        "speed": speed(F.col("trip_distance"), F.col("trip_duration_seconds")),
    }


def snapshot_months(silver: DataFrame, start: dt.date = HISTORY_START,
                    end: dt.date = HISTORY_END) -> DataFrame:
    """Distinct first-of-month of pickups within [start, end], end day included whole."""
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    pickup = F.col("tpep_pickup_datetime")
    return (
        silver.filter((pickup >= lo) & (pickup < hi))
        .select(F.trunc(pickup, "month").alias("snapshot_month"))
        .distinct()
    )


def route_months(silver: DataFrame) -> DataFrame:
    """One row per (pickup month, route): trip count, and per measure a sum and a count.

    Trips without a known route are summed up too, so that every month with trips has a row.
    """
    values = _measure_values(silver)
    aggs = [F.count(F.lit(1)).alias("n")]
    for m, v in values.items():
        aggs += [F.sum(v).alias(f"{m}_sum"), F.count(v).alias(f"{m}_n")]
    return (
        silver.groupBy(F.trunc("tpep_pickup_datetime", "month").alias("month"), *ROUTE_KEYS)
        .agg(*aggs)
    )


def months_with_trips(monthly: DataFrame, start: dt.date = HISTORY_START, end: dt.date = HISTORY_END) -> DataFrame:
    """``snapshot_months`` from the rows of ``route_months``."""
    return monthly.filter(F.col("month").between(F.lit(start.replace(day=1)), F.lit(end))).select(F.col("month").alias("snapshot_month")).distinct()


def _snapshot_dim(snapshots: DataFrame) -> DataFrame:
    """Snapshot months, broadcast: one row per calendar month of the history span, so
    the dimension is bounded by the span (24 rows for two years), never by trip volume."""
    return F.broadcast(snapshots.select("snapshot_month").distinct())


def _fan_out(monthly: DataFrame, snapshots: DataFrame, max_lag: int) -> DataFrame:
    """Each route-month under every snapshot 1..max_lag months later that exists."""
    lagged = monthly.withColumn("lag_months", F.explode(F.sequence(F.lit(1), F.lit(max_lag))))
    lagged = lagged.withColumn("snapshot_month", F.add_months("month", F.col("lag_months")))
    return lagged.join(_snapshot_dim(snapshots), "snapshot_month", "left_semi")


def route_history(silver: DataFrame, snapshots: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Trip count and mean fare, distance, duration (min) and speed (miles/s) per horizon.

    One row per snapshot and directed zone-name pair with a trip in its longest window.
    An empty shorter horizon has count 0 and null averages.
    """
    return history_from_sums(route_months(silver), snapshots, horizons)


def history_from_sums(monthly: DataFrame, snapshots: DataFrame, horizons=HORIZONS) -> DataFrame:
    """``route_history`` from the rows of ``route_months``, which may be stored and kept current."""
    horizons = tuple(sorted(horizons))
    fanned = _fan_out(monthly.dropna(subset=ROUTE_KEYS), snapshots, horizons[-1])
    aggs = []
    for h in horizons:
        inside = F.col("lag_months") <= h
        aggs.append(F.sum(F.when(inside, F.col("n")).otherwise(F.lit(0))).alias(f"trip_count_{h}mo"))
        for m in MEASURES:
            aggs.append(F.sum(F.when(inside, F.col(f"{m}_sum"))).alias(f"_{m}_sum_{h}"))
            aggs.append(F.sum(F.when(inside, F.col(f"{m}_n"))).alias(f"_{m}_n_{h}"))
    grouped = fanned.groupBy("snapshot_month", *ROUTE_KEYS).agg(*aggs)
    averages = [
        F.try_divide(F.col(f"_{m}_sum_{h}"), F.col(f"_{m}_n_{h}").cast("double")).alias(f"avg_{m}_{h}mo")
        for m in MEASURES for h in horizons
    ]
    return grouped.select(
        "snapshot_month", *ROUTE_KEYS,
        *[F.col(f"trip_count_{h}mo").cast("bigint").alias(f"trip_count_{h}mo") for h in horizons],
        *averages,
    )


def lookback_pairs(silver: DataFrame, snapshots: DataFrame, max_lag: int = 12) -> DataFrame:
    """Every (snapshot, trip) pair with ``snapshot - max_lag months <= pickup < snapshot``.

    The pairing is an equi-join on the snapshot month generated from each trip's own
    month, so no range condition reaches the join.
    """
    trips = silver.filter(F.col("pu_zone").isNotNull() & F.col("do_zone").isNotNull()).select(
        *ROUTE_KEYS, "tpep_pickup_datetime", "fare_amount", "trip_distance", "trip_duration_seconds",
        F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag_months"),
    )
    trips = trips.withColumn(
        "snapshot_month", F.add_months(F.trunc("tpep_pickup_datetime", "month"), F.col("lag_months"))
    )
    return trips.join(_snapshot_dim(snapshots), "snapshot_month", "left_semi").select(
        "snapshot_month", *ROUTE_KEYS, "tpep_pickup_datetime", "fare_amount", "trip_distance",
        "trip_duration_seconds", F.col("lag_months").cast("int").alias("lag_months"),
    )


def route_history_from_pairs(pairs: DataFrame, horizons=HORIZONS) -> DataFrame:
    """``route_history`` averaged over the pairs of ``lookback_pairs`` one by one.

    Each trip is counted under up to twelve snapshots, so this costs many times what
    ``route_history`` does; it serves to check and to time that one.
    """
    values = _measure_values(pairs)
    inside = {h: F.col("lag_months") <= h for h in horizons}
    counts = [F.count_if(near).alias(f"trip_count_{h}mo") for h, near in inside.items()]
    means = [F.avg(F.when(near, value)).alias(f"avg_{m}_{h}mo")
             for m, value in values.items() for h, near in inside.items()]
    return pairs.groupBy("snapshot_month", *ROUTE_KEYS).agg(*counts, *means)


def affected_snapshots(month: dt.date, max_lag: int = 12) -> tuple[dt.date, dt.date]:
    """Snapshots a change to ``month`` can alter: that month through ``max_lag`` later."""
    first = dt.date(month.year, month.month, 1)
    total = first.year * 12 + first.month - 1 + max_lag
    return first, dt.date(total // 12, total % 12 + 1, 1)


def trips_for_snapshots(silver: DataFrame, first: dt.date, last: dt.date,
                        max_lag: int = 12) -> DataFrame:
    """The trips any snapshot in [first, last] can see: pickups in [first - max_lag, last)."""
    total = first.year * 12 + first.month - 1 - max_lag
    lo = dt.datetime(total // 12, total % 12 + 1, 1)
    hi = dt.datetime.combine(last, dt.time())
    pickup = F.col("tpep_pickup_datetime")
    if "pickup_month" in silver.columns:  # then only the months in question are read
        silver = silver.filter((F.col("pickup_month") >= F.lit(lo.date())) & (F.col("pickup_month") < F.lit(hi.date())))
    return silver.filter((pickup >= F.lit(lo).cast("timestamp_ntz")) & (pickup < F.lit(hi).cast("timestamp_ntz")))
