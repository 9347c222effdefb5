"""Rule-based trip validation.

Two rule sets exist. ``warehouse`` keeps all 2023-2024 trips inside mostly strict ranges
and requires a valid rate code; ``lean`` validates one monthly file at a time with
inclusive ranges and keeps only pickups inside the file's own month. In both, a null in a
tested column fails the row. Rules are plain predicates ANDed into one ``filter``, so they
run in the scan's code-generated stage. Ranges on integer and time columns reach the Parquet
reader; double columns are first cleared of NaN.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.trips import speed_flag
from tripcast.sources.trips import with_duration, with_file_month

MIN_DURATION_S = 60
MAX_DURATION_S = 3600
WAREHOUSE_SPAN = (dt.date(2023, 1, 1), dt.date(2025, 1, 1))  # [start, end)


def _c(name: str) -> Column:
    return F.col(name)


def _common_rules() -> list[Column]:
    return [
        _c("passenger_count") < 7,
        _c("payment_type").between(1, 4),
        _c("extra") >= 0,
        _c("mta_tax").isin(0.0, 0.5),
        _c("improvement_surcharge").isin(0.0, 1.0),
        _c("congestion_surcharge") >= 0,
        _c("airport_fee") >= 0,
        _c("tpep_dropoff_datetime") > _c("tpep_pickup_datetime"),
        _c("trip_duration_seconds").between(MIN_DURATION_S, MAX_DURATION_S),
    ]


def named_warehouse_rules(span: tuple[dt.date, dt.date] = WAREHOUSE_SPAN) -> dict[str, Column]:
    """The warehouse rules, each under the name of the column it tests."""
    start, end = (F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz") for day in span)
    return {
        "passenger_count": _c("passenger_count") < 7,
        "trip_distance": (_c("trip_distance") > 0) & (_c("trip_distance") < 100),
        "ratecodeid": _c("ratecodeid").between(1, 6),
        "fare_amount": (_c("fare_amount") > 0) & (_c("fare_amount") < 200),
        "payment_type": _c("payment_type").between(1, 4),
        "tip_amount": (_c("tip_amount") >= 0) & (_c("tip_amount") < 500),
        "extra": _c("extra") >= 0,
        "mta_tax": _c("mta_tax").isin(0.0, 0.5),
        "tolls_amount": (_c("tolls_amount") >= 0) & (_c("tolls_amount") < 50),
        "improvement_surcharge": _c("improvement_surcharge").isin(0.0, 1.0),
        "total_amount": _c("total_amount").between(0, 200),
        "congestion_surcharge": _c("congestion_surcharge") >= 0,
        "airport_fee": _c("airport_fee") >= 0,
        "tpep_pickup_datetime": (_c("tpep_pickup_datetime") >= start) & (_c("tpep_pickup_datetime") < end),
        # A valid duration also means that the drop-off comes after the pickup.
        "trip_duration_seconds": _c("trip_duration_seconds").between(MIN_DURATION_S, MAX_DURATION_S),
    }


def warehouse_rules(span: tuple[dt.date, dt.date] = WAREHOUSE_SPAN) -> list[Column]:
    return list(named_warehouse_rules(span).values())


def lean_rules() -> list[Column]:
    month = _c("snapshot_month").cast("timestamp_ntz")
    return _common_rules() + [
        _c("trip_distance").between(0.01, 100),
        _c("fare_amount").between(0.01, 200),
        _c("tip_amount").between(0, 500),
        _c("tolls_amount").between(0, 50),
        _c("total_amount").between(0.01, 200),
        _c("tpep_pickup_datetime") >= month,
        _c("tpep_pickup_datetime") < F.add_months(_c("snapshot_month"), 1).cast("timestamp_ntz"),
    ]


def all_of(rules: list[Column]) -> Column:
    out = rules[0]
    for r in rules[1:]:
        out = out & r
    return out


def clean_warehouse(trusted_trips: DataFrame, span: tuple[dt.date, dt.date] = WAREHOUSE_SPAN) -> DataFrame:
    """Trips passing the warehouse rules, with ``trip_duration_seconds``; repeats stay."""
    return with_duration(trusted_trips).filter(all_of(warehouse_rules(span)))


def clean_lean(trusted_trips: DataFrame) -> DataFrame:
    """Trips passing the lean rules, with duration and the file's ``snapshot_month``."""
    return with_file_month(with_duration(trusted_trips)).filter(all_of(lean_rules()))


def with_speed_flag(trips: DataFrame) -> DataFrame:
    """Add ``is_speed_suspicious`` without removing any row."""
    return trips.withColumn(
        "is_speed_suspicious", speed_flag(F.col("trip_distance"), F.col("trip_duration_seconds"))
    )


def with_failed_rules(trusted_trips: DataFrame, span: tuple[dt.date, dt.date] = WAREHOUSE_SPAN) -> DataFrame:
    """Every trip with ``failed_rules``, the names of the warehouse rules it fails; valid trips have none."""
    failed = [F.when(F.coalesce(rule, F.lit(False)), F.lit(None)).otherwise(F.lit(name))
              for name, rule in named_warehouse_rules(span).items()]
    return with_duration(trusted_trips).withColumn("failed_rules", F.array_compact(F.array(*failed)))


def rejection_counts(judged: DataFrame) -> DataFrame:
    """Per delivered file and rule: all trips, those failing the rule, and those failing no other."""
    names = list(named_warehouse_rules())
    fails = lambda name: F.array_contains("failed_rules", name)
    counts = [F.struct(F.lit(name).alias("rule"), F.count_if(fails(name)).alias("n_failed"),
                       F.count_if(fails(name) & (F.size("failed_rules") == 1)).alias("n_failed_only")) for name in names]
    per_file = judged.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_trips"), F.array(*counts).alias("rules"))
    return per_file.select("source_file", "n_trips", F.inline("rules")) \
        .select("source_file", "rule", "n_trips", "n_failed", "n_failed_only")
