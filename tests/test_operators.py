"""Boundary rules and laws of the operators, on small rows built in the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripcast.operators import cleaning, encoding, history
from tripcast.operators import weather as WO
from tripcast.operators.features import time_of_day, trip_flags
from tripcast.sources.trips import TRIP_SCHEMA, conform_layout
from tripcast.sources.weather import flatten_weather, weather_file_keys

# A valid trip made up for the tests; each case changes one field at a time.
BASE = dict(
    vendorid=1, tpep_pickup_datetime=dt.datetime(2024, 3, 10, 10, 0, 0),
    tpep_dropoff_datetime=dt.datetime(2024, 3, 10, 10, 10, 0), passenger_count=1.0, trip_distance=2.0,
    ratecodeid=1.0, store_and_fwd_flag="N", pulocationid=10, dolocationid=20, payment_type=1,
    fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0, improvement_surcharge=1.0,
    total_amount=12.5, congestion_surcharge=0.0, airport_fee=0.0,
    source_file="yellow_tripdata_2024-03.parquet",
)


def trips(spark, variants: list[dict]):
    rows = []
    for i, v in enumerate(variants):
        r = dict(BASE, **v)
        rows.append(tuple(r[f.name] for f in TRIP_SCHEMA.fields))
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    return conform_layout(df, "trusted")


@pytest.mark.parametrize("variant,lean_keeps,warehouse_keeps", [
    ({"trip_distance": 100.0}, True, False),
    ({"fare_amount": 200.0, "total_amount": 200.0}, True, False),
    ({"tip_amount": 500.0, "total_amount": 150.0, "fare_amount": 10.0}, True, False),
    ({"tolls_amount": 50.0, "total_amount": 62.5}, True, False),
    ({"ratecodeid": 99.0}, True, False),
    ({"ratecodeid": None}, True, False),
    ({"trip_distance": 0.005}, False, True),
    ({"total_amount": 0.0}, False, True),
    ({"tpep_pickup_datetime": dt.datetime(2024, 2, 29, 23, 0),
      "tpep_dropoff_datetime": dt.datetime(2024, 2, 29, 23, 10)}, False, True),
    ({"passenger_count": 0.0}, True, True),
    ({"passenger_count": 6.0}, True, True),
    ({"passenger_count": 7.0}, False, False),
    ({"passenger_count": None}, False, False),
    ({"airport_fee": float("nan")}, False, False),
    ({"airport_fee": None}, False, False),
    ({"mta_tax": 0.8}, False, False),
])
def test_rule_sets_disagree_where_expected(spark, variant, lean_keeps, warehouse_keeps):
    df = trips(spark, [variant])
    assert (cleaning.clean_lean(df).count() == 1) == lean_keeps
    assert (cleaning.clean_warehouse(df).count() == 1) == warehouse_keeps


def test_duration_bounds_are_inclusive(spark):
    start = BASE["tpep_pickup_datetime"]
    variants = [{"tpep_dropoff_datetime": start + dt.timedelta(seconds=s), "vendorid": s}
                for s in (59, 60, 3600, 3601)]
    df = trips(spark, variants)
    tags = lambda out: sorted(r["vendorid"] for r in out.collect())
    assert tags(cleaning.clean_warehouse(df)) == [60, 3600]
    assert tags(cleaning.clean_lean(df)) == [60, 3600]


def test_missing_airport_fee_column_is_zero(spark):
    raw = trips(spark, [{}]).drop("airport_fee")
    assert conform_layout(raw, "lean").first()["airport_fee"] == 0.0
    assert conform_layout(raw, "bronze").first()["airport_fee"] is None


def test_rush_hours(spark):
    times = [dt.datetime(2024, 3, 1, 6, 59), dt.datetime(2024, 3, 1, 7, 0),
             dt.datetime(2024, 3, 1, 9, 59), dt.datetime(2024, 3, 1, 10, 0)]
    df = trips(spark, [{"tpep_pickup_datetime": t, "fare_amount": float(i)} for i, t in enumerate(times)])
    got = [r["is_rush_hour_morning"] for r in time_of_day(df).orderBy("fare_amount").collect()]
    assert got == [0, 1, 1, 0]


def test_trip_flags_null_zones_and_newark(spark):
    df = trips(spark, [{}, {"fare_amount": 11.0}]).select(
        "*",
        F.when(F.col("fare_amount") == 11.0, F.lit("Newark Airport")).alias("pu_zone"),
        F.lit(None).cast("string").alias("do_zone"),
        F.lit(None).cast("string").alias("pu_borough"),
        F.lit(None).cast("string").alias("do_borough"),
    )
    rows = trip_flags(df).orderBy("fare_amount").collect()
    assert [r["is_same_zone"] for r in rows] == [0, 0]
    assert [r["is_airport_pu_trip"] for r in rows] == [0, 0]


def _history_input(spark, pickups, zone=("A", "B")):
    rows = [(t, zone[0], zone[1], 10.0, 2.0, 600) for t in pickups]
    return spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, pu_zone string, do_zone string, "
                                       "fare_amount double, trip_distance double, trip_duration_seconds bigint")


def test_history_window_edges(spark):
    s = dt.datetime(2024, 6, 1)
    pickups = [s, dt.datetime(2023, 6, 1), dt.datetime(2023, 5, 31, 23, 59, 59)]
    silver = _history_input(spark, pickups)
    snaps = spark.createDataFrame([(s.date(),)], "snapshot_month date")
    row = history.route_history(silver, snaps).first()
    assert row["trip_count_12mo"] == 1  # only the trip exactly 12 months earlier
    assert row["trip_count_3mo"] == 0 and row["avg_fare_3mo"] is None


def test_idle_route_keeps_longer_horizons(spark):
    silver = _history_input(spark, [dt.datetime(2024, 1, 15)])
    snaps = spark.createDataFrame([(dt.date(2024, 6, 1),)], "snapshot_month date")
    row = history.route_history(silver, snaps).first()
    assert (row["trip_count_3mo"], row["trip_count_6mo"], row["trip_count_12mo"]) == (0, 1, 1)
    assert row["avg_fare_3mo"] is None and row["avg_fare_6mo"] == 10.0
    assert row["avg_speed_6mo"] == pytest.approx(2.0 / 600)


def test_history_plan_has_no_nested_loop_or_python(spark):
    silver = _history_input(spark, [dt.datetime(2024, 1, 15)])
    plan = history.route_history(silver, history.snapshot_months(silver))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "NestedLoop" not in plan and "Python" not in plan


def _counts(spark, counts):
    rows = [(dt.date(2024, 1, 1), i + 1, 1, c) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "snapshot_month date, pulocationid bigint, dolocationid bigint, "
                                       "trip_count bigint")


def _lean_rows(spark, per_route: dict[int, int]):
    rows = []
    for pu, n in per_route.items():
        for i in range(n):
            r = dict(BASE, pulocationid=pu, fare_amount=float(i))
            rows.append(r)
    df = spark.createDataFrame([tuple(r[f.name] for f in TRIP_SCHEMA.fields) for r in rows], TRIP_SCHEMA)
    # Exact repeats of a row are kept as separate trips (odd rows).
    df = df.unionByName(df.filter(F.col("fare_amount") == 0.0))
    return df.withColumn("snapshot_month", F.lit(dt.date(2024, 3, 1)))


def test_encoders_follow_their_orders(spark):
    train = spark.createDataFrame([("c",), ("c",), ("b",), ("a",)], "vendor_name string")
    seen = spark.createDataFrame([("a",), ("b",), ("c",), ("z",)], "vendor_name string")
    ordinal = encoding.code_table(encoding.ordinal_codes(train, ["vendor_name"]), seen, "minus_one",
                                  ["vendor_name"])
    freq = encoding.code_table(encoding.frequency_codes(train, ["vendor_name"]), seen, "count", ["vendor_name"])
    as_dict = lambda df: {r["value"]: r["code"] for r in df.collect()}
    assert as_dict(ordinal) == {"a": 0, "b": 1, "c": 2, "z": -1}
    assert as_dict(freq) == {"a": 1, "b": 2, "c": 0, "z": 3}


WEATHER_SCHEMA = ("file_name string, hourly struct<time: array<string>, temperature_2m: array<double>, "
                  "precipitation: array<double>, snowfall: array<double>, windspeed_10m: array<double>, "
                  "cloudcover: array<double>>")


def test_weather_documents_odd_shapes(spark):
    # Weather documents made up for the test: a short list, a missing list, null and empty.
    t2 = ["2024-01-01T00:00", "2024-01-01T01:00"]
    docs = spark.createDataFrame([
        ("staten_island.json", (t2, [1.0, 2.0], [0.0], [0.0, 0.0], [1.0, 1.0], None)),
        ("Staten Island_2024_01.json", (t2, [1.0, 2.0], [5.0, 0.0], [5.0, 0.0], [1.0, 1.0], [1.0, 1.0])),
        ("bronx.json", None),
        ("queens.json", ([], [], [], [], [], [])),
    ], WEATHER_SCHEMA)
    keys = {r["file_name"]: (r["borough"], r["mode"]) for r in weather_file_keys(docs).collect()}
    assert keys["staten_island.json"] == ("staten island", "bulk")
    assert keys["Staten Island_2024_01.json"] == ("staten island", "monthly")
    flat = flatten_weather(docs)
    assert flat.count() == 4
    short = flat.filter(F.col("file_name") == "staten_island.json").orderBy("time").collect()
    assert short[0]["precipitation"] == 0.0 and short[1]["precipitation"] is None
    assert short[0]["cloudcover"] is None and short[0]["rain"] is None
    hourly = WO.weather_hourly(flat).filter(F.col("precipitation") == 5.0).first()
    assert hourly["weather_condition"] == "heavy_rain"


@pytest.mark.parametrize("temp,cond", [(-5.0, "clear"), (35.0, "hot"), (None, "clear"), (-5.1, "cold")])
def test_weather_condition_thresholds(spark, temp, cond):
    flat = spark.createDataFrame(
        [(temp, None, None, None)],
        "temperature_2m double, precipitation double, snowfall double, windspeed_10m double")
    assert WO.with_flags(flat).first()["weather_condition"] == cond


def test_latest_delivery_wins(spark):
    rows = [
        (dt.date(2024, 2, 1), 0, "bronx", 1.0, dt.datetime(2024, 1, 1), "bronx_2024_01.json"),
        (dt.date(2024, 2, 1), 0, "bronx", 2.0, dt.datetime(2024, 2, 1), "bronx_2024_02.json"),
    ]
    hourly = spark.createDataFrame(rows, "weather_date date, weather_hour int, borough string, "
                                         "temperature double, doc_start timestamp_ntz, file_name string")
    for c in WO.HOURLY_COLUMNS:
        if c not in hourly.columns:
            hourly = hourly.withColumn(c, F.lit(None).cast("double"))
    out = WO.latest_per_key(hourly, ["doc_start", "file_name"]).collect()
    assert len(out) == 1 and out[0]["temperature"] == 2.0


def test_salted_history_join_equals_broadcast_join(spark):
    from tests.compare import rows_of
    from tripcast.operators.features import hot_routes, join_route_history
    # Made-up trips on one hot route and one quiet route.
    pickups = [dt.datetime(2024, 1, 15)] * 30 + [dt.datetime(2024, 2, 10)] * 5
    silver = _history_input(spark, pickups).unionByName(
        _history_input(spark, [dt.datetime(2024, 2, 3)], zone=("C", "D")))
    hist = history.route_history(silver, history.snapshot_months(silver))
    trips = silver.repartition(4)
    broadcast = join_route_history(trips, hist)
    hot = [(r._month, r._pu, r._do) for r in hot_routes(trips, 0.5).collect()]
    assert len(hot) == 1 and hot[0][0] == dt.date(2024, 1, 1)
    salted = join_route_history(trips, hist, max_broadcast_rows=0, salt_buckets=4, hot_share=0.5)
    assert salted.count() == silver.count()
    assert rows_of(salted.select(*broadcast.columns).collect()) == rows_of(broadcast.collect())
