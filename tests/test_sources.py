"""Sources: CSV deliveries of the zone lookup and the calendar."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tripcast.operators.calendar import calendar_dimension
from tripcast.operators.cleaning import clean_lean
from tripcast.operators.weather import weather_features
from tripcast.plans import build as B
from tripcast.plans import jobs
from tripcast.sources.calendar import read_calendar_csv
from tripcast.sources.tables import TRIPS, TRIPS_LEGACY, ZONES, read_table
from tripcast.sources.trips import delivered_trips, landed_trips
from tripcast.sources.weather import flat_weather, read_flat_weather
from tripcast.sources.zones import read_zone_csv
from tripcast.workspace import new_run_folder


def test_zone_csv_round_trip(spark, small_tables):
    folder = new_run_folder(spark, "zones-csv")
    read_table(spark, small_tables, ZONES).write.csv(folder, header=True, ignoreLeadingWhiteSpace=False,
                                                     ignoreTrailingWhiteSpace=False)
    got = read_zone_csv(spark, folder)
    assert rows_of(got.collect()) == rows_of(B.zone_lookup(spark, small_tables).collect())
    assert got.filter("locationid = 264").first()["zone"] is None


def test_calendar_csv_round_trip(spark, small_tables):
    cal = calendar_dimension(spark, B.holidays(spark, small_tables))
    folder = new_run_folder(spark, "calendar-csv")
    cal.write.csv(folder, header=True)
    assert rows_of(read_calendar_csv(spark, folder).collect()) == rows_of(cal.collect())


def test_weather_json_documents(spark):
    import json
    from tripcast.sources.weather import flatten_weather, read_weather_json
    folder = new_run_folder(spark, "weather-json").removeprefix("file:")
    os.makedirs(folder)
    # Two small documents made up for the test; one name has a space, one lacks cloud cover.
    docs = {
        "Staten Island_2024_01.json": {"latitude": 40.6, "longitude": -74.1, "timezone": "America/New_York",
                                       "hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"],
                                                  "temperature_2m": [1.0, 2.0], "precipitation": [0.0, 6.0],
                                                  "rain": [0.0, 6.0], "snowfall": [0.0, 0.0],
                                                  "windspeed_10m": [3.0, 4.0], "cloudcover": [10.0, 20.0]}},
        "bronx.json": {"latitude": 40.8, "longitude": -73.9, "timezone": "America/New_York",
                       "hourly": {"time": ["2024-01-01T00:00"], "temperature_2m": [0.5], "precipitation": [0.0],
                                  "snowfall": [0.0], "windspeed_10m": [1.0]}},
    }
    for name, doc in docs.items():
        with open(os.path.join(folder, name), "w") as fh:
            json.dump(doc, fh)
    flat = flatten_weather(read_weather_json(spark, folder))
    got = sorted((r["borough"], r["precipitation"], r["cloudcover"]) for r in flat.collect())
    assert got == [("bronx", 0.0, None), ("staten island", 0.0, 10.0), ("staten island", 6.0, 20.0)]


@pytest.fixture(scope="module")
def monthly_files(small_tables, tmp_path_factory):
    """Monthly files as delivered: three layouts, and the month only in the files' names."""
    folder = tmp_path_factory.mktemp("landing zone")
    current, legacy = (os.path.join(small_tables, f"{name}.parquet") for name in (TRIPS, TRIPS_LEGACY))
    files = {
        "2023-02": (legacy, "* EXCLUDE (source_file)"),
        "2023-03": (legacy, "* EXCLUDE (source_file)"),
        "2024-01": (current, "* EXCLUDE (source_file)"),
        "2024-02": (current, "* EXCLUDE (source_file, VendorID), VendorID::INT AS VENDORID, 0.5 AS cbd_congestion_fee"),
    }
    for month, (table, columns) in files.items():
        name = f"yellow_tripdata_{month}.parquet"
        duckdb.sql(f"COPY (SELECT {columns} FROM '{table}' WHERE source_file = '{name}') TO '{folder / name}' (FORMAT parquet)")
    (folder / "readme.txt").write_text("not a trip file")
    return str(folder), [f"yellow_tripdata_{m}.parquet" for m in files]


@pytest.mark.parametrize("profile", ["bronze", "lean", "trusted"])
def test_delivered_files_give_the_same_trips_as_the_landed_tables(spark, small_tables, monthly_files, profile):
    folder, names = monthly_files
    got, want = delivered_trips(spark, folder, profile), landed_trips(spark, small_tables, profile).filter(F.col("source_file").isin(names))
    assert got.schema == want.schema
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_delivered_files_pass_the_rules_for_their_month(spark, monthly_files):
    folder, names = monthly_files
    clean = clean_lean(delivered_trips(spark, folder))
    assert {r.source_file for r in clean.select("source_file").distinct().collect()} == set(names)
    fees = {r.source_file: r.fee for r in delivered_trips(spark, folder, keep_extra=["cbd_congestion_fee"])
            .groupBy("source_file").agg(F.max("cbd_congestion_fee").alias("fee")).collect()}
    assert fees["yellow_tripdata_2024-02.parquet"] == 0.5 and fees["yellow_tripdata_2024-01.parquet"] is None


def test_jobs_take_a_folder_of_delivered_files(spark, monthly_files, tmp_path):
    folder, names = monthly_files
    for table, years in ((TRIPS, "2024"), (TRIPS_LEGACY, "2023")):
        os.makedirs(tmp_path / f"{table}.parquet")
        for name in names:
            if years in name:
                os.symlink(os.path.join(folder, name), tmp_path / f"{table}.parquet" / name)
    counts = jobs.scan_month_range(spark, str(tmp_path)).collect()
    assert {str(r.file_month) for r in counts} == {"2024-01-01", "2024-02-01"}


def test_a_folder_without_trip_files_gives_no_trips(spark, tmp_path):
    assert delivered_trips(spark, str(tmp_path)).count() == 0


def test_flat_weather_has_one_row_per_hour_and_takes_files_as_delivered(spark, small_tables, tmp_path):
    table = os.path.join(small_tables, "weather_flat.parquet")
    got = rows_of(jobs.flat_weather_features(spark, small_tables).select("weather_date", "weather_hour", "borough", "temperature").collect())
    want = duckdb.sql(f"SELECT DISTINCT time::DATE, hour(time), lower(borough), max(temperature_2m) FROM '{table}' GROUP BY time, borough").fetchall()
    assert got == rows_of(want)
    names = [n for n, in duckdb.sql(f"SELECT DISTINCT file_name FROM '{table}' WHERE file_name LIKE '%_2024_03%'").fetchall()]
    for name in names:
        lacking = ", rain" if "Queens" in name else ""
        duckdb.sql(f"COPY (SELECT * EXCLUDE (file_name, borough{lacking}) FROM '{table}' WHERE file_name = '{name}') TO '{tmp_path / name}' (FORMAT parquet)")
    delivered = weather_features(flat_weather(read_flat_weather(spark, str(tmp_path))))
    march = jobs.flat_weather_features(spark, small_tables).filter("weather_date >= '2024-03-01' AND weather_date < '2024-04-01'")
    assert rows_of(delivered.collect()) == rows_of(march.collect()) != []


def test_features_with_the_office_calendar(spark, small_tables):
    rows = jobs.trip_features_office_calendar(spark, small_tables)
    assert rows.columns == jobs.trip_features(spark, small_tables).columns
    table = os.path.join(small_tables, "daily_calendar.parquet")
    holidays = {str(d): h for d, h in duckdb.sql(f"SELECT date, is_holiday FROM '{table}'").fetchall()}
    got = rows.groupBy("pickup_date").agg(F.min("is_holiday").alias("low"), F.max("is_holiday").alias("high"), F.min("is_weekend").alias("weekend")).collect()
    assert all(r.low == r.high == holidays.get(str(r.pickup_date)) for r in got)
    assert all(r.weekend == (r.pickup_date.weekday() > 4) for r in got if str(r.pickup_date) in holidays)


def test_compact_trips_lie_in_few_files_per_month(spark, small_tables):
    month = (F.col("tpep_pickup_datetime") >= "2024-03-01") & (F.col("tpep_pickup_datetime") < "2024-04-01")
    stored = jobs.bronze_compact(spark, small_tables)
    file_name = F.input_file_name()
    assert stored.select(file_name).distinct().count() == 6
    assert 1 <= stored.filter(month).select(file_name).distinct().count() <= 2
