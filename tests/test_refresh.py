"""Refreshing stored route history after a month arrives equals a full rebuild."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import rows_of
from tripcast.plans import build as B
from tripcast.plans.layers import Layers
from tripcast.workspace import new_run_folder


def test_refresh_equals_full_build(spark, small_tables):
    trusted = B.trips(spark, small_tables)
    zones = B.zone_lookup(spark, small_tables)
    root = new_run_folder(spark, "refresh-test")
    missing = "yellow_tripdata_2024-03.parquet"

    B.write_by_pickup_month(B.warehouse_silver(trusted.filter(trusted.source_file != missing), zones),
                            f"{root}/silver_before")
    B.write_history(B.build_history(spark.read.parquet(f"{root}/silver_before")), f"{root}/history")

    B.write_by_pickup_month(B.warehouse_silver(trusted, zones), f"{root}/silver")
    silver = spark.read.parquet(f"{root}/silver")
    # Late rows of the arriving file fall in February, so the refresh starts there.
    B.refresh_history(silver, f"{root}/history", dt.date(2024, 2, 1))
    B.refresh_history(silver, f"{root}/history", dt.date(2024, 2, 1))  # a repeat changes nothing

    refreshed = spark.read.parquet(f"{root}/history")
    full = B.build_history(silver)
    cols = full.columns
    assert rows_of(refreshed.select(*cols).collect()) == rows_of(full.collect())


def test_an_update_reads_changed_months_and_stored_sums_only(spark, small_tables):
    silver = Layers(spark, small_tables, "update-test").silver()
    root = new_run_folder(spark, "update-test")
    sums, month = B.store_route_sums(silver, f"{root}/sums"), dt.date(2024, 3, 1)
    B.write_history(B.build_history(silver), f"{root}/history")
    # Made-up change: March has lost half of its trips, and all others are gone but for their months.
    march = silver.filter(F.col("pickup_month") == F.lit(month)).filter("minute(tpep_pickup_datetime) < 30")
    others = silver.filter(F.col("pickup_month") != F.lit(month))
    B.update_history(march.unionByName(others.dropDuplicates(["pickup_month"])), f"{root}/sums", f"{root}/history", [month])
    want = B.build_history(march.unionByName(others))
    assert rows_of(spark.read.parquet(f"{root}/history").select(*want.columns).collect()) == rows_of(want.collect())
    assert sums.schema == spark.read.parquet(f"{root}/sums").select(*sums.columns).schema
