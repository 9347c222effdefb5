"""Adding a month to stored layers gives the same silver and features as a full build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import rows_of
from tripcast.operators import features
from tripcast.plans import build, jobs
from tripcast.plans.layers import Layers


def test_adding_a_month_equals_a_full_build(spark, small_tables):
    incremental = Layers(spark, small_tables, "incremental-test")
    name = "yellow_tripdata_2024-03.parquet"
    jobs.build_layers_without(spark, small_tables, incremental, name)
    assert jobs.add_month_file(spark, small_tables, incremental, name)

    full = Layers(spark, small_tables, "full-test")
    for layer, stored in (("silver", full.silver()), ("features", full.features())):
        got = spark.read.parquet(incremental.path(layer))
        assert rows_of(got.select(*stored.columns).collect()) == rows_of(stored.collect()), layer


def test_features_with_large_history_are_joined_month_by_month(spark, small_tables, monkeypatch):
    layers = Layers(spark, small_tables, "by-month-test")
    whole = layers.features()
    # Three months are enough to see that each gets its own snapshot.
    silver = layers.silver().filter("pickup_month BETWEEN '2024-01-01' AND '2024-03-01'")
    monkeypatch.setattr(features, "MAX_HISTORY_BROADCAST_ROWS", 0)
    build.store_features(silver, layers.calendar(), layers.weather(), layers.history(), layers.path("by_month"))
    by_month = spark.read.parquet(layers.path("by_month"))
    expected = whole.filter("pickup_month BETWEEN '2024-01-01' AND '2024-03-01'")
    assert rows_of(by_month.select(*whole.columns).collect()) == rows_of(expected.collect())


def test_layers_of_some_months_hold_only_these_and_the_columns_read(spark, small_tables):
    months = [dt.date(2024, 2, 1), dt.date(2024, 4, 1)]
    whole, some = Layers(spark, small_tables, "whole-test"), Layers(spark, small_tables, "months-test", months=months)
    columns = ["tpep_pickup_datetime", "pickup_date", "avg_duration_min_12mo"]
    expected = whole.complete().filter(F.col(build.PICKUP_MONTH).isin(months)).select(*columns, build.PICKUP_MONTH)
    got = some.complete(columns)
    assert got.columns == expected.columns and rows_of(got.collect()) == rows_of(expected.collect())
    stored = some.silver().select(build.PICKUP_MONTH).distinct().collect()
    assert {row.pickup_month for row in stored} == set(months)


def test_months_without_trips_have_no_complete_cases(spark, small_tables):
    layers = Layers(spark, small_tables, "no-trips-test", months=[dt.date(2020, 1, 1)])
    assert layers.complete(["pickup_date"]).count() == 0
