"""Fitted duration models: reproducible, and coded as the encoders say."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import rows_of
from tripcast.operators import features as FE
from tripcast.plans import jobs
from tripcast.plans.layers import Layers

QUICK = {"maxIter": 5, "maxDepth": 3}


@pytest.fixture(scope="module")
def split(spark, small_tables):
    rows = jobs.complete_cases(spark, small_tables).checkpoint()
    return FE.rolling_split(rows, jobs.SPLIT_MONTH)


def predictions(model, test):
    return rows_of(model.transform(test).select(FE.LABEL, "prediction").collect())


def test_models_need_no_other_trip_columns(spark, small_tables):
    month = dt.date(2024, 6, 1)
    layers = Layers(spark, small_tables, months=[month])
    columns = [c for c in FE.MODEL_COLUMNS if not c.startswith("avg_")]  # the last digits of averages vary
    narrow = layers.complete(columns)
    assert {*spark.read.parquet(layers.path("model_trips")).columns} == {*FE.MODEL_TRIP_COLUMNS, FE.PICKUP_MONTH}
    whole = Layers(spark, small_tables, months=[month], weather=layers.weather(), history=layers.history())
    expected = whole.complete([*columns, "trip_distance"]).drop("trip_distance")
    assert rows_of(narrow.collect()) == rows_of(expected.collect()) and narrow.count() > 0
