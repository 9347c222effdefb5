"""Physical plans stay on the JVM and never fall back to nested-loop joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.plans import build as B
from tripcast.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_plan(spark, small_tables):
    silver = B.warehouse_silver(B.trips(spark, small_tables), B.zone_lookup(spark, small_tables))
    feats = B.feature_table(silver, B.trip_calendar(spark, B.holidays(spark, small_tables)),
                            B.weather_features(B.weather_docs(spark, small_tables)), B.build_history(silver))
    plan = _plan(feats)
    assert "NestedLoop" not in plan and "Python" not in plan and "CartesianProduct" not in plan


def test_silver_scan_pushes_filters_and_prunes(spark, small_tables):
    silver = B.warehouse_silver(B.trips(spark, small_tables), B.zone_lookup(spark, small_tables))
    plan = _plan(silver.select("tpep_pickup_datetime", "pu_zone"))
    assert "PushedFilters: [IsNotNull(payment_type)" in plan or "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_compact_files_are_not_sorted_in_one_task_each(spark, small_tables, monkeypatch):
    monkeypatch.setattr(DataFrame, "sortWithinPartitions", None)
    bronze = jobs.bronze_compact(spark, small_tables)
    assert len(bronze.inputFiles()) == 6
    spans = bronze.groupBy(F.input_file_name()).agg(F.min("tpep_pickup_datetime").alias("first"), F.max("tpep_pickup_datetime").alias("last")) \
        .dropna().orderBy("first", "last").collect()
    assert all(a["last"] <= b["first"] for a, b in zip(spans, spans[1:]))
