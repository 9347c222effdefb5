"""Late, returning and corrected deliveries, and ids that do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from tests.compare import rows_of
from tripcast.operators import cleaning
from tripcast.operators import features as FE
from tripcast.plans import build as B
from tripcast.plans import jobs
from tripcast.plans.layers import Layers
from tripcast.sources import trips as S
from tripcast.streaming.trip_files import start_silver_stream
from tripcast.workspace import new_run_folder

DAY = 86_400


def test_stream_reads_late_files_and_no_file_twice(spark, small_tables, tmp_path):
    raw = spark.read.parquet(f"{small_tables}/taxi_trips.parquet")
    names = [f"yellow_tripdata_2024-0{k}.parquet" for k in (1, 2, 3)]
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(name: str, day: int) -> None:
        raw.filter(raw.source_file == name).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "made"))
        part = next((tmp_path / "made").glob("part-*.parquet"))
        shutil.copy(part, landing / name)
        os.utime(landing / name, (1_700_000_000 + day * DAY,) * 2)
        start_silver_stream(spark, [(str(landing), raw.schema)], B.zone_lookup(spark, small_tables),
                            str(tmp_path / "silver"), str(tmp_path / "progress")).awaitTermination()

    land(names[0], 0)
    land(names[1], 31)
    land(names[0], 62)  # delivered again under its name
    land(names[2], 5)   # late, with an old time
    want = cleaning.clean_warehouse(S.conform_layout(raw.filter(raw.source_file.isin(names)))).count()
    assert spark.read.parquet(str(tmp_path / "silver")).count() == want


def test_trip_ids_do_not_depend_on_partitions(spark, small_tables):
    ids = []
    for partitions in ("8", "5"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        ids.append({r.trip_id for r in jobs.trip_ids(spark, small_tables).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert ids[0] == ids[1]


def test_adding_an_early_month_equals_a_full_build(spark, small_tables):
    layers = Layers(spark, small_tables, "early-month")
    name = "yellow_tripdata_2023-06.parquet"
    jobs.build_layers_without(spark, small_tables, layers, name)
    assert jobs.add_month_file(spark, small_tables, layers, name)
    full = Layers(spark, small_tables, "early-month-full")
    for layer, stored in (("history", full.history()), ("features", full.features())):
        got = spark.read.parquet(layers.path(layer)).select(*stored.columns)
        assert rows_of(got.collect()) == rows_of(stored.collect()), layer


def test_correcting_a_file_equals_a_full_build(spark, small_tables, tmp_path):
    """December's file is delivered again with no trips, so its month disappears."""
    name = "yellow_tripdata_2024-12.parquet"
    layers = Layers(spark, small_tables, "corrected")
    jobs.build_layers_without(spark, small_tables, layers, None)
    for table in os.listdir(small_tables):
        if table != "taxi_trips.parquet":
            os.symlink(f"{small_tables}/{table}", tmp_path / table)
    trips = spark.read.parquet(f"{small_tables}/taxi_trips.parquet")
    trips.filter(trips.source_file != name).write.parquet(str(tmp_path / "taxi_trips.parquet"))
    assert jobs.add_month_file(spark, str(tmp_path), layers, name)
    assert not jobs.add_month_file(spark, str(tmp_path), layers, name)
    full = Layers(spark, str(tmp_path), "corrected-full")
    for layer, stored in (("silver", full.silver()), ("history", full.history()), ("features", full.features())):
        got = spark.read.parquet(layers.path(layer)).select(*stored.columns)
        assert rows_of(got.collect()) == rows_of(stored.collect()), layer


def test_training_windows_read_only_their_months(spark, small_tables):
    rows = Layers(spark, small_tables, "pruned").features()
    for part in FE.rolling_split(rows, dt.date(2024, 6, 1)):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(pickup_month" in plan


def test_every_trip_is_valid_or_in_quarantine(spark, small_tables):
    path = new_run_folder(spark, "quarantine-test") + "/rejected"
    counts = jobs.rejected_trips(spark, small_tables, path).collect()
    trips = S.landed_trips(spark, small_tables, "trusted")
    valid = cleaning.clean_warehouse(trips)
    quarantine = spark.read.parquet(path)
    assert quarantine.count() + valid.count() == trips.count()
    files = trips.select("source_file").distinct().count()
    assert len(counts) == 15 * files
    assert sum(r.n_failed_only for r in counts) == quarantine.filter("size(failed_rules) = 1").count()
    assert sum(r.n_failed for r in counts) == quarantine.selectExpr("sum(size(failed_rules)) s").first().s


def test_backfill_and_reruns_store_each_month_once(spark, small_tables):
    store = new_run_folder(spark, "ingest-test") + "/silver_lean"
    month = jobs.ingest_month(spark, small_tables, store=store).count()
    assert month > 0 and jobs.ingest_month(spark, small_tables, store=store).count() == month
    jobs.backfill_months(spark, small_tables, "2024-01", "2024-04", store)
    clean = cleaning.clean_lean(S.landed_trips(spark, small_tables, "trusted"))
    routed = clean.filter("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")
    months = [dt.date(2024, k, 1) for k in (1, 2, 3, 4)]
    assert spark.read.parquet(store).count() == routed.filter(routed.snapshot_month.isin(months)).count()


def test_short_run_on_sampled_trips_trains_one_model(spark, small_tables):
    rows = jobs.month_range_build(spark, small_tables).collect()
    assert [(r.test_month, r.train_start, r.train_end, r.run_name) for r in rows] == [
        ("2024-04", "2024-01", "2024-03", "test_xgb_2024-04")]
    assert rows[0].n_train > 0 and rows[0].mae > 0


def test_last_december_is_added_to_the_recent_months(spark, small_tables):
    rows = {r.train_set: r for r in jobs.december_last_year(spark, small_tables).collect()}
    complete = Layers(spark, small_tables, "december-test").complete()
    december = complete.filter("trunc(pickup_date, 'month') = date'2023-12-01'").count()
    assert set(rows) == {"recent", "recent_and_last_year"}
    assert rows["recent_and_last_year"].n_train - rows["recent"].n_train == december
    assert rows["recent"].n_test == rows["recent_and_last_year"].n_test > 0


def test_assembled_features_have_fixed_order_and_codes(spark, small_tables):
    rows = jobs.assemble_features(spark, small_tables).collect()
    assert {r.split for r in rows} == {"train", "test"}
    assert all(len(r.features) == len(FE.NUMERIC_FEATURES + FE.CATEGORICAL_FEATURES) for r in rows)
    train = [r.features[len(FE.NUMERIC_FEATURES):] for r in rows if r.split == "train"]
    for codes in zip(*train):
        counts = [codes.count(float(k)) for k in range(len(set(codes)))]
        assert sorted(counts, reverse=True) == counts and sum(counts) == len(codes)
