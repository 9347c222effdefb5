"""Jobs over a folder of landed tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the landed tables as
``<name>.parquet``, and returns the job's result as a DataFrame. Jobs that publish a
layer write it to a fresh folder under the shared checkpoint location and return what
was stored.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions import codes
from tripcast.operators import calendar as cal
from tripcast.operators import cleaning, encoding, features as FE, history, metrics, runs, sampling
from tripcast.operators import weather as WO
from tripcast.operators.ids import with_trip_ids
from tripcast.plans import build as B
from tripcast.plans import tables as TB
from tripcast.plans.layers import Layers
from tripcast.sources import landing, tables as T, trips as S
from tripcast.sources.calendar import monday_first
from tripcast.sources import weather as WS
from tripcast.workspace import new_run_folder

TRACE = ["tpep_pickup_datetime", "pulocationid", "dolocationid"]
BACKTEST_MONTHS = ("2024-01", "2024-12")
SPLIT_MONTH = dt.date(2024, 6, 1)
REFRESH_MONTH = dt.date(2024, 3, 1)
INGEST_MONTH = dt.date(2024, 3, 1)
WEATHER_BOROUGHS = ("bronx", "brooklyn", "manhattan", "queens", "staten island")


def _month(label: str) -> dt.date:
    y, m = label.split("-")
    return dt.date(int(y), int(m), 1)


def _months_to(last: dt.date, before: int = 3) -> list[dt.date]:
    """The month of ``last`` and as many ``before`` it."""
    end = last.year * 12 + last.month
    return [dt.date((k - 1) // 12, (k - 1) % 12 + 1, 1) for k in range(end - before, end + 1)]


# ================================================================ bronze and conforming

def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips on one lean schema: lower-case names, no congestion-zone fee, absent
    surcharge columns as 0.0, NaN kept."""
    return S.landed_trips(spark, folder, "lean")


def trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw trip's wall-clock duration in whole seconds and its file's month."""
    return S.with_file_month(S.with_duration(S.landed_trips(spark, folder, "trusted")))


def bronze_raw_union(spark: SparkSession, folder: str) -> DataFrame:
    """Every monthly trip file in one bronze table with the canonical schema, published
    under the name ``bronze_trips``."""
    path = new_run_folder(spark, "bronze") + "/bronze_trips"
    TB.save_table(S.landed_trips(spark, folder, "bronze"), path, mode="create")
    return TB.publish(spark, "bronze_trips", path).select(*S.TRIP_COLUMN_NAMES)


def bronze_compact(spark: SparkSession, folder: str, files: int = 6) -> DataFrame:
    """Union drifting trip files by name, rewrite them as ``files`` files and register
    the table by its location.

    Each file holds a range of pickup times, so a reader of one month skips the others.
    """
    raw = S.landed_trips(spark, folder, "bronze", keep_extra=[S.CONGESTION_ZONE_FEE])
    path = new_run_folder(spark, "bronze-compact") + "/bronze_compact"
    TB.save_table(raw, path, mode="create", files=files, range_by=["tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount"])
    return TB.publish(spark, "bronze_compact", path).select(*S.TRIP_COLUMN_NAMES, S.CONGESTION_ZONE_FEE)


def bronze_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten bronze rows for a quick look (which ten is open)."""
    return S.landed_trips(spark, folder, "bronze").limit(10)


def scan_month_range(spark: SparkSession, folder: str, years=(2024,)) -> DataFrame:
    """Trip files of ``years`` selected by name, with rows read per file."""
    return S.rows_per_file(S.landed_trips(spark, folder, "bronze"), years)


# ================================================================ cleaning and silver

def clean_trips_lean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_lean(S.landed_trips(spark, folder, "trusted"))


def clean_trips_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_warehouse(S.landed_trips(spark, folder, "trusted"))


def rejected_trips(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write the trips that the warehouse rules reject, with their reasons, to ``quarantine``
    and count the rejections per delivered file and rule."""
    quarantine = quarantine or new_run_folder(spark, "quarantine") + "/rejected_trips"
    judged = cleaning.with_failed_rules(S.landed_trips(spark, folder, "trusted"))
    TB.save_table(judged.filter(F.size("failed_rules") > 0), quarantine, mode="replace")
    return cleaning.rejection_counts(judged)


def speed_flag(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.with_speed_flag(clean_trips_warehouse(spark, folder))


def zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return B.zone_lookup(spark, folder)


def enrich_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw trip with pickup and drop-off zone context; no row added or lost."""
    from tripcast.operators.zones import enrich_zones as enrich
    return enrich(S.landed_trips(spark, folder, "trusted"), B.zone_lookup(spark, folder))


def silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse silver table, written by pickup month and published as
    ``silver_trips``."""
    layers = Layers(spark, folder, "silver", keep=True)
    layers.silver()
    return TB.publish(spark, "silver_trips", layers.path("silver")).select(*B.SILVER_COLUMNS)


# ================================================================ route history

def _valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The silver trips straight from the landed files, for jobs that read a few columns once."""
    return B.warehouse_silver(S.landed_trips(spark, folder, "trusted"), B.zone_lookup(spark, folder))


def snapshot_months(spark: SparkSession, folder: str) -> DataFrame:
    return history.snapshot_months(_valid_trips(spark, folder))


def lookback_range_join(spark: SparkSession, folder: str) -> DataFrame:
    silver = _valid_trips(spark, folder)
    return history.lookback_pairs(silver, history.snapshot_months(silver))


def route_history_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Route history averaged over every pair of snapshot and trip: a yardstick for ``route_history``."""
    return history.route_history_from_pairs(lookback_range_join(spark, folder))


def route_history(spark: SparkSession, folder: str) -> DataFrame:
    """Route history per snapshot month, written partitioned by snapshot month."""
    layers = Layers(spark, folder, "history")
    return layers.history().select("snapshot_month", *history.ROUTE_KEYS, *history.history_columns())


def route_history_refresh(spark: SparkSession, folder: str, month: dt.date = REFRESH_MONTH) -> DataFrame:
    """Reload ``month``: recompute and replace only the snapshots it affects.

    A full history is stored first; the refresh then rewrites the affected snapshot
    partitions from all silver trips and the job returns those snapshots as stored.
    """
    layers = Layers(spark, folder, "history-refresh")
    layers.history()
    first, last = B.refresh_history(layers.silver(), layers.path("history"), month)
    stored = spark.read.parquet(layers.path("history"))
    return stored.filter(F.col("snapshot_month").between(F.lit(first), F.lit(last))).select(
        "snapshot_month", *history.ROUTE_KEYS, *history.history_columns())


# ================================================================ lean sample

def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.route_counts(cleaning.clean_lean(S.landed_trips(spark, folder, "trusted")))


def sample_quotas(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.sample_quotas(route_counts(spark, folder))


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    return B.sample_months(Layers(spark, folder, "sample").lean())


def route_history_lean(spark: SparkSession, folder: str) -> DataFrame:
    """Route history in the lean profile: from each month's route-stratified sample."""
    layers = Layers(spark, folder, "history-lean")
    sample = B.sample_months(layers.lean())
    path = layers.path("sample")
    B.write_by_pickup_month(sample, path)
    return B.build_history(spark.read.parquet(path))


# ================================================================ per-trip features

def time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return FE.time_of_day(_valid_trips(spark, folder)).select(
        *TRACE, "pickup_date", "pickup_hour", "is_rush_hour_morning", "is_rush_hour_evening",
        "sin_hour", "cos_hour")


def trip_flags(spark: SparkSession, folder: str) -> DataFrame:
    return FE.trip_flags(_valid_trips(spark, folder)).select(
        *TRACE, "pu_zone", "do_zone", "is_store_and_fwd", "is_same_borough", "is_same_zone",
        "is_airport_pu_trip", "is_airport_do_trip")


def trip_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return FE.trip_ratios(_valid_trips(spark, folder)).select(
        *TRACE, "trip_duration_minutes", "tip_pct", "speed")


def _decode(spark: SparkSession, folder: str, column: str, label: str, fn) -> DataFrame:
    trips = S.landed_trips(spark, folder, "trusted")
    counted = trips.groupBy(column).agg(F.count(F.lit(1)).alias("trip_count"))
    return counted.select(column, fn(F.col(column)).alias(label), "trip_count")


def decode_vendor(spark: SparkSession, folder: str) -> DataFrame:
    return _decode(spark, folder, "vendorid", "vendor_name", codes.vendor_name)


def decode_rate_code(spark: SparkSession, folder: str) -> DataFrame:
    return _decode(spark, folder, "ratecodeid", "rate_code_type", codes.rate_code_type)


def decode_payment(spark: SparkSession, folder: str) -> DataFrame:
    return _decode(spark, folder, "payment_type", "payment_type_str", codes.payment_type_str)


def join_weather(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder, "join-weather")
    t = FE.time_of_day(_valid_trips(spark, folder))
    return FE.join_weather(t, layers.weather()).select(
        *TRACE, "pu_borough", *FE.WEATHER_FEATURE_COLUMNS)


def join_calendar(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder, "join-calendar")
    t = FE.time_of_day(_valid_trips(spark, folder))
    return FE.join_calendar(t, layers.calendar()).select(*TRACE, *cal.TRIP_CALENDAR_COLUMNS)


def join_route_history(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder, "join-history")
    return FE.join_route_history(layers.silver(), layers.history()).select(
        *TRACE, "pu_zone", "do_zone", *history.history_columns())


# ================================================================ calendar

def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return cal.calendar_dimension(spark, B.holidays(spark, folder))


def payroll_window(spark: SparkSession, folder: str) -> DataFrame:
    return cal.with_payroll(calendar_dimension(spark, folder)).select("date", "is_payroll_window")


def cyclical_encoding(spark: SparkSession, folder: str) -> DataFrame:
    return cal.with_cyclical(calendar_dimension(spark, folder)).select(
        "date", "sin_dow", "cos_dow", "sin_month", "cos_month")


def month_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return cal.month_bounds(calendar_dimension(spark, folder))


# ================================================================ weather

def weather_file_keys(spark: SparkSession, folder: str) -> DataFrame:
    return WS.weather_file_keys(B.weather_docs(spark, folder))


def weather_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return WS.flatten_weather(B.weather_docs(spark, folder)).drop("doc_start")


def weather_flags(spark: SparkSession, folder: str) -> DataFrame:
    flat = WO.with_flags(WS.flatten_weather(B.weather_docs(spark, folder)))
    return flat.select("file_name", "borough", "time", "is_heavyrain", "is_snowfall", "is_highwind",
                       "is_cold", "is_hot", "is_bad_weather")


def weather_condition(spark: SparkSession, folder: str) -> DataFrame:
    flat = WO.with_flags(WS.flatten_weather(B.weather_docs(spark, folder)))
    return flat.select("file_name", "borough", "time", "weather_condition")


def weather_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return WO.weather_hourly(WS.flatten_weather(B.weather_docs(spark, folder)))


def weather_features(spark: SparkSession, folder: str) -> DataFrame:
    """The unique hourly weather table, published as ``weather_features``."""
    layers = Layers(spark, folder, "weather", keep=True)
    layers.weather()
    return TB.publish(spark, "weather_features", layers.path("weather"))


def flat_weather_features(spark: SparkSession, folder: str) -> DataFrame:
    """The unique hourly weather table from flat monthly files instead of documents."""
    return WO.weather_features(WS.flat_weather(T.read_table(spark, folder, T.WEATHER_FLAT)))


def ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all weather documents into a store keyed on (date, hour, borough).

    Documents without times contribute nothing; a key's newest delivery wins. The load
    runs twice to show that reloading the same documents changes nothing.
    """
    store = new_run_folder(spark, "weather-store") + "/weather"
    docs = B.weather_docs(spark, folder)
    batch = B.weather_features(docs)
    if batch.limit(1).count() == 0:
        return batch  # empty input writes nothing
    for _ in range(2):
        TB.upsert_keep_last(spark, B.weather_features(docs), store, WO.WEATHER_KEY, "weather_date")
    return spark.read.parquet(store).select(*WO.HOURLY_COLUMNS)


def weather_document_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly weather table after a stream has merged all delivered documents into it."""
    from tripcast.streaming.weather_files import start_weather_stream
    root = new_run_folder(spark, "weather-stream")
    schema = B.weather_docs(spark, folder).schema
    # A pattern, since a stream takes a plain path for a folder.
    docs = spark.readStream.schema(schema).parquet(f"{folder}/{T.WEATHER_DOCS}*.parquet")
    start_weather_stream(docs, f"{root}/weather", f"{root}/progress").awaitTermination()
    return TB.read_or_fail(spark, f"{root}/weather").select(*WO.HOURLY_COLUMNS)


def missing_inputs(spark: SparkSession, folder: str) -> DataFrame:
    expected = landing.expected_inputs(spark, ("2023-01", "2024-12"), WEATHER_BOROUGHS, ("2024-07", "2024-12"))
    return landing.missing_inputs(expected, landing.landed_listing(spark, folder))


# ================================================================ run records

def rank_importance(spark: SparkSession, folder: str) -> DataFrame:
    return runs.rank_importance(T.read_table(spark, folder, T.BOOSTER_SCORES),
                                T.read_table(spark, folder, T.TRACKING_RUNS))


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    return runs.top_features(rank_importance(spark, folder))


def run_summary(spark: SparkSession, folder: str, experiment: str = "Default") -> DataFrame:
    tracked = T.read_table(spark, folder, T.TRACKING_RUNS)
    runs.require_experiment(tracked, experiment)
    return runs.run_summary(tracked, experiment)


# ================================================================ model preparation

def trip_features(spark: SparkSession, folder: str) -> DataFrame:
    """The trip feature table: one row per silver trip with its trip features, calendar,
    pickup-hour weather and point-in-time route history, stored by pickup month."""
    return Layers(spark, folder, "features").features().drop(B.PICKUP_MONTH)


def trip_features_office_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The trip feature table with the fleet office's own calendar and the flat weather files.

    A day that the calendar lacks leaves its trips without calendar features.
    """
    calendar = cal.trip_calendar(monday_first(T.read_table(spark, folder, T.DAILY_CALENDAR)))
    layers = Layers(spark, folder, "office-features", calendar=calendar, weather=flat_weather_features(spark, folder))
    return layers.features().drop(B.PICKUP_MONTH)


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows the models can use: label, all model inputs, pickup date and both
    zones present."""
    return Layers(spark, folder, "complete").complete().drop(B.PICKUP_MONTH)


def rolling_split(spark: SparkSession, folder: str, month: dt.date = SPLIT_MONTH) -> DataFrame:
    cols = ["tpep_pickup_datetime", "pickup_date", "pu_zone", "do_zone", "trip_duration_minutes"]
    train, test = FE.rolling_split(Layers(spark, folder, "split", months=_months_to(month)).complete(cols), month)
    return train.select(F.lit("train").alias("split"), *cols).unionByName(
        test.select(F.lit("test").alias("split"), *cols))


def trip_ids(spark: SparkSession, folder: str) -> DataFrame:
    feats = Layers(spark, folder, "trip-ids").trip_columns().drop(B.PICKUP_MONTH)
    return with_trip_ids(feats).select("trip_id", "tpep_pickup_datetime", "pu_zone", "do_zone",
                                       "trip_duration_minutes")


def _codes(spark: SparkSession, folder: str, kind: str, month: dt.date = SPLIT_MONTH) -> DataFrame:
    layers = Layers(spark, folder, f"{kind}-codes", months=_months_to(month))
    train, test = FE.rolling_split(layers.complete(["pickup_date", *FE.CATEGORICAL_FEATURES]), month)
    if kind == "ordinal":
        return encoding.code_table(encoding.ordinal_codes(train), train.unionByName(test), "minus_one")
    return encoding.code_table(encoding.frequency_codes(train), train.unionByName(test), "count")


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    return _codes(spark, folder, "ordinal")


def frequency_encode(spark: SparkSession, folder: str) -> DataFrame:
    return _codes(spark, folder, "frequency")


def assemble_features(spark: SparkSession, folder: str, month: dt.date = SPLIT_MONTH) -> DataFrame:
    layers = Layers(spark, folder, "assemble", months=_months_to(month))
    train, test = FE.rolling_split(layers.complete(FE.MODEL_COLUMNS), month)
    codes_ = encoding.frequency_codes(train).checkpoint()
    return (encoding.assembled(train, codes_).select(F.lit("train").alias("split"), "features", "label")
            .unionByName(encoding.assembled(test, codes_).select(F.lit("test").alias("split"), "features", "label")))


# ================================================================ baseline accuracy

BASELINE = "avg_duration_min_3mo"


def _baseline_2024(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder, "baseline", months=_months_to(dt.date(2024, 12, 1), 11))
    rows = FE.month_window(layers.complete(["pickup_date", FE.LABEL, BASELINE]), dt.date(2024, 1, 1), 12)
    return rows.select("pickup_date", F.col(FE.LABEL).alias("actual"), F.col(BASELINE).alias("prediction"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, RMSE and R squared of the prior 3-month route mean as a 2024 predictor."""
    return metrics.regression_metrics(_baseline_2024(spark, folder))


def daily_errors(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_errors(_baseline_2024(spark, folder))


def worst_days(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.worst_days(daily_errors(spark, folder))


def baseline_backtest(spark: SparkSession, folder: str, months=BACKTEST_MONTHS) -> DataFrame:
    """Walk forward through the test months scoring the route's prior 3-month mean.

    All months are scored in one grouped aggregation instead of a loop of jobs.
    """
    first, last = _month(months[0]), _month(months[1])
    tested = (last.year - first.year) * 12 + last.month - first.month
    layers = Layers(spark, folder, "baseline-backtest", months=_months_to(last, tested + 3))
    rows = layers.complete(["pickup_date", FE.LABEL, BASELINE])
    month_col = F.trunc("pickup_date", "month")
    scored = rows.filter((F.col("pickup_date") >= F.lit(first)) & (month_col <= F.lit(last))).select(
        month_col.alias("m"), F.col(FE.LABEL).alias("actual"), F.col(BASELINE).alias("prediction"))
    per_month = metrics.grouped_metrics(scored, ["m"])
    # Training-window sizes: monthly row counts, each credited to the three months after it
    # (the fan-out touches months, not rows).
    monthly = rows.groupBy(F.trunc("pickup_date", "month").alias("pm")).agg(F.count(F.lit(1)).alias("c"))
    lagged = monthly.withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(3)))) \
        .select(F.add_months("pm", F.col("lag")).alias("m"), "c")
    n_train = lagged.groupBy("m").agg(F.sum("c").alias("n_train"))
    out = per_month.join(n_train, "m", "left")
    label = F.date_format("m", "yyyy-MM")
    return out.select(
        label.alias("test_month"),
        F.date_format(F.add_months("m", -3), "yyyy-MM").alias("train_start"),
        F.date_format(F.add_months("m", -1), "yyyy-MM").alias("train_end"),
        F.concat(F.lit("baseline_"), label).alias("run_name"),
        F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"), "mae", "rmse", "r2",
    )


# ================================================================ duration models

def _split_fold(month: dt.date = SPLIT_MONTH) -> "training.Fold":
    from tripcast.plans import training
    return training.Fold(month, 3, {}, f"{training.RUN_PREFIX}_{month:%Y-%m}")


def train_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one model on the three months before 2024-06, save it, report test accuracy."""
    from tripcast.plans import training
    fold = _split_fold()
    layers = Layers(spark, folder, "train-model", keep=True, months=training.months_of([fold]))
    res = training.walk_forward(spark, layers.complete(FE.MODEL_COLUMNS), layers.path("models"), [fold], parallelism=1)
    return res.metrics.select("test_month", "n_train", "n_test", "mae", "rmse", "r2")


def _fitted_with_ids(spark: SparkSession, folder: str, name: str):
    """The split model fitted and saved, and its test rows tagged with trip ids.

    Equal trips fall in the same month, so a month's ids follow from its own trips.
    """
    from tripcast.plans import training
    fold = _split_fold()
    layers = Layers(spark, folder, name, months=training.months_of([fold]))
    train, _ = fold.windows(layers.complete())
    feats = FE.month_window(layers.features(), fold.test_month, 1).drop(B.PICKUP_MONTH)
    test = FE.complete_cases(with_trip_ids(feats, columns=FE.trip_columns(feats)))
    model = training.fit(train)
    model_path = layers.path("model")
    model.write().overwrite().save(model_path)
    return layers, model, model_path, test


def score_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every 2024-06 test trip scored by the model fitted on the three months before."""
    _, model, _, test = _fitted_with_ids(spark, folder, "score")
    return model.transform(test).select("trip_id", F.col(FE.LABEL).alias("actual"),
                                        F.col("prediction").cast("double").alias("prediction"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Split count and mean split gain per feature of the 2024-06 model."""
    from tripcast.plans import training
    _, _, model_path, _ = _fitted_with_ids(spark, folder, "importance")
    imp = training.booster_importance(spark, model_path)
    return imp.select("importance_type", "feature", "importance", F.lit("2024-06").alias("test_month"))


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the 2024-06 model, load it in a new session and score the test rows with both."""
    from pyspark.ml import PipelineModel
    layers, model, model_path, test = _fitted_with_ids(spark, folder, "round-trip")
    test_path = layers.path("test_rows")
    TB.save_table(test, test_path, mode="replace")
    before = model.transform(spark.read.parquet(test_path)).select(
        "trip_id", F.col("prediction").cast("double").alias("prediction_before"))
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(model_path)
    after_path = layers.path("scored_after_reload")
    reloaded.transform(other.read.parquet(test_path)).select(
        "trip_id", F.col("prediction").cast("double").alias("prediction_after")
    ).write.mode("overwrite").parquet(after_path)
    return before.join(spark.read.parquet(after_path), "trip_id", "full")


def _backtest(spark: SparkSession, folder: str, name: str):
    from tripcast.plans import training
    folds = training.monthly_folds(_month(BACKTEST_MONTHS[0]), _month(BACKTEST_MONTHS[1]))
    layers = Layers(spark, folder, name, keep=True, months=training.months_of(folds))
    return training.walk_forward(spark, layers.complete(FE.MODEL_COLUMNS), layers.path("backtest"), folds)


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain month by month through 2024 on the three preceding months; log every run."""
    res = _backtest(spark, folder, "backtest")
    return res.metrics_log.join(res.metrics.select("run_name", "n_train", "n_test"), "run_name").select(
        "test_month", "train_start", "train_end", "run_name", "n_train", "n_test", "mae", "rmse", "r2")


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The backtest's run records, each stored with its model."""
    res = _backtest(spark, folder, "run-log")
    return res.runs.select("run_name", "test_month", "params", "metrics", "tags", "top_gain", "top_weight")


def evaluation_log(spark: SparkSession, folder: str) -> DataFrame:
    """The backtest's metrics log (the ranked importance log is stored beside it)."""
    res = _backtest(spark, folder, "evaluation-log")
    return res.metrics_log.select("run_name", "test_month", "train_start", "train_end", "mae", "rmse", "r2")


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and predicted minutes of every test trip of every backtest run."""
    res = _backtest(spark, folder, "prediction-log")
    return res.predictions.select("pickup_date", "actual_duration_min", "predicted_duration_min",
                                  "run_name", "test_month")


def tune_on_validation_month(spark: SparkSession, folder: str, month: dt.date = SPLIT_MONTH) -> DataFrame:
    """Compare six learner configurations on the month before ``month``, ranked by MAE."""
    from tripcast.plans import training
    folds = [training.Fold(month, 3, cfg, name, validate=True) for name, cfg in training.TUNING_CONFIGS.items()]
    layers = Layers(spark, folder, "tune", keep=True, months=training.months_of(folds))
    res = training.walk_forward(spark, layers.complete(FE.MODEL_COLUMNS), layers.path("tuning"), folds, parallelism=len(folds))
    board = res.metrics.select(F.col("run_name").alias("config"), "n_train",
                               F.col("n_test").alias("n_valid"), "mae", "rmse", "r2")
    return training.leaderboard(board)


def compare_train_windows(spark: SparkSession, folder: str, lengths=(3, 6, 9, 12)) -> DataFrame:
    """Backtest 2024 with training windows of 3, 6, 9 and 12 months, all fitted in step."""
    from tripcast.operators.boosting import TrainWindow, WindowModels
    rows = Layers(spark, folder, "windows").complete()
    first, last = (m.year * 12 + m.month for m in map(_month, BACKTEST_MONTHS))
    tested = [(length, month) for length in lengths for month in range(first, last + 1)]
    models = WindowModels(rows, FE.LABEL, "pickup_date", FE.NUMERIC_FEATURES, FE.CATEGORICAL_FEATURES,
                          F.xxhash64(*FE.trip_columns(rows)), [TrainWindow(month - length, month) for length, month in tested])
    results = [(length, f"{(month - 1) // 12}-{(month - 1) % 12 + 1:02d}", *accuracy)
               for (length, month), accuracy in zip(tested, models.accuracy()) if accuracy[0] and accuracy[1]]
    models.release()
    return spark.createDataFrame(results, "train_months int, test_month string, n_train bigint, n_test bigint, "
                                          "mae double, rmse double, r2 double")


def december_last_year(spark: SparkSession, folder: str) -> DataFrame:
    """Does last December help to predict this one? December 2024 scored by a model of the three
    months before it, and by one that also learned from December 2023."""
    from tripcast.plans import training
    months = [dt.date(2023, 12, 1), *_months_to(dt.date(2024, 12, 1))]
    rows = Layers(spark, folder, "december", months=months).complete(FE.MODEL_COLUMNS)
    recent, test = FE.rolling_split(rows, dt.date(2024, 12, 1))
    last_year = FE.month_window(rows, dt.date(2023, 12, 1), 1)
    results = []
    for name, train in (("recent", recent), ("recent_and_last_year", recent.unionByName(last_year))):
        model = training.fit(train)
        if model is not None:
            scored = model.transform(test).select(F.lit(name).alias("train_set"), F.col(FE.LABEL).alias("actual"), "prediction")
            results.append(metrics.grouped_metrics(scored, ["train_set"]).select(
                "train_set", F.lit(train.count()).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
                "mae", "rmse", "r2"))
    if not results:
        return spark.createDataFrame([], "train_set string, n_train bigint, n_test bigint, mae double, rmse double, r2 double")
    return reduce(DataFrame.unionByName, results)


def one_hot_encode(spark: SparkSession, folder: str, month: dt.date = SPLIT_MONTH) -> DataFrame:
    """Indicator vectors of the frequency-coded categories (fitted on the training window)."""
    from pyspark.ml.feature import OneHotEncoder
    from pyspark.ml.functions import vector_to_array
    layers = Layers(spark, folder, "one-hot", months=_months_to(month))
    train, test = FE.rolling_split(layers.complete(["pickup_date", *FE.CATEGORICAL_FEATURES]), month)
    codes_ = encoding.frequency_codes(train).checkpoint()
    idx = [f"{c}_idx" for c in FE.CATEGORICAL_FEATURES]
    vec = [f"{c}_onehot" for c in FE.CATEGORICAL_FEATURES]
    enc_train = encoding.encode(train, codes_).withColumn("split", F.lit("train"))
    enc_test = encoding.encode(test, codes_).withColumn("split", F.lit("test"))
    model = OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=False, handleInvalid="keep").fit(enc_train)
    both = enc_train.unionByName(enc_test)
    return model.transform(both).select("split", *idx, *[vector_to_array(v).alias(v) for v in vec])


# ================================================================ lean ingestion

def _file_rows(trips: DataFrame, months: DataFrame) -> DataFrame:
    """Rows of the trip files that name one of ``months`` (a small list of month starts)."""
    named = trips.withColumn("_file_month", S.file_month("source_file"))
    return named.join(F.broadcast(months.select(F.col("snapshot_month").alias("_file_month"))),
                      "_file_month", "left_semi").drop("_file_month")


def ingest_months(spark: SparkSession, folder: str, store: str, months: DataFrame) -> bool:
    """Conform, clean (lean rules), attach zones, sample by route and append the months.

    Quotas are computed per month inside one job over all the months. Nothing is written
    when any of the months is already stored.
    """
    trips = _file_rows(S.landed_trips(spark, folder, "trusted"), months)
    # Stored once, as the check for months already there reads it too.
    sample = B.sample_months(B.lean_silver(trips, B.zone_lookup(spark, folder))).checkpoint()
    return TB.append_new_months(spark, sample, store)


def ingest_month(spark: SparkSession, folder: str, month: dt.date = INGEST_MONTH,
                 store: str | None = None) -> DataFrame:
    """Ingest one monthly trip file into the lean silver store; returns the rows written."""
    store = store or new_run_folder(spark, "lean-store") + "/silver_lean"
    months = spark.createDataFrame([(month,)], "snapshot_month date")
    ingest_months(spark, folder, store, months)
    return spark.read.parquet(store).filter(F.col("snapshot_month") == F.lit(month)).select(*B.LEAN_COLUMNS)


def backfill_months(spark: SparkSession, folder: str, first: str = "2023-01", last: str = "2024-12",
                    store: str | None = None, runs: int = 2) -> DataFrame:
    """Ingest every pending month in one run; a second run finds nothing pending.

    Returns the store afterwards.
    """
    store = store or new_run_folder(spark, "lean-store") + "/silver_lean"
    for _ in range(runs):
        pending = TB.pending_months(TB.month_range(spark, first, last), TB.stored_months(spark, store))
        if pending.limit(1).count() == 0:
            break
        ingest_months(spark, folder, store, pending)
    return spark.read.parquet(store).select(*B.LEAN_COLUMNS)


# ================================================================ end-to-end

def full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Everything from landed files: the lean ingestion of all months, the weather store,
    warehouse silver, route history, trip features, then twelve monthly models.

    Returns the backtest's per-month accuracy.
    """
    from tripcast.plans import training
    layers = Layers(spark, folder, "full-build", keep=True)
    backfill_months(spark, folder, store=layers.path("silver_lean"), runs=1)
    TB.upsert_keep_last(spark, layers.weather(), layers.path("weather_store"), WO.WEATHER_KEY, "weather_date")
    folds = training.monthly_folds(_month(BACKTEST_MONTHS[0]), _month(BACKTEST_MONTHS[1]))
    res = training.walk_forward(spark, layers.complete(), layers.path("backtest"), folds)
    return res.metrics_log.join(res.metrics.select("run_name", "n_train", "n_test"), "run_name").select(
        "test_month", "train_start", "train_end", "run_name", "n_train", "n_test", "mae", "rmse", "r2")


def sampled_build(spark: SparkSession, folder: str, first: str, last: str, first_test: str, prefix: str) -> DataFrame:
    """The whole path from monthly samples alone: ingest the trip files of ``first`` to ``last``,
    build history and features from the sampled trips, and backtest the months from
    ``first_test`` on. Returns the accuracy per test month."""
    from tripcast.plans import training
    store = new_run_folder(spark, "sampled-build") + "/silver_lean"
    backfill_months(spark, folder, first, last, store, runs=1)
    trips = cleaning.with_speed_flag(spark.read.parquet(store)).select(*B.SILVER_COLUMNS)
    folds = training.monthly_folds(_month(first_test), _month(last), learner={"categories": training.SORTED}, prefix=prefix)
    layers = Layers(spark, folder, "sampled-build", keep=True, months=training.months_of(folds), silver=trips)
    res = training.walk_forward(spark, layers.complete(FE.MODEL_COLUMNS), layers.path("backtest"), folds)
    if "train_start" not in res.metrics_log.columns:  # no month had training rows
        return spark.createDataFrame([], "test_month string, train_start string, train_end string, run_name string, "
                                         "n_train bigint, n_test bigint, mae double, rmse double, r2 double")
    return res.metrics_log.join(res.metrics.select("run_name", "n_train", "n_test"), "run_name").select(
        "test_month", "train_start", "train_end", "run_name", "n_train", "n_test", "mae", "rmse", "r2")


def full_build_lean(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve monthly models for 2024 from the sampled trips of two years."""
    return sampled_build(spark, folder, "2023-01", "2024-12", "2024-01", "prod_xgb")


def month_range_build(spark: SparkSession, folder: str) -> DataFrame:
    """A short run of the sampled path: four months and one model."""
    return sampled_build(spark, folder, "2024-01", "2024-04", "2024-04", "test_xgb")


def build_layers_without(spark: SparkSession, folder: str, layers: Layers, file_name: str | None) -> None:
    """Store silver, route sums, history and features as they stood before ``file_name`` arrived (None: of all files)."""
    trusted = S.landed_trips(spark, folder, "trusted").filter(~F.col("source_file").eqNullSafe(F.lit(file_name)))
    silver_path, hist_path = layers.path("silver"), layers.path("history")
    B.write_by_pickup_month(B.warehouse_silver(trusted, layers.zones()), silver_path)
    TB.save_table(B.months_per_file(trusted), layers.path("file_months"), mode="replace")
    sums = B.store_route_sums(spark.read.parquet(silver_path), layers.path("route_months"))
    B.write_history(history.history_from_sums(sums, history.months_with_trips(sums)), hist_path)
    B.store_features(spark.read.parquet(silver_path), layers.calendar(), layers.weather(),
                     spark.read.parquet(hist_path), layers.path("features"))


def add_month_file(spark: SparkSession, folder: str, layers: Layers, file_name: str) -> bool:
    """Bring stored silver, history and features up to date after ``file_name`` lands, new or corrected.

    Reads the trips of the pickup months that the file's rows fall in or fell in before, and
    rewrites only these months of silver and of the route sums, the history snapshots that they can
    affect (up to twelve months later) and the feature partitions of the same months. Returns False when the file has and had no valid trip.
    """
    trusted = S.landed_trips(spark, folder, "trusted")
    zones_ = layers.zones()
    silver_path, hist_path, feat_path = layers.path("silver"), layers.path("history"), layers.path("features")
    known = spark.read.parquet(layers.path("file_months")).checkpoint()
    of_file = F.col("source_file") == file_name
    arriving = B.months_per_file(trusted.filter(of_file)).checkpoint()
    # Valid trips lie in the months of two years, which bounds these lists.
    touched = [row[0] for row in known.filter(of_file).union(arriving).select(B.PICKUP_MONTH).distinct().collect()]
    if not touched:
        return False
    file_months = known.filter(~of_file).union(arriving)
    filled = {row[0] for row in file_months.select(B.PICKUP_MONTH).distinct().collect()}
    emptied = [month for month in touched if month not in filled]

    rebuilt = B.warehouse_silver(FE.picked_up_in(trusted, touched), zones_).withColumn(
        B.PICKUP_MONTH, F.trunc("tpep_pickup_datetime", "month"))
    TB.overwrite_partitions(rebuilt.hint("rebalance", B.PICKUP_MONTH), silver_path, [B.PICKUP_MONTH])
    TB.clear_partitions(spark, silver_path, B.PICKUP_MONTH, emptied)

    silver = spark.read.parquet(silver_path)
    first, last = B.update_history(silver, layers.path("route_months"), hist_path, touched)
    B.store_features(silver.filter(F.col(B.PICKUP_MONTH).between(F.lit(first), F.lit(last))),
                     layers.calendar(), layers.weather(), spark.read.parquet(hist_path), feat_path)
    TB.clear_partitions(spark, feat_path, B.PICKUP_MONTH, emptied)
    # Last, so that a run that failed on the way can be repeated.
    TB.save_table(file_months, layers.path("file_months"), mode="replace")
    return True


def incremental_refresh(spark: SparkSession, folder: str, month: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Add one monthly file to stored layers and train one model for that month.

    The stored layers first hold every file but ``month``'s; adding it rewrites only the
    partitions it affects (see ``add_month_file``), then one model is trained with
    ``month`` as its test month.
    """
    from tripcast.plans import training
    layers = Layers(spark, folder, "incremental", keep=True)
    file_name = f"yellow_tripdata_{month:%Y-%m}.parquet"
    build_layers_without(spark, folder, layers, file_name)
    if not add_month_file(spark, folder, layers, file_name):
        return spark.createDataFrame([], "test_month string, n_train bigint, n_test bigint, mae double, "
                                         "rmse double, r2 double")
    rows = FE.complete_cases(spark.read.parquet(layers.path("features")))
    fold = training.Fold(month, 3, {}, f"{training.RUN_PREFIX}_{month:%Y-%m}")
    res = training.walk_forward(spark, rows, layers.path("backtest"), [fold], parallelism=1)
    return res.metrics.select("test_month", "n_train", "n_test", "mae", "rmse", "r2")
