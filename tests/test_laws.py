"""Laws of the jobs whose exact rows are open: sampling, trip ids and models."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import norm
from tripcast.operators import features as FE
from tripcast.plans import jobs
from tripcast.plans.expected_sql import LEAN_SILVER_SQL, SAMPLE_QUOTAS_SQL


def _key(row):
    return tuple(norm(v) for v in row)


def test_model_beats_training_median_and_reloads_exactly(spark, small_tables):
    scored = jobs.model_round_trip(spark, small_tables)
    rows = scored.collect()
    assert rows and all(r["prediction_before"] == r["prediction_after"] for r in rows)

    acc = jobs.train_duration_model(spark, small_tables).first()
    from tripcast.plans.layers import Layers
    import datetime as dt
    train, test = FE.rolling_split(Layers(spark, small_tables, "median").complete(), dt.date(2024, 6, 1))
    median = train.approxQuantile(FE.LABEL, [0.5], 0.0)[0]
    baseline = test.agg(F.avg(F.abs(F.col(FE.LABEL) - F.lit(median)))).first()[0]
    assert acc["mae"] < baseline
