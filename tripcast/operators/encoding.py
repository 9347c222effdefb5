"""Category codes fitted on a training window, and the fixed-order feature vector.

Encodings are small tables (column, value, code) built with aggregations and window
ranks over the training rows, then joined back to the rows. The number of distinct
values per column is tiny, so the code tables are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.operators.features import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES

UNSEEN_ORDINAL = -1


def _long_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every row and categorical column."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return rows.select(F.inline(F.array(*pairs)))


def ordinal_codes(train: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Distinct non-null training values per column, coded 0.. in code-point order."""
    vals = _long_values(train, columns).filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return vals.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def frequency_codes(train: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Distinct non-null training values coded 0.. by descending count, ties by value."""
    counts = (
        _long_values(train, columns).filter(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value"))
    return counts.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def code_table(codes: DataFrame, seen: DataFrame, unseen: str = "count",
               columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Codes for every value seen in ``seen`` (nulls included as their own row).

    ``unseen`` is ``"count"`` (an unseen value or null gets the number of known values,
    the frequency encoder's rule) or ``"minus_one"`` (the ordinal encoder's rule).
    """
    values = _long_values(seen, columns).distinct()
    known = codes.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("_k"))
    known = F.broadcast(known)
    joined = values.join(F.broadcast(codes), ["column_name", "value"], "left").join(known, "column_name", "left")
    fallback = F.coalesce(F.col("_k"), F.lit(0)) if unseen == "count" else F.lit(UNSEEN_ORDINAL)
    return joined.select("column_name", "value", F.coalesce(F.col("code"), fallback).cast("int").alias("code"))


def encode(rows: DataFrame, codes: DataFrame, columns: list[str] = CATEGORICAL_FEATURES,
           suffix: str = "_idx", unseen: str = "count") -> DataFrame:
    """Add ``<column><suffix>`` codes to ``rows``; unseen values follow ``unseen``.

    ``codes`` is best stored, as it is read once per column. It holds a handful of labels per
    column, so each lookup is a broadcast join, and ``rows`` is read only once.
    """
    known = {r["column_name"]: r["count"] for r in codes.groupBy("column_name").count().collect()}
    out = rows
    for c in columns:
        fallback = known.get(c, 0) if unseen == "count" else UNSEEN_ORDINAL
        t = F.broadcast(codes.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")))
        out = out.join(t, out[c].cast("string") == t[f"_v_{c}"], "left") \
            .withColumn(f"{c}{suffix}", F.coalesce(f"_c_{c}", F.lit(fallback)).cast("int")).drop(f"_v_{c}", f"_c_{c}")
    return out


def feature_array(rows: DataFrame, columns: list[str] = CATEGORICAL_FEATURES, suffix: str = "_idx"):
    """The model input as an array of doubles: numeric features, then category codes."""
    return F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES],
                   *[F.col(f"{c}{suffix}").cast("double") for c in columns])


def assembled(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """(features array<double>, label) per row, codes from ``codes``."""
    enc = encode(rows, codes)
    return enc.select(feature_array(enc).alias("features"), F.col(LABEL).cast("double").alias("label"))


FEATURE_NAMES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
