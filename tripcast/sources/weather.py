"""Hourly weather documents: file-name keys and flattening of the parallel hourly lists.

A document holds one borough's hours as parallel lists under ``hourly``. The borough and
the delivery mode come only from the file name: ``{borough}.json`` is a bulk delivery,
``{borough}_YYYY_MM.json`` a monthly one. Flattening zips the lists position by position
and explodes the result into one row per hour, so a list that is missing or shorter than
the time list gives nulls instead of losing the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.sources.tables import WEATHER_DOCS, read_table

# Measure lists a document may carry, in output order.
MEASURES = ["temperature_2m", "precipitation", "rain", "snowfall", "windspeed_10m", "cloudcover"]
MONTHLY_SUFFIX = r"_(\d{4})_(\d{2})\.json$"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


def borough_from_file(file_name: Column) -> Column:
    """'staten_island.json' and 'Staten Island_2024_01.json' both give 'staten island'."""
    stem = F.regexp_replace(F.regexp_replace(file_name, MONTHLY_SUFFIX, ""), r"\.json$", "")
    return F.trim(F.lower(F.regexp_replace(stem, "_", " ")))


def normalise_borough(borough: Column) -> Column:
    """The borough as weather keys spell it: trimmed, lower-case, '_' read as a space."""
    return F.trim(F.lower(F.regexp_replace(borough, "_", " ")))


def weather_file_keys(docs: DataFrame) -> DataFrame:
    """Borough and delivery mode of each document, from its file name."""
    name = F.col("file_name")
    is_monthly = name.rlike(MONTHLY_SUFFIX)
    return docs.select(
        "file_name",
        borough_from_file(name).alias("borough"),
        F.when(is_monthly, F.lit("monthly")).otherwise(F.lit("bulk")).alias("mode"),
        F.when(is_monthly, F.regexp_extract(name, MONTHLY_SUFFIX, 1).cast("int")).alias("year"),
        F.when(is_monthly, F.regexp_extract(name, MONTHLY_SUFFIX, 2).cast("int")).alias("month"),
    )


def _list(docs: DataFrame, name: str, element: str) -> Column:
    """The document's ``name`` list, or an empty list when the document lacks it."""
    hourly = docs.schema["hourly"].dataType
    empty = F.array().cast(f"array<{element}>")
    if not isinstance(hourly, T.StructType) or name not in hourly.fieldNames():
        return empty.alias(name)
    return F.coalesce(F.col(f"hourly.{name}").cast(f"array<{element}>"), empty).alias(name)


def parse_hour(text: Column) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM' as a wall-clock time; anything else is null."""
    return F.when(text.rlike(TIME_PATTERN), F.to_timestamp_ntz(text, F.lit(TIME_FORMAT)))


def flatten_weather(docs: DataFrame) -> DataFrame:
    """One row per document and hour: borough, time and the six measures.

    The lists are zipped position by position (a shorter or missing measure list is
    padded with nulls) and the zipped structs are exploded, so no output row carries
    the document's full lists along. A document with null ``hourly`` or an empty time
    list gives no rows; a null time entry gives no row; repeated documents and
    overlapping hours are kept. ``doc_start`` (the document's first time) is carried so
    later steps can prefer newer deliveries; it is a constant-time lookup, since the
    optimizer may evaluate it once per exploded row.
    """
    zipped = F.arrays_zip(_list(docs, "time", "string"), *[_list(docs, m, "double") for m in MEASURES])
    # Per-document values are computed before the explode, once per document.
    per_doc = docs.select(
        "file_name",
        borough_from_file(F.col("file_name")).alias("borough"),
        parse_hour(F.try_element_at(F.col("hourly.time"), F.lit(1))).alias("doc_start"),
        zipped.alias("_hours"),
    )
    rows = per_doc.select("file_name", "borough", "doc_start", F.explode("_hours").alias("_h"))
    return rows.select(
        "file_name",
        "borough",
        parse_hour(F.col("_h.time")).alias("time"),
        *[F.col(f"_h.{m}").alias(m) for m in MEASURES],
        "doc_start",
    ).filter(F.col("time").isNotNull())


def weather_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEATHER_DOCS)


# Schema of a delivered hourly weather document.
WEATHER_DOC_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("hourly", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in MEASURES]
    )),
])


def read_weather_json(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read delivered JSON documents (one per file) into the ``weather_docs`` shape."""
    return name_documents(spark.read.schema(WEATHER_DOC_SCHEMA).json(paths, multiLine=True))


def name_documents(docs: DataFrame) -> DataFrame:
    """Delivered documents with the names of their files.

    ``file_name`` comes from the file itself, decoded from its URL form (a space in a
    name arrives as %20), so the borough key can be taken from it.
    """
    return docs.select(
        F.try_url_decode(F.col("_metadata.file_name")).alias("file_name"),
        "latitude", "longitude", "timezone", "hourly",
    )


def read_flat_weather(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read delivered flat files ``{borough}_YYYY_MM.parquet``, one row per hour.

    A measure that a file lacks is null.
    """
    schema = T.StructType([T.StructField("time", T.TimestampNTZType()), *[T.StructField(m, T.DoubleType()) for m in MEASURES]])
    return spark.read.schema(schema).parquet(*([paths] if isinstance(paths, str) else paths)) \
        .select("*", F.try_url_decode(F.col("_metadata.file_name")).alias("file_name"))


def flat_weather(rows: DataFrame) -> DataFrame:
    """Rows of flat monthly files in the shape of ``flatten_weather``.

    The borough comes from the file's name, and so does ``doc_start``, the month's first hour.
    """
    name = F.regexp_replace("file_name", r"\.parquet$", ".json")
    month = F.regexp_extract(name, MONTHLY_SUFFIX, 1), F.regexp_extract(name, MONTHLY_SUFFIX, 2)
    return rows.select("file_name", borough_from_file(name).alias("borough"), "time", *MEASURES,
                       F.try_to_timestamp(F.concat_ws("-", *month, F.lit("01"))).cast("timestamp_ntz").alias("doc_start")) \
        .filter(F.col("time").isNotNull())
