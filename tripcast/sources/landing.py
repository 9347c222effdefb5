"""The landing-folder listing: which expected input files have arrived."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.sources.tables import LANDED_FILES, read_table


def landed_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDED_FILES)


def expected_inputs(spark: SparkSession, trip_months: tuple[str, str],
                    weather_boroughs: Iterable[str], weather_months: tuple[str, str]) -> DataFrame:
    """The grid of expected files: (kind, borough, month, expected file key).

    Trip files are keyed by their exact name; weather files by the decoded, lower-cased
    name with '_' read as a space, e.g. 'staten island 2024 07.json'.
    """
    def months(bounds: tuple[str, str]):
        return F.explode(F.sequence(F.to_date(F.lit(bounds[0] + "-01")),
                                    F.to_date(F.lit(bounds[1] + "-01")),
                                    F.expr("interval 1 month")))
    trips = spark.range(1).select(
        F.lit("trips").alias("kind"), F.lit(None).cast("string").alias("borough"),
        months(trip_months).alias("month"),
    ).withColumn("file_key", F.concat(F.lit("yellow_tripdata_"),
                                      F.date_format("month", "yyyy-MM"), F.lit(".parquet")))
    boroughs = spark.createDataFrame([(b.lower(),) for b in weather_boroughs], "borough string")
    weather = boroughs.select(
        F.lit("weather").alias("kind"), "borough", months(weather_months).alias("month"),
    ).withColumn("file_key", F.concat_ws(" ", "borough", F.date_format("month", "yyyy"),
                                         F.concat(F.date_format("month", "MM"), F.lit(".json"))))
    return trips.unionByName(weather)


def landed_keys(listing: DataFrame) -> DataFrame:
    """File keys of landed files; only the file name counts, never the folders."""
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    decoded = F.try_url_decode(name)
    return listing.select(
        name.alias("file_key"),
        F.regexp_replace(F.lower(decoded), "_", " ").alias("weather_key"),
    )


def missing_inputs(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Expected files with no landed match, as (kind, borough, month)."""
    keys = landed_keys(listing)
    present = (
        keys.select(F.col("file_key").alias("k"))
        .unionByName(keys.select(F.col("weather_key").alias("k")))
        .filter(F.col("k").isNotNull())
        .distinct()
    )
    return (
        expected.join(present, expected["file_key"] == present["k"], "left_anti")
        .select("kind", "borough", "month")
    )
