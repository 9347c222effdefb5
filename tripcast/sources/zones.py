"""The taxi zone lookup: one row per location id, with 'N/A' read as missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.sources.tables import ZONES, read_table

MISSING_TEXT = "N/A"


def _text(raw: DataFrame, name: str) -> Column:
    by_lower = {c.lower(): c for c in raw.columns}
    c = F.col(f"`{by_lower[name]}`").cast("string")
    return F.when(c != MISSING_TEXT, c).alias(name)


def conform_zones(raw: DataFrame) -> DataFrame:
    """Lower-case the names and turn the exact text 'N/A' into null; nothing else changes."""
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(
        F.col(f"`{by_lower['locationid']}`").cast("bigint").alias("locationid"),
        _text(raw, "borough"),
        _text(raw, "zone"),
        _text(raw, "service_zone"),
    )


def zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return conform_zones(read_table(spark, folder, ZONES))


ZONE_CSV_SCHEMA = "LocationID bigint, Borough string, Zone string, service_zone string"


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup delivered as CSV with a header, with a declared schema.

    The text 'N/A' is left to ``conform_zones``, which turns exactly that text into null;
    leading and trailing spaces in names are kept as delivered.
    """
    raw = spark.read.csv(path, header=True, schema=ZONE_CSV_SCHEMA, enforceSchema=False,
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return conform_zones(raw)
