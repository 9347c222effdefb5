"""Zone context for trips: two left lookups of one small dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.operators.joins import maybe_broadcast

ZONE_FIELDS = ("zone", "borough", "service_zone")
# The lookup is a fixed list of taxi zones; anything far larger is not a zone lookup.
MAX_ZONES = 100_000


def enrich_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pu_/do_ zone, borough and service zone; unknown or null ids give nulls.

    The lookup is broadcast (its size is checked), so the trip side is never shuffled
    and a hot pickup zone costs nothing extra.
    """
    dim = maybe_broadcast(zones.select("locationid", *ZONE_FIELDS), MAX_ZONES)
    out = trips
    for side, key in (("pu", "pulocationid"), ("do", "dolocationid")):
        renamed = dim.select(
            F.col("locationid").alias(f"_{side}_id"),
            *[F.col(f).alias(f"{side}_{f}") for f in ZONE_FIELDS],
        )
        out = out.join(renamed, out[key] == renamed[f"_{side}_id"], "left").drop(f"_{side}_id")
    return out


SILVER_ZONE_COLUMNS = ["pu_zone", "pu_borough", "pu_service_zone",
                       "do_zone", "do_borough", "do_service_zone"]
