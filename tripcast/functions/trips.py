"""Per-trip flags and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcast.functions.timefeatures import flag

# Zones whose trips count as airport trips. Newark is deliberately not one of them.
AIRPORT_ZONES = ("JFK Airport", "LaGuardia Airport")
# Speeds from this many miles per second up (72 mph) are implausible for a city taxi.
SUSPICIOUS_SPEED = 0.02


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; a zero or null denominator gives null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def speed(distance: Column, seconds: Column) -> Column:
    """Miles per second."""
    return ratio(distance, seconds)


def speed_flag(distance: Column, seconds: Column) -> Column:
    return flag(speed(distance, seconds) >= F.lit(SUSPICIOUS_SPEED))


def duration_minutes(seconds: Column) -> Column:
    return seconds.cast("double") / F.lit(60.0)


def tip_share(tip: Column, fare: Column) -> Column:
    return ratio(tip, fare)


def store_and_forward(flag_text: Column) -> Column:
    return flag(flag_text == F.lit("Y"))


def same(a: Column, b: Column) -> Column:
    """1 when both sides are equal; a null on either side gives 0."""
    return flag(a == b)


def airport(zone: Column) -> Column:
    return flag(zone.isin(*AIRPORT_ZONES))
