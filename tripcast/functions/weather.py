"""Hourly weather flags and the single condition label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcast.functions.timefeatures import flag

HEAVY_RAIN_MM = 5.0     # precipitation >= this
SNOWFALL_CM = 5.0       # snowfall >= this
HIGH_WIND_KMH = 30.0    # wind speed >= this
COLD_C = -5.0           # temperature < this
HOT_C = 35.0            # temperature >= this

# Condition labels in order of precedence, with the flag that selects each.
CONDITION_PRECEDENCE = [
    ("heavy_rain", "is_heavyrain"),
    ("snowfall", "is_snowfall"),
    ("high_wind", "is_highwind"),
    ("cold", "is_cold"),
    ("hot", "is_hot"),
]
CLEAR = "clear"
FLAG_COLUMNS = [f for _, f in CONDITION_PRECEDENCE]


def weather_flags(temperature: Column, precipitation: Column, snow: Column,
                  windspeed: Column) -> dict[str, Column]:
    """The five threshold flags; a null measure gives 0."""
    return {
        "is_heavyrain": flag(precipitation >= F.lit(HEAVY_RAIN_MM)),
        "is_snowfall": flag(snow >= F.lit(SNOWFALL_CM)),
        "is_highwind": flag(windspeed >= F.lit(HIGH_WIND_KMH)),
        "is_cold": flag(temperature < F.lit(COLD_C)),
        "is_hot": flag(temperature >= F.lit(HOT_C)),
    }


def bad_weather(flags: list[Column]) -> Column:
    return F.greatest(*flags)


def condition(flags: dict[str, Column]) -> Column:
    """The first label whose flag is set, else 'clear'."""
    expr = None
    for label, name in CONDITION_PRECEDENCE:
        cond = flags[name] == 1
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(CLEAR))
