"""Join helpers: broadcast a dimension only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows.

    A plain count runs in parallel and brings one number per task together.
    """
    return dim.count() <= max_rows


def maybe_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(dim)`` when its size is proven small, else ``dim`` for a shuffle join.

    Beyond the bound the planner falls back to a sort-merge join, and adaptive query
    execution still converts it at run time if the dimension shrinks after filtering.
    """
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
