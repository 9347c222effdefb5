"""Decoding of the trip files' numeric codes into readable labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor codes of the trip records: 1 is Creative Mobile Technologies, 2 is VeriFone.
VENDOR_LABELS: dict[int, str] = {1: "CMT", 2: "VTS"}
VENDOR_OTHER = "other"

# Rate codes 1-6 of the trip records.
RATE_CODE_LABELS: dict[int, str] = {
    1: "standard", 2: "jfk", 3: "newark", 4: "outer_counties", 5: "negotiated", 6: "group_ride",
}
RATE_CODE_OTHER = "unknown"

# Payment codes 1-6 of the trip records.
PAYMENT_LABELS: dict[int, str] = {
    1: "credit_card", 2: "cash", 3: "no_charge", 4: "dispute", 5: "unknown", 6: "voided",
}
PAYMENT_OTHER = "other"


def decode(code: Column, labels: Mapping[int, str], other: str) -> Column:
    """Map a numeric code to its label; an unlisted code or a null gives ``other``."""
    expr = None
    for value, label in labels.items():
        cond = code == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def vendor_name(code: Column) -> Column:
    return decode(code, VENDOR_LABELS, VENDOR_OTHER)


def rate_code_type(code: Column) -> Column:
    return decode(code, RATE_CODE_LABELS, RATE_CODE_OTHER)


def payment_type_str(code: Column) -> Column:
    return decode(code, PAYMENT_LABELS, PAYMENT_OTHER)
