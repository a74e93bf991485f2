"""Code-to-label recoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device id types and the brand each one stands for; any other type (NULL included) is 'Other'.
DEVICE_BRANDS = {"IDFA": "Apple", "GAID": "Android"}
OTHER_BRAND = "Other"


def recode(c: Column, mapping: dict[str, str], default: str) -> Column:
    """Searched CASE from exact codes to labels; anything else, NULL included, takes ``default``."""
    out = None
    for code, label in mapping.items():
        out = F.when(c == F.lit(code), F.lit(label)) if out is None else out.when(c == F.lit(code), F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def device_brand(device_type: Column) -> Column:
    """'Apple' for type exactly 'IDFA', 'Android' for exactly 'GAID', else 'Other'."""
    return recode(device_type, DEVICE_BRANDS, OTHER_BRAND)
