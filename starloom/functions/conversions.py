"""Type conversions applied when source values are written into typed layer columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def code_text(c: Column, dtype: T.DataType | None = None) -> Column:
    """Render a code (ZIP+4, barcode, postal code, packed date) as plain decimal text.

    The conversion follows the input type: text passes through unchanged so leading zeros survive,
    integers print as they are, and fractional numbers go through ``decimal(38,0)`` so that
    ``55101.0`` becomes ``'55101'`` rather than ``'55101.0'``. Leading zeros lost upstream are not
    restored. With no type given the input is taken to be an integer.
    """
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return c.cast("decimal(38,0)").cast("string")
    return c.cast("long").cast("string")


def round_half_away_int(c: Column) -> Column:
    """Round to the nearest integer, halves away from zero (2.5 gives 3, -2.5 gives -3)."""
    return F.round(c.cast("double"), 0).cast("int")


def round_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round to ``scale`` decimals, halves away from zero, as ``decimal(precision, scale)``.

    A value too large for the precision fails under ANSI mode rather than being cut.
    """
    return c.cast(f"decimal({precision},{scale})")


def to_double(c: Column) -> Column:
    """Decimal to 64-bit floating point, as the star layer stores prices and coordinates."""
    return c.cast("double")


def flag_true(c: Column) -> Column:
    """List flag to boolean: true exactly when the value is 1; 0, 2, others and NULL give false."""
    return F.coalesce(c == F.lit(1), F.lit(False))


def yes_no(c: Column) -> Column:
    """Boolean to ``'Y'``/``'N'``; NULL (unknown) becomes ``'N'``."""
    return F.when(c, F.lit("Y")).otherwise(F.lit("N"))
