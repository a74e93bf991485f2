"""Row digests: a fixed-size stand-in for a whole row when grouping or deduplicating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_digest(df: DataFrame) -> Column:
    """SHA-256 (32 bytes) of all columns of ``df``.

    Equal rows give equal digests, with NULL, empty text and negative zero told apart exactly as a
    grouping on the columns would (negative zero equals zero). Different rows collide with
    probability around 2^-128, so grouping by the digest stands for grouping by the whole row while
    shuffling 32 bytes instead of the row.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        parts.append(c.alias(f.name))
    return F.unhex(F.sha2(F.to_json(F.struct(*parts)), 256))
