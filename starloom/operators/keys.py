"""Surrogate keys.

Two flavours:

* :func:`with_unique_ids` gives every row a distinct positive id in the same pass that writes the
  table (no extra scan). Ids are not dense. Used for the large tables whose ids are only required
  to be distinct (visits, locations, fact rows).
* :func:`with_dense_ids` numbers rows ``start .. start+N-1`` with no gaps, optionally in a given total
  order, without routing all rows through one task: rows are range-partitioned on the order,
  frozen with a reliable checkpoint so partition numbers cannot change, counted per partition, and
  each partition adds the running total of the partitions before it. The per-partition count
  table has one row per partition, so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_unique_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``id_col``: distinct positive integers, computed in the same pass as the rest of the row."""
    return df.select(
        (F.monotonically_increasing_id() + F.lit(1)).alias(id_col), *[F.col(f"`{c}`") for c in df.columns]
    )


def with_dense_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[Column] | None = None,
    start: int | Column = 1,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` with no gaps.

    With ``order_by`` the numbers follow that order (give a total order for repeatable keys);
    without it, which row gets which number is open. ``start`` may be a literal or a one-row scalar
    column expression such as a scalar subquery result.
    """
    work_dir(df.sparkSession)  # make sure a reliable checkpoint folder is set
    staged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by) if order_by else df
    staged = staged.withColumn("_row_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_mid"), _LOCAL_BITS)
    counts = staged.groupBy(part.alias("_row_part")).agg(F.count(F.lit(1)).alias("_row_n"))
    running = Window.orderBy("_row_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_row_part", F.coalesce(F.sum("_row_n").over(running), F.lit(0)).alias("_row_off"))
    local = F.col("_row_mid") - F.shiftleft(F.shiftright(F.col("_row_mid"), _LOCAL_BITS), _LOCAL_BITS)
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = staged.join(F.broadcast(offsets), part == F.col("_row_part"))
    return out.select(
        (start_col + F.col("_row_off") + local).cast("long").alias(id_col),
        *[F.col(f"`{c}`") for c in df.columns],
    )


def ordered_dense_keys(df: DataFrame, key_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Dense keys 1..N in ascending order of ``order_cols``, NULLs after every value.

    Text compares by Unicode code points (Spark's binary string order). Keys depend only on the
    data, not on partitioning or the run, provided the order is total (for example over distinct
    rows).
    """
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    return with_dense_ids(df, key_col, order_by=order)
