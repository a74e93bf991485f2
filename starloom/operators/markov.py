"""Expected visits in an absorbing Markov chain, for more states than one machine could handle.

The expected visits are the sum of all powers of the matrix of steps. Each round doubles the number of powers summed:
``S + S M`` has twice as many as ``S`` once ``M`` is squared along with it. Both matrices are stored as square blocks,
and a block of a product is computed in a task of its own from one row and one column of blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import work_dir

#: States along each side of a block (half a megabyte).
BLOCK = 256
#: The sum ends when no state is left with a larger probability of not being absorbed.
REST = 1e-16
SCHEMA = "part string, i long, j long, block binary, rest double"


def _row(part: str, i: int, j: int, block: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "i": [i], "j": [j], "block": [block.tobytes()], "rest": [float(block.sum(axis=1).max())]})


def step_blocks(steps: DataFrame, size: int) -> DataFrame:
    """``(a, b, p)`` as blocks of a matrix; a block without steps has no row."""

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = np.zeros((size, size))
        block[rows["a"] % size, rows["b"] % size] = rows["p"]
        return _row("step", *key, block)

    return steps.groupBy(F.floor(F.col("a") / size).alias("i"), F.floor(F.col("b") / size).alias("j")).applyInPandas(fill, SCHEMA)


def expected_visits(steps: DataFrame, states: int, size: int = BLOCK) -> DataFrame:
    """``(a, b, visits)``: how often a walk from state ``a`` is expected in ``b``, its start included; zeros are left out.

    ``steps`` has a row ``(a, b, p)`` for each pair of states ``0 .. states - 1`` with a probability of stepping from
    ``a`` to ``b``. What is missing to 1 is the probability of ending in ``a``. Every state must have a way to an end.
    """
    spark = steps.sparkSession
    work_dir(spark)

    def multiply(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((size, size))
        for left, right in zip(rows["left"], rows["right"], strict=True):
            left = np.frombuffer(left).reshape(size, size)
            total += left if right is None else left @ np.frombuffer(right).reshape(size, size)
        return _row(*key, total)

    one = np.eye(size).tobytes()
    total = spark.range(-(-states // size)).select(
        F.lit("sum").alias("part"), F.col("id").alias("i"), F.col("id").alias("j"), F.lit(one).alias("block"), F.lit(1.0).alias("rest")
    )
    both = total.unionByName(step_blocks(steps, size)).checkpoint()
    while (both.where("part = 'step'").agg(F.max("rest")).first()[0] or 0) > REST:
        right = both.where("part = 'step'").select(F.col("i").alias("k"), "j", F.col("block").alias("right"))
        products = both.select("part", "i", F.col("j").alias("k"), F.col("block").alias("left")).join(right, "k").drop("k")
        summed = both.where("part = 'sum'").select("part", "i", F.col("block").alias("left"), "j", F.lit(None).cast("binary").alias("right"))
        both = products.unionByName(summed).groupBy("part", "i", "j").applyInPandas(multiply, SCHEMA).checkpoint()

    def cells(batches):
        for batch in batches:
            for i, j, block in zip(batch["i"], batch["j"], batch["block"], strict=True):
                block = np.frombuffer(block).reshape(size, size)
                a, b = np.nonzero(block)
                yield pd.DataFrame({"a": i * size + a, "b": j * size + b, "visits": block[a, b]})

    return both.where("part = 'sum'").select("i", "j", "block").mapInPandas(cells, "a long, b long, visits double").where(F.col("a") < states)
