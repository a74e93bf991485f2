"""Finding the keys of a table and the references between tables from their rows."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import work_dir

#: Longer text is compared by its digest.
LONGEST = 64
#: Rows that one task tests, so that its memory doesn't grow with the table.
TASK_ROWS = 100_000
#: Candidates tested in one job, for the same reason.
TASK_CANDIDATES = 16
#: Pairs of rows compared in full for each broken candidate. One is enough to rule it out; more save rounds.
PAIRS = 1000

Columns = frozenset[int]


def _smallest(sets: Iterable[Columns]) -> list[Columns]:
    kept: list[Columns] = []
    for s in sorted(set(sets), key=lambda s: (len(s), sorted(s))):
        if not any(k <= s for k in kept):
            kept.append(s)
    return kept


def smallest_outside(agreeing: Iterable[Columns], n: int) -> list[Columns]:
    """The smallest sets of ``n`` columns that lie in none of the sets ``agreeing``."""
    found: list[Columns] = [frozenset()]
    for agrees in agreeing:
        rest = frozenset(range(n)) - agrees
        outside = [s for s in found if s & rest]
        found = _smallest([*outside, *(s | {c} for s in found if not s & rest for c in rest)])
    return found


def _shared_columns(cells: DataFrame, candidates: list[Columns]) -> set[Columns]:
    """For rows that agree on a candidate: on which columns they agree in all.

    Every row is tested on every candidate, but only by its number and a digest. Up to ``PAIRS`` pairs of rows that break
    a candidate are then looked up and compared, and reduced to column sets before they are collected.
    """
    keys = F.array(*(F.struct(F.lit(i).alias("candidate"), F.unhex(F.md5(F.concat(F.lit(b""), *(F.col("cells")[c] for c in sorted(s))))).alias("key")) for i, s in enumerate(candidates)))
    groups = cells.select("row", F.inline(keys)).groupBy("candidate", "key").agg(F.min("row").alias("a"), F.max("row").alias("b")).where("a < b")
    pairs = groups.select("candidate", F.pmod(F.xxhash64("key"), F.lit(PAIRS)).alias("slot"), "a", "b").dropDuplicates(["candidate", "slot"])
    wanted = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("row")).distinct()
    compared = cells.join(F.broadcast(wanted), "row").groupBy("a", "b").agg(F.min("cells").alias("x"), F.max("cells").alias("y"))
    same = F.transform(F.arrays_zip("x", "y"), lambda v: v["x"] == v["y"])
    return {frozenset(i for i, equal in enumerate(r.same) if equal) for r in compared.select(same.alias("same")).distinct().collect()}


def smallest_keys(table: DataFrame) -> list[list[str]]:
    """The smallest column sets on which no two rows agree, each in alphabetical order; NULL agrees with NULL.

    Two rows that agree on some columns rule out every subset of these at once. So candidates are the smallest sets
    that no known pair of rows rules out. All candidates are tested in one job, and pairs that break one rule out more,
    until none is broken. A table with two equal rows has no key.
    """
    work_dir(table.sparkSession)
    names = sorted(table.columns)
    # All digests are equally long, so that they can be joined without a separator.
    digest = [F.when(F.col(c).isNull(), F.lit(bytes(16))).otherwise(F.unhex(F.md5(F.col(c).cast("string").cast("binary")))) for c in names]
    rows = table.select(F.array(*digest).alias("cells"), F.monotonically_increasing_id().alias("row"))
    cells = rows.repartition(1 + table.count() // TASK_ROWS, "row").checkpoint()
    agreeing: set[Columns] = set()
    tested: set[Columns] = set()
    while True:
        candidates = smallest_outside(agreeing, len(names))
        untested = [c for c in candidates if c not in tested]
        found = set().union(*(_shared_columns(cells, untested[i : i + TASK_CANDIDATES]) for i in range(0, len(untested), TASK_CANDIDATES)))
        if frozenset(range(len(names))) in found:
            return []
        if not found:
            return [[names[i] for i in sorted(c)] for c in candidates]
        tested |= set(untested)
        agreeing |= found


def _value(c: Column) -> Column:
    text = c.cast("string")
    return F.when(F.length(text) > LONGEST, F.concat(F.lit("#"), F.sha2(text.cast("binary"), 256))).otherwise(text)


def shared_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every ordered pair of columns of one type in two tables that have a value in common.

    ``(child_table, child_column, parent_table, parent_column, child_values, found_values, parent_unique)``, counting
    distinct values that are not NULL. ``parent_unique`` says that no value stands on two rows of the parent column.

    Each column's values are counted first. Then every value meets the few columns that hold it.
    """
    def cells(name: str, df: DataFrame) -> DataFrame:
        columns = [F.struct(F.lit(f.dataType.simpleString()).alias("kind"), F.lit(name).alias("table"), F.lit(f.name).alias("column"), _value(F.col(f.name)).alias("value")) for f in df.schema]
        return df.select(F.inline(F.array(*columns))).where("value IS NOT NULL")

    work_dir(next(iter(tables.values())).sparkSession)
    counted = reduce(DataFrame.unionByName, [cells(*t) for t in tables.items()]).groupBy("kind", "table", "column", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = counted.groupBy("table", "column").agg(F.count(F.lit(1)).alias("values"), (F.max("n") == 1).alias("unique"))
    holders = counted.groupBy("kind", "value").agg(F.collect_list(F.struct("table", "column")).alias("holders")).where(F.size("holders") > 1)
    pairs = holders.groupBy("holders").agg(F.count(F.lit(1)).alias("found"))  # few sets of columns hold many values
    pairs = pairs.select("holders", "found", F.explode("holders").alias("child")).select("found", "child", F.explode("holders").alias("parent"))
    found = pairs.where("child.table <> parent.table").groupBy("child", "parent").agg(F.sum("found").alias("found_values"))
    named = found.select(*(F.col(f"{side}.{part}").alias(f"{side}_{part}") for side in ("child", "parent") for part in ("table", "column")), "found_values")
    child = totals.select(F.col("table").alias("child_table"), F.col("column").alias("child_column"), F.col("values").alias("child_values"))
    parent = totals.select(F.col("table").alias("parent_table"), F.col("column").alias("parent_column"), F.col("unique").alias("parent_unique"))
    return named.join(child, ["child_table", "child_column"]).join(parent, ["parent_table", "parent_column"])
