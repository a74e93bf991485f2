"""Keys and references found in the rows, against trying every column set and every pair of columns."""

from __future__ import annotations

import itertools

import pytest

from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators import structure
from starloom.operators.structure import smallest_keys
from starloom.plans import structure as S
from starloom.sources.tables import read_table


def brute_keys(rows: list[dict], columns: list[str]) -> list[list[str]]:
    keys = []
    for n in range(1, len(columns) + 1):
        for c in itertools.combinations(sorted(columns), n):
            if not any(set(k) <= set(c) for k in keys) and len({tuple(r[x] for x in c) for r in rows}) == len(rows):
                keys.append(c)
    return sorted(map(list, keys))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keys_of_the_layer(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    got = sorted(map(tuple, S.discover_table_keys_job(spark, path).collect()))
    want = []
    for name in S.LAYER_TABLES:
        table = read_table(spark, path, name)
        want += [(name, ",".join(k), len(k)) for k in brute_keys([r.asDict() for r in table.collect()], table.columns)]
    assert got == sorted(want)


def test_keys_of_small_tables(spark):
    rows = [(None, "a", "", 1), (None, "b", "", 1), (1, "a", None, 1), (1, "b", "x", 2), (2, "a", "x", 2)]
    columns = ["p", "q", "r", "s"]
    table = spark.createDataFrame(rows, "p int, q string, r string, s int")
    assert sorted(smallest_keys(table)) == brute_keys([dict(zip(columns, r, strict=True)) for r in rows], columns)
    assert smallest_keys(table.unionByName(table.limit(1))) == []


def test_each_task_tests_few_rows(spark, monkeypatch):
    rows = [(i, i % 30, i // 30, None if i % 7 else "x", i % 2) for i in range(900)]
    columns = ["p", "q", "r", "s", "t"]
    table = spark.createDataFrame(rows, "p int, q int, r int, s string, t int").coalesce(1)
    for name, value in {"TASK_ROWS": 100, "TASK_CANDIDATES": 2, "PAIRS": 1}.items():
        monkeypatch.setattr(structure, name, value, raising=False)
    dealt, shared = [], structure._shared_columns

    def watched(cells, candidates):
        dealt.append((max(r["count"] for r in cells.groupBy(F.spark_partition_id()).count().collect()), len(candidates)))
        return shared(cells, candidates)

    monkeypatch.setattr(structure, "_shared_columns", watched)
    assert sorted(smallest_keys(table)) == brute_keys([dict(zip(columns, r, strict=True)) for r in rows], columns)
    assert max(n for n, _ in dealt) < 200 and max(n for _, n in dealt) <= 2


def test_references_of_the_layer(spark, small):
    values, unique, kinds = {}, {}, {}
    for name in S.LAYER_TABLES:
        table = read_table(spark, small, name)
        rows = table.collect()
        for f in table.schema:
            own = [r[f.name] for r in rows if r[f.name] is not None]
            values[name, f.name], unique[name, f.name], kinds[name, f.name] = set(own), len(set(own)) == len(own), f.dataType
    declared = {(t, c, *parent) for t in S.LAYER_TABLES for c, *parent in schemas.ALL_TABLES[t].foreign_keys}
    want = [
        (*a, *b, len(values[a]), len(values[a] & values[b]), unique[b], (*a, *b) in declared)
        for a in values for b in values if a[0] != b[0] and kinds[a] == kinds[b] and values[a] & values[b]
    ]
    assert len(declared) == 7
    assert sorted(map(tuple, S.discover_table_references_job(spark, small).collect())) == sorted(want)
