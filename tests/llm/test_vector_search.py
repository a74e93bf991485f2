import math

import numpy as np
import pytest

from starloom.llm import vector_search
from starloom.llm.vector_search import top_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, k):
    rows = [
        (i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, (i, q) in enumerate(rows):
        if i % 100 == 0:
            found = sorted((-sum(x * y for x, y in zip(q, v)), j) for b, (j, v) in enumerate(rows) if a != b)[:k]
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(found)]
    return sorted(out)


def found(spark, rows, k=10):
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(4)
    return sorted(map(tuple, top_products(frame, "id % 100 = 0", k).collect()))


def test_matches_brute_force_on_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHELF", 300)
    monkeypatch.setattr(vector_search, "PACK", 4)
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8))
    rows = [(i, (centres[i // 75] + 0.1 * rng.normal(size=8)).tolist()) for i in range(1500)]
    rows += [(2000 + i, [0.5] * 8) for i in range(50)]  # ties
    rows += [(100, rows[100][1]), (100, rows[100][1])]  # repeated queries
    assert found(spark, rows) == brute(rows, 10)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, -2.0]), (1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 0.0]), (5, [-1.0, 0.3]), (None, [9.0, 9.0]), (100, None), (6, [])]
    assert found(spark, rows) == brute(rows, 10)
    assert found(spark, []) == []
    assert found(spark, [(0, [1.0])]) == []


def test_large_components_keep_exact_scores(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=6) * 10.0 ** rng.integers(-1, 7)).tolist()) for i in range(400)]
    rows += [(500, [70_000.0, 1.0, 0.0, 0.0, 0.0, 0.0]), (501, [70_000.0, 1.001, 0.0, 0.0, 0.0, 0.0])]
    want = brute(rows, 10)
    assert max(abs(score) for *_, score in want) > 2**53
    assert found(spark, rows) == want
    largest = [(0, [2.0**20, 2.0**20]), (1, [2.0**20, 2.0**20 - 8]), (2, [-(2.0**20), 2.0**20])]
    assert found(spark, largest) == brute(largest, 10)
    with pytest.raises(Exception, match="too large for a long"):
        found(spark, [(0, [2.0**25]), (1, [2.0**25])])
