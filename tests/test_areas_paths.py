"""Areas and frequent paths against plain searches over all places and all histories."""

from __future__ import annotations

import math
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.operators import skew
from starloom.plans import areas as A
from starloom.plans import paths as P
from starloom.sources.tables import read_table


def km(a, b) -> float:
    (y, x), (v, u) = ((math.radians(c) for c in p) for p in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))


def brute_areas(rows, share):
    at = defaultdict(set)
    for activity, lat, long in rows:
        if lat is not None and long is not None and abs(lat) <= 90 and abs(long) <= 180:
            at[lat, long].add(activity)
    total = len(set().union(*at.values()))
    near = {p: [q for q in at if km(p, q) <= 50] for p in at}
    count = {p: len(set().union(*(at[q] for q in near[p]))) for p in at}
    dense = {p for p in at if count[p] >= share * total}
    area = {}
    for start in sorted(dense):
        todo = [start]
        while todo:
            p = todo.pop()
            if p not in area:
                area[p] = start
                todo += [q for q in near[p] if q in dense]
    visits = defaultdict(set)
    for p, start in area.items():
        visits[start] |= at[p]
    return sorted((*p, count[p], *area[p], len(visits[area[p]])) for p in dense)


@pytest.mark.parametrize("folder, share", [("sf0.001", 0.002), ("sf0.001", 0.03), ("odd", 0.002)])
def test_areas_of_the_layer(spark, data_dir, folder, share):
    table = read_table(spark, f"{data_dir}/{folder}", "geo_location")
    rows = [(r.activity_id, r.geo_lat, r.geo_long) for r in table.select("activity_id", "geo_lat", "geo_long").collect()]
    assert sorted(map(tuple, A.visit_concentration_areas(table, share=share).collect())) == brute_areas(rows, share)


def test_areas_reach_over_the_date_line_and_the_pole(spark):
    rows = [(1, 10.0, 179.9), (2, 10.0, -179.9), (3, 89.9, 0.0), (4, 89.9, 180.0), (4, 89.8, 180.0), (5, 0.0, 0.0)]
    table = spark.createDataFrame(rows, "activity_id long, geo_lat double, geo_long double")
    assert sorted(map(tuple, A.visit_concentration_areas(table, share=0.3).collect())) == brute_areas(rows, 0.3)


def brute_paths(rows, share):
    history = defaultdict(list)
    for who, when, activity, category in sorted(r for r in rows if None not in r):
        history[who].append(category)
    categories = {c for h in history.values() for c in h}

    def follows(h, path):
        left = iter(h)
        return all(c in left for c in path)

    out, level = [], [(c,) for c in categories]
    while level:
        kept = [(p, n) for p in level if (n := sum(follows(h, p) for h in history.values())) >= share * len(history)]
        out += [(list(p), n, n / len(history)) for p, n in kept if len(p) >= 3]
        level = [(*p, c) for p, _ in kept for c in categories if c != p[-1]]
    return sorted(out)


@pytest.mark.parametrize("folder, share, buckets", [("sf0.001", 0.4, 11), ("odd", 0.35, None)])
def test_frequent_paths(spark, data_dir, folder, share, buckets, monkeypatch):
    monkeypatch.setattr(skew, "BUCKETS", buckets)
    table = read_table(spark, f"{data_dir}/{folder}", "web_activity")
    rows = [tuple(r) for r in table.select("agrid20", "activity_timestamp", "activity_id", "page_level_cat1").collect()]
    want = brute_paths(rows, share)
    assert want and sorted(map(tuple, P.frequent_category_paths(table, share).collect())) == want


def test_a_long_history_is_read_once(spark, monkeypatch):
    monkeypatch.setattr(skew, "BUCKETS", 1)
    n = 60_000  # visits of one consumer, made up for the test
    category = F.when(F.col("id") % 7 == 0, "b").otherwise("a")
    visits = spark.range(n).select(F.lit("x").alias("agrid20"), F.timestamp_seconds("id").alias("activity_timestamp"), F.col("id").alias("activity_id"), category.alias("category"))
    start = time.monotonic()
    got = {r.activity_id: {o.next: o.visit for o in r.onward} for r in P.next_visits(visits, ["a", "b"]).collect()}
    assert time.monotonic() - start < 45
    after, want = {}, {}
    for i in reversed(range(n)):
        want[i] = dict(after)
        after["a" if i % 7 else "b"] = i
    assert got == want
