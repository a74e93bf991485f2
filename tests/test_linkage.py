"""Record linkage on invented people whose names and streets are misspelt."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starloom.operators import linkage as L
from starloom.plans import people as P

SCHEMA = "record_id string, first_name string, last_name string, street string, city string, state string, zip string"


def misspelt(rng: random.Random, text: str) -> str:
    at = rng.randrange(len(text))
    return text[:at] + rng.choice(["", text[at] * 2, "q"]) + text[at + 1 :]


def people(n: int) -> list[tuple]:
    """Made-up people, each with two spellings."""
    rng = random.Random(n)
    names = ["".join(rng.choice(["ba", "ri", "to", "ne", "lu", "ka"]) for _ in range(3)) for _ in range(60)]
    rows = []
    for i in range(n):
        first, last, street = rng.choice(names), rng.choice(names), f"{rng.randrange(1, 900)} {rng.choice(names)} Street"
        place = (f"{rng.choice(names)} City", rng.choice(["CA", "TX", None]), rng.choice([None, f"{rng.randrange(90)}".zfill(5)]))
        rows.append((f"{i:04}-1", first, last, street, *place))
        if rng.random() < 0.5:
            first = misspelt(rng, first)
        else:
            last = misspelt(rng, last)
        rows.append((f"{i:04}-2", f" {first.upper()}", last, misspelt(rng, street), *place))
    return rows


def test_finds_most_pairs_and_few_others(spark):
    found = [(r.record_a, r.record_b, r.match_probability) for r in P.match_people(spark.createDataFrame(people(400), SCHEMA)).collect()]
    right = sum(a[:4] == b[:4] for a, b, _ in found)
    assert right >= 0.9 * 400 and right >= 0.9 * len(found)
    assert all(a < b and 0.5 <= p <= 1 for a, b, p in found)
    assert len({(a, b) for a, b, _ in found}) == len(found)
    again = P.match_people(spark.createDataFrame(people(400)[::-1], SCHEMA).repartition(5))
    assert sorted(map(tuple, again.collect())) == sorted(found)


def test_candidates_are_all_pairs_that_share_a_block(spark):
    rows = people(60)
    records = spark.createDataFrame(rows, SCHEMA)
    blocks = [("first_name", "zip"), ("last_name",)]
    got = {(r.id_a, r.id_b): (tuple(r.shared), tuple(r.outcomes)) for r in L.candidate_pairs(records, [L.Field("city"), L.Field("street", 2)], blocks, "record_id").collect()}
    want = {}
    for a in rows:
        for b in rows:
            shared = (a[1] == b[1] and a[6] is not None and a[6] == b[6], a[2] == b[2])
            if a[0] < b[0] and any(shared):
                want[a[0], b[0]] = shared
    assert {k: v[0] for k, v in got.items()} == want
    assert all(v[1][0] in (L.EQUAL, L.DIFFERENT) for v in got.values())


@pytest.mark.parametrize("n", [0, 1])
def test_too_few_records_for_a_pair(spark, n):
    assert P.match_people(spark.createDataFrame(people(1)[:n], SCHEMA)).count() == 0


def test_a_block_shared_by_very_many_rows_is_split(spark):
    rows = [(f"{i:05}", "Sample", f"n{i}", f"{i} Road", "Town", "CA", "00001") for i in range(3000)]
    records = spark.createDataFrame(rows, SCHEMA)
    pairs = L.candidate_pairs(records, [L.Field("last_name")], [("first_name", "zip")], "record_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = pairs.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(r["count"] for r in tasks) == 3000 * 2999 // 2 and len(tasks) > 1
