"""Contributions of domains against a dense solution that removes one domain after another."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from starloom.operators.markov import expected_visits
from starloom.plans.attribution import GOAL, domain_contribution_to_goal
from starloom.sources.tables import read_table

SCHEMA = "activity_id long, agrid20 string, activity_timestamp timestamp_ntz, domain string, page_level_cat1 string"


def dense(rows):
    journeys = {}
    for r in sorted((r for r in rows if None not in (r.agrid20, r.activity_timestamp, r.domain)), key=lambda r: (r.activity_timestamp, r.activity_id)):
        path = journeys.setdefault(r.agrid20, ["start"])
        if path[-1] is not GOAL:
            path.append(GOAL if r.page_level_cat1 == GOAL else ("domain", r.domain))
    steps = Counter(s for p in journeys.values() for s in zip(p, p[1:] + [None]))
    states = sorted({a for a, _ in steps if a is not GOAL}, key=str)
    at = {s: k for k, s in enumerate(states)}
    chain, goal = np.zeros((len(states), len(states))), np.zeros(len(states))
    for (a, b), n in steps.items():
        if a is not GOAL:
            if b in at:
                chain[at[a], at[b]] = n
            elif b is GOAL:
                goal[at[a]] = n
    left = np.array([sum(n for (a, _), n in steps.items() if a == s) for s in states])
    chain, goal = chain / left[:, None], goal / left

    def success(removed=None):
        kept = chain.copy()
        if removed is not None:
            kept[:, removed] = 0
        return np.linalg.solve(np.eye(len(states)) - kept, goal)[at["start"]]

    return {s[1]: 1 - success(k) / success() for s, k in at.items() if s != "start"} if goal.any() else {}


def check(df):
    want = dense(df.collect())
    found = {r.domain: r for r in domain_contribution_to_goal(df).collect()}
    assert {d: r.removal_effect for d, r in found.items()} == pytest.approx(want, abs=1e-9)
    if any(x > 1e-12 for x in want.values()):
        assert sum(r.share for r in found.values()) == pytest.approx(1)
    return found


def test_equals_a_dense_solution(spark, small):
    assert len(check(read_table(spark, small, "web_activity"))) > 20


def test_small_journeys(spark):
    def visits(*paths):
        day = dt.datetime(2025, 1, 1)
        rows = [(100 * c + k, f"c{c}", day + dt.timedelta(minutes=k // 2), d.strip("*"), GOAL if "*" in d else None)
                for c, path in enumerate(paths) for k, d in enumerate(path.split())]
        return spark.createDataFrame([*rows, (9001, None, day, "x", GOAL), (9002, "c0", None, "x", GOAL), (9003, "c0", day, None, GOAL)], SCHEMA)

    found = check(visits("a b a* b", "a a a", "b c c*", "d"))
    assert set(found) == {"a", "b", "c", "d"} and found["d"].removal_effect == 0
    assert {r.share for r in check(visits("a*", "b")).values()} == {None}
    assert check(visits("a b", "b")) == {} and check(visits("a").limit(0)) == {}


def test_blocks_of_any_size_give_the_same_visits(spark):
    rng = np.random.default_rng(3)
    chain = rng.random((7, 7)) * (rng.random((7, 7)) < 0.5)
    chain *= 0.9 / np.maximum(chain.sum(axis=1, keepdims=True), 1e-9)
    steps = spark.createDataFrame([(int(a), int(b), float(chain[a, b])) for a, b in zip(*np.nonzero(chain))], "a long, b long, p double")
    want = np.linalg.inv(np.eye(7) - chain)
    for size in (3, 8):
        found = np.zeros((7, 7))
        for r in expected_visits(steps, 7, size).collect():
            found[r.a, r.b] = r.visits
        assert np.allclose(found, want, atol=1e-12)
