import random
import re

import numpy as np

from starloom.llm.components import connected_components
from starloom.llm.near_dedup import drop_near_duplicates, near_duplicates, plausible, registers
from starloom.llm.words import mix
from tests.llm.rows import ODD_TEXTS, documents, words


def shingles(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w)} if 0 < len(w) < size else {tuple(w[i : i + size]) for i in range(len(w) - size + 1)}


def brute(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    low = {}
    for (i, _), g in zip(rows, group):
        low[g] = min(low.get(g, i), i)
    return sorted((i, len(s), low[g]) for (i, _), s, g in zip(rows, sets, group))


def edited(text, seed, n):
    rng, w = random.Random(seed), text.split(" ")
    for _ in range(n):
        w[rng.randrange(len(w))] = f"edit{rng.randrange(10**6)}"
    return " ".join(w)


def found(df):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


def test_matches_brute_force(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(20, "One two"), (21, "one  TWO"), (22, "one two three"), (23, "É"), (24, "é")]
    for family in range(12):
        text = " ".join(words(family, 150, 10**6))
        rows += [(1000 - 20 * family - k, edited(text, 50 * family + k, k % 12)) for k in range(15)]
    docs = documents(spark, rows).repartition(5)
    for size, percent in ((3, 85), (5, 80)):
        assert found(near_duplicates(docs, size, percent)) == brute(rows, size, percent)


def test_a_large_cluster_is_compared_in_blocks(spark):
    text = " ".join(words(99, 200, 10**6))
    rows = [(i, edited(text, i, 2 + i % 9)) for i in range(420)] + [(500 + i, text) for i in range(40)]
    assert found(near_duplicates(documents(spark, rows), 3, 85)) == brute(rows, 3, 85)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(words(1, 100))
    rows = [(3, text), (2, text + " end"), (2, text + " end"), (None, text), (7, "other words"), (8, None), (9, ""), (None, None)]
    out = drop_near_duplicates(documents(spark, rows).selectExpr("*", "1 AS n_shingles", "'x' AS node"))
    assert out.columns[-2:] == ["n_shingles", "node"]
    assert sorted((r.doc_id or -1, r.text or "") for r in out.collect()) == sorted([(2, text + " end"), (7, "other words"), (8, ""), (9, ""), (-1, "")])
    assert drop_near_duplicates(documents(spark, {})).count() == 0


def test_likelihood_keeps_similar_sets_and_rules_out_others():
    rng = np.random.default_rng(0)
    for share, want in ((0.9, True), (0.85, True), (0.5, False), (0.1, False)):
        for _ in range(40):
            common = int(1000 * 2 * share / (1 + share))
            a, b = (mix(rng.integers(0, 2**62, 1000 - common).astype(np.uint64)) for _ in "ab")
            both = mix(rng.integers(0, 2**62, common).astype(np.uint64))
            sketch = registers(np.concatenate((a, both, b, both)), np.array([0, 1000]))
            assert plausible(sketch[0], 1000, sketch[1:], np.array([1000]), 0.85)[0] == want


def test_components_of_chains_stars_and_rings(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(50)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{100 + i: 100 for i in range(1, 50)}, 201: 200, 202: 200}
