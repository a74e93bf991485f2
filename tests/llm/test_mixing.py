import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starloom.llm.mixing import apportion, mix_sources, source_targets, take_words
from tests.llm.rows import ODD_TEXTS, documents, words


def highest_quotients(weights, seats):
    won = Counter()
    for _ in range(seats):
        won[min(weights, key=lambda k: (-weights[k] / (2 * won[k] + 1), k))] += 1
    return dict(won)


def test_apportionment_matches_seat_by_seat_allocation(spark):
    for k, weights in enumerate([{"a": 5.0, "b": 3.0, "c": 1.0, "d": 0.0}, {f"s{i:02}": float(i**3 + 1) for i in range(30)}, {"a": 1.0, "b": 1.0, "c": 1.0}]):
        frame = spark.createDataFrame([(1, s, w) for s, w in weights.items()], "g int, s string, w double")
        for seats in (0, 1, 7, 100, 1001):
            got = {r.s: r.quota for r in apportion(frame, ["g"], "w", F.lit(seats), ["s"]).collect() if r.quota}
            assert got == highest_quotients({s: w for s, w in weights.items() if w}, seats), (k, seats)


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target = dict.fromkeys(names, 0.0)
    left, free = share * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in free)
        full = {s for s in free if target[s] >= most * sizes[s]}
        target.update({s: most * float(sizes[s]) for s in full})
        free -= full
    return target


def test_targets_use_the_whole_budget(spark):
    for sizes in ({"a": 100, "b": 100, "c": 100}, {"a": 5, "b": 900, "c": 40, "d": 300}, {"a": 7}, {"a": 1000, "b": 10, "c": 10}):
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), [3, 1, 2], 1.5, 2).collect()
        want = expected_targets(sizes)
        assert all(math.isclose(r.target, want[r.source], rel_tol=1e-9) for r in rows), (rows, want)
        assert math.isclose(sum(r.target for r in rows), 1.5 * sum(sizes.values()))


def test_targets_and_taken_words(spark):
    texts = [(i, " ".join(words(i, 20 + i % 300))) for i in range(900)] + [(900 + i, t) for i, t in enumerate(ODD_TEXTS)]
    texts += [(None, "no id here"), (5, "a repeated id")]

    def source(i):
        return None if (i or 0) % 11 == 3 else "é" if (i or 0) % 7 == 0 else "big" if (i or 0) % 2 else "Z"

    docs = documents(spark, texts, source).selectExpr("*", "'x' AS taken").repartition(5)
    rows = mix_sources(docs, [3, 1, 2]).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        assert r["size"] == len([w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in r.text or "").split(" ") if w])
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    want = expected_targets(sizes)
    for s in sizes:
        assert math.isclose(target[s], want[s], rel_tol=1e-9)
        assert abs(taken[s] - want[s]) <= 0.01 * want[s] + 16
    again = mix_sources(docs.repartition(3), [3, 1, 2]).collect()
    assert Counter((r.doc_id, r.text, r.taken) for r in rows) == Counter((r.doc_id, r.text, r.taken) for r in again)
    counted = take_words(mix_sources(docs.drop("taken"), [3, 1, 2])).groupBy("source").agg(
        F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).alias("n")
    ).collect()
    assert {r.source: r.n for r in counted if r.n} == {s: n for s, n in taken.items() if n}


def test_short_texts_of_a_small_source_reach_their_target(spark):
    docs = documents(spark, {i: " ".join(words(i, 5 if i < 40 else 30)) for i in range(2500)}, lambda i: "small" if i < 40 else "large")
    rows = [r for r in mix_sources(docs, [1]).collect() if r.source == "small"]
    assert rows[0].target == 400 and abs(sum(r.taken for r in rows) - 400) <= 16
    assert all(r.taken <= 2 * r["size"] for r in rows)


def test_whole_documents_come_near_the_targets(spark):
    docs = documents(spark, {i: " ".join(words(i, 20 + i % 300)) for i in range(900)}, lambda i: "abc"[i % 7 % 3])
    rows = mix_sources(docs, [3, 1, 2], whole=True).collect()
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    for s in "abc":
        own = [r for r in rows if r.source == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 320 / 2 + 16


def test_empty_tables_and_blank_texts(spark):
    assert mix_sources(documents(spark, {}), [3, 1, 2]).count() == 0
    rows = mix_sources(documents(spark, {1: None, 2: " "}), [3, 1, 2]).collect()
    assert [(r["size"], r.taken, r.target) for r in rows] == [(0, 0, 0.0)] * 2
