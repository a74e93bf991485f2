import math
import random
import re
from collections import Counter, defaultdict

from starloom.llm import lexical_search
from starloom.llm.lexical_search import benchmark_matches, search
from tests.llm.rows import ODD_TEXTS, documents


def terms(text):
    lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute(docs, queries, k=10):
    """Every document scored for every query, in plain integers."""
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    texts = defaultdict(set)
    for item, text in queries:
        if item is not None:
            texts[item].add(text)
    out = []
    for item, own in texts.items():
        asked = Counter(t for text in own for t in terms(text))
        scored = []
        for i, c in counts:
            m = 25 + 75 * c.total() * n_docs // max(n_terms, 1)
            score = sum(
                n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t, n in asked.items() if t in c
            )
            if score:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def check(spark, docs, queries, **options):
    got = search(documents(spark, docs), spark.createDataFrame(queries, "item_id long, text string"), **options)
    assert sorted(map(tuple, got.collect())) == brute(docs, queries, options.get("k", 10))


def test_matches_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    rng = random.Random(5)
    docs = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    # Few words and many lengths give many ties and long lists.
    docs += [(100 + i, " ".join(f"W{int(rng.expovariate(0.15))}" for _ in range(rng.choice([1, 3, 9, 40, 300])))) for i in range(300)]
    docs += [(500 + i, "w1 w2,w3") for i in range(30)] + [(7, "twice w4"), (7, "twice w4"), (None, "w1 no id")]
    docs.append((900, "w5 " * 300_000))
    queries = [(i, " ".join(f"w{rng.randrange(25)}" for _ in range(12))) for i in range(20)]
    queries += [(50, "w1"), (50, "w1"), (50, "W2 é"), (51, None), (52, "absent"), (53, "la LA x-end"), (None, "w1")]
    check(spark, docs, queries)
    check(spark, docs, queries, k=3)
    monkeypatch.setattr(lexical_search, "PACK", 6)  # several packs of queries
    check(spark, docs, queries)


def test_empty_tables(spark):
    check(spark, [], [(1, "a")])
    check(spark, [(1, "a"), (2, "b")], [])
    check(spark, [(1, None), (2, "--")], [(1, "a")])


def test_the_job_ranks_whole_documents(spark, tmp_path):
    docs = [(1, "alpha beta"), (2, "alpha " * 3), (3, None), (4, "gamma")]
    documents(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    queries = [(1, "Alpha"), (2, "gamma beta")]
    spark.createDataFrame(queries, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(map(tuple, benchmark_matches(spark, str(tmp_path)).collect())) == brute(docs, queries)
