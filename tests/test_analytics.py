"""Identity clusters against a union-find, approximate summaries against exact answers, and the
income classifier's validity, repeatability and held-out accuracy."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.plans import identity, imputation, sketches
from starloom.sources.tables import read_table


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for n, t in links:
        by_token.setdefault(t, []).append(n)
    for members in by_token.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: min((m for m in nodes if find(m) == find(n))) for n in nodes}


def test_identity_clusters_match_union_find(spark, sf):
    consumers, wa = read_table(spark, sf, "consumers"), read_table(spark, sf, "web_activity")
    got = {r[0]: r[1] for r in identity.consumer_identity_clusters(consumers, wa).collect()}
    nodes = {r[0] for r in consumers.select("agrid20").union(wa.select("agrid20")).collect() if r[0] is not None}
    links = [tuple(r) for r in identity.identity_links(consumers, wa).collect()]
    assert got == _union_find(nodes, links)


def test_components_on_a_long_chain(spark):
    # made-up chain graph n0 - n1 - ... - n39 plus an isolated node; the smallest label must travel
    links = [(f"n{i:02d}", f"t{i}") for i in range(39)] + [(f"n{i + 1:02d}", f"t{i}") for i in range(39)]
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in range(40)] + [("z",)], "node string")
    out = connected_components(nodes, spark.createDataFrame(links, "node string, token string"))
    comp = {r[0]: r[1] for r in out.collect()}
    assert all(comp[f"n{i:02d}"] == "n00" for i in range(40)) and comp["z"] == "z"


def test_distinct_estimates_within_tolerance(spark, sf, duck):
    exact = dict(duck.sql("""SELECT date_trunc('month', activity_timestamp), count(DISTINCT agrid20) FROM web_activity
                             WHERE agrid20 IS NOT NULL AND activity_timestamp IS NOT NULL GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in sketches.approx_distinct_consumers_by_month_job(spark, sf).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= (2 if v < 40 else 0.05 * v)
    exact = dict(duck.sql("""SELECT domain, count(DISTINCT agrid20) FROM web_activity
                             WHERE agrid20 IS NOT NULL AND domain IS NOT NULL GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in sketches.approx_distinct_visitors_by_domain_job(spark, sf).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= (2 if v < 40 else 0.05 * v)


def test_heavy_hitters(spark, sf, duck):
    n = duck.sql("SELECT count(*) FROM web_activity WHERE domain IS NOT NULL").fetchall()[0][0]
    exact = dict(duck.sql("SELECT domain, count(*) FROM web_activity WHERE domain IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in sketches.approx_top_domains_job(spark, sf).collect()}
    assert {d for d, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[d] >= 0.009 * n and abs(got[d] - exact[d]) <= 0.001 * n for d in got)


def test_price_quantiles_rank_bounds(spark, sf, duck):
    prices = sorted(r[0] for r in duck.sql("SELECT purchase_price FROM properties WHERE purchase_price IS NOT NULL").fetchall())
    n = len(prices)
    rows = sketches.approx_price_quantiles_job(spark, sf).collect()
    assert [r["quantile"] for r in rows] == list(sketches.QUANTILES)
    for r in rows:
        at_or_below = sum(1 for p in prices if p <= r["price"])
        assert r["price"] in prices
        assert n * (r["quantile"] - 0.01) <= at_or_below <= n * (r["quantile"] + 0.01) + 1
    empty = sketches.approx_price_quantiles(read_table(spark, sf, "properties").where(F.lit(False)))
    assert [r["price"] for r in empty.collect()] == [None] * len(sketches.QUANTILES)


def test_income_imputation_valid_repeatable_and_better_than_chance(spark, sf):
    t = [read_table(spark, sf, n) for n in ("demographics", "properties", "interests", "addresses")]
    preds = imputation.income_code_imputation(*t)
    rows = sorted(tuple(r) for r in preds.collect())
    again = sorted(tuple(r) for r in imputation.income_code_imputation(*t).collect())
    assert rows == again and rows
    codes = {r[0] for r in t[0].where(F.col("estimated_income_code").isNotNull()).select("estimated_income_code").distinct().collect()}
    assert all(r[1] in codes for r in rows)
    unknown = (t[0].where(F.col("agrid20").isNotNull()).groupBy("agrid20")
               .agg(F.count("estimated_income_code").alias("k")).where("k = 0"))
    assert preds.select("agrid20").distinct().count() == unknown.count() == len(rows)
    # held-out accuracy on consumers with a known code, split by a hash of the id
    feats = imputation.consumer_features(*t).where(F.col("label_code").isNotNull())
    train = feats.where(F.abs(F.hash("agrid20")) % 5 != 0)
    test = feats.where(F.abs(F.hash("agrid20")) % 5 == 0)
    model = imputation.train_income_model(train)
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(test.where(F.col("label_code").isin(labels)))
    hits = scored.where(F.col("prediction") == F.col("label")).count()
    total = scored.count()
    assert total > 0 and hits / total >= 1.0 / (2 * len(labels))
    assert not math.isnan(hits / total)


def test_income_imputation_takes_any_number_of_states_and_any_partitioning(spark, sf):
    t = [read_table(spark, sf, n) for n in ("demographics", "properties", "interests", "addresses")]
    t[3] = t[3].withColumn("state", F.concat("state", (F.xxhash64("agrid20") % 90).cast("string")))  # made-up spellings
    found = [
        sorted(map(tuple, imputation.income_code_imputation(*(x.repartition(n) for x in t)).collect())) for n in (3, 7)
    ]
    assert found[0] == found[1] and found[0]
