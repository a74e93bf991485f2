from starloom.llm.span_dedup import LAST, drop_repeated_spans
from tests.llm.rows import ODD_TEXTS, documents, words


def brute(rows, size=20):
    first = {}
    for i, t in rows:
        w = (t or "").encode().split()
        for s in range(len(w) - size + 1):
            key, at = tuple(w[s : s + size]), (LAST if i is None else i, s)
            first[key] = min(first.get(key, at), at)
    out = []
    for i, t in rows:
        w = (t or "").encode().split()
        gone = set()
        for s in range(len(w) - size + 1):
            if first[tuple(w[s : s + size])] < (LAST if i is None else i, s):
                gone.update(range(s, s + size))
        out.append((i or -1, b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone)))
    return sorted(out)


def found(df):
    return sorted((r.doc_id or -1, r.text, r.n_words, r.n_removed) for r in df.collect())


def test_matches_brute_force(spark):
    shared = [" ".join(words(900 + k, 19 + 8 * k)) for k in range(8)]
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    for i in range(400):
        own = words(i, 60)
        rows.append((100 + (i * 37) % 400, " ".join(own[:i % 50]) + f"\n{shared[i % 8]}\t" + " ".join(own[i % 50:]) + " " + shared[i % 3]))
    rows += [(600 + i, " ".join(words(5, 300))) for i in range(30)]  # copies
    rows += [(700, " ".join(words(6, 40) * 5)), (700, " ".join(words(6, 40) * 5)), (None, " ".join(words(6, 40)))]
    rows += [(701, "a b " * 40), (702, "b a " * 40), (703, "é ü " * 25)]
    docs = documents(spark, rows).repartition(7)
    assert found(drop_repeated_spans(docs)) == brute(rows)


def test_keeps_other_columns_and_replaces_clashing_ones(spark):
    docs = documents(spark, {1: "a", 2: None}).selectExpr("*", "'x' AS n_words", "array(doc_id) AS extra")
    out = drop_repeated_spans(docs)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "extra", "n_words", "n_removed"]
    assert sorted((r.extra[0], r.text, r.n_words) for r in out.collect()) == [(1, "a", 1), (2, "", 0)]


def test_an_empty_table_gives_no_rows(spark):
    assert drop_repeated_spans(documents(spark, {})).count() == 0
