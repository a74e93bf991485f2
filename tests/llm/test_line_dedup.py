from collections import defaultdict

from starloom.llm.line_dedup import drop_repeated_lines
from tests.llm.rows import ODD_TEXTS, documents

LONG = "This line is Long enough to be compared, says the test"


def key(line):
    line = line.strip(" \t\n\x0b\x0c\r")
    return "".join(c.lower() if c.isascii() else c for c in line)


def brute(rows, min_docs=5):
    holders = defaultdict(list)
    for i, t in rows:
        for k in {key(x) for x in (t or "").split("\n")}:
            holders[k].append(i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < min_docs or i == max(holders[key(x)])]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_matches_brute_force(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    rows += [(20 + i, f"own {i}\n  {LONG.upper() if i % 2 else LONG}\t\n{LONG}") for i in range(300)]
    rows += [(400 + i, "é" * 39 + f"\n{'É' * 40}\n" + "only four documents hold this one, so it stays" * (i < 4)) for i in range(6)]
    rows += [(500, LONG), (500, LONG)]
    out = drop_repeated_lines(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out) == brute(rows)


def test_keeps_other_columns_and_replaces_clashing_ones(spark):
    docs = documents(spark, {i: LONG for i in range(6)}).selectExpr("*", "'x' AS n_lines", "array(doc_id) AS extra")
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "extra", "n_lines", "n_dropped"]
    assert sorted((r.extra[0], r.n_lines, r.text) for r in out.collect()) == [(i, 1, LONG if i == 5 else "") for i in range(6)]


def test_holders_without_an_id(spark):
    out = drop_repeated_lines(documents(spark, [(None, LONG)] * 5)).collect()
    assert [r.text for r in out] == [LONG] * 5
    out = drop_repeated_lines(documents(spark, [(None, LONG)] * 5 + [(1, LONG)])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in out) == [(0, "")] * 5 + [(1, LONG)]


def test_an_empty_table_gives_no_rows(spark):
    assert drop_repeated_lines(documents(spark, {})).count() == 0
