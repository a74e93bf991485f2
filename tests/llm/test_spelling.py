import random
import re
from collections import Counter

import pytest

from starloom.llm import spelling
from starloom.llm.spelling import spelling_variants, words_of
from tests.llm.rows import ODD_TEXTS, documents


def runs(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or "")]


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, out = {}, []
    close = {w: [v for v in words if near(w, v)] for w in words}
    for w, n in words.items():
        best = min(close[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, n, len(close[w]), words.get(forms[w])))
    return sorted(out)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_words_of_texts(spark):
    texts = [(i, t) for i, t in enumerate([*ODD_TEXTS, "Ünïque été ÉTÉ naïve-Naïve ŝ×÷a ñ", "Ã", "a" * 70_000 + " b", "c\nC"])] + [(None, "c d"), (3, "e")]
    want = Counter((i, w) for i, t in texts for w in runs(t))
    assert rows(words_of(documents(spark, texts)).groupBy("doc_id", "word").sum("n").na.fill(-1)) == sorted((-1 if i is None else i, w, n) for (i, w), n in want.items())


@pytest.mark.parametrize("branch", [2000, 5])
def test_matches_brute_force(spark, monkeypatch, branch):
    monkeypatch.setattr(spelling, "BRANCH", branch)  # small branches put more levels of the trie into the shuffle
    rng = random.Random(3)
    counts = Counter({"ab" * 300: 5, "ab" * 299 + "a": 20, "x" * 150: 9, "x" * 151: 30, "x" * 152: 90, "short": 2, "four": 50})
    for _ in range(150):
        word = "".join(rng.choice("aeinrtñxy") for _ in range(rng.randint(4, 8)))
        for _ in range(6):
            counts[word] = rng.choice([1, 3, 4, 8, 8, 20, 60, 200])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é", "ex", word[at] * 2]) + word[at + 1 :]
    dealt = [(w, n // 2) for w, n in counts.items()] + [(w, n - n // 2) for w, n in counts.items()] + [(None, 9)]
    assert rows(spelling_variants(spark.createDataFrame(dealt, "word string, n long"))) == brute(counts)


def test_empty_table(spark):
    assert spelling_variants(words_of(documents(spark, {}))).count() == 0
    assert spelling_variants(words_of(documents(spark, {1: "alone alone alone"}))).collect()[0].root == "alone"
