import re

from starloom.llm.license_scan import PHRASES, scan_licenses
from tests.llm.rows import ODD_TEXTS, by_id, documents, words


def brute(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    at, labels = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        found = [i for i in range(len(w) - len(p) + 1) if w[i : i + len(p)] == p]
        at += found
        labels |= {label} if found else set()
    return len(w), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels))


def test_phrases_match_brute_force(spark):
    texts = [
        *ODD_TEXTS, "Released under the MIT License.", "under the mit\nlicense, under-the-MIT--license", "CC BY-NC 4.0 cc by nc cc by",
        "Licensed under the Apache License, Version 2.0", "apache license version 20", "under the mit", "license", "xcc by nc", "cc by ncé", "MIT under the mit license cc by nc",
    ]
    texts += [" ".join(words(i, 40)) + " cc by nc" * (i % 3) for i in range(50)]
    rows = by_id(scan_licenses(documents(spark, dict(enumerate(texts))).selectExpr("*", "1 AS labels")))
    for i, t in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(t), t
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices_need_their_key_phrase(spark):
    texts = {
        1: "This work is licensed under the GNU General Public License, version 3.",
        2: "Redistribution and use in source and binary forms, with or without changes, is permitted",
        3: "Licensed under the GNU Public General License", 4: "the general public",
    }
    rows = by_id(scan_licenses(documents(spark, texts)))
    assert [rows[i].labels for i in texts] == ["gpl", "bsd", "", ""]
    assert rows[1].score == 1 and 0.6 < rows[2].score < 1 and rows[3].score == 0


def test_an_empty_table_gives_no_rows(spark):
    assert scan_licenses(documents(spark, {})).count() == 0
