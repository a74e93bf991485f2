import random

import numpy as np
import pytest

from starloom.llm.toxicity import CUT, best_threshold, score_texts, train, train_on
from tests.llm.rows import ODD_TEXTS, by_id, documents, words

#: Made-up words that mark a text as toxic in these tests.
BAD = {"the of and": ["gromblet", "gromblor"], "der und die": ["zwickel"]}


def invented(seed, n=80):
    """A made-up text, toxic or not, in one of two made-up languages."""
    rng = random.Random(seed)
    common = rng.choice(list(BAD))
    text = words(seed, rng.randrange(5, n), 3000) + common.split() * 2
    rng.shuffle(text)
    toxic = seed % 3 == 0
    if toxic:
        text[rng.randrange(len(text))] = rng.choice(BAD[common]).upper() + "!"
    return " ".join(text), int(toxic)


@pytest.fixture(scope="module")
def network():
    return train(*zip(*(invented(i) for i in range(600)), strict=True))


def test_held_out_accuracy(spark, network):
    texts = {i: invented(i) for i in range(1000, 1600)}
    rows = by_id(score_texts(documents(spark, {i: t for i, (t, _) in texts.items()}).repartition(6), network))
    right = [rows[i].predicted == toxic for i, (_, toxic) in texts.items()]
    assert np.mean(right) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= CUT) for r in rows.values())


def test_a_score_depends_on_the_text_alone(spark, network):
    text = "the and of gromblet"
    rows = score_texts(documents(spark, [(i, t) for i in range(3) for t in [text, *ODD_TEXTS]]).selectExpr("*", "'x' AS score").repartition(7), network)
    assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "predicted"]
    scores = {}
    for r in rows.collect():
        scores.setdefault(r.text or "", set()).add(round(r.score, 5))
    assert all(len(s) == 1 for s in scores.values())
    assert min(scores[text]) > CUT > max(scores[""])


def test_tables_without_labels_or_rows(spark):
    docs = documents(spark, {1: "a b", 2: None})
    none = spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    assert [r.predicted for r in score_texts(docs, train_on(docs, none)).collect()] == [0, 0]
    assert score_texts(documents(spark, {}), train_on(docs, none)).count() == 0


def test_threshold_lies_in_the_widest_gap():
    assert best_threshold(np.array([0.0, 1.0, 5.0, 6.0]), np.array([0, 0, 1, 1])) == 3.0
    assert best_threshold(np.array([0.0, 2.0, 1.0, 6.0]), np.array([0, 0, 1, 1])) in (0.5, 4.0)
