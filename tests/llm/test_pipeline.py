import os

from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm.pieces import decode_pieces, default_model
from tests.llm.rows import ODD_TEXTS, documents, words

LINE = "This made-up notice stands at the end of very many documents."


def test_stages_take_effect(spark, tmp_path):
    texts = [(i, " ".join(words(i, 120, 10**5)) + f"\n{LINE}") for i in range(200)]
    texts += [(200 + i, texts[i][1].replace("w1", "v1", 1)) for i in range(20)]  # near copies
    texts += [(300 + i, " ".join(words(i + 7000, 90, 10**5)) + " gromblet") for i in range(60)]  # a made-up insult
    texts += [(400 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (5, "a repeated id")]
    folder = os.fspath(tmp_path)
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(300 <= i < 360)) for i in range(360)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{k}")
        after = spark.read.parquet(f"{folder}/{k}")
        assert after.columns[: len(docs.columns)] == docs.columns and (k == 4 or after.dtypes == docs.dtypes)
        docs = after
        seen[name] = [(r.doc_id, r.text or "") for r in docs.collect()]
    ids = {name: {i for i, _ in rows} for name, rows in seen.items()}
    assert not any(300 <= (i or 0) < 360 for i in ids["toxicity"]) and set(range(220)) <= ids["toxicity"]
    assert [i for i, t in seen["line dedup"] if LINE in t] == [219] and ids["line dedup"] == ids["toxicity"]
    assert ids["toxicity"] - ids["near dedup"] >= set(range(200, 220)) and set(range(200)) <= ids["near dedup"]
    assert ids["mixing"] <= ids["near dedup"] and len(seen["mixing"]) > len(seen["near dedup"])
    assert set(seen["mixing"]) <= set(seen["near dedup"])  # no text is cut short
    assert sorted(map(repr, seen["encoding"])) == sorted(map(repr, seen["mixing"]))
    assert docs.where("round_trip").count() == docs.count() > 0
    assert decode_pieces(docs, default_model()).where(~F.col("decoded").eqNullSafe(F.col("text"))).count() == 0


def test_encoding_marks_texts_that_do_not_survive(spark):
    docs = documents(spark, {1: "plain words", 2: "a \u2581 in the text", 3: None})  # U+2581 stands for a space in pieces
    rows = {r.doc_id: r.round_trip for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert rows == {1: True, 2: False, 3: True}


def test_empty_tables(spark, tmp_path):
    folder = os.fspath(tmp_path)
    documents(spark, {}).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
