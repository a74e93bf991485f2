"""Columns of a caller's table come back as they were, whatever they are called."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm.line_dedup import drop_repeated_lines
from starloom.llm.mixing import mix_sources, take_words
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.span_dedup import drop_repeated_spans
from tests.llm.rows import documents, words

WORKING = ["_id", "_key", "_ranges", "_Group", "_shard", "_source", "_order", "_texts", "_words", "c0", "block", "node", "holder", "line"]
ADDED = ["size", "target", "taken", "source_size", "score", "predicted", "n_lines", "n_dropped", "decoded"]


def with_columns(spark, names):
    """Made-up documents with some near copies, and a value of its own in every further column."""
    texts = {i: " ".join(words(i % 25, 60)) + "\nA made-up notice that all of these documents have at their end." for i in range(40)}
    return documents(spark, texts).withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})


def check(found, names, columns):
    rows = found.collect()
    assert rows and found.columns[: len(columns)] == columns
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names)


OPERATORS = [
    drop_repeated_spans, drop_near_duplicates, drop_repeated_lines, lambda docs: mix_sources(docs, [3, 1, 2]),
    lambda docs: take_words(mix_sources(docs, [3, 1, 2], whole=True)),
]


@pytest.mark.parametrize("operator", OPERATORS, ids=["spans", "near", "lines", "mix", "written mix"])
def test_operators_keep_columns_named_like_their_own_working_columns(spark, operator):
    docs = with_columns(spark, WORKING)
    check(operator(docs), WORKING, docs.columns)


def test_stages_keep_columns_named_like_those_that_operators_add(spark, tmp_path):
    folder, names = os.fspath(tmp_path), [*WORKING, *ADDED]
    docs = with_columns(spark, names)
    spark.createDataFrame([(i, 0) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        check(stage(spark, docs, folder), names, docs.columns)
