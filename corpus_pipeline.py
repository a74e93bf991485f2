"""From raw documents to a training corpus: filter, deduplicate, mix and encode.

Every stage gets the whole output of the one before it, stored as Parquet, and returns documents with
the same columns; the last one adds the encoded text and whether it decodes to the same text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import line_dedup, mixing, near_dedup, pieces, toxicity
from starloom.llm.columns import unused
from starloom.session import fresh_path

#: Columns of the table ``documents``; it may have others.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _plain(docs: DataFrame) -> DataFrame:
    """``docs`` with names for further columns that no operator adds, so that a column ``size`` or ``score`` survives."""
    return docs.withColumnsRenamed({c: f"_further_{i}" for i, c in enumerate(docs.columns) if c not in COLUMNS})


def _named(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return changed.select(*(F.col(own).alias(name) for own, name in zip(_plain(docs).columns, docs.columns, strict=True)))


def _rewritten(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """Like :func:`_named`, with ``n_chars`` counted again for changed texts."""
    return _named(docs, changed.withColumn("n_chars", F.length("text").cast("long")))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").where(~toxicity.held_out())
    return _named(docs, toxicity.score_texts(_plain(docs), toxicity.train_on(docs, labels)).where("predicted = 0"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that several documents have, except in the last one."""
    return _rewritten(docs, line_dedup.drop_repeated_lines(_plain(docs)))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with at least 80 percent of common five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents until the sources have their weights; repeats are rows of their own."""
    return _rewritten(docs, mixing.take_words(mixing.mix_sources(_plain(docs), [3, 1, 2], whole=True)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``pieces`` of every text, and as ``round_trip`` whether they decode to exactly that text.

    Existing columns of these two names are replaced.
    """
    docs = docs.drop("pieces", "round_trip")
    decoded, = unused(docs, "decoded")
    encoded = pieces.encode_texts(docs, pieces.default_model(), decoded_col=decoded)
    return encoded.withColumn("round_trip", F.col(decoded) == F.coalesce("text", F.lit(""))).drop(decoded)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
