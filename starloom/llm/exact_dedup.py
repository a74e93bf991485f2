"""Exact deduplication of documents, ignoring white space.

Texts are equal when they are identical after deleting spaces and the control characters tab to
carriage return. Each distinct text has a digest; a perfect hash over the digests already seen stores
the full digest and where the surviving copy is. A document whose digest is found there, byte for
byte, is a repeat; documents not found are grouped among themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.perfect_hash import lookup
from starloom.session import work_dir


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_chars, digest)`` of every document; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(text).cast("long").alias("n_chars"),
        F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256)).alias("digest"),
    )


def digest_index(documents: DataFrame) -> DataFrame:
    """One row per distinct digest: how many rows have it and which one stays.

    The row with the most code points stays, then the one with the smallest id; a null id comes last.
    """
    rank = F.struct((-F.col("n_chars")).alias("r"), F.col("doc_id").isNull().alias("u"), F.col("doc_id").alias("i"))
    return documents.groupBy("digest").agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("group_size")).select(
        "digest", F.col("best.i").alias("keep_id"), (-F.col("best.r")).alias("keep_chars"), "group_size"
    )


def find_repeats(documents: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per document: its group's surviving row, the group's size and whether this row stays.

    ``documents`` and ``history`` come from :func:`digests` and :func:`digest_index`. A document found
    in the history is a repeat of the row named there and does not stay. The others form groups of
    their own; rows equal in id, length and normalised text count as one another's copies, and one of
    them stays. Without a history all documents are grouped.

    Copies are packed before they meet the index: rows of one digest are split over about as many packs
    as the square root of the row count, so that neither a pack nor the packs of one digest grow large.
    """
    work_dir(documents.sparkSession)
    documents = documents.checkpoint()
    n = documents.count()
    if history is not None:
        history = history.checkpoint()
        known = _look_up(documents, history, history.count(), n).checkpoint()
        new = known.where("group_size IS NULL").select("doc_id", "n_chars", "digest")
        return known.where("group_size IS NOT NULL").withColumn("kept", F.lit(False)).unionByName(find_repeats(new))
    return _look_up(documents, digest_index(documents), n, n)


def _look_up(documents: DataFrame, index: DataFrame, n_index: int, n: int) -> DataFrame:
    pack = F.pmod(F.xxhash64("doc_id", "n_chars"), F.lit(math.isqrt(n) + 1))
    packs = documents.groupBy("digest", pack.alias("pack")).agg(
        F.collect_list(F.struct("doc_id", "n_chars")).alias("members")
    )
    found = lookup(index, packs, "digest", n_index)
    first = F.array_position("members", F.struct(F.col("keep_id").alias("doc_id"), F.col("keep_chars").alias("n_chars")))
    return found.select("*", first.alias("first"), F.posexplode("members").alias("at", "row")).select(
        "row.doc_id", "row.n_chars", "digest", "keep_id", "group_size",
        (F.col("at") + 1 == F.coalesce("first", F.lit(0))).alias("kept"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy that stays for it, the size of its group and its text digest."""
    return find_repeats(digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
