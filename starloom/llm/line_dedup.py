"""Removal of lines that many documents repeat, such as navigation, banners and legal notices.

Lines are compared without surrounding white space and with A-Z in lower case. A long line found in
several documents stays only in the document with the largest id.

Each repeated line is stored in a perfect-hash index, sharded by line digest, whose arrays hold the
digest as fingerprint, the number of documents and the last holder. Documents are dealt into small
groups; a group sends each of its distinct lines to the index once, however many of its documents
hold it, and only the repeated lines come back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.columns import unused
from starloom.llm.perfect_hash import lookup
from starloom.session import work_dir

BLANK = b" \t\n\x0b\x0c\r"
#: Documents whose texts are handled together in one task's memory.
GROUP_DOCS = 200


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """The 16-byte digest of a line's key, or None if the key is shorter than ``min_chars``."""
    key = line.strip(BLANK)
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return blake2b(key.lower(), digest_size=16).digest()


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with the remaining lines as text, plus ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line and becomes the empty text. Rows with one id each count as
    a document and are treated alike. A null id never holds the surviving copy, unless no holder has
    an id; then all keep the line. Existing columns named like the two new ones are replaced.
    """
    work_dir(docs.sparkSession)
    docs = docs.drop("n_lines", "n_dropped")
    own, = unused(docs, "_group")
    groups = math.ceil(docs.count() / GROUP_DOCS) or 1
    docs = docs.withColumn(own, F.pmod(F.xxhash64(id_col, text_col), F.lit(groups)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: tuple[list, list, list] = ([], [], [])
            for group, holder, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = {line_digest(x, min_chars) for x in (text or "").encode().split(b"\n")} - {None}
                for digest in found:
                    for column, value in zip(rows, (digest, group, holder), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(rows, (pa.binary(), pa.int64(), pa.int64()), strict=True)],
                names=["line", "_group", "holder"],
            )

    # Lines held by several documents of a group are counted together first.
    counted = docs.select(F.col(own).alias("_group"), F.col(id_col).cast("long"), text_col).mapInArrow(
        keys, "line binary, _group long, holder long"
    ).groupBy("line", "_group").agg(F.count(F.lit(1)).alias("n"), F.max("holder").alias("last")).checkpoint()
    repeated = counted.groupBy("line").agg(F.sum("n").alias("n_docs"), F.max("last").alias("last_id")).where(
        F.col("n_docs") >= min_docs
    ).checkpoint()
    hits = lookup(repeated, counted.select("line", "_group"), "line", repeated.count()).where("n_docs IS NOT NULL")

    out = T.StructType([*docs.drop(own).schema, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def rewrite(texts: pa.Table, lines: pa.Table) -> pa.Table:
        last = dict(zip(lines["line"].to_pylist(), lines["last_id"].to_pylist(), strict=True))
        kept, before, dropped = [], [], []
        for holder, text in zip(texts[id_col].to_pylist(), texts[text_col].to_pylist(), strict=True):
            all_lines = (text or "").encode().split(b"\n")
            stay = [x for x in all_lines if not _dropped(last.get(line_digest(x, min_chars)), holder)]
            kept.append(b"\n".join(stay).decode())
            before.append(len(all_lines))
            dropped.append(len(all_lines) - len(stay))
        texts = texts.drop_columns(own)
        at = texts.column_names.index(text_col)
        texts = texts.set_column(at, text_col, pa.array(kept, pa.string()))
        return texts.append_column("n_lines", pa.array(before, pa.int64())).append_column("n_dropped", pa.array(dropped, pa.int64()))

    return docs.groupBy(own).cogroup(hits.groupBy("_group")).applyInArrow(rewrite, out)


def _dropped(last_id: int | None, holder: int | None) -> bool:
    return last_id is not None and (holder is None or holder < last_id)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's line count, the repeated lines it lost and the digest of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
