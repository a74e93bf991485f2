"""Ranked keyword search: the best documents for each query by a BM25 score in whole numbers.

What one occurrence count of a term adds to a score depends on the term's weight and on its impact in the
document, which grows with the count and falls with the document's length. Documents are dealt into shards.
For every term, a shard lists its documents by falling impact.

A query reads the lists of its terms from the top, all down to the same impact. A document's score then lies in
an interval: from what was read of it to that plus what its unread terms could still add. Its lowest possible
impact is known from its length, so once the lists are read that far, its score is final. Reading stops when no
open interval reaches the k-th best score, so ties and scores of the result are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.words import LOWER, find_words, hash_words, slices, text_buffer
from starloom.session import work_dir

UPPER_CASE, LOWER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A term is a run of ASCII letters, digits and characters outside ASCII.
TERM = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"
SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes of text in a shard (a longer document has one of its own), queries handled together, and steps in which
#: a query reads its lists.
SHARD_BYTES, PACK, STEPS = 1 << 24, 4096, 5
#: Stands for the list of all documents of a shard; no term is empty.
ALL = ""


def collection_size(docs: DataFrame, text_col: str = "text") -> tuple[int, int]:
    """How many documents have a term, and how many terms all have, repeats included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for at, to in slices(offsets):
                first = find_words(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], SEPARATOR)[2]
                yield pa.RecordBatch.from_pydict({"docs": [int((np.diff(first) > 0).sum())], "terms": [int(first[-1])]})

    counts = docs.select(text_col).mapInArrow(count, "docs long, terms long")
    row = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in counts.columns)).first()
    return row[0], row[1]


def impact_lists(docs: DataFrame, n_docs: int, n_terms: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(shard, term, rows, impacts, ids)``: for each shard and term its documents by falling impact.

    Documents are numbered within their shard. The row of the empty term has the id and the lowest possible impact
    of each. ``n_docs`` and ``n_terms`` come from :func:`collection_size`.
    """
    names = ["shard", "term", "rows", "impacts", "ids"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for at, to in slices(offsets, SHARD_BYTES):
                part = LOWER[data[offsets[at] : offsets[to]]]
                terms, lists, rows, impacts, least = _lists(part, offsets[at : to + 1] - offsets[at], n_docs, n_terms)
                n, ids = len(terms), batch.column(0).slice(at, to - at)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n + 1, shard)), pa.concat_arrays([terms, pa.array([ALL])]),
                    _ragged(np.concatenate((lists, lists[-1:])), rows),
                    _ragged(np.concatenate((lists, lists[-1:] + len(least))), np.concatenate((impacts, least))),
                    _ragged(np.concatenate((np.zeros(n + 1, np.int64), [len(ids)])), ids),
                ], names=names)
                shard += 1

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        build, "shard long, term string, rows array<int>, impacts array<int>, ids array<long>"
    )


def _ragged(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _lists(data: np.ndarray, offsets: np.ndarray, n_docs: int, n_terms: int):
    """Distinct terms, where each one's list starts (and the end), its documents and impacts; lowest impacts."""
    starts, ends, first = find_words(data, offsets, SEPARATOR)
    lengths = np.diff(first)
    damping = 8 * (25 + 75 * lengths * n_docs // n_terms)
    _, sample, term = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
    pairs, counts = np.unique(term * len(lengths) + np.repeat(np.arange(len(lengths)), lengths), return_counts=True)
    term, row = pairs // len(lengths), pairs % len(lengths)
    impacts = 1_000_000_000 * counts // (1000 * counts + damping[row])
    order = np.argsort(term * (1 << 20) - impacts)  # impacts stay below 2**20
    lists = np.searchsorted(term, np.arange(len(sample) + 1))
    least = 1_000_000_000 // (1000 + damping)
    return cut(data, starts[sample], ends[sample]), lists, row[order].astype(np.int32), impacts[order].astype(np.int32), least.astype(np.int32)


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts between the given bytes."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at]))


def best_rows(lists: list[tuple[np.ndarray, np.ndarray, int]], least: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest scores above 0, and the scores; equal ones by id.

    Each list has documents, their impacts from high to low, and the weight of its term. ``least`` has the lowest
    impact that a term can have in each document.
    """
    score = np.zeros(len(least), np.int64)
    unread = np.full(len(least), sum(weight for _, _, weight in lists), np.int64)
    done = [0] * len(lists)
    for level in np.quantile(least, np.linspace(1, 0, STEPS + 1)[1:], method="lower"):
        for i, (rows, impacts, weight) in enumerate(lists):
            to = len(impacts) - int(np.searchsorted(impacts[::-1], level))
            now = rows[done[i] : to]
            score[now] += weight * impacts[done[i] : to].astype(np.int64)
            unread[now] -= weight
            done[i] = to
        final = least >= level
        bar = max(1, np.partition(score, -k)[-k]) if len(score) >= k else 1
        if not (~final & (score + unread * (level - 1) >= bar)).any():
            break
    found = np.flatnonzero(final & (score >= bar))
    found = found[np.lexsort((ids[found], -score[found]))][:k]
    return found, score[found]


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(pack, term, asked)``: the queries of a pack that hold a term, and how often; the empty term has none."""
    queries = queries.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("item"), F.col(text_col).alias("text")).distinct()
    packs = -(-queries.count() // PACK) or 1
    term = F.explode(F.regexp_extract_all(F.translate("text", UPPER_CASE, LOWER_CASE), F.lit(TERM)))
    counted = queries.select(F.pmod(F.xxhash64("item"), F.lit(packs)).alias("pack"), "item", term.alias("term")).groupBy("pack", "item", "term")
    asked = counted.agg(F.count(F.lit(1)).alias("n")).groupBy("pack", "term").agg(F.collect_list(F.struct("item", "n")).alias("asked"))
    everything = queries.sparkSession.range(packs).select(F.col("id").alias("pack"), F.lit(ALL).alias("term"))
    return asked.unionByName(everything, allowMissingColumns=True)


def term_weight(n_docs: int, holders: Column) -> Column:
    return F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * holders + 1)))


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of each query with a score above 0.

    Only A-Z are lower-cased. Texts may be null. Rows without an id take no part; repeated documents count as
    several. Of queries, equal rows count once, and different texts with one id are read as one text.
    """
    work_dir(docs.sparkSession)
    docs = docs.where(F.col(id_col).isNotNull())
    n_docs, n_terms = collection_size(docs, text_col)
    # Without any term there are no lists, and the size is not used.
    lists = impact_lists(docs, n_docs, max(n_terms, 1), id_col, text_col).join(query_terms(queries, query_id_col, query_text_col), "term").checkpoint()
    weights = lists.groupBy("pack", "term").agg(term_weight(n_docs, F.sum(F.size("rows"))).alias("weight"))

    def read(shard: pa.Table) -> pa.Table:
        columns = {c: shard[c].combine_chunks() for c in ("rows", "impacts", "ids")}
        terms, weight = shard["term"].to_pylist(), shard["weight"].to_pylist()
        everything = terms.index(ALL)
        ids, least = (columns[c][everything].values.to_numpy() for c in ("ids", "impacts"))
        wanted = defaultdict(list)
        for i, asked in enumerate(shard["asked"].to_pylist()):
            rows, impacts = (columns[c][i].values.to_numpy() for c in ("rows", "impacts"))
            for query in asked or ():
                wanted[query["item"]].append((rows, impacts, weight[i] * query["n"]))
        found = [(item, *best_rows(own, least, ids, k)) for item, own in wanted.items()]
        return pa.table({
            "item_id": pa.array(np.repeat(np.array([x[0] for x in found], np.int64), [len(x[1]) for x in found])),
            "doc_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(ids[x[1]] for x in found)])),
            "score": pa.array(np.concatenate([np.zeros(0, np.int64), *(x[2] for x in found)])),
        })

    found = lists.join(weights, ["pack", "term"]).groupBy("pack", "shard").applyInArrow(read, "item_id long, doc_id long, score long")
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
