"""Near-duplicate documents: those whose sets of word shingles overlap by a given share.

Every document gets a SetSketch: registers that hold truncated minima of hashed shingles on an
exponential scale. Registers of similar sets agree often, so they serve twice. Groups of registers
(bands) put documents that may be similar into common buckets, which gives loose clusters. Within a
cluster, a likelihood over all registers of two documents rules out pairs that are clearly less
similar; for the others the full shingle sets are compared.

Documents with equal sets are handled as one. Large clusters are cut into blocks and every two blocks
meet in a task of their own. A task returns only links that join separate groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.columns import unused
from starloom.llm.components import connected_components
from starloom.llm.words import LOWER, find_words, hash_runs, hash_words, mix, slices, text_buffer
from starloom.session import work_dir

#: Registers that must agree for a common bucket, and buckets a document is in. Two documents with a
#: similarity of 0.85 miss each other in every bucket with a probability below one in a million.
ROWS, BANDS = 5, 24
#: Base of the registers' scale and rate of the hashed values; 16 bits hold every register.
BASE, RATE = 1.001, 20.0
#: Documents of a cluster that are compared with another block.
BLOCK = 128
#: A pair is ruled out if its registers are this many nats less likely at the wanted similarity.
DOUBT = 20.0
LAST = 2**63 - 1

_FACTORS = mix(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of documents: the distinct shingle hashes of all, and where each document's begin (and the end).

    A-Z count as a-z. A document with fewer than ``size`` words has one shingle, the whole sequence;
    one without words has none.
    """
    data, offsets = text_buffer(column)
    for at, to in slices(offsets):
        part = LOWER[data[offsets[at] : offsets[to]]]
        starts, ends, first = find_words(part, offsets[at : to + 1] - offsets[at])
        words, count = hash_words(part, starts, ends), np.diff(first)
        document = np.repeat(np.arange(to - at), np.maximum(count - size + 1, 0))
        start = np.arange(len(document)) - np.repeat(np.cumsum(np.maximum(count - size + 1, 0)) - np.maximum(count - size + 1, 0), np.maximum(count - size + 1, 0))
        hashes = hash_runs(words, size)[first[document] + start]
        short = np.flatnonzero((count > 0) & (count < size))
        alone = [mix(hash_runs(words[first[d] : first[d + 1]], int(count[d])) + count[d : d + 1].astype(np.uint64)) for d in short]
        hashes, document = np.concatenate([hashes, *alone]), np.concatenate([document, short])
        by = np.lexsort((hashes, document))
        hashes, document = hashes[by], document[by]
        new = np.ones(len(by), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
        yield hashes[new], np.searchsorted(document[new], np.arange(to - at + 1))


def registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The SetSketch of each non-empty set: ``floor(1 - log_b(x))`` of the smallest value ``x`` per register."""
    lowest = np.stack([np.minimum.reduceat(hashes * f, first) for f in _FACTORS], axis=1)
    value = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2.0**64 * (1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 2**16 - 1).astype(np.uint16)


def plausible(own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which sets may be at least this similar to one set, by the joint likelihood of their registers.

    At a given similarity the two set sizes fix how likely one register is larger than, smaller than or
    equal to the other's. The best fit to the counts is compared with the fit at the wanted similarity.
    """
    more, less = (own > others).sum(axis=1), (own < others).sum(axis=1)
    seen = np.stack([more, less, len(own) - more - less])
    u = size / (size + sizes)
    above, below = (np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1) for x in (u - (1 - u) * similarity, 1 - u - u * similarity))
    likely = np.stack([above, below, np.maximum(1 - above - below, 1e-9)])
    share = seen / len(own)
    against = (seen * np.log(np.where(seen > 0, share, 1) / likely)).sum(axis=0)
    return (share[2] >= likely[2]) | (against < DOUBT)


def links(nodes: list[bytes], sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> list[tuple[bytes, bytes]]:
    """Enough links between similar sets to connect all that are connected."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    group, found = np.arange(len(nodes)), []
    marked = np.zeros(codes.max() + 1, dtype=bool)
    for a in range(len(nodes) - 1):
        rest = np.flatnonzero(group[a + 1 :] != group[a]) + a + 1
        rest = rest[100 * np.minimum(sizes[a], sizes[rest]) >= percent * np.maximum(sizes[a], sizes[rest])]
        rest = rest[plausible(sketches[a], sizes[a], sketches[rest], sizes[rest], percent / 100)]
        marked[sets[a]] = True
        for b in rest:
            if group[b] != group[a]:
                common = int(np.count_nonzero(marked[sets[b]]))
                if 100 * common >= percent * (sizes[a] + sizes[b] - common):
                    found.append((nodes[a], nodes[b]))
                    group[group == group[b]] = group[a]
        marked[sets[a]] = False
    return found


def sketch_documents(texts: DataFrame, size: int) -> DataFrame:
    """``(doc_id, text_key, n_shingles, node, sketch)``; ``node`` identifies the set, null for an empty one."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, first in shingle_sets(batch.column("text"), size):
                count = np.diff(first)
                full = np.flatnonzero(count)
                node, held = np.full(len(count), None), np.full(len(count), None)
                if len(full):
                    digest = np.stack([np.add.reduceat(mix(hashes + np.uint64(k)), first[full]) for k in (1, 2)], axis=1)
                    node[full] = [x.tobytes() for x in digest]
                    held[full] = [x.tobytes() for x in registers(hashes, first[full])]
                own = batch.slice(at, len(count))
                at += len(count)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("text_key"), pa.array(count, pa.int64()), pa.array(node, pa.binary()), pa.array(held, pa.binary())],
                    names=["doc_id", "text_key", "n_shingles", "node", "sketch"],
                )

    return texts.mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, node binary, sketch binary")


def loose_clusters(sets: DataFrame) -> DataFrame:
    """``(node, root)`` of all sets that share buckets with others, directly or through a third."""
    width = 2 * ROWS
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    bucket = F.expr(f"xxhash64(band, substring(sketch, band * {width} + 1, {width}))")
    placed = sets.select("node", "sketch", band.alias("band")).select("node", bucket.alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("other")).where("b <> other")
    found = connected_components(placed.join(shared.select("bucket", "b"), "bucket").select(F.col("node").alias("a"), "b"))
    return found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())


def similar_links(texts: DataFrame, clustered: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between similar sets. ``clustered`` has a document, sketch and root for every set."""
    sizes = clustered.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, first in shingle_sets(batch.column("text"), size):
                own = batch.slice(at, len(first) - 1).drop_columns(["text"])
                at += len(first) - 1
                yield own.append_column("shingles", pa.array([hashes[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()))

    held = texts.join(clustered.join(sizes, "root"), ["doc_id", "text_key"]).select("root", "blocks", "node", "sketch", "text").mapInArrow(
        expand, "root binary, blocks int, node binary, sketch binary, shingles binary"
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A block meets every other one; the only block of a small cluster meets itself.
    meets = F.explode(F.expr("IF(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x <> block))"))
    paired = held.withColumn("block", block).withColumn("other", meets).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).select("root", "low", "high", "node", "sketch", "shingles")

    def compare(rows: pa.Table) -> pa.Table:
        first = dict(zip(rows["node"].to_pylist(), range(rows.num_rows)))  # repeated rows of one document
        rows = rows.take(pa.array(list(first.values()), pa.int64()))
        sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["shingles"].to_pylist()]
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint16).reshape(len(sets), -1)
        found = links(list(first), sets, sketches, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})

    return paired.groupBy("root", "low", "high").applyInArrow(compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_key, n_shingles, component_id)`` of every document.

    Documents are linked if they share at least ``percent`` of all their distinct shingles of ``size``
    words. ``component_id`` is the smallest id reachable over links, a null id being the largest; a
    text without words is linked with nothing. ``text_key`` is the ``xxhash64`` of the text and tells
    rows with a repeated id apart.
    """
    work_dir(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    sketched = sketch_documents(texts, size).checkpoint()
    sets = sketched.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("doc"), F.first("sketch").alias("sketch")
    ).select("node", "doc.*", "sketch").checkpoint()
    clustered = sets.join(loose_clusters(sets), "node").checkpoint()
    joined = connected_components(similar_links(texts, clustered, size, percent))
    labelled = sets.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node")).select("node", "root", "doc_id")
    lowest = labelled.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = labelled.select("node", "root").join(lowest, "root").select("node", "component_id")
    known = F.nullif(F.coalesce("component_id", "doc_id"), F.lit(LAST))
    return sketched.drop("sketch").join(component, "node", "left").select(
        F.nullif("doc_id", F.lit(LAST)).alias("doc_id"), "text_key", "n_shingles", known.alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id.

    Of rows equal in id and text one stays; texts without words all stay, and so do near-duplicates none of which has
    an id.
    """
    doc, key = unused(docs, "_id", "_key")
    kept = near_duplicates(docs, size, percent, id_col, text_col).where("doc_id <=> component_id").select(
        F.coalesce("doc_id", F.lit(LAST)).alias(doc), F.col("text_key").alias(key)
    ).distinct()
    keyed = docs.withColumns({doc: F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)), key: F.xxhash64(text_col)})
    return keyed.join(kept, [doc, key], "left_semi").dropDuplicates([doc, key]).select(*docs.columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shingle count and group, at 85 percent of common three-word shingles."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, size=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept")
    )
