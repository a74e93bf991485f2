"""Removal of passages that stand earlier in the corpus, word by word.

A word goes if any window of 20 consecutive words around it also starts earlier: in a document with a
smaller id, or earlier in the same one.

Most windows occur once, so a count-min sketch sorts them out before anything is compared. A window is
counted by its anchor, the smallest hash among its short word runs: equal windows have equal anchors,
and neighbouring windows mostly share one. Every task sketches its documents; the merged sketch can
overestimate a count but never misses a repeated anchor. A second pass sends only the windows whose
anchor seems repeated to be grouped exactly, so no repeat is lost.

The sketch has a fixed size (``CELLS``), which bounds what is collected and broadcast. The more text
there is, the more single windows pass it; they cost a shuffle but do not change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.columns import unused
from starloom.llm.words import find_words, hash_runs, hash_words, mix, slices, text_buffer
from starloom.session import work_dir

#: Words of the runs that anchors are chosen from.
RUN = 8
#: Counters in each of the sketch's two rows; 2 * CELLS bits are broadcast (32 MB).
CELLS = 1 << 27
#: Counters that are merged together.
SEGMENT = 1 << 20
LAST = 2**63 - 1


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - width + span], values[width - span :]) if width > span else values


def windows(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Word runs and windows of a text column, in slices.

    Yields the position of the slice's first document, its documents' first words, the hashes of word
    runs, every window's anchor, and whether a window lies within one document.
    """
    data, offsets = text_buffer(column)
    for at, to in slices(offsets):
        part, inner = data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        starts, ends, first = find_words(part, inner)
        if len(starts) < size:
            continue
        words = hash_words(part, starts, ends)
        runs = hash_runs(words, RUN)
        anchors = sliding(runs, size - RUN + 1, np.minimum)
        document = np.repeat(np.arange(to - at), np.diff(first))
        whole = document[: len(anchors)] == document[size - 1 :]
        yield at, first, words, runs, anchors, whole


def cells(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each anchor in both rows of the sketch."""
    other = mix(anchors ^ np.uint64(0x5851F42D4C957F2D))
    return (anchors % np.uint64(CELLS)).astype(np.int64), (other % np.uint64(CELLS)).astype(np.int64) + CELLS


def repeated_anchors(texts: DataFrame, size: int) -> np.ndarray:
    """The merged sketch of all texts, as one bit a counter: whether it reached 2."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for _, _, _, runs, anchors, whole in windows(batch.column(0), size):
                # A run is an anchor if it is the smallest of some window; a repeat inside one counts too.
                pad = np.zeros(size - RUN, dtype=np.uint64)
                highest = sliding(np.concatenate((pad, np.where(whole, anchors, 0), pad)), size - RUN + 1, np.maximum)
                found.extend(cells(runs[runs == highest]))
            cell, count = np.unique(np.concatenate(found), return_counts=True)
            packed = ((cell % SEGMENT) * 2 + (count > 1)).astype(np.uint32)
            segment, first = np.unique(cell // SEGMENT, return_index=True)
            parts = [x.tobytes() for x in np.split(packed, first[1:])] if len(segment) else []
            yield pa.RecordBatch.from_arrays([pa.array(segment, pa.int64()), pa.array(parts, pa.binary())], names=["segment", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = merged.setdefault(segment, np.zeros(SEGMENT, dtype=np.uint8))
                counts = np.frombuffer(counts, dtype=np.uint32)
                own[counts // 2] = np.minimum(own[counts // 2] + 1 + counts % 2, 2)
        bits = [np.packbits(x == 2, bitorder="little").tobytes() for x in merged.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(merged), pa.int64()), pa.array(bits, pa.binary())], names=["segment", "counts"])

    schema = "segment long, counts binary"
    out = np.zeros(2 * CELLS // 8, dtype=np.uint8)
    for row in texts.mapInArrow(sketch, schema).repartition("segment").mapInArrow(merge, schema).toLocalIterator():
        at = row.segment * (SEGMENT // 8)
        out[at : at + SEGMENT // 8] = np.frombuffer(row.counts, dtype=np.uint8)
    return out


def first_of_equals(order: tuple[np.ndarray, ...], keys: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Sort by keys, then order; for every row, the sorted position and that of its first equal."""
    by = np.lexsort((*order[::-1], *keys))
    new = np.ones(len(by), dtype=bool)
    new[1:] = np.logical_or.reduce([k[by][1:] != k[by][:-1] for k in keys])
    return by, np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))


SPANS = "anchor long, doc_id long, text_key long, start long, n long, hashes binary"


def spans(anchor, doc_id, text_key, start, hashes=None, window=None) -> dict[str, pa.Array]:
    """Join windows at consecutive starts with one anchor into spans of ``n`` windows.

    ``hashes`` are the window hashes to compare; without them the windows are known to be repeats.
    """
    new = np.ones(len(start), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc_id[1:] != doc_id[:-1]) | (text_key[1:] != text_key[:-1]) | (start[1:] != start[:-1] + 1)
    at = np.flatnonzero(new)
    n = np.diff(np.append(at, len(start)))
    parts = pa.nulls(len(at), pa.binary())
    if hashes is not None:
        offsets = np.append(at, len(start)).astype(np.int32) * 8
        parts = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(hashes))])
    columns = (anchor[at].view(np.int64), doc_id[at], text_key[at], start[at], n)
    return dict(zip(("anchor", "doc_id", "text_key", "start", "n", "hashes"), (*map(pa.array, columns), parts), strict=True))


def candidate_spans(docs: DataFrame, size: int) -> DataFrame:
    """Spans of windows whose anchor seems repeated, and spans already known to be repeats.

    Equal windows among the documents of one batch are settled at once. Only the earliest goes on to be
    compared with other batches, so a passage that very many documents share stays cheap.
    """
    context = docs.sparkSession.sparkContext
    sketch = context.broadcast(repeated_anchors(docs.select("text"), size))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = sketch.value
        for batch in batches:
            ids, keys = (batch.column(c).to_numpy() for c in ("doc_id", "text_key"))
            found = []
            for at, first, words, _, anchors, whole in windows(batch.column("text"), size):
                for cell in cells(anchors):
                    whole &= (seen[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
                start = np.flatnonzero(whole)
                document = np.searchsorted(first, start, side="right") - 1
                found.append((anchors[start], hash_runs(words, size)[start], at + document, start - first[document]))
            if not found:
                continue
            anchor, window, document, start = (np.concatenate(x) for x in zip(*found, strict=True))
            doc_id, text_key = ids[document], keys[document]
            by, head = first_of_equals((doc_id, start), (window, anchor))
            later = np.zeros(len(by), dtype=bool)
            later[by] = (doc_id[by] != doc_id[by[head]]) | (start[by] != start[by[head]])
            known = spans(mix(text_key[later].view(np.uint64)), doc_id[later], text_key[later], start[later])
            ahead = ~later
            open_ = spans(anchor[ahead], doc_id[ahead], text_key[ahead], start[ahead], window[ahead])
            for x in (known, open_):
                yield pa.RecordBatch.from_pydict(x)

    return docs.mapInArrow(candidates, SPANS)


def repeated_ranges(candidates: DataFrame, size: int) -> DataFrame:
    """``(doc_id, text_key, begin, end)``: words covered by windows that also start earlier."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        doc_id, text_key, start, n, anchor = (rows[c].to_numpy() for c in ("doc_id", "text_key", "start", "n", "anchor"))
        known = rows["hashes"].is_null().to_numpy()
        row = np.repeat(np.flatnonzero(~known), n[~known])
        step = np.arange(len(row)) - np.repeat(np.cumsum(n[~known]) - n[~known], n[~known])
        window = np.frombuffer(b"".join(x for x in rows["hashes"].to_pylist() if x is not None), dtype=np.uint64)
        at = start[row] + step
        by, head = first_of_equals((doc_id[row], at), (window, anchor[row]))
        later = np.zeros(len(by), dtype=bool)
        later[by] = (doc_id[row][by] != doc_id[row][by[head]]) | (at[by] != at[by[head]])
        row, at = row[later], at[later]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
        begins, ends = at[new], at[np.append(new[1:], True)[: len(at)]] + size
        columns = [np.concatenate(x) for x in (
            (doc_id[known], doc_id[row[new]]), (text_key[known], text_key[row[new]]),
            (start[known], begins), (start[known] + n[known] - 1 + size, ends),
        )]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "text_key", "begin", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            if not len(anchor):
                continue
            # Rows come in the order of their anchors; those of the last one may go on in the next batch.
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut or (held and held[-1].column("anchor")[-1].as_py() != anchor[0]):
                ready = [*held, batch.slice(0, cut)]
                yield settle(pa.Table.from_batches(ready))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield settle(pa.Table.from_batches(held))

    return candidates.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "doc_id long, text_key long, begin long, end long"
    )


def drop_repeated_spans(docs: DataFrame, size: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the remaining words, joined by one space, as text, plus ``n_words`` (before) and ``n_removed``.

    Words are separated by spaces and the control characters tab to carriage return. Windows are judged
    on the input, not on what is left. A null text becomes empty. A null id counts as the largest;
    rows equal in id and text are treated alike and none is earlier than the other. Existing columns
    named like the two new ones are replaced.
    """
    work_dir(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    doc, key, gaps = unused(docs, "_id", "_key", "_ranges")
    keyed = docs.withColumns({doc: F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)), key: F.xxhash64(text_col)})
    plain = keyed.select(F.col(doc).alias("doc_id"), F.col(key).alias("text_key"), F.col(text_col).alias("text"))
    ranges = repeated_ranges(candidate_spans(plain, size), size).groupBy(
        F.col("doc_id").alias(doc), F.col("text_key").alias(key)
    ).agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias(gaps))
    out = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, gone in zip(batch.column(text_col), batch.column(gaps), strict=True):
                words = (text.as_py() or "").encode().split()
                stay, at = [], 0
                for gap in gone.as_py() or ():
                    stay += words[at : gap["begin"]]
                    at = max(at, gap["end"])
                stay += words[at:]
                kept.append(b" ".join(stay).decode())
                total.append(len(words))
                removed.append(len(words) - len(stay))
            new = {text_col: pa.array(kept, pa.string()), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[f] if f in new else batch.column(f) for f in out.names], names=out.names)

    return keyed.join(ranges, [doc, key], "left").drop(doc, key).mapInArrow(cut, out)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's word count, the words lost to earlier passages and the digest of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_spans(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
