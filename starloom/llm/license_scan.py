"""Finding licence notices in texts.

Every phrase and notice template is indexed by the position of its rarest key word, measured over all
texts. Where a text has such a word, the word's place minus its place in the template says where the
template would begin. The words of the key phrase must all stand there; the share of the template's
other words found in place, weighted by rarity, is the score.

A phrase is its own key, so every place of it is found. A template has a label of its own and counts
once its key phrase and enough of the rest are there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import LOWER, find_words, hash_words, slices, text_buffer

#: Words consist of digits, letters and everything outside ASCII.
BETWEEN = np.ones(256, dtype=bool)
BETWEEN[48:58] = BETWEEN[97:123] = BETWEEN[128:] = False


class Notice(NamedTuple):
    """Words of a notice in lower case, and the part of them that must be present."""

    label: str
    words: str
    key: str


PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Opening words of common notices, without punctuation.
NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("gpl", "is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    Notice("gpl", "licensed under the gnu general public license", "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
]


class Entry(NamedTuple):
    """A phrase or notice as word hashes, with the span of its key and its rarest key word."""

    label: str
    words: np.ndarray
    weights: np.ndarray
    key: slice
    anchor: int
    is_phrase: bool


def hashes_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return hash_words(data, *find_words(data, np.array([0, len(data)]), BETWEEN)[:2])


def text_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of documents: the hashes of their words, and each document's first word (and the end)."""
    data, offsets = text_buffer(column)
    for at, to in slices(offsets):
        part = LOWER[data[offsets[at] : offsets[to]]]
        starts, ends, first = find_words(part, offsets[at : to + 1] - offsets[at], BETWEEN)
        yield hash_words(part, starts, ends), first


def rarity(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """The inverse document frequency of each word of a sorted vocabulary, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(len(vocabulary), dtype=np.int64), 0
        for batch in batches:
            for words, first in text_words(batch.column(0)):
                total += len(first) - 1
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == words)
                document = np.searchsorted(first, known, side="right")
                found += np.bincount(np.unique(document * len(vocabulary) + at[known]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(vocabulary))), pa.array(np.append(total, found))], names=["word", "n"])

    rows = dict(map(tuple, texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()))
    return np.log((rows.get(-1, 0) + 1) / (np.array([rows.get(k, 0) for k in range(len(vocabulary))]) + 1)) + 1e-6


def build_index(texts: DataFrame, phrases: dict[str, str], notices: list[Notice]) -> list[Entry]:
    every = [Notice(label, phrase, phrase) for phrase, label in phrases.items()] + notices
    vocabulary = np.unique(np.concatenate([hashes_of(x.words) for x in every]))
    weight = rarity(texts, vocabulary)
    index = []
    for k, notice in enumerate(every):
        words, before = hashes_of(notice.words), notice.words[: notice.words.index(notice.key)]
        key = slice(len(before.split()), len(before.split()) + len(notice.key.split()))
        weights = weight[np.searchsorted(vocabulary, words)]
        index.append(Entry(notice.label, words, weights, key, key.start + int(np.argmax(weights[key])), k < len(phrases)))
    return index


def places(entry: Entry, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, starting word and score of every place where the entry's key stands."""
    at = np.flatnonzero(words == entry.words[entry.anchor]) - entry.anchor
    document = np.searchsorted(first, at + entry.anchor, side="right") - 1
    begin, end = first[document], first[document + 1]
    fits = (at + entry.key.start >= begin) & (at + entry.key.stop <= end)
    at, document, begin, end = at[fits], document[fits], begin[fits], end[fits]
    place = at[:, None] + np.arange(len(entry.words))
    inside = (place >= begin[:, None]) & (place < end[:, None])
    same = inside & (words[np.clip(place, 0, len(words) - 1)] == entry.words)
    whole = same[:, entry.key].all(axis=1)
    return document[whole], (at - begin)[whole], (same @ entry.weights / entry.weights.sum())[whole]


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[Notice] = NOTICES, enough: float = 0.6,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document with the licence phrases and notices in its text.

    ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (smallest and largest
    word number at which one starts), ``base_labels`` (of phrases), ``labels`` (of notices with a score
    of at least ``enough`` too; both distinct, sorted and comma-joined) and ``score``, that of the best
    place (1 for a phrase, 0 for none). A null text is empty.
    """
    index = build_index(docs.select(text_col), phrases, notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words, first in text_words(batch.column(1)):
                n = len(first) - 1
                total, low, high = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
                score, base, labels = np.zeros(n), [set() for _ in range(n)], [set() for _ in range(n)]
                for entry in index:
                    document, start, match = places(entry, words, first)
                    np.maximum.at(score, document, match)
                    if entry.is_phrase:
                        np.add.at(total, document, 1)
                        np.minimum.at(low, document, start)
                        np.maximum.at(high, document, start)
                    for d in np.unique(document[match >= enough]):
                        labels[d].add(entry.label)
                        if entry.is_phrase:
                            base[d].add(entry.label)
                columns = [
                    batch.column(0).slice(at, n), pa.array(np.diff(first), pa.int64()), pa.array(total), pa.array(low, mask=total == 0),
                    pa.array(high, mask=total == 0), *(pa.array([",".join(sorted(x)) for x in s], pa.string()) for s in (base, labels)),
                    pa.array(np.minimum(score, 1.0)),
                ]
                at += n
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
