"""Toxicity scores from a small convolutional network over whole texts.

A word is the sum of hashed embeddings: two for the word itself, so that words sharing one bucket stay
apart, and one for its first letters, which related words share. Filters of several widths pass over
all words; each keeps its strongest response in the text, and a logistic unit turns these into a score.
Training runs in numpy on a bounded sample of labelled documents.

Texts of different languages respond differently, so the decision threshold is calibrated for each.
The language is told from common function words in the text; no other column influences a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.words import LOWER, find_words, hash_words, mix, slices, text_buffer

#: Buckets of each embedding table, its dimensions, filters of each width, and the widths in words.
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 17, 8, 8, (1, 2, 3)
#: Bytes of a word that count as its beginning.
BEGINNING = 5
#: Texts of either class that each bucket is taken to have been seen in beforehand.
DRAWN = 3.0
#: Score at which a text counts as toxic.
CUT = 0.7
BETWEEN = np.ones(256, dtype=bool)
BETWEEN[48:58] = BETWEEN[97:123] = BETWEEN[128:] = False

FUNCTION_WORDS = {
    "en": "the and of to is that with for on this are it",
    "de": "der die das und ist von zu auf nicht ein für sich",
    "fr": "le les des du et est un une dans qui pour sur",
    "es": "el los las y en una por con del para se al",
}


@dataclass
class Words:
    """Documents laid end to end, each followed by empty words so that no filter reaches the next."""

    buckets: np.ndarray  # (words, 3), -1 for an empty word
    first: np.ndarray  # where each document starts, and the end
    language: np.ndarray  # position in FUNCTION_WORDS, or the number of languages if none is told


def _word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return hash_words(data, *find_words(data, np.array([0, len(data)]), BETWEEN)[:2])


def read_words(column: pa.Array) -> Iterator[Words]:
    """The words of a text column in slices of documents; a null text has none."""
    common = [_word_hashes(w) for w in FUNCTION_WORDS.values()]
    data, offsets = text_buffer(column)
    for at, to in slices(offsets):
        part = LOWER[data[offsets[at] : offsets[to]]]
        starts, ends, first = find_words(part, offsets[at : to + 1] - offsets[at], BETWEEN)
        words = hash_words(part, starts, ends)
        begin = hash_words(part, starts, np.minimum(ends, starts + BEGINNING))
        document = np.repeat(np.arange(to - at), np.diff(first))
        told = np.stack([np.bincount(document[np.isin(words, c)], minlength=to - at) for c in common] + [np.full(to - at, 0.5)])
        gap = max(WIDTHS)
        buckets = np.full((len(words) + gap * (to - at), 3), -1, dtype=np.int64)
        place = np.arange(len(words)) + gap * document
        for k, h in enumerate((words, mix(words), mix(begin))):
            buckets[place, k] = (h % np.uint64(BUCKETS)).astype(np.int64)
        yield Words(buckets, first + gap * np.arange(to - at + 1), told.argmax(axis=0))


@dataclass
class Network:
    tables: np.ndarray = field(default_factory=lambda: np.zeros((3, BUCKETS + 1, SIZE), np.float32))  # the last row is the empty word
    filters: list[np.ndarray] = field(default_factory=lambda: [np.random.default_rng(w).normal(0, 0.5, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS])
    output: np.ndarray = field(default_factory=lambda: np.random.default_rng(0).normal(0, 0.5, len(WIDTHS) * FILTERS).astype(np.float32))
    bias: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def embed(self, words: Words) -> np.ndarray:
        return sum(table[b] for table, b in zip(self.tables, words.buckets.T, strict=True))

    def responses(self, x: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
        """Every filter's response at every word; minus infinity where it would reach the next text."""
        for filters in self.filters:
            width = len(filters)
            out = np.full((len(x), FILTERS), -np.inf, dtype=np.float32)
            out[: len(x) - width + 1] = sum(x[k : len(x) - width + 1 + k] @ f for k, f in enumerate(filters))
            for back in range(1, max(WIDTHS)):
                out[first[1:] - back] = -np.inf
            yield out

    def margins(self, words: Words) -> np.ndarray:
        """How far each text is above its language's threshold, in log-odds."""
        x = self.embed(words)
        best = np.hstack([np.maximum.reduceat(r, words.first[:-1]) for r in self.responses(x, words.first)])
        return best.astype(np.float64) @ self.output + self.bias - self.thresholds[words.language]

    def learn(self, words: Words, toxic: np.ndarray, rate: float, squares: dict) -> None:
        """One step of AdaGrad on the logistic loss. Only the strongest responses carry a gradient."""
        x, n = self.embed(words), len(toxic)
        document = np.repeat(np.arange(n), np.diff(words.first))
        best, where = [], []
        for r in self.responses(x, words.first):
            high = np.maximum.reduceat(r, words.first[:-1])
            row, column = np.nonzero(r == high[document])
            at = np.zeros((n, FILTERS), dtype=np.int64)
            at[document[row[::-1]], column[::-1]] = row[::-1]
            best.append(high)
            where.append(at)
        pooled = np.hstack(best)
        error = (1 / (1 + np.exp(-(pooled @ self.output + self.bias))) - toxic) / n
        back = error[:, None] * self.output
        rows, steps = [], []
        for k, (filters, at) in enumerate(zip(self.filters, where, strict=True)):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            change = np.stack([np.einsum("df,dfs->sf", own, x[at + j]) for j in range(len(filters))])
            for j, f in enumerate(filters):
                rows.append((at + j).ravel())
                steps.append((own[:, :, None] * f.T).reshape(-1, SIZE))
            self._step(("filters", k), filters, change, rate, squares)
        self._step("output", self.output, error @ pooled, rate, squares)
        self.bias -= rate * float(error.sum())
        rows, steps = np.concatenate(rows), np.concatenate(steps)
        for k, table in enumerate(self.tables):
            touched, inverse = np.unique(words.buckets[rows, k], return_inverse=True)
            change = np.zeros((len(touched), SIZE), dtype=np.float32)
            np.add.at(change, inverse, steps)
            change[touched < 0] = 0
            # Starting well above one step's square keeps words of a single text from being memorised.
            held = squares.setdefault(("table", k), np.full(table.shape, 1e-2, np.float32))
            held[touched] += change**2
            table[touched] -= rate * change / np.sqrt(held[touched])

    def start_from(self, words: list[Words], toxic: np.ndarray) -> None:
        """Set the first dimension of every bucket to how much more often toxic texts have it.

        The log-odds are drawn towards zero for buckets that few texts have. Filters and output start
        by looking for high values.
        """
        for k, table in enumerate(self.tables):
            texts, at = np.zeros((2, BUCKETS)), 0
            for w in words:
                n = len(w.first) - 1
                seen = np.unique(np.repeat(np.arange(n), np.diff(w.first)) * (BUCKETS + 1) + w.buckets[:, k] + 1)
                seen = seen[seen % (BUCKETS + 1) > 0]
                np.add.at(texts, (toxic[at + seen // (BUCKETS + 1)].astype(int), seen % (BUCKETS + 1) - 1), 1)
                at += n
            clean, bad = texts[0] * toxic.sum() / (1 - toxic).sum(), texts[1]
            table[:-1, 0] = np.log((bad + DRAWN) / (clean + DRAWN))
        for filters in self.filters:
            filters[:, 0] = np.abs(filters[:, 0])
        self.output = np.abs(self.output)

    @staticmethod
    def _step(name, value: np.ndarray, change: np.ndarray, rate: float, squares: dict) -> None:
        held = squares.setdefault(name, np.full(value.shape, 1e-6, np.float32))
        held += change**2
        value -= rate * change / np.sqrt(held)


def best_threshold(margins: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the fewest errors, each class weighing the same; the middle of the best range."""
    by = np.argsort(margins)
    value, label = margins[by], toxic[by]
    missed = np.append(0, np.cumsum(label)) / max(1, label.sum())
    alarms = np.append((1 - label).sum(), (1 - label).sum() - np.cumsum(1 - label)) / max(1, (1 - label).sum())
    edges = np.concatenate(([value[0] - 1], (value[1:] + value[:-1]) / 2, [value[-1] + 1]))
    cost = missed + alarms
    widths = np.concatenate(([0], np.diff(value), [0]))
    return float(edges[np.lexsort((-widths, cost))[0]])


def train(texts: list[str], toxic: list[int], rounds: int = 8, rate: float = 0.1, together: int = 32) -> Network:
    """Fit a network; every fifth text only serves to calibrate the thresholds.

    A language with fewer than five calibration texts of either class takes the common threshold. An
    empty text joins every batch and every calibration as not toxic, so that words never seen in
    training do not count against a text.
    """
    network, toxic = Network(), np.array(toxic, dtype=np.float32)
    if len(texts) == 0 or toxic.min() == toxic.max():
        network.bias = -3.0 if len(texts) == 0 or toxic.max() == 0 else 3.0
        return network
    held = np.arange(len(texts)) % 5 == 4 if len(texts) >= 50 else np.zeros(len(texts), dtype=bool)
    fit, squares, rng = np.flatnonzero(~held), {}, np.random.default_rng(5)

    def words_of(rows: np.ndarray) -> Iterator[tuple[Words, np.ndarray]]:
        own, labels = ["", *(texts[i] for i in rows)], np.append(np.float32(0), toxic[rows])
        for words in read_words(pa.array(own, pa.string())):
            n = len(words.first) - 1
            yield words, labels[:n]
            labels = labels[n:]

    parts = list(words_of(fit))
    network.start_from([w for w, _ in parts], np.concatenate([t for _, t in parts]))
    for _ in range(rounds):
        order = rng.permutation(fit)
        for k in range(0, len(order), together):
            for words, labels in words_of(order[k : k + together]):
                network.learn(words, labels, rate, squares)
    check = np.flatnonzero(held) if held.any() else fit
    parts = [(network.margins(w), t, w.language) for w, t in words_of(check)]
    margins, labels, language = (np.concatenate(x) for x in zip(*parts, strict=True))
    network.thresholds[:] = best_threshold(margins, labels)
    for k in range(len(FUNCTION_WORDS)):
        own = (language == k) | (np.arange(len(margins)) == 0)
        if min(labels[own].sum(), (1 - labels[own]).sum()) >= 5:
            network.thresholds[k] = best_threshold(margins[own], labels[own])
    return network


def training_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[list[str], list[int]]:
    """Texts and labels of up to ``most`` documents of each class, chosen by a hash of their ids."""
    order = F.xxhash64(F.lit(11), "doc_id")
    labelled = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [labelled.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(most) for t in (0, 1)]
    # At most 2 * most small rows, so they may go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").where("text IS NOT NULL").collect()
    rows.sort(key=lambda r: (int(mix(np.array([r.doc_id]).astype(np.uint64))[0]), r.text))
    return [r.text for r in rows], [r.toxic for r in rows]


def score_texts(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` plus ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7).

    A null text counts as empty; without words, the score is that of an empty text. Existing columns
    named like the two new ones are replaced.
    """
    docs = docs.drop("score", "predicted")
    held = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = [held.value.margins(w) for w in read_words(batch.column(text_col))]
            # A text right at its threshold gets the score that counts as toxic.
            odds = np.concatenate([np.zeros(0), *margins]) + np.log(CUT / (1 - CUT))
            yield batch.append_column("score", pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500)))))

    out = T.StructType([*docs.schema, T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(score, out).withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def train_on(docs: DataFrame, labels: DataFrame, most: int = 3000) -> Network:
    """A network trained on at most ``most`` labelled documents of each class."""
    return train(*training_sample(docs, labels, most))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents never used for training: a third of all, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, by a network trained on the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out())
    return score_texts(docs, train_on(docs, labels)).select("doc_id", held_out().alias("held_out"), "score", "predicted")
