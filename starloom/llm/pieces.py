"""SentencePiece encoding and decoding with a unigram model.

The best split of a text into pieces has the highest sum of log scores. Pieces are kept in a
double-array trie, which is walked from every position of many words at once; the Viterbi search then
advances through all words in step. No piece reaches past the start of a run of spaces or a line end (as
far as the vocabulary confirms it), so texts are cut there and every distinct word is searched once.

A space is written as the marker U+2581, and a text gets one in front. A character without a piece is
written as the pieces of its UTF-8 bytes. Decoding reverses all of this.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.words import hash_words, slices, text_buffer

MARKER = "▁".encode()
#: Piece types of the model format.
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: How much worse a character without a piece scores than the worst piece.
PENALTY = 10.0
#: Model type whose scores are the order in which pieces were merged, and the offset of ranks in their log scores.
MERGED, RANK_OFFSET = 2, 100


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol-buffer message."""

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    at = 0
    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or number()
        yield tag >> 3, data[at : at + size]
        at += size


class Trie:
    """A double array: the child of state ``s`` for byte ``c`` is ``base[s] + c`` if ``check`` there is ``s``."""

    def __init__(self, keys: dict[bytes, int]):
        size = 1024 + 4 * sum(map(len, keys))
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        words, free, roomy = sorted(keys), 256, 256  # from here on any letter has a base
        self.check[0] = 0
        open_ = [(0, 0, len(words), 0)]
        while open_:
            state, low, high, depth = open_.pop()
            if low < high and len(words[low]) == depth:
                self.value[state] = keys[words[low]]
                low += 1
            if low == high:
                continue
            letters = np.array([w[depth] for w in words[low:high]])
            first = np.flatnonzero(np.concatenate(([True], letters[1:] != letters[:-1])))
            children = letters[first]
            while self.check[free] >= 0:
                free += 1
            # Single children fill the gaps; families go where the last one found room.
            start = free if len(children) == 1 else roomy
            while True:
                bases = np.flatnonzero(self.check[start : start + 512] < 0) + start - children[0]
                fits = (self.check[bases[:, None] + children] < 0).all(axis=1)
                if fits.any():
                    break
                start += 512
            base = int(bases[fits.argmax()])
            roomy = max(roomy, start) if len(children) > 1 else roomy
            self.base[state] = base
            self.check[base + children] = state
            for letter, a, b in zip(children, first, np.append(first[1:], len(letters)), strict=True):
                open_.append((base + int(letter), low + int(a), low + int(b), depth + 1))
        used = int(np.flatnonzero(self.check >= 0)[-1]) + 257
        self.base, self.check, self.value = self.base[:used], self.check[:used], self.value[:used]

    def matches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and value of every key that begins at one of ``starts`` and ends by its ``ends``."""
        state, found, length = np.zeros(len(starts), np.int32), [], 0
        while len(starts):
            go = starts + length < ends
            starts, ends, state = starts[go], ends[go], state[go]
            to = self.base[state] + data[starts + length]
            go = self.check[to] == state
            starts, ends, state = starts[go], ends[go], to[go]
            length += 1
            hit = self.value[state] >= 0
            found.append((starts[hit], np.full(int(hit.sum()), length, np.int32), self.value[state[hit]]))
        return tuple(np.concatenate(x) for x in zip((np.zeros(0, np.int32),) * 3, *found, strict=True))


@dataclass
class Vocabulary:
    pieces: list[bytes]
    scores: np.ndarray
    kinds: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file. Only its type and its pieces with their scores and types are used.

        A merge-based model has ranks in place of log scores. Its pieces get the log scores that the law of Zipf and
        Mandelbrot gives their ranks: frequency falls as 1 / (offset + rank). Summed ranks would favour splitting a
        common word into many early pieces.
        """
        with open(path, "rb") as file:
            parts = list(_fields(file.read()))
        rows = [dict(_fields(x)) for k, x in parts if k == 1]
        trained = next((dict(_fields(x)) for k, x in parts if k == 2), {})
        scores = np.array([struct.unpack("<f", r.get(2, bytes(4)))[0] for r in rows], float)
        kinds = np.array([r.get(3, NORMAL) for r in rows])
        if trained.get(3) == MERGED:
            share = np.where(kinds == NORMAL, 1 / (RANK_OFFSET + np.maximum(-scores, 0)), 0)
            scores = np.where(kinds == NORMAL, np.log(np.maximum(share, 1e-99) / share.sum()), scores)
        return cls([r.get(1, b"") for r in rows], scores, kinds)

    def __post_init__(self):
        searched = np.isin(self.kinds, (NORMAL, USER))
        self.trie = Trie({p: i for i, p in enumerate(self.pieces) if searched[i] and p})
        normal = self.scores[self.kinds == NORMAL]
        self.unknown_score = normal.min(initial=0.0) - PENALTY
        self.unknown = int(np.flatnonzero(self.kinds == UNKNOWN)[0]) if (self.kinds == UNKNOWN).any() else 0
        lengths = np.array([len(p.decode()) for p in self.pieces])
        # Pieces named by the user are preferred to any other split.
        self.weights = np.where(self.kinds == USER, lengths * normal.max(initial=0.0) - 0.1, self.scores)
        self.byte_ids = np.full(256, self.unknown, np.int32)
        texts = []
        for i, (piece, kind) in enumerate(zip(self.pieces, self.kinds, strict=True)):
            if kind == BYTE:
                self.byte_ids[int(piece[3:5], 16)] = i
            texts.append({BYTE: lambda p: bytes([int(p[3:5], 16)]), CONTROL: lambda p: b"", UNKNOWN: lambda p: " ⁇ ".encode()}.get(kind, lambda p: p.replace(MARKER, b" "))(piece))
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_at = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        held = [p for p, s in zip(self.pieces, searched, strict=True) if s]
        self.cut_at_spaces = not any(MARKER in p.lstrip(MARKER) or (MARKER in p and not p.startswith(MARKER)) for p in held)
        self.cut_at_lines = not any(b"\n" in p for p in held)

    def split(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all words in a row, and where each word's begin (and the end)."""
        data = np.frombuffer(b"".join(words), np.uint8)
        size = np.array([len(w) for w in words], dtype=np.int32)
        end = np.cumsum(size, dtype=np.int32)
        word = np.repeat(np.arange(len(words), dtype=np.int32), size)
        letters = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
        width = np.diff(np.append(letters, len(data))).astype(np.int32)
        at, length, piece = self.trie.matches(data, letters, end[word[letters]])
        single = np.zeros(len(data), dtype=bool)
        letter_width = np.zeros(len(data), dtype=np.int32)
        letter_width[letters] = width
        single[at[length == letter_width[at]]] = True
        bare = letters[~single[letters]]
        at, length = np.concatenate((at, bare)), np.concatenate((length, letter_width[bare]))
        piece = np.concatenate((piece, np.full(len(bare), -1, np.int32)))
        score = np.where(piece < 0, self.unknown_score, self.weights[piece])
        # Positions are numbered with one more for the end of every word.
        place = at + word[at]
        inside = at - (end - size)[word[at]]
        best = np.full(len(data) + len(words), -np.inf)
        came, used = np.zeros((2, len(best)), np.int32)
        begins = (end - size) + np.arange(len(words), dtype=np.int32)
        best[begins] = 0.0
        if size.max(initial=0) < 1 << 16:
            inside = inside.astype(np.uint16)  # sorted in linear time
        by = np.argsort(inside, kind="stable")
        place, target, score, piece = place[by], (place + length)[by], score[by], piece[by]
        edges = np.append(np.flatnonzero(np.diff(inside[by].astype(np.int32), prepend=-1)), len(by))
        for a, b in zip(edges, edges[1:]):
            # From one position of a word every piece leads to another place.
            total = best[place[a:b]] + score[a:b]
            better = total > best[target[a:b]]
            to = target[a:b][better]
            best[to], came[to], used[to] = total[better], place[a:b][better], piece[a:b][better]
        now, owner, steps = begins + size, np.arange(len(words)), []
        while True:
            left = now > begins[owner]
            now, owner = now[left], owner[left]
            if not len(now):
                break
            steps.append((owner, came[now], used[now], now))
            now = came[now]
        if not steps:
            return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
        owner, start, piece, stop = (np.concatenate(x) for x in zip(*steps, strict=True))
        by = np.argsort(start, kind="stable")
        owner, start, piece, stop = owner[by], start[by], piece[by], stop[by]
        count = np.where(piece < 0, stop - start, 1)
        out = np.repeat(piece, count)
        inner = np.arange(len(out)) - np.repeat(np.cumsum(count) - count, count)
        spelled = out < 0
        out[spelled] = self.byte_ids[data[(np.repeat(start - owner, count) + inner)[spelled]]]
        return out.astype(np.int32), np.concatenate(([0], np.cumsum(np.bincount(owner, weights=count, minlength=len(words)).astype(np.int64))))

    def encode(self, column: pa.Array) -> Iterator[pa.ListArray]:
        """Piece numbers of every text, in slices of documents; a null or empty text has none."""
        data, offsets = text_buffer(column)
        for at, to in slices(offsets):
            part, inner = data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
            full = np.diff(inner) > 0
            part = np.insert(part, inner[:-1][full], 32)
            inner = inner + np.concatenate(([0], np.cumsum(full)))
            start = np.zeros(len(part), dtype=bool)
            start[inner[:-1][full]] = True
            if self.cut_at_spaces:
                start[1:] |= (part[1:] == 32) & (part[:-1] != 32)
            if self.cut_at_lines:
                start[1:] |= (part[1:] == 10) | (part[:-1] == 10)
            starts = np.flatnonzero(start)
            ends = np.append(starts[1:], len(part))[: len(starts)]
            _, first, same = np.unique(hash_words(part, starts, ends), return_index=True, return_inverse=True)
            ids, edges = self.split([part[a:b].tobytes().replace(b" ", MARKER) for a, b in zip(starts[first], ends[first], strict=True)])
            count = np.diff(edges)[same]
            total = np.concatenate(([0], np.cumsum(count)))
            taken = np.arange(total[-1]) + np.repeat(edges[:-1][same] - total[:-1], count)
            yield pa.ListArray.from_arrays(pa.array(total[np.searchsorted(starts, inner)], pa.int32()), pa.array(ids[taken], pa.int32()))

    def decode(self, ids: np.ndarray) -> str:
        """The text of some piece numbers. Bytes that are not UTF-8 become U+FFFD."""
        size = np.diff(self.text_at)[ids]
        total = np.cumsum(size)
        data = self.text[np.arange(total[-1] if len(ids) else 0) + np.repeat(self.text_at[ids] - total + size, size)].tobytes()
        return data.removeprefix(b" ").decode(errors="replace")

    def decode_all(self, column: pa.ListArray) -> pa.StringArray:
        """The text of every list of piece numbers, null for null."""
        ids, edges = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        texts = [self.decode(ids[a:b]) for a, b in zip(edges, edges[1:])]
        return pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))


def encode_texts(docs: DataFrame, model: str, text_col: str = "text", pieces_col: str = "pieces", decoded_col: str | None = None) -> DataFrame:
    """``docs`` plus the piece numbers of every text; a null text has none.

    With ``decoded_col``, the text that the pieces decode to is added too, in the same pass. Existing
    columns of these names are replaced.
    """
    added = [T.StructField(pieces_col, T.ArrayType(T.IntegerType()))]
    if decoded_col:
        added.append(T.StructField(decoded_col, T.StringType()))
    docs = docs.drop(*(f.name for f in added))
    held = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for pieces in held.value.encode(batch.column(text_col)):
                own = batch.slice(at, len(pieces)).append_column(pieces_col, pieces)
                at += len(pieces)
                yield own.append_column(decoded_col, held.value.decode_all(pieces)) if decoded_col else own

    return docs.mapInArrow(encode, T.StructType([*docs.schema, *added]))


def decode_pieces(docs: DataFrame, model: str, pieces_col: str = "pieces", text_col: str = "decoded") -> DataFrame:
    """``docs`` plus the text of the piece numbers; null for null. An existing column of that name is replaced."""
    docs = docs.drop(text_col)
    held = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(model))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(text_col, held.value.decode_all(batch.column(pieces_col)))

    return docs.mapInArrow(decode, T.StructType([*docs.schema, T.StructField(text_col, T.StringType())]))


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """The pieces of every document, and whether they decode to exactly its text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, model or default_model(), decoded_col="decoded").select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )
