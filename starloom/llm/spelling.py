"""Grouping of spelling variants: words that differ by one letter, led to the most frequent spelling.

Every word has a vector: how often it has the letters of each group in turn. One inserted, deleted or replaced letter
leaves at most one count with a surplus of one, and one with a deficit of one. Arranged by length and then by successive
counts, the words form a trie. A search goes down it depth first and leaves a branch as soon as it would spend more
than that budget. Only words that remain at the leaves are compared letter by letter.

The upper levels of the trie are dealt over Spark's tasks: a word stands in the branch of its own counts, and visits
the few branches that one change can lead to. A search carries all words that are still within budget at once.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.lexical_search import cut
from starloom.llm.words import LOWER, find_words, hash_words, mix, slices, text_buffer
from starloom.session import work_dir

#: Letters of each level below the length, common ones first, as they tell most words apart. Others form a last group.
LETTER_GROUPS = ("e", "a", "i", "n", "r", "t", "s", "o", "dl", "cu", "hmg", "pbfvkw")
#: One number for the length and each group. Branches are named by the sum of count times number; sums of a few
#: counts differ, and texts of a hundred million letters still fit a long.
_STEPS = [int(x) >> 28 for x in mix(np.arange(1, len(LETTER_GROUPS) + 2))]
#: Words of an average branch in one task, and words that a leaf of the trie may hold.
BRANCH, LEAF = 10_000, 48
_LEAD = 0xC3  # first byte of the letters À to ÿ in UTF-8
_NO_LETTER = np.array([not chr(b).isalpha() for b in range(128)] + [True] * 128)


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, word, n)``: how often each document has each run of letters A-Z, a-z and À-ÿ, with A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for at, to in slices(offsets, 1 << 22):
                part, own = LOWER[data[offsets[at] : offsets[to]]], offsets[at : to + 1] - offsets[at]
                marks = part.copy()
                lead = np.flatnonzero(part == _LEAD)
                marks[lead] = marks[lead + 1] = ord("a")
                starts, ends, first = find_words(marks, own, _NO_LETTER)
                lengths = np.diff(first)
                _, code = np.unique(hash_words(part, starts, ends), return_inverse=True)
                pair = np.repeat(np.arange(len(lengths)), lengths) * len(starts) + code
                _, sample, n = np.unique(pair, return_index=True, return_counts=True)
                holder = np.searchsorted(first, sample, side="right") - 1
                ids = batch.column(0).slice(at, to - at).take(pa.array(holder))
                yield pa.RecordBatch.from_arrays([ids, cut(part, starts[sample], ends[sample]), pa.array(n)], names=["doc_id", "word", "n"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(count, "doc_id long, word string, n long")


def _branches(words: DataFrame, levels: int) -> DataFrame:
    """Each word in its own branch (``home``), and in those where its near words can be that it has to look for.

    Of two near words the shorter one looks for the longer. Of equally long ones, it is the one with fewer letters of
    the first group that differs among the upper levels; inside one branch each pair is met anyway.
    """
    counts = [F.length("word")] + [F.length("word") - F.length(F.translate("word", g, "")) for g in LETTER_GROUPS[:levels]]
    own = sum((c.cast("long") * step for c, step in zip(counts, _STEPS, strict=False)), F.lit(0).cast("long"))
    length, groups = _STEPS[0], _STEPS[1 : levels + 1]
    moves = [*groups, *(a - b for a, b in itertools.combinations(groups, 2)), length, *(length + g for g in groups)]
    placed = words.select("word", "n", own.alias("own"))
    return placed.select("word", "n", F.explode(F.array(*(F.lit(m).cast("long") for m in (0, *moves)))).alias("move"), "own").select(
        (F.col("own") + F.col("move")).alias("branch"), "word", "n", (F.col("move") == 0).alias("home")
    )


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and where each word starts (and the end)."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return codes, np.concatenate(([0], np.cumsum([len(w) for w in words]))).astype(np.int64)


def vectors(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How often each word has the letters of each group; counts above 100 are taken as 100, which keeps near words near."""
    group = np.full(256, len(LETTER_GROUPS), np.int64)
    for i, own in enumerate(LETTER_GROUPS):
        group[[ord(c) for c in own]] = i
    lengths, width = np.diff(starts), len(LETTER_GROUPS) + 1
    at = np.repeat(np.arange(len(lengths)), lengths) * width + group[np.minimum(codes, 255)]
    counts = np.bincount(at, minlength=len(lengths) * width).reshape(-1, width)
    return np.minimum(counts, 100).astype(np.int8)


def within_budget(home: np.ndarray, seekers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of ``home`` and ``seekers`` whose vectors differ by one surplus and one deficit at most.

    ``home`` is sorted by its columns in turn, so a node of the trie is a range of its rows. Words of ``home`` are as long
    as the seekers or one letter longer, so at a leaf a total of two means one of each.
    """
    everyone = np.arange(len(seekers))
    stack = [(0, 0, len(home), everyone, np.zeros(len(seekers), np.int8), np.zeros(len(seekers), np.int8))]
    while stack:
        level, low, high, who, surplus, deficit = stack.pop()
        if high - low <= LEAF or level == home.shape[1]:
            for at in range(0, len(who), 4096):
                part = slice(at, at + 4096)
                for to in range(low, high, LEAF):
                    spent = np.repeat((surplus + deficit)[part, None], min(to + LEAF, high) - to, axis=1)
                    for a, b in zip(home[to : to + spent.shape[1], level:].T, seekers[who[part], level:].T, strict=True):
                        spent += np.minimum(np.abs(a - b[:, None]), 3)
                    seeker, found = np.nonzero(spent <= 2)
                    yield found + to, who[part][seeker]
            continue
        column = home[low:high, level]
        edges = np.concatenate(([0], np.flatnonzero(np.diff(column)) + 1, [high - low]))
        for start, end in itertools.pairwise(edges):
            gap = column[start] - seekers[who, level]
            more, less = surplus + np.maximum(gap, 0), deficit + np.maximum(-gap, 0)
            fits = (more <= 1) & (less <= 1)
            if fits.any():
                stack.append((level + 1, low + int(start), low + int(end), who[fits], more[fits], less[fits]))


def one_letter_apart(codes: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of different words become equal by one inserted, deleted or replaced letter."""
    # Most pairs differ at both ends, which one letter can only do in words of one letter.
    an_end = (codes[starts[a]] == codes[starts[b]]) | (codes[starts[a + 1] - 1] == codes[starts[b + 1] - 1])
    lengths, near = np.diff(starts), np.zeros(len(a), bool)
    maybe = np.flatnonzero(an_end | (np.maximum(lengths[a], lengths[b]) < 2))
    a, b = a[maybe], b[maybe]
    shorter, longer = np.minimum(lengths[a], lengths[b]), np.maximum(lengths[a], lengths[b])
    common = np.zeros(len(a), np.int64)
    for first_a, first_b, step in ((starts[a], starts[b], 1), (starts[a + 1] - 1, starts[b + 1] - 1, -1)):
        live, at = np.flatnonzero(shorter > 0), 0
        while len(live):
            live = live[codes[first_a[live] + at * step] == codes[first_b[live] + at * step]]
            common[live] += 1
            at += 1
            live = live[shorter[live] > at]
    near[maybe] = common >= longer - 1
    return near


def near_words(words: DataFrame, n_words: int) -> DataFrame:
    """``(word, near, near_n)``: both directions of every pair of ``words`` that are one letter apart.

    ``words`` has distinct ``word`` with count ``n``. Their number sets how many levels are dealt over tasks.
    """
    levels = min(len(LETTER_GROUPS), max(1, math.ceil(math.log(max(n_words / BRANCH, 1) / 8 + 1, 2.5))))

    def search(branch: pa.Table) -> pa.Table:
        home = branch["home"].to_numpy()
        names, n = branch["word"].to_pylist(), branch["n"].to_numpy()
        pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        if home.any():
            codes, starts = letters(names)
            vector = vectors(codes, starts)
            own = np.flatnonzero(home)
            own = own[np.lexsort(vector[own].T[::-1])]
            for found, seeker in within_budget(vector[own], vector):
                found = own[found]
                once = ~home[seeker] | (seeker < found)  # words of the branch meet each other twice
                found, seeker = found[once], seeker[once]
                near = one_letter_apart(codes, starts, found, seeker)
                pairs.append((found[near], seeker[near]))
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        word, near = np.concatenate((a, b)), np.concatenate((b, a))
        column = branch["word"].combine_chunks()
        return pa.table({"word": column.take(pa.array(word)), "near": column.take(pa.array(near)), "near_n": n[near]})

    return _branches(words, levels).groupBy("branch").applyInArrow(search, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``form`` from word to word ends. Each step doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word with enough letters and occurrences.

    ``words`` has ``word`` and ``n``, as :func:`words_of` gives them; counts of one word are added up, and null words
    left out. ``n_near`` is the number of words one letter away. The most frequent of them, of equal ones the first by
    code points, is the word's ``form`` if it is at least ``ratio`` times as frequent, with ``ratio`` above 1. ``root``
    is where the forms lead in the end; a word without a form is its own root.
    """
    work_dir(words.sparkSession)
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counted, counted.count()).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= ratio * F.col("n")
    judged = counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    return judged.join(_roots(judged.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
