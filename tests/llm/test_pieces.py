import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from starloom.llm.pieces import MARKER, Trie, Vocabulary, decode_pieces, default_model, encode_texts
from tests.llm.rows import ODD_TEXTS, documents

TEXTS = [
    "Hello world, this is a test.", "Größe und Übermut tun selten gut", "l'été dernier, où étais-tu?", "x", "日本語のテキスト and 한국어", "emoji \U0001f600\U0001f9ff!",
    "line one\nline two\n\n", "tab\tand\rreturn();\r\n", "antidisestablishmentarianism" * 5, " leading", "trailing ", "▁ marker", "é" * 70, "1234567890 3.14",
]


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    """The model file with its type changed, so that its scores are taken as they are."""
    data = open(default_model(), "rb").read()
    at = data.index(b"\x18\x02 \x80\xfa\x01")
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(data[:at] + b"\x18\x01" + data[at + 2 :])
    return os.fspath(path)


@pytest.fixture(scope="module")
def vocabulary(unigram_file):
    return Vocabulary.read(unigram_file)


@pytest.fixture(scope="module")
def library(unigram_file):
    return sentencepiece.SentencePieceProcessor(model_file=unigram_file)


def encode(vocabulary, texts):
    return [x for part in vocabulary.encode(pa.array(texts, pa.string())) for x in part.to_pylist()]


def test_matches_the_library(vocabulary, library):
    assert encode(vocabulary, TEXTS) == [library.encode(t) for t in TEXTS]


def test_ranks_of_a_merge_based_model_become_log_scores():
    merged, own = Vocabulary.read(default_model()), sentencepiece.SentencePieceProcessor(model_file=default_model())
    common = ["The committee published", "the second chapter of this book", "das erste Jahr", "por la parte"]
    assert [[merged.pieces[i].decode().strip("▁") for i in ids] for ids in encode(merged, common)] == [t.split() for t in common]
    texts = [t for t in TEXTS if "▁" not in t]
    got = encode(merged, texts)
    assert sum(map(len, got)) <= 1.02 * sum(len(own.encode(t)) for t in texts)
    assert [merged.decode(np.array(ids)) for ids in got] == texts


def test_decoding_returns_the_text(vocabulary, library):
    texts = [t for t in [*ODD_TEXTS, *TEXTS, "a  b   c", "\n x"] if "▁" not in (t or "")]
    for text, ids in zip(texts, encode(vocabulary, texts), strict=True):
        assert vocabulary.decode(np.array(ids, dtype=np.int64)) == (text or "")
        assert library.decode(ids) == (text or "")


def test_a_search_over_all_splits_finds_no_better_one(vocabulary):
    def best(word):
        scores = {0: 0.0}
        for end in range(1, len(word) + 1):
            options = []
            for start in range(end):
                piece = word[start:end].encode()
                if piece in known:
                    options.append(scores[start] + vocabulary.weights[known[piece]])
                elif end == start + 1:
                    options.append(scores[start] + vocabulary.unknown_score)
            scores[end] = max(options, default=-np.inf)
        return scores[len(word)]

    known = {p: i for i, p in enumerate(vocabulary.pieces) if vocabulary.kinds[i] in (1, 4)}
    words = ["▁" + w for w in "unbelievable rereading Zeitgeist naïveté x=y;//z".split()]
    ids, edges = vocabulary.split([w.encode() for w in words])
    for k, word in enumerate(words):
        assert vocabulary.weights[ids[edges[k] : edges[k + 1]]].sum() == pytest.approx(best(word))


def test_trie_finds_every_key_and_no_other():
    keys = {k.encode(): i for i, k in enumerate(["a", "ab", "abc", "b", "ü", "bca", "▁a"])}
    data = np.frombuffer("abca ü▁ab".encode(), np.uint8)
    starts = np.arange(len(data))
    got = sorted(zip(*(x.tolist() for x in Trie(keys).matches(data, starts, np.full(len(data), len(data))))))
    text = data.tobytes()
    assert got == sorted((s, len(k), i) for k, i in keys.items() for s in range(len(text)) if text.startswith(k, s))
    assert MARKER == "▁".encode()


def test_tables(spark):
    rows = list(enumerate([*ODD_TEXTS, *(t for t in TEXTS if "▁" not in t)]))
    docs = documents(spark, rows + rows).selectExpr("*", "'x' AS pieces")
    out = decode_pieces(encode_texts(docs, default_model()), default_model())
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "pieces", "decoded"]
    assert sorted((r.doc_id, r.decoded) for r in out.collect()) == sorted((i, t or "") for i, t in rows + rows)
    assert encode_texts(documents(spark, {}), default_model()).count() == 0
