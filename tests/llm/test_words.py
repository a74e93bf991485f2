import numpy as np
import pyarrow as pa

from starloom.llm import words
from tests.llm.rows import ODD_TEXTS


def test_words_and_hashes_match_python(monkeypatch):
    texts = [*ODD_TEXTS, "one two one", "two", "x" * 3000 + " one", " "]
    want = [w for t in texts for w in (t or "").encode().split()]
    data, offsets = words.text_buffer(pa.array(["skipped", *texts, "skipped"]).slice(1, len(texts)))
    seen = {}
    for span in (1 << 20, 1000):  # the second splits texts and hashes one word piece by piece
        monkeypatch.setattr(words, "SPAN", span)
        starts, ends, first = words.find_words(data, offsets)
        assert [data[a:b].tobytes() for a, b in zip(starts, ends)] == want
        assert np.diff(first).tolist() == [len((t or "").encode().split()) for t in texts]
        hashes = words.hash_words(data, starts, ends).tolist()
        assert len(set(hashes)) == len(set(want)) == len(set(zip(hashes, want)))
        seen[span] = dict(zip(want, hashes))
    short = {w for w in want if len(w) < 900}
    assert all(seen[1000][w] == seen[1 << 20][w] for w in short)


def test_run_hashes_do_not_depend_on_place(monkeypatch):
    hashes = words.mix(np.arange(50) % 10)
    whole = words.hash_runs(hashes, 4)
    assert len(set(whole.tolist())) == 10 and (whole[:10] == whole[10:20]).all()
    monkeypatch.setattr(words, "SPAN", 11)
    assert (words.hash_runs(hashes, 4) == whole).all()
    assert len(words.hash_runs(hashes[:3], 4)) == 0
