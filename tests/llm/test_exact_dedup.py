import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from starloom.llm.exact_dedup import digest_index, digests, find_repeats
from starloom.llm.perfect_hash import KeyedTable, PerfectHash
from tests.llm.rows import ODD_TEXTS, documents


def brute(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i or 0, i))
    out = []
    for norm, members in groups.items():
        keep = min(members)
        for k, m in enumerate(sorted(members)):
            out.append((m[3], keep[3], len(members), k == 0, hashlib.sha256(norm.encode()).hexdigest()))
    return sorted(out, key=repr)


def found(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in df.collect()), key=repr)


def test_matches_brute_force_with_ties_repeats_and_nulls(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    rows += [(100 + i, "same text") for i in range(60)] + [(50, "same  text"), (51, "same\ntext "), (49, "sametext")]
    rows += [(7, "twice"), (7, "twice"), (None, "no id"), (None, "no id"), (8, "no id")]
    assert found(find_repeats(digests(documents(spark, rows)))) == brute(rows)


def test_a_history_removes_known_texts_and_groups_the_rest(spark):
    history = digest_index(digests(documents(spark, {1: "old one", 2: "old two"})))
    rows = find_repeats(digests(documents(spark, {10: "oldone", 11: "new", 12: "n e w", 13: "other"})), history).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in rows} == {10: (1, False), 11: (12, False), 12: (12, True), 13: (13, True)}


def test_an_empty_table_gives_no_rows(spark):
    assert find_repeats(digests(documents(spark, {}))).count() == 0


def test_perfect_hash_is_minimal_and_recognises_strangers():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    keys[:100, 0] = 5  # equal first words must not stop the search
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(5000))
    table = KeyedTable(keys, pa.table({"at": np.arange(5000)}))
    assert table.find(keys)["at"].to_pylist() == list(range(5000))
    assert table.find(keys + np.uint64(1))["at"].null_count == 5000
