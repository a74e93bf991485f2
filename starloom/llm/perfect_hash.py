"""A minimal perfect hash over fixed-width binary keys, sharded by key across Spark tasks.

A minimal perfect hash gives each of ``n`` known keys its own slot in ``0 .. n - 1`` and stores no
keys. Payload arrays are laid out by slot; a probe reads one slot and compares the full key stored
there, so a key that was never indexed is recognised instead of being matched by chance.

:func:`lookup` spreads index and probes over the same shards. A task reads its shard's entries first,
builds the arrays, and then streams its probes past them: memory follows the shard's entries, never
the number of probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.words import mix

#: Slots per remaining key at each level; more slots mean fewer levels.
LOAD = 1.5
#: Entries of one shard's index.
KEYS_PER_SHARD = 500_000


def key_words(column: pa.Array) -> np.ndarray:
    """Binary keys of one common width (a multiple of 8 bytes) as rows of 64-bit words."""
    joined = b"".join(column.to_pylist())
    if not joined:
        return np.zeros((0, 1), dtype=np.uint64)
    return np.frombuffer(joined, dtype=np.uint64).reshape(len(column), -1)


class PerfectHash:
    """Slots for distinct keys.

    At each level every remaining key picks a position; keys alone at theirs keep it, the others go
    on to the next level with another hash.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.levels: list[np.ndarray] = []
        taken = 0
        while len(keys):
            places = _place(keys, len(self.levels), math.ceil(LOAD * len(keys)) + 1)
            counts = np.bincount(places, minlength=math.ceil(LOAD * len(keys)) + 1)
            alone = counts == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1).astype(np.int32)
            taken += int(alone.sum())
            self.levels.append(slots)
            keys = keys[counts[places] > 1]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for a key that was not indexed, any slot or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            found = slots[_place(keys[open_], level, len(slots))]
            out[open_] = found
            open_ = open_[found < 0]
        return out


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    value = np.full(len(keys), level + 1, dtype=np.uint64)
    for word in keys.T:
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + word)
    return (value % np.uint64(size)).astype(np.int64)


class KeyedTable:
    """Rows addressed by key: full keys and payload rows, both stored by slot."""

    def __init__(self, keys: np.ndarray, rows: pa.Table):
        self.hash = PerfectHash(keys)
        order = np.empty(len(keys), dtype=np.int64)
        order[self.hash.slots(keys)] = np.arange(len(keys))
        self.keys, self.rows = keys[order], rows.take(pa.array(order))

    def find(self, keys: np.ndarray) -> pa.Table:
        """The payload row of each key, all nulls where the key is not indexed."""
        if not len(self.keys):
            return self.rows.take(pa.nulls(len(keys), pa.int64()))
        slots = self.hash.slots(keys)
        member = (slots >= 0) & (self.keys[slots] == keys).all(axis=1)
        return self.rows.take(pa.array(slots, mask=~member))


def lookup(entries: DataFrame, probes: DataFrame, key: str, n_entries: int) -> DataFrame:
    """Every row of ``probes`` with the other columns of its entry, or nulls if there is none.

    Keys are binary, of one width, never null, and distinct among ``entries``; apart from the key the
    two frames share no column name. ``n_entries`` (a count or an upper bound) sets the number of shards.
    """
    values = [f for f in entries.schema if f.name != key]
    tags = list(probes.schema)
    names, kinds = [f.name for f in values], T.StructType(values)
    spark = probes.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n_entries / KEYS_PER_SHARD))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        index = None
        for batch in batches:
            is_probe = batch.column("_probe").to_numpy(zero_copy_only=False)
            n = int(len(is_probe) - is_probe.sum())
            if n:
                held.append(batch.slice(0, n))
            if n == batch.num_rows:
                continue
            batch = batch.slice(n)
            if index is None:
                rows = pa.Table.from_batches(held, schema=batch.schema)
                index = KeyedTable(key_words(rows.column(key)), rows.select(names))
                held.clear()
            found = index.find(key_words(batch.column(key)))
            columns = [batch.column(f.name) for f in tags] + [c.combine_chunks() for c in found.columns]
            columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in tags] + names)

    both = entries.withColumn("_probe", F.lit(False)).unionByName(
        probes.withColumn("_probe", F.lit(True)), allowMissingColumns=True
    )
    out = T.StructType([T.StructField(f.name, f.dataType) for f in (*tags, *kinds)])
    return both.repartition(shards, key).sortWithinPartitions("_probe").mapInArrow(probe, out)
