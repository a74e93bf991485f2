"""Record linkage: finding rows that describe one thing although some of their text differs.

Only rows that agree on one of several sets of fields are compared. Each field of a pair is equal, near (a few letters
differ) or different; a missing value says nothing. How much each outcome speaks for a match is learned from the rows
themselves, without known matches:

* how often it happens by chance, from pairs dealt out at random;
* how often it happens in matches, by expectation maximisation over the pairs of each set. A set tells nothing about
  its own fields, so those are learned from the other sets.

Pairs are counted by outcome before anything is learned, so the learning handles a few thousand counts at any size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import join_shared
from starloom.session import work_dir

DIFFERENT, NEAR, EQUAL = 0, 1, 2
#: Random pairs to learn from at least, and steps of the maximisation at most.
CHANCE_PAIRS, STEPS = 100_000, 500


@dataclass(frozen=True)
class Field:
    """A column to compare; values up to ``near`` edits apart count as near."""

    name: str
    near: int = 0


@dataclass(frozen=True)
class Weights:
    """Log odds of a match before anything is compared, and what each field's outcome adds."""

    prior: float
    added: dict[str, tuple[float, float, float]]


def outcome(field: Field) -> Column:
    """How the values ``a.<field>`` and ``b.<field>`` compare; NULL if one is missing."""
    a, b = F.col(f"a.{field.name}"), F.col(f"b.{field.name}")
    near = F.levenshtein(a, b, field.near) >= 0 if field.near else F.lit(False)
    return F.when(a == b, EQUAL).when(near, NEAR).when(a.isNotNull() & b.isNotNull(), DIFFERENT)


def _shared(block: Sequence[str]) -> Column:
    return F.coalesce(F.forall(F.array(*(F.col(f"a.{f}") == F.col(f"b.{f}") for f in block)), lambda x: x), F.lit(False))


def candidate_pairs(records: DataFrame, fields: Sequence[Field], blocks: Sequence[Sequence[str]], id_col: str) -> DataFrame:
    """``(id_a, id_b, shared, outcomes)`` of every pair that agrees on all fields of a block, once each.

    ``shared`` tells for each block whether the pair agrees on it. A block that very many rows share is dealt over
    several tasks.
    """
    keys = F.array(*(F.when(F.forall(F.array(*block), lambda v: v.isNotNull()), F.xxhash64(F.lit(i), *block)) for i, block in enumerate(blocks)))
    row = F.struct(F.col(id_col).alias("id"), *sorted({f.name for f in fields} | {f for block in blocks for f in block}))
    keyed = records.select(row.alias("row"), F.posexplode(keys).alias("block", "key")).where("key IS NOT NULL")
    sides = (keyed.select("key", "block", F.col("row").alias("a")), keyed.select("key", F.col("row").alias("b")))
    pairs = join_shared(*sides, ["key"]).where("a.id < b.id").withColumn("shared", F.array(*map(_shared, blocks)))
    return pairs.where(F.array_position("shared", True) == F.col("block") + 1).select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), "shared", F.array(*map(outcome, fields)).alias("outcomes")
    )


def chance_outcomes(records: DataFrame, fields: Sequence[Field], id_col: str, n: int) -> dict[str, list[float]]:
    """How often two rows dealt together at random have each outcome."""
    places = max(1, min(n, n * n // CHANCE_PAIRS))
    row = F.struct(F.col(id_col).alias("id"), *(f.name for f in fields))
    sides = [records.select(F.pmod(F.xxhash64(F.lit(name), id_col), F.lit(places)).alias("place"), row.alias(name)) for name in "ab"]
    pairs = sides[0].join(sides[1], "place").where("a.id <> b.id")
    counts = pairs.select(*(outcome(f).alias(f.name) for f in fields)).agg(
        *(F.count_if(F.col(f.name) == level).alias(f"{f.name}{level}") for f in fields for level in (DIFFERENT, NEAR, EQUAL))
    ).first()
    return {f.name: _frequencies([counts[f"{f.name}{level}"] for level in (DIFFERENT, NEAR, EQUAL)]) for f in fields}


def _frequencies(counts: Sequence[float]) -> list[float]:
    """Shares of the three outcomes; half an observation each keeps them above 0."""
    return [(c + 0.5) / (sum(counts) + 1.5) for c in counts]


def _maximise(patterns: list[tuple], free: list[int], names: list[str], chance: dict[str, list[float]]) -> tuple[float, dict[str, list[float]]]:
    """Number of matches among the counted pairs, and each free field's expected outcomes in them."""
    total = sum(n for _, n in patterns)
    among, counts = 0.5, {names[f]: [0.02, 0.08, 0.9] for f in free}
    for _ in range(STEPS):
        rates = {name: _frequencies(c) if sum(c) > 1 else c for name, c in counts.items()}
        matches, counts = 0.0, {name: [0.0] * 3 for name in rates}
        for outcomes, n in patterns:
            known = [(names[f], outcomes[f]) for f in free if outcomes[f] is not None]
            yes = among * math.prod(rates[name][o] for name, o in known)
            no = (1 - among) * math.prod(chance[name][o] for name, o in known)
            expected = n * yes / (yes + no)
            matches += expected
            for name, o in known:
                counts[name][o] += expected
        before, among = among, (matches + 0.5) / (total + 1)
        if abs(before - among) < 1e-9:
            break
    return among * total, counts


def learn_weights(
    pairs: DataFrame, fields: Sequence[Field], blocks: Sequence[Sequence[str]], chance: dict[str, list[float]], n: int
) -> Weights:
    """Weights for the outcomes of :func:`candidate_pairs` over ``n`` records."""
    counted = pairs.groupBy("outcomes", "shared").count().collect()  # a few for each outcome of each field
    names, rows = [f.name for f in fields], sorted((tuple(-1 if o is None else o for o in r.outcomes), tuple(r.shared), r["count"]) for r in counted)
    matches, totals = 0.5, {name: [0.0] * 3 for name in names}
    for i, block in enumerate(blocks):
        patterns = [(tuple(None if o < 0 else o for o in outcomes), c) for outcomes, shared, c in rows if shared[i]]
        free = [k for k, name in enumerate(names) if name not in block]
        if patterns:
            found, counts = _maximise(patterns, free, names, chance)
            matches = max(matches, found)
            for name, own in counts.items():
                totals[name] = [a + b for a, b in zip(totals[name], own, strict=True)]
    rates = {name: _frequencies(c) for name, c in totals.items()}
    added = {name: tuple(math.log(m / u) for m, u in zip(rates[name], chance[name], strict=True)) for name in names}
    says = [(sum(added[name][o] for name, o in zip(names, outcomes, strict=True) if o >= 0), c) for outcomes, _, c in rows]
    for _ in range(STEPS):  # matches are as many as the pairs of all blocks together make likely
        prior = math.log(matches / max(n * (n - 1) / 2, 2 * matches))
        before, matches = matches, 0.5 + sum(c / (1 + math.exp(-prior - x)) for x, c in says)
        if abs(before - matches) < 1e-6 * matches:
            break
    return Weights(prior, added)


def match_records(
    records: DataFrame, fields: Sequence[Field], blocks: Sequence[Sequence[str]], id_col: str, threshold: float = 0.5
) -> DataFrame:
    """``(id_a, id_b, match_probability)`` of the pairs that describe one thing with at least this probability.

    Ids are distinct, and ``id_a`` comes before ``id_b``. ``blocks`` are sets of columns; only pairs that agree on all
    columns of one of them are judged. Choose them so that a match agrees on at least one, and few other pairs do.
    """
    work_dir(records.sparkSession)
    n = records.count()
    pairs = candidate_pairs(records, fields, blocks, id_col).checkpoint()
    weights = learn_weights(pairs, fields, blocks, chance_outcomes(records, fields, id_col, n), n)
    odds = F.lit(weights.prior)
    for i, field in enumerate(fields):
        table = F.array(*map(F.lit, weights.added[field.name]))
        odds = odds + F.coalesce(F.get(table, F.col("outcomes")[i]), F.lit(0.0))
    return pairs.select("id_a", "id_b", (1 / (1 + F.exp(-odds))).alias("match_probability")).where(F.col("match_probability") >= threshold)
