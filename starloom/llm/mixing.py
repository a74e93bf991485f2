"""Mixing sources to target weights.

Sources share a token budget by weight, and none is taken more often than allowed. The budget is dealt
out in blocks of equal size with the Sainte-Lague method: the next block always goes to the source
with the highest quotient ``target / (2 * blocks + 1)``. The same method divides a source's blocks
over its shards, so every shard gets an integer quota. Within a shard, documents stand in a seeded
random order and the quota is taken from the front, starting again at the end. Where only whole documents
may be taken, quotas move to the nearest end of a document and the source's next shard makes up for it.

Everything is expressed with DataFrame functions. The only windows over a whole source hold one row
per shard; shards and documents per shard both grow with the square root of the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.columns import numbered
from starloom.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block, the unit in which targets are rounded.
BLOCK = 16


def apportion(seats: DataFrame, group: list[str], weight: str, total: Column, order: list[str]) -> DataFrame:
    """Add ``quota``: ``total`` seats of each group shared over its rows by highest quotients.

    With ``m`` rows, rounding every share of ``total - m / 2`` seats never hands out too many and rounding
    shares of ``total + m / 2`` never too few. Only the seats between the two are ranked by quotient,
    at most ``2 * m`` of them. Equal quotients go in the order of the columns ``order``.
    """
    rows = Window.partitionBy(*group)
    share = F.col(weight) / F.sum(weight).over(rows)
    half = F.count(F.lit(1)).over(rows) / 2
    bounds = seats.withColumn("_total", total).where(F.col(weight) > 0).select(
        "*",
        F.floor(share * F.greatest(F.col("_total") - half, F.lit(0)) + 0.5).alias("_low"),
        F.ceil(share * (F.col("_total") + half) + 0.5).alias("_high"),
    ).withColumn("_left", F.col("_total") - F.sum("_low").over(rows))
    seat = bounds.select("*", F.explode(F.sequence("_low", "_high")).alias("_seat"))  # the first adds no seat
    quotient = F.when(F.col("_seat") == F.col("_low"), float("inf")).otherwise(F.col(weight) / (2 * F.col("_seat") - 1))
    ranked = seat.withColumn("_quotient", quotient).withColumn(
        "_rank", F.row_number().over(rows.orderBy(F.desc("_quotient"), *order)) - F.count(F.when(F.col("_seat") == F.col("_low"), 1)).over(rows)
    )
    won = ranked.where(F.col("_rank") <= F.col("_left")).groupBy(*group, *order).agg(F.max("_seat").alias("quota"))
    return won


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)``: the budget by weight, with no target above ``most`` times the source.

    Weights repeat over the sources in code-point order, null last. Sources reach their limit in order
    of limit per weight; the rest share what is left by weight.
    """
    every = Window.partitionBy()
    name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(name) - 1, F.lit(len(weights))) + 1).cast("int"))
    full = Window.orderBy("_ratio", F.col("source").isNull(), "source")
    ranked = sizes.withColumn("_weight", weight).withColumn("_limit", most * F.col("source_size")).withColumn(
        "_ratio", F.col("_limit") / F.col("_weight")
    ).select(
        "*",
        F.coalesce(F.sum("_limit").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_before"),
        F.sum("_weight").over(full.rowsBetween(0, Window.unboundedFollowing)).alias("_open"),
        (share * F.sum("source_size").over(every)).alias("_budget"),
    )
    # The level is what a weight of 1 gets once all smaller limits are reached. Later rows count larger limits as
    # reached too, which leaves less, so the highest level is the right one.
    level = (F.col("_budget") - F.col("_before")) / F.col("_open")
    return ranked.withColumn("_level", F.when(level <= F.col("_ratio"), level)).select(
        "source", "source_size",
        F.least("_limit", F.coalesce(F.max("_level").over(every) * F.col("_weight"), "_limit")).alias("target"),
    )


def whole_quotas(cuts: DataFrame) -> DataFrame:
    """``(_source, _shard, _move)``: the words by which quotas grow or shrink to end with a document.

    ``cuts`` has a row for every shard whose quota ends within a document: the document's ``size`` and the
    ``_part`` of it inside the quota. What a shard gets too much or too little is carried to the next one, so
    a source is never further from its words than half of its longest document.
    """
    start = F.struct(F.lit(0).cast("long").alias("carry"), F.array().cast("array<struct<_shard:bigint,_move:bigint>>").alias("moves"))

    def add(state: Column, cut: Column) -> Column:
        move = F.when(2 * (cut["_part"] + state["carry"]) >= cut["size"], cut["size"]).otherwise(0) - cut["_part"]
        return F.struct(
            (state["carry"] - move).alias("carry"),
            F.concat(state["moves"], F.array(F.struct(cut["_shard"].alias("_shard"), move.alias("_move")))).alias("moves"),
        )

    in_order = F.sort_array(F.collect_list(F.struct("_shard", "_part", "size")))
    return cuts.groupBy("_source").agg(in_order.alias("_cuts")).select(
        "_source", F.inline(F.aggregate("_cuts", start, add)["moves"])
    )


def mix_sources(
    docs: DataFrame, weights: list[int], share: float = 1.5, most: int = 2, seed: int = 7, whole: bool = False,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``docs`` plus ``size`` (words), ``source_size``, ``target`` and ``taken`` (words, repeats counted).

    ``share`` is the size of the mix as a part of all words. No document is taken more than ``most`` times;
    a null or blank text has size 0 and is not taken. Only the last document of a shard's quota may be
    taken in part, from its beginning; with ``whole``, none is. The same rows and seed give the same mix. Existing columns named
    like the new ones are replaced.
    """
    work_dir(docs.sparkSession)
    docs = docs.drop("size", "source_size", "target", "taken")
    names = docs.columns
    docs, (id_col, text_col, source_col) = numbered(docs, id_col, text_col, source_col)
    shards = math.isqrt(docs.count()) + 1
    order = F.xxhash64(F.lit(seed), id_col, text_col)
    sized = docs.withColumns({
        "size": F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long"),
        "_source": F.coalesce(F.concat(F.lit("="), source_col), F.lit("")),  # joins on it match nulls too
        "_order": order, "_shard": F.pmod(order, F.lit(shards)),
    })
    by_shard = sized.groupBy("_source", "_shard").agg(F.first(source_col).alias("source"), F.sum("size").alias("_shard_size")).checkpoint()
    sources = source_targets(
        by_shard.groupBy("_source").agg(F.first("source").alias("source"), F.sum("_shard_size").alias("source_size")).drop("_source"),
        weights, share, most,
    ).withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source").withColumn("_all", F.lit(1))
    blocks = F.round(F.sum("target").over(Window.partitionBy("_all")) / BLOCK)
    seats = apportion(sources, ["_all"], "target", blocks, ["_source"]).select("_source", F.col("quota").alias("_blocks"))
    quotas = apportion(
        by_shard.join(seats, "_source"), ["_source"], "_shard_size", F.col("_blocks"), ["_shard"]
    )
    # What a shard cannot take of its blocks goes to the first shards of its source with room.
    source = Window.partitionBy("_source")
    room = most * F.col("_shard_size") - F.coalesce(F.col("quota"), F.lit(0)) * BLOCK
    plan = by_shard.join(sources.drop("_all"), "_source").join(quotas, ["_source", "_shard"], "left").withColumn("_room", room).select(
        "_source", "_shard", "_shard_size", "source_size", "target", "_room",
        F.sum(F.greatest(-F.col("_room"), F.lit(0))).over(source).alias("_excess"),
        F.sum(F.greatest("_room", F.lit(0))).over(source.orderBy("_shard").rowsBetween(Window.unboundedPreceding, 0)).alias("_rooms"),
    ).select(
        "_source", "_shard", "_shard_size", "source_size", "target",
        (most * F.col("_shard_size") - F.least(F.greatest("_room", F.lit(0)), F.greatest(F.col("_rooms") - F.col("_excess"), F.lit(0)))).cast("long").alias("_words"),
    )
    in_shard = Window.partitionBy("_source", "_shard").orderBy("_order", id_col, "size")
    end = F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, 0))
    passes = F.when(F.col("_shard_size") > 0, F.floor(F.col("_words") / F.col("_shard_size"))).otherwise(0)
    rest = F.col("_words") - passes * F.col("_shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (end - F.col("size")))).cast("long")
    if whole:
        cuts = sized.join(plan, ["_source", "_shard"]).select("_source", "_shard", "size", part.alias("_part")).where("_part > 0 AND _part < size")
        plan = plan.join(whole_quotas(cuts), ["_source", "_shard"], "left").withColumn("_words", F.col("_words") + F.coalesce("_move", F.lit(0)))
    return sized.join(plan, ["_source", "_shard"]).withColumn("taken", (passes * F.col("size") + part).cast("long")).select(
        *(F.col(c).alias(name) for c, name in zip(docs.columns, names, strict=True)), "size", "source_size", "target", "taken"
    )


def take_words(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """Write a mix out: a row for every whole repeat of a document, and one for a part taken of it.

    White space within the taken part stays as it is. ``mixed`` comes from :func:`mix_sources`, whose
    columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    rest = (F.col("taken") - whole * F.col("size")).cast("int")
    pieces = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    part = F.when(rest > 0, F.array(F.array_join(F.slice(pieces, 1, rest), ""))).otherwise(F.array().cast("array<string>"))
    columns = [c for c in mixed.columns if c not in ("size", "source_size", "target", "taken")]
    return mixed.withColumn(text_col, F.explode(F.concat(F.array_repeat(text, whole), part))).select(*columns)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes that is half as large again as the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs, [3, 1, 2]).select("doc_id", "size", "source_size", "target", "taken")
