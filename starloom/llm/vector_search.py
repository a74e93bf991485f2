"""Exact search for the highest inner products, skipping blocks that cannot hold one.

Vectors are kept in blocks of neighbouring ids, with the largest and smallest value of every
component. They bound the score any row of the block can reach for a query. A query visits blocks in
the order of their bounds and stops as soon as the next bound is below its k-th best score, so nothing
that belongs to the result is skipped.

Packs of queries meet shelves of blocks, one pair at a time; both have a fixed size, so memory does not
grow with the table. Every pair keeps at most k rows a query, which are ranked together at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import work_dir

#: Rows of a block, and rows that a task holds at once as candidates and as queries.
BLOCK, SHELF, PACK = 256, 16_384, 2_048
#: Stands for the score of a row that was not found; no score is as low.
NONE = -(2**63) + 1


def scaled(spark_vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, v)`` with integer components ``floor(scale * x)``; one beyond the range of a long is an error.

    Left out are rows without an id, null vectors, and vectors with null or non-finite components.
    """
    def component(x: Column) -> Column:
        value = x.cast("double") * scale
        return F.when(F.abs(value) < 2.0**63, F.floor(value)).otherwise(F.raise_error(F.lit("a component is too large for a long")))

    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    vector = F.when(finite, F.transform(vector_col, component))
    return spark_vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), vector.alias("v")).where("v IS NOT NULL")


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows of doubles; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def best_rows(queries: np.ndarray, query_rows: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Query position, row position and score of each query's ``k`` best rows, ties to smaller ids.

    ``rows`` and ``query_rows`` are row numbers; a query never finds its own row.
    """
    order = np.argsort(ids, kind="stable")
    rows, ids, vectors = rows[order], ids[order], vectors[order]
    edges = np.arange(0, len(rows), BLOCK)
    highs, lows = np.maximum.reduceat(vectors, edges), np.minimum.reduceat(vectors, edges)
    bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
    # Sums of large numbers are rounded, so their bounds get more room than that can take away.
    room = np.abs(queries) @ np.maximum(np.abs(highs), np.abs(lows)).T * 2.0**-40
    bounds += np.where(room < 2.0**12, 0, room)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), NONE)
    places = np.full((len(queries), k), len(rows))
    for turn in range(len(edges)):
        block_of = visits[:, turn]
        live = bounds[np.arange(len(queries)), block_of] >= scores[:, -1]
        if not live.any():
            break
        for block in np.unique(block_of[live]):
            q = np.flatnonzero(live & (block_of == block))
            own = slice(edges[block], edges[block] + BLOCK)
            got = _products(queries[q], vectors[own])
            got[query_rows[q][:, None] == rows[own]] = NONE
            at = np.broadcast_to(np.arange(len(rows))[own], got.shape)
            got, at = np.hstack([scores[q], got]), np.hstack([places[q], at])
            best = np.lexsort((at, -got), axis=1)[:, :k]
            scores[q], places[q] = np.take_along_axis(got, best, 1), np.take_along_axis(at, best, 1)
    query, slot = np.nonzero(scores > NONE)
    return query, ids[places[query, slot]], scores[query, slot]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products as exact integers; one beyond the range of a long is an error."""
    largest = a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0)
    if largest < 2.0**53:
        return (a @ b.T).astype(np.int64)  # exact in doubles
    if largest < 2.0**62:
        return a.astype(np.int64) @ b.astype(np.int64).T
    whole = np.vectorize(int, otypes=[object])
    exact = whole(a) @ whole(b).T
    if max(exact.max(), -exact.min()) >= -NONE:
        raise OverflowError("a score is too large for a long")
    return exact.astype(np.int64)


def top_products(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the highest inner product for each query.

    ``is_query`` is a condition on ``id``. All other rows are candidates; of a repeated row only the
    query's own copy is left out. Equal scores go to the smaller id. Vectors of different lengths are
    compared as if the shorter one ended in zeros.
    """
    work_dir(vectors.sparkSession)
    rows = scaled(vectors, id_col, vector_col, scale)
    # Row numbers must not change when a task runs again, so they are written once.
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    width = max(width or 0, 1)
    shelves, asked = -(-n // SHELF) or 1, rows.where(is_query)
    packs = -(-asked.count() // PACK) or 1
    # Neighbouring ids stand on the same shelf where ids are spread evenly.
    shelf = F.pmod(F.xxhash64(F.floor(F.col("id") / BLOCK), F.floor(F.col("row") / SHELF)), F.lit(shelves))
    pack = F.pmod(F.xxhash64("id", "row"), F.lit(packs))
    candidates = rows.withColumns({"shelf": shelf, "pack": F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))})
    queries = asked.withColumns({"pack": pack, "shelf": F.explode(F.sequence(F.lit(0), F.lit(shelves - 1)))})

    def search(q: pa.Table, c: pa.Table) -> pa.Table:
        names = ["query_row", "query_id", "vec_id", "score"]
        if not q.num_rows or not c.num_rows:
            return pa.table({x: pa.array([], pa.int64()) for x in names})
        query_rows, query_ids = q["row"].to_numpy(), q["id"].to_numpy()
        at, found, score = best_rows(matrix(q["v"], width), query_rows, c["row"].to_numpy(), c["id"].to_numpy(), matrix(c["v"], width), k)
        return pa.table(dict(zip(names, (query_rows[at], query_ids[at], found, score), strict=True)))

    keys = (F.col("pack").cast("long"), F.col("shelf").cast("long"))
    found = queries.withColumns({"pack": keys[0], "shelf": keys[1]}).groupBy("pack", "shelf").cogroup(
        candidates.withColumns({"pack": keys[0], "shelf": keys[1]}).groupBy("pack", "shelf")
    ).applyInArrow(search, "query_row long, query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding."""
    return top_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "id % 100 = 0")
