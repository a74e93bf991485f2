"""Bringing an existing normalised layer up to date with a new source snapshot.

Existing tables stay as they are. What a snapshot adds to a table is stored beside it as one batch, named for the
snapshot, and published once: a restart after a stop goes on with the tables that have no such batch yet.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators.keys import with_dense_ids
from starloom.plans import normalise
from starloom.plans.common import job_root, run_concurrently
from starloom.plans.pipeline import batch_path, publish_batch, published_batches, snapshot_id
from starloom.sources import runs
from starloom.sources.tables import Layer, conform, read_source, table_path

PROFILE_LOADS = {name: load for name, (load, _) in normalise.LOADERS.items()} | {"addresses": normalise.address_rows}


class GrowingLayer:
    """The normalised tables in ``base`` together with the batches stored under ``added``."""

    def __init__(self, spark: SparkSession, base: Layer, added: str, batch: str):
        self.spark, self.base, self.added, self.batch = spark, base, added, batch

    def before(self, name: str) -> DataFrame:
        """Rows of the table without those of this batch."""
        table = schemas.ALL_TABLES[name]
        rows = self.base.read(self.spark, name).select(*[F.col(c).cast(t).alias(c) for c, t in table.columns])
        own = batch_path(f"{self.added}/{name}", self.batch)
        earlier = [folder for folder in published_batches(self.spark, f"{self.added}/{name}") if folder != own]
        return rows.unionByName(self.spark.read.schema(table.schema).parquet(*earlier)) if earlier else rows

    def add(self, name: str, new_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Store ``new_rows(rows before)`` as this batch, if it is not there yet; return it as stored.

        Ids of new rows continue after the largest one before.
        """
        table, final = schemas.ALL_TABLES[name], batch_path(f"{self.added}/{name}", self.batch)
        if not runs.exists(self.spark, final):
            before = self.before(name)
            rows = new_rows(before)
            if table.surrogate_key:
                last = before.agg(F.max(table.surrogate_key)).first()[0] or 0
                rows = with_dense_ids(rows, table.surrogate_key, start=last + 1)
            publish_batch(conform(rows, table), final)
        return self.spark.read.schema(table.schema).parquet(final)


def add_versions(source: DataFrame, layer: GrowingLayer, name: str) -> DataFrame:
    """Add the rows of ``source`` that the profile table ``name`` doesn't have yet; return them."""
    table, rows = schemas.ALL_TABLES[name], PROFILE_LOADS[name](source)
    typed = rows.select(*[F.col(c).cast(t).alias(c) for c, t in table.columns if c != table.surrogate_key])
    return layer.add(name, lambda before: typed.subtract(before.select(*typed.columns)))


def add_snapshot(source: DataFrame, layer: GrowingLayer) -> DataFrame:
    """Add the profile versions, visits and locations of ``source``; return rows before and added per table.

    A profile row is added if no equal one is there (NULL equals NULL, ids aside). Every source row is a new visit,
    and locations are attached to the new visits only.
    """
    added = run_concurrently({
        name: (lambda name=name: add_versions(source, layer, name)) for name in PROFILE_LOADS
    })
    visits = added["web_activity"] = layer.add("web_activity", lambda _: normalise.visit_rows(source))
    added["geo_location"] = layer.add("geo_location", lambda _: normalise.load_geo_location(source, visits).drop("geo_id"))
    counts = [
        rows.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), *[(F.col("n") * int(part == column)).alias(column) for column in ("rows_before", "rows_added")]
        )
        for name in added
        for part, rows in (("rows_before", layer.before(name)), ("rows_added", added[name]))
    ]
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_added").alias("rows_added")
    )


def layer_delta_load_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the source snapshot in ``sf_dir`` to the layer there."""
    batch = snapshot_id(spark, table_path(sf_dir, "auto_marketing"))
    return add_snapshot(read_source(spark, sf_dir), GrowingLayer(spark, Layer(sf_dir), job_root(spark, sf_dir, "delta"), batch))


# --- DuckDB statement of the same result --------------------------------------------------------

def _delta_sql() -> str:
    loads = {
        "consumers": normalise.LOAD_CONSUMERS_SQL, "devices": normalise.LOAD_DEVICES_SQL, "addresses": normalise.ADDRESS_ROWS_SQL,
        "demographics": normalise.LOAD_DEMOGRAPHICS_SQL, "properties": normalise.LOAD_PROPERTIES_SQL,
        "interests": normalise.LOAD_INTERESTS_SQL,
    }
    parts = []
    for name, sql in loads.items():
        columns = ", ".join(c for c, _ in schemas.ALL_TABLES[name].columns if c != "address_id")
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_before, "
            f"(SELECT count(*) FROM (SELECT {columns} FROM ({sql}) EXCEPT SELECT {columns} FROM {name})) AS rows_added"
        )
    parts += [
        f"SELECT '{name}', (SELECT count(*) FROM {name}), (SELECT row_count FROM c WHERE table_name = '{name}')"
        for name in ("web_activity", "geo_location")
    ]
    return f"WITH c AS ({normalise.NORMALISED_LAYER_COUNTS_SQL}) " + " UNION ALL ".join(parts)


# Rows before, and rows that the first load of the source snapshot adds, per table.
LAYER_DELTA_LOAD_SQL = _delta_sql()
