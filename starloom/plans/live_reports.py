"""The five chart reports, kept current from stored counts.

Counts of everything the reports show are stored once for the tables as they stand, and once for each new snapshot.
The reports add them up, so no snapshot makes earlier visits be read again. Counts of a snapshot are published under
its name, so applying it twice, or again after a stop, counts nothing twice.

Visits are kept per device, and devices with their brands. That way a known device that gains a type counts with its
earlier visits under that type too.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import device_brand, month_start
from starloom.plans.common import finish_run, job_root, target_layer
from starloom.plans.delta import GrowingLayer, add_versions
from starloom.plans.normalise import visit_rows
from starloom.plans.pipeline import batch_path, publish_batch, published_batches, snapshot_id
from starloom.plans.reports import TOP_K, _top
from starloom.sources import runs
from starloom.sources.tables import Layer, read_source, table_path

TABLES = ["demographics", "web_activity", "devices", "addresses"]
COUNTS = "measure string, label_1 string, label_2 string, n long"


def partial_counts(demographics: DataFrame, visits: DataFrame, devices: DataFrame, addresses: DataFrame) -> DataFrame:
    """``(measure, label_1, label_2, n)``: counts that can be added to those of other rows of the same tables."""
    def count(rows: DataFrame, measure: str, label_1: str | Column, label_2: str | Column, of: Column) -> DataFrame:
        labels = [F.lit(measure).alias("measure"), *(F.col(c) if isinstance(c, str) else c for c in (label_1, label_2))]
        return rows.select(*labels, of.alias("of")).toDF("measure", "label_1", "label_2", "of").groupBy("measure", "label_1", "label_2").agg(F.count("of").alias("n"))

    none, one, resident = F.lit(None).cast("string"), F.lit(1), F.col("agrid20")
    month = F.date_format(month_start(F.col("activity_timestamp")), "yyyy-MM-dd")
    return reduce(DataFrame.unionByName, [
        count(demographics.where("estimated_income_code IS NOT NULL"), "income", "estimated_income_code", none, resident),
        count(visits, "month", month, none, one),
        count(visits.where("device_id IS NOT NULL"), "device", "device_id", none, one),
        count(devices.where("device_id IS NOT NULL"), "brand", "device_id", device_brand(F.col("device_type")), one),
        count(addresses, "city", "city", "state", resident),
    ])


def reports_from_counts(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(report, label_1, label_2, value)`` of the five reports over all tables that ``counts`` stem from."""
    total = counts.groupBy("measure", "label_1", "label_2").agg(F.sum("n").alias("value"))
    of = {m: total.where(F.col("measure") == m).drop("measure") for m in ("income", "month", "device", "brand", "city")}
    brands = of["brand"].select("label_1", F.col("label_2").alias("brand"), F.col("value").alias("rows"))
    by_brand = of["device"].join(brands, "label_1").groupBy(F.col("brand").alias("label_1")).agg(F.sum(F.col("value") * F.col("rows")).alias("value"))
    states = of["city"].groupBy(F.col("label_2").alias("label_1")).agg(F.sum("value").alias("value"))
    reports = {
        "income_distribution": of["income"], "monthly_visits": of["month"], "device_brand_visits": by_brand,
        "top_states": _top(states, ["label_1"], "value", k), "top_cities": _top(of["city"], ["label_1", "label_2"], "value", k),
    }
    none = F.lit(None).cast("string")
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("report"), "label_1", (F.col("label_2") if name == "top_cities" else none).alias("label_2"), "value")
        for name, rows in reports.items()
    ])


def update_counts(source: DataFrame, layer: GrowingLayer, path: str) -> DataFrame:
    """Store the counts of the layer's own tables and of what ``source`` adds to them, if not done yet; return all.

    New versions of the three profile tables are stored with the layer. Of visits, only their counts are.
    """
    spark = source.sparkSession
    start, own = batch_path(path, "start"), batch_path(path, layer.batch)
    if not runs.exists(spark, start):
        publish_batch(partial_counts(*(layer.base.read(spark, name) for name in TABLES)), start)
    if not runs.exists(spark, own):
        added = {name: add_versions(source, layer, name) for name in TABLES if name != "web_activity"}
        publish_batch(partial_counts(added["demographics"], visit_rows(source), added["devices"], added["addresses"]), own)
    return spark.read.schema(COUNTS).parquet(*published_batches(spark, path))


def report_delta_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring the reports over the layer in ``sf_dir`` up to date with the snapshot there; write and return them."""
    tables = hashlib.sha1("".join(snapshot_id(spark, table_path(sf_dir, name)) for name in TABLES).encode()).hexdigest()[:16]
    root = f"{job_root(spark, sf_dir, 'live-reports')}/{tables}"  # changed tables are counted anew
    layer = GrowingLayer(spark, Layer(sf_dir), f"{root}/added", snapshot_id(spark, table_path(sf_dir, "auto_marketing")))
    reports = reports_from_counts(update_counts(read_source(spark, sf_dir), layer, f"{root}/counts"))
    out = target_layer(spark, sf_dir, "live-report-results")
    reports.write.partitionBy("report").parquet(out.path("reports"))  # a folder for each report
    finish_run(spark, out)
    return out.read(spark, "reports").select(*reports.columns)
