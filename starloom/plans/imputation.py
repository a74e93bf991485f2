"""Impute missing estimated income codes with a distributed classifier.

Features are built per consumer id with grouped aggregations over the profile tables (property,
list memberships, home state, other demographic fields), so every table contributes one row per
consumer whatever its number of versions. A random forest from Spark MLlib is trained on consumers
whose demographic rows carry a code and applied to consumers whose rows all lack one. Training and
scoring are distributed; with a fixed seed the same inputs give the same predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.common import finish_run, target_layer
from starloom.sources.tables import read_table

SEED = 20240301
# Buckets that home states are hashed into.
STATE_BUCKETS = 64
# Partitions the forest is trained on, whatever the input or the cluster.
FIT_PARTITIONS = 32
NUMERIC_FEATURES = [
    "homeowner_probability", "length_of_residence", "has_children", "married", "single",
    "purchase_price", "ownership_year", "residential_props_owned", "commercial_props_owned",
    "il_vin", "il_veterans", "il_voters", "il_landline", "il_cell_phone", "address_versions",
]


def consumer_features(demographics: DataFrame, properties: DataFrame, interests: DataFrame, addresses: DataFrame) -> DataFrame:
    """One feature row per consumer id; missing values become -1 (trees split them apart)."""
    d = demographics.where(F.col("agrid20").isNotNull()).groupBy("agrid20").agg(
        F.avg(F.col("homeowner_probability").try_cast("double")).alias("homeowner_probability"),
        F.avg("length_of_residence").alias("length_of_residence"),
        F.max((F.col("presence_of_children") == "Y").cast("double")).alias("has_children"),
        F.max((F.col("marital_status") == "M").cast("double")).alias("married"),
        F.max((F.col("marital_status") == "S").cast("double")).alias("single"),
        F.min("estimated_income_code").alias("label_code"),
    )
    p = properties.where(F.col("agrid20").isNotNull()).groupBy("agrid20").agg(
        F.avg(F.col("purchase_price").cast("double")).alias("purchase_price"),
        F.min(F.year("ownership_start_date")).cast("double").alias("ownership_year"),
        F.max("residential_props_owned").cast("double").alias("residential_props_owned"),
        F.max("commercial_props_owned").cast("double").alias("commercial_props_owned"),
    )
    flags = ["il_vin", "il_veterans", "il_voters", "il_landline", "il_cell_phone"]
    i = interests.where(F.col("agrid20").isNotNull()).groupBy("agrid20").agg(
        *[F.max(F.col(f).cast("double")).alias(f) for f in flags]
    )
    a = addresses.where(F.col("agrid20").isNotNull()).groupBy("agrid20").agg(
        F.count(F.lit(1)).cast("double").alias("address_versions"), F.min("state").alias("home_state")
    )
    joined = d.join(p, "agrid20", "left").join(i, "agrid20", "left").join(a, "agrid20", "left")
    # Any number of state spellings shares a fixed number of buckets.
    state = F.pmod(F.xxhash64(F.upper(F.coalesce("home_state", F.lit("")))), F.lit(STATE_BUCKETS)).cast("double")
    return joined.fillna(-1.0, subset=NUMERIC_FEATURES).withColumn("state_bucket", state)


def income_model() -> Pipeline:
    label = StringIndexer(inputCol="label_code", outputCol="label", stringOrderType="alphabetAsc")
    vec = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "state_bucket"], outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=40, maxDepth=8,
                                    maxBins=64, seed=SEED)
    return Pipeline(stages=[label, vec, forest])


def train_income_model(features: DataFrame) -> PipelineModel:
    """Fit on consumers whose demographic rows carry a code.

    The forest samples rows by partition and position, so both are fixed by the consumer id first.
    """
    known = features.where(F.col("label_code").isNotNull())
    return income_model().fit(known.repartition(FIT_PARTITIONS, "agrid20").sortWithinPartitions("agrid20"))


def predict_income_codes(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted code for each consumer whose demographic rows all lack one."""
    labels = model.stages[0].labelsArray[0]
    unknown = features.where(F.col("label_code").isNull())
    scored = model.transform(unknown)
    to_code = IndexToString(inputCol="prediction", outputCol="predicted_code", labels=labels)
    return to_code.transform(scored).select("agrid20", "predicted_code")


def income_code_imputation(demographics: DataFrame, properties: DataFrame, interests: DataFrame,
                           addresses: DataFrame) -> DataFrame:
    feats = consumer_features(demographics, properties, interests, addresses)
    return predict_income_codes(train_income_model(feats), feats)


def income_code_imputation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, predict, and write the predictions apart from the demographics table."""
    preds = income_code_imputation(*(read_table(spark, sf_dir, t) for t in ("demographics", "properties",
                                                                             "interests", "addresses")))
    out = target_layer(spark, sf_dir, "income_predictions")
    written = out.write(preds, name="income_code_predictions")
    finish_run(spark, out)
    return written
