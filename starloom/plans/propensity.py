"""How likely each consumer is to visit pages of a category in the weeks after a cutoff.

A logistic regression learns from earlier cutoffs, for which the weeks that followed are known, and is then applied to
the last one. Later visits are left out before anything else happens.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import work_dir
from starloom.sources.tables import read_table

CATEGORY, CUTOFF = "Auto Finance", dt.datetime(2025, 2, 1)
#: Length of the weeks to predict, and how many earlier cutoffs to learn from.
DAYS, LESSONS = 28, 4
#: Days before a cutoff over which visits are counted.
SPANS = [7, 28, 84, 3650]


def histories(visits: DataFrame, category: str, cutoffs: list[dt.datetime]) -> tuple[DataFrame, list[str]]:
    """``(agrid20, cutoff, label, features...)`` of every consumer with a visit before a cutoff, and the features' names.

    Each visit goes to all cutoffs, and what it adds is summed before anything is shuffled.
    """
    at = F.explode(F.array(*(F.lit(c).cast("timestamp_ntz") for c in cutoffs)))
    days = F.expr("timestampdiff(SECOND, activity_timestamp, cutoff) / 86400")
    own = F.col("page_level_cat1").eqNullSafe(category)
    seen = visits.select("*", at.alias("cutoff")).withColumns({"days": days, "own": own}).where(F.col("days") > -DAYS)
    before = F.col("activity_timestamp") < F.col("cutoff")
    sums = {}
    for span in SPANS:
        inside = before & (F.col("days") <= span)
        sums[f"visits_{span}"] = F.log1p(F.count(F.when(inside, 1)))
        sums[f"own_{span}"] = F.log1p(F.count(F.when(inside & F.col("own"), 1)))
    sums["last"] = F.log1p(F.min(F.when(before, F.col("days"))))
    sums["last_own"] = F.log1p(F.coalesce(F.min(F.when(before & F.col("own"), F.col("days"))), F.lit(float(SPANS[-1]))))
    label = F.max((~before & F.col("own")).cast("int"))
    rows = seen.groupBy("agrid20", "cutoff").agg(label.alias("label"), *(c.alias(name) for name, c in sums.items()))
    return rows.where(F.col("last").isNotNull()), list(sums)


def score_likely_buyers(web_activity: DataFrame, category: str = CATEGORY, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """``(agrid20, score)`` of every consumer with a visit before the cutoff; the score is a probability.

    If the earlier weeks have only consumers who did, or only such who didn't, their share is everyone's score.
    """
    work_dir(web_activity.sparkSession)
    visits = web_activity.select("agrid20", "activity_timestamp", "page_level_cat1").where(
        F.col("agrid20").isNotNull() & (F.col("activity_timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
    )
    cutoffs = [cutoff - dt.timedelta(days=DAYS * k) for k in range(LESSONS + 1)]
    rows, names = histories(visits, category, cutoffs)
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("agrid20", "cutoff", "label", "features").checkpoint()
    is_last = F.col("cutoff") == F.lit(cutoff).cast("timestamp_ntz")
    known, asked = rows.where(~is_last), rows.where(is_last)
    share = known.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return asked.select("agrid20", F.lit(share).alias("score"))
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(known)
    # Sums in another order differ in the last digits, which rounding hides.
    return model.transform(asked).select("agrid20", F.round(vector_to_array("probability")[1], 6).alias("score"))


def score_likely_buyers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return score_likely_buyers(read_table(spark, sf_dir, "web_activity"))
