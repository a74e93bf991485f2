"""How much each domain contributes to consumers reaching a goal.

Journeys are summed up as a Markov chain over domains. A domain's contribution is the part of all successes that would
be lost if every step to it ended the journey. That needs no second chain: it is the probability of ever reaching the
domain times that of getting from there to the goal, and both follow from expected visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.keys import ordered_dense_keys
from starloom.operators.markov import expected_visits
from starloom.operators.skew import range_buckets, with_previous
from starloom.sources.tables import read_table

GOAL = "Auto Insurance"
ORDER = ["activity_timestamp", "activity_id"]
#: State numbers of a journey's start and of the goal; domains follow.
START, END = 0, 1


def journey_steps(web_activity: DataFrame, goal: str = GOAL) -> DataFrame:
    """``(previous, domain, n)``: steps of all journeys; the first has no previous domain, one to the goal no domain.

    A journey ends with the consumer's first visit to a page of the category ``goal``.
    """
    visits = web_activity.select("agrid20", *ORDER, "domain", F.col("page_level_cat1").eqNullSafe(goal).alias("success")).dropna()
    place = F.struct(*ORDER)
    reached = visits.where("success").groupBy("agrid20").agg(F.min(place).alias("reached"))
    journeys = visits.join(reached, "agrid20", "left").where(F.col("reached").isNull() | (place <= F.col("reached"))).drop("reached")
    ordered = range_buckets(journeys, ["agrid20"], [F.col(c).asc() for c in ORDER])
    stepped = with_previous(ordered, ["agrid20"], ORDER, F.col("domain"), "previous")
    return stepped.groupBy("previous", F.when(~F.col("success"), F.col("domain")).alias("domain")).agg(F.count(F.lit(1)).alias("n"))


def domain_contribution_to_goal(web_activity: DataFrame, goal: str = GOAL) -> DataFrame:
    """``(domain, removal_effect, share)`` of every domain in the journeys; no rows if nobody reaches the goal."""
    steps = journey_steps(web_activity, goal).checkpoint()
    domains = ordered_dense_keys(steps.select("domain").dropna().distinct(), "state", ["domain"]).withColumn("state", F.col("state") + END).checkpoint()
    named = steps.join(domains.select("domain", F.col("state").alias("b")), "domain", "left").join(
        domains.select(F.col("domain").alias("previous"), F.col("state").alias("a")), "previous", "left"
    ).select(F.coalesce("a", F.lit(START)).alias("a"), F.coalesce("b", F.lit(END)).alias("b"), "n")
    # A journey leaves a domain as often as it comes there, if only to end.
    starts = named.where(F.col("a") == START).groupBy("a").agg(F.sum("n").alias("all"))
    left = named.where(F.col("b") != END).groupBy(F.col("b").alias("a")).agg(F.sum("n").alias("all")).unionByName(starts)
    chances = named.join(left, "a").select("a", "b", (F.col("n") / F.col("all")).alias("p"))

    visits = expected_visits(chances, domains.count() + END + 1)
    a, b, n = F.col("a"), F.col("b"), F.col("visits")
    reached = visits.where((a == START) & (b == END)).first()
    by_domain = visits.where((a == b) | (a == START) | (b == END)).groupBy(F.when(a == START, b).otherwise(a).alias("state")).agg(
        F.sum(F.when(a == START, n)).alias("seen"), F.sum(F.when(a == b, n)).alias("returns"),
        F.sum(F.when((b == END) & (a != START), n)).alias("onward"),
    )
    effect = F.col("seen") / F.col("returns") * F.coalesce("onward", F.lit(0.0)) / F.lit(reached and reached.visits)
    found = domains.join(by_domain, "state").where(F.lit(reached is not None)).select("domain", effect.cast("double").alias("removal_effect"))
    total = F.sum("removal_effect").over(Window.partitionBy())
    return found.select("domain", "removal_effect", F.when(total > 0, F.col("removal_effect") / total).alias("share"))


def domain_contribution_to_goal_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return domain_contribution_to_goal(read_table(spark, sf_dir, "web_activity"))
