"""Areas in which visits concentrate, whatever the borders.

Places are points on a sphere, dealt into cubes as wide as the search distance. All places within that distance lie in
the same cube or one of its neighbours, at the poles and the date line as well. Places with enough visits around them
are dense, and dense places near each other make up an area.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.plans.changes import EARTH_RADIUS_KM
from starloom.session import work_dir
from starloom.sources.tables import read_table

DISTANCE_KM, DENSE_SHARE = 50, 0.002


def near_places(places: DataFrame, km: float) -> DataFrame:
    """``(place, near)``: every place with each one within ``km``, itself included; places are (lat, long) structs."""
    chord = 2 * EARTH_RADIUS_KM * math.sin(km / (2 * EARTH_RADIUS_KM))
    lat, long = (F.radians(F.col(f"place.{c}").cast("double")) for c in ("geo_lat", "geo_long"))
    point = [F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat)]
    points = places.select("place", F.array(*(EARTH_RADIUS_KM * x for x in point)).alias("at"))
    cube = [F.floor(F.col("at")[i] / chord) for i in range(3)]
    own = points.select("place", "at", F.array(*cube).alias("cube"))
    around = F.explode(F.array(*(F.array(*(c + s for c, s in zip(cube, step, strict=True))) for step in itertools.product((-1, 0, 1), repeat=3))))
    others = points.select(F.col("place").alias("near"), F.col("at").alias("near_at"), around.alias("cube"))
    apart = sum(((F.col("at")[i] - F.col("near_at")[i]) ** 2 for i in range(3)), F.lit(0.0))
    return own.join(others, "cube").where(apart <= chord**2).select("place", "near")


def visit_concentration_areas(geo_location: DataFrame, km: float = DISTANCE_KM, share: float = DENSE_SHARE) -> DataFrame:
    """Each dense place with the visits within ``km`` and its area, which is named by its southernmost place.

    A place is dense if ``share`` of all visits are that near. A visit counts once, also if it has several places: the
    few visits that do are counted apart from those that can simply be added up.
    """
    work_dir(geo_location.sparkSession)
    valid = geo_location.where("geo_lat BETWEEN -90 AND 90 AND geo_long BETWEEN -180 AND 180")
    visits = valid.select("activity_id", F.struct("geo_lat", "geo_long").alias("place")).distinct()
    several = visits.groupBy("activity_id").agg(F.collect_list("place").alias("places")).checkpoint()
    total = several.count()
    single = several.where("size(places) = 1").groupBy(F.col("places")[0].alias("near")).agg(F.count(F.lit(1)).alias("n"))
    spread = several.where("size(places) > 1").select("activity_id", F.explode("places").alias("near"))
    near = near_places(visits.select("place").distinct(), km).checkpoint()
    around = near.join(single, "near").groupBy("place").agg(F.sum("n").alias("n")).unionByName(
        near.join(spread, "near").select("place", "activity_id").distinct().groupBy("place").agg(F.count(F.lit(1)).alias("n"))
    )
    dense = around.groupBy("place").agg(F.sum("n").alias("nearby_visits")).where(F.col("nearby_visits") >= share * total).checkpoint()
    node = dense.select(F.col("place").alias("node"))
    links = near.select(F.col("place").alias("node"), F.col("near").alias("token")).join(node, "node", "left_semi").join(
        node.select(F.col("node").alias("token")), "token", "left_semi"
    )
    areas = connected_components(node, links).select(F.col("node").alias("place"), F.col("component").alias("area"))
    located = several.select("activity_id", F.explode("places").alias("place")).join(areas, "place")
    sizes = located.select("area", "activity_id").distinct().groupBy("area").agg(F.count(F.lit(1)).alias("area_visits"))
    return dense.join(areas, "place").join(sizes, "area").select(
        "place.geo_lat", "place.geo_long", "nearby_visits",
        F.col("area.geo_lat").alias("area_lat"), F.col("area.geo_long").alias("area_long"), "area_visits",
    )


def visit_concentration_areas_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return visit_concentration_areas(read_table(spark, sf_dir, "geo_location"))
