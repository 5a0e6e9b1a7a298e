"""Results of searches are found where requests and places meet, and never shuffled."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from carepulse.operators.spatial import gather_near, pairs_near, radius_join
from carepulse.plans import  search
from tests.conftest import data_dir


@pytest.mark.parametrize("job, measure", [
    (search.radius_join, "ASIN("), (search.rank_by_distance, "ASIN("), (search.emergency_bed_search, "ASIN("),
    (search.emergency_room_search, "ASIN("), (search.clinic_search, "ASIN(")
    ])
def test_pairs_are_not_shuffled(spark, job, measure):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert measure in plan.split("Exchange")[0]


@pytest.mark.parametrize("radius", [3.0, "radius"])
def test_pairs_near_equal_the_radius_join(spark, radius):
    r = np.random.default_rng(5)
    towns = [(37.5, 127.0), (89.99, 40.0), (0.0, 179.999), (-45.0, -70.0)]
    near = lambda n: [(float(np.clip(a + x, -90, 90)), float((b + y + 180) % 360 - 180)) for a, b in towns for x, y in r.normal(0, 0.02, (n, 2))]
    # Many requests from one point, so that its cell is split.
    points = spark.createDataFrame([(k, *p, float(r.choice([0.0, 0.7, 5.0, 300.0, 21000.0]))) for k, p in enumerate([*near(20), *[towns[0]] * 500])],
                                   "id long, lat double, lng double, radius double")
    places = spark.createDataFrame([(f"h{k}", *p) for k, p in enumerate(near(15))] + [("none", None, 1.0), ("nan", float("nan"), 1.0), ("over", 90.01, -140.0)],
                                   "hpid string, lat double, lon double")
    want = radius_join(points, places, radius, point_keys=["id"], point_lat="lat", point_lon="lng")
    found = pairs_near(points, places, radius, spread_by=["id"], ranked=True).collect()
    assert sorted((x.id, x.hpid, x.distance_km) for x in found) == sorted((x.id, x.hpid, x.distance_km) for x in want.collect())
    ranks = {}
    for x in sorted(found, key=lambda x: (x.id, round(x.distance_km, 6), x.hpid)):
        ranks[x.id] = ranks.get(x.id, 0) + 1
        assert x.rank == ranks[x.id]


@pytest.mark.parametrize("radius", [3.0, "radius"])
def test_pairs_are_found_in_as_many_tasks_as_they_need(spark, radius):
    points = spark.createDataFrame([(1, 37.5, 127.0, 2.0)], "id long, lat double, lng double, radius double")
    places = spark.createDataFrame([("a", 37.5, 127.0)], "hpid string, lat double, lon double")
    plan = pairs_near(points, places, radius, spread_by=["id"], ranked=True)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(dealt) == 2 and all("REPARTITION_BY_NUM" in line for line in dealt)


def test_choosing_a_room_keeps_one_number_per_point(spark):
    plan = search.emergency_recommendation(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert any(" HashAggregate" in line and "partial_max(" in line and "ASIN(" not in line for line in plan.splitlines())
    assert not any("Window" in line for line in plan.splitlines())


def test_named_places_keep_their_rank_among_all(spark):
    points = spark.createDataFrame([(1, 37.5, 127.0, ["c", "far"]), (2, 37.5, 127.0, [])], "id long, lat double, lng double, named array<string>")
    places = spark.createDataFrame([("a", 37.5, 127.0), ("b", 37.501, 127.0), ("c", 37.502, 127.0), ("far", 38.5, 127.0)], "hpid string, lat double, lon double")
    found = pairs_near(points, places, 3.0, spread_by=["id"], ranked=True)
    assert [(r.id, r.hpid, r["rank"]) for r in found.collect()] == [(1, "c", 3)]


def test_gathered_places_are_in_order_and_points_without_any_stay(spark):
    points = spark.createDataFrame([(1, 37.5, 127.0, 3.0), (2, 10.0, 10.0, 3.0), (3, 37.5, 127.0, -1.0)], "id long, lat double, lng double, radius double")
    places = spark.createDataFrame([("c", 37.502, 127.0), ("b", 37.5, 127.0), ("a", 37.5, 127.0), ("far", 38.5, 127.0)], "hpid string, lat double, lon double")
    found = gather_near(points, places, "radius", F.col("place.hpid"), spread_by=["id"])
    assert {r.id: r.found for r in found.collect()} == {1: ["a", "b", "c"], 2: [], 3: []}
