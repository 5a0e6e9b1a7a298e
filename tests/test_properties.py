"""Laws of the merges and the radius join."""

import pytest
from pyspark.sql import functions as F

from carepulse.functions.geo import haversine_km
from carepulse.operators import quality
from carepulse.operators.spatial import radius_join
from carepulse.sources import tables
from tests.conftest import data_dir, spark_rows


def _brute_force(points, places, radius):
    # Reference pairs for the test only: every point with every place.
    return (points.crossJoin(places.select("hpid", F.col("lat").alias("flat"), F.col("lon").alias("flon")))
            .withColumn("distance_km", haversine_km("plat", "plon", "flat", "flon"))
            .filter(F.col("distance_km") <= radius).select("pid", "hpid", "distance_km"))


@pytest.mark.parametrize("salt,cell_km", [(1, None), (4, None), (3, 0.7), (2, 50.0)])
def test_radius_join_equals_cross_product_anywhere(spark, salt, cell_km):
    # Made-up points near the poles, across the antimeridian and at the equator.
    pts = [(1, 89.99, 10.0), (2, -89.95, -170.0), (3, 0.0, 179.995), (4, 0.0, -179.995), (5, 37.5, 127.0),
           (6, 45.0, 0.0)]
    places = [("P1", 89.995, -170.0), ("P2", -89.99, 10.0), ("P3", 0.0, -179.99), ("P4", 0.01, 179.99),
              ("P5", 37.51, 127.01), ("P6", 37.5, 127.0), ("P7", 45.0, 0.01), ("P8", None, 0.0),
              ("P9", 100.0, 127.0), ("P10", 44.99, 359.99)]
    p = spark.createDataFrame(pts, "pid long, plat double, plon double")
    f = spark.createDataFrame(places, "hpid string, lat double, lon double")
    for radius in (0.0, 2.0, 25.0):
        got = radius_join(p, f, radius, point_keys=["pid"], point_lat="plat", point_lon="plon",
                          cell_km=cell_km, salt=salt).select("pid", "hpid", "distance_km")
        assert spark_rows(got) == spark_rows(_brute_force(p, f, radius))


def test_radius_join_does_not_depend_on_partitioning(spark):
    base = data_dir("sf0.001")
    req = tables.search_requests(spark, base).filter("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")
    pts = req.select("request_id", F.col("lat").alias("plat"), F.col("lng").alias("plon")).dropDuplicates()
    fac = tables.facilities(spark, base).select("hpid", "lat", "lon")
    a = radius_join(pts, fac, 3.0, point_keys=["request_id"], point_lat="plat", point_lon="plon", salt=1)
    b = radius_join(pts.repartition(7), fac.repartition(3), 3.0, point_keys=["request_id"],
                    point_lat="plat", point_lon="plon", salt=5, cell_km=1.0)
    assert spark_rows(a) == spark_rows(b)


def test_duplicate_cleanup_is_idempotent(spark):
    staged = tables.facility_staging(spark, data_dir("odd"))
    once, report = quality.duplicate_cleanup(staged)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice, report2 = quality.duplicate_cleanup(once)
    assert spark_rows(once) == spark_rows(twice)
    assert report2.collect()[0].rows_removed == 0
    r = report.collect()[0]
    assert r.rows_removed == staged.count() - once.count()


def test_hot_point_split_changes_nothing(spark, monkeypatch):
    from carepulse.operators import search as ops
    base = data_dir("odd")
    req, fac, bed = (tables.search_requests(spark, base), tables.facilities(spark, base),
                     tables.bed_status(spark, base))
    plain = [spark_rows(ops.clinic_search(req, fac)), spark_rows(ops.emergency_bed_search(req, fac, bed))]
    # Every point with more than one request counts as hot.
    monkeypatch.setattr(ops, "HOT_POINT_REQUESTS", 1)
    monkeypatch.setattr(ops, "HOT_BUCKETS", 3)
    split = [spark_rows(ops.clinic_search(req, fac)), spark_rows(ops.emergency_bed_search(req, fac, bed))]
    assert plain == split
