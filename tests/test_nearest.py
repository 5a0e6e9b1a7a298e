"""Nearest places against a comparison of all pairs, on points made up for the test."""

import math

import numpy as np
import pytest

from carepulse.operators.search import _with_sure_radius, nearest_k, nearest_place


def km(a, b):
    (la, lo), (pa, po) = np.radians(a), np.radians(b)
    h = math.sin((pa - la) / 2) ** 2 + math.cos(la) * math.cos(pa) * math.sin((po - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def test_nearest_places_equal_all_pairs(spark):
    r = np.random.default_rng(12)
    towns = [(37.5, 127.0), (37.6, 127.1), (89.99, 40.0), (0.0, 179.999), (-45.0, -70.0)]
    scattered = lambda n, spread: [(float(np.clip(t[0] + a, -90, 90)), float(t[1] + b) if abs(t[1] + b) <= 180 else -179.999)
                                   for t in towns for a, b in r.normal(0, spread, (n, 2))]
    places = [(f"h{k:03d}", *p) for k, p in enumerate(scattered(60, 0.01))] + [("none", None, 1.0), ("twin", *towns[0]), ("twin2", *towns[0])]
    points = [(k, *p) for k, p in enumerate([*towns, *scattered(6, 0.02), (10.0, 10.0), (-90.0, 0.0)])]
    p = spark.createDataFrame([x[1:] for x in points], "lat double, lng double").distinct()
    h = spark.createDataFrame(places, "hpid string, lat double, lon double")
    ranked = {x[1:]: sorted((round(km(x[1:], y[1:]), 6), y[0]) for y in places if y[1] is not None) for x in points}
    for k in (1, 10):
        found = {}
        for x in nearest_k(p, h, ["lat", "lng"], k, 5.0).orderBy("rank").collect():
            found.setdefault((x.lat, x.lng), []).append(x.hpid)
        assert found == {x: [i for d, i in near[:k] if d <= 5.0] for x, near in ranked.items() if near[0][0] <= 5.0}
    nearest = {(x.lat, x.lng): x.nearest_km for x in nearest_place(p, h, ["lat", "lng"]).collect()}
    assert nearest == pytest.approx({x: near[0][0] for x, near in ranked.items()}, abs=1e-5)


def test_search_radii_shrink_as_places_grow_dense(spark):
    r = np.random.default_rng(3)
    k, n = 10, 20_000
    places = spark.createDataFrame([(f"h{i}", *x) for i, x in enumerate((r.random((n, 2)) * 0.02 + [37.5, 127.0]).tolist())], "hpid string, lat double, lon double")
    points = spark.createDataFrame((r.random((50, 2)) * 0.018 + [37.501, 127.001]).tolist() + [[37.5, 127.04]], "lat double, lng double")
    spots = places.collect()
    for x in _with_sure_radius(points, places, k, 5.0)[0].collect():
        near = sorted(km((x.lat, x.lng), (p.lat, p.lon)) for p in spots)
        assert near[k - 1] <= x._radius
        if x.lng < 127.03:
            assert sum(d <= x._radius for d in near) < 50 * k
        else:
            assert x._radius < 5.0
