"""Twins, full dumps, nearby replies and numbers as written, on rows made up for the tests."""

import json

import pytest

from carepulse import schemas
from carepulse.operators import components
from carepulse.operators.directory import facility_export
from carepulse.operators.feedjobs import nearby_items
from carepulse.sources import feed


@pytest.mark.parametrize("few", [0, components.FEW_LINKS])
def test_components_of_text_ids(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_LINKS", few)
    links = [(f"n{i}", f"n{i + 1}") for i in range(1, 9)] + [("x", "z"), ("z", "y"), ("q", "q")]
    found = components.connected_components(spark.createDataFrame(links, "a string, b string"))
    assert {tuple(r) for r in found.collect()} == {(f"n{i}", "n1") for i in range(1, 10)} | {("x", "x"), ("y", "x"), ("z", "x")}


def page(*items):
    return '{"response":{"header":{"resultCode":"00"},"body":{"items":{"item":[%s]},"totalCount":3}}}' % ",".join(items)


def pages_of(spark, kind, raws):
    return spark.createDataFrame([(k, kind, 1, None, k, None, raw) for k, raw in enumerate(raws)], schemas.FEED_PAGES)


def test_pages_that_fail(spark):
    bad = ['{"wgs84Lat":"37.5d"}', '{"wgs84Lat":"NaN"}', '{"wgs84Lat":true}', '{"hpid":01}', '{"hpid":1.}', '{5:1}', '{"hpid":{}}', "5"]
    good = ['{"wgs84Lat":1e2}', '{"hpid":"a","hpid":"b"}', "{}"]
    found = feed.feed_items(pages_of(spark, feed.DIRECTORY, [page(i) for i in bad + good])).orderBy("page_id").collect()
    assert [(r.page_id - len(bad), r.hpid, r.wgs84Lat) for r in found] == [(0, None, 100.0), (1, "b", None), (2, None, None)]


def test_whole_numbers_of_bed_pages(spark):
    raws = [page('{"hpid":"a","hvec":%s}' % n) for n in ("5", '"-3"', "2.9", "3000000000", '"x"', "null")]
    found = feed.feed_items(pages_of(spark, feed.BEDS, raws), feed.BEDS)
    assert {r.page_id: r.hvec for r in found.collect()} == {0: 5, 1: -3, 2: 2, 5: None}


def test_nearby_replies(spark):
    raws = [page('{"hpid":"a","dutyName":"A","dutyTel3":119,"distance":"0.5"}', '{"hpid":"b","distance":1.25,"rnum":2}'), page('{"distance":"near"}')]
    found = nearby_items(pages_of(spark, feed.NEARBY, raws)).orderBy("pos").collect()
    assert [(r.hpid, r.name, r.er_tel, r.distance_km) for r in found] == [("a", "A", "119", 0.5), ("b", None, None, 1.25)]
