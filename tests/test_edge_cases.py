"""Worked edge cases of the column rules, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from carepulse.functions.geo import haversine_km
from carepulse.functions.text import clean_answer, clean_feed_string, valid_key
from carepulse.operators.directory import facility_type
from carepulse.operators.feedjobs import reading_time
from carepulse.sources import feed

HOURS_CASES = [
    ("0900", "1800", "09:00", True),   # start inclusive
    ("0900", "1800", "18:00", False),  # end exclusive
    ("0000", "2400", "03:00", True),   # all day
    ("0900", "0900", "03:00", True),   # equal ends
    ("0900", "2400", "23:59", True),   # 2400 is midnight
    ("0900", "2400", "00:00", False),
    ("2200", "0600", "05:59", True),   # overnight, today's slot
    ("2200", "0600", "06:00", False),
    ("0000", "2430", "12:00", False),  # reads as 00:00-00:30
    ("0900", "2530", "12:00", False),  # invalid hour
    ("0960", "1800", "12:00", False),  # invalid minute
    ("900", "1800", "12:00", False),   # not four characters
    (None, "1800", "12:00", False),    # missing end
    (" 0900", "1800", "12:00", False),  # padded
    ("", "1800", "12:00", False),
]


PAGE_CASES = [
    ('{"item": [{"hpid": "A"}, {"hpid": "B"}]}', False, 2),
    ('{"item": {"hpid": "A"}}', False, 1),
    ('[{"hpid": "A"}]', False, 1),
    ('{"hpid": "A"}', False, 1),
    ('{}', False, 1),
    ('""', False, 0),
    ('{"item": null}', False, 0),
    ('{"item": "x"}', False, 0),
    ('{"item": [1]}', True, 0),                       # a non-object item
    ('{"item": [{"hpid": {"a": 1}}]}', True, 0),      # object in a text field
    ('{"item": [{"wgs84Lat": "north"}]}', True, 0),   # text in a number field
    ('{"item": [{"wgs84Lat": "37.5"}]}', False, 1),   # numeric text is fine
]


def test_page_shapes(spark):
    rows = [(i, "directory", 1, "D001", 1, None, '{"response":{"body":{"items":%s}}}' % items)
            for i, (items, _, _) in enumerate(PAGE_CASES)]
    rows += [(100, "directory", 1, "D001", 2, None, "<html>"), (101, "directory", 1, "D001", 3, None, None),
             (102, "directory", 1, "D001", 4, None, '{"response":{"body":null}}')]
    df = spark.createDataFrame(rows, "page_id long, feed string, run_id long, qd string, page_no int, "
                                     "fetched_at timestamp_ntz, raw string")
    got = {r.page_id: (r.failed, r.n_items) for r in feed.page_status(df, "directory").collect()}
    for i, (_, failed, n) in enumerate(PAGE_CASES):
        assert got[i] == (failed, n), PAGE_CASES[i]
    assert got[100][0] and got[101][0] and got[102][0]


def test_numbers_in_text_fields_keep_their_text(spark):
    raw = '{"response":{"body":{"items":{"item":[{"hpid":"A","dutyTime1s":900,"dutyEryn":true}]}}}}'
    df = spark.createDataFrame([(1, "directory", 1, "D001", 1, None, raw)],
                               "page_id long, feed string, run_id long, qd string, page_no int, "
                               "fetched_at timestamp_ntz, raw string")
    r = feed.feed_items(df).collect()[0]
    assert (r.dutyTime1s, r.dutyEryn) == ("900", "true")


def test_feed_string_cleaning(spark):
    cases = [("null", None), ("  ", None), (" a ", "a"), (" null ", "null"), ("NULL", "NULL"),
             ("\ta\n", "a"), ("a ", "a "), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(clean_feed_string("s")).collect()]
    assert got == [w for _, w in cases]


def test_valid_keys(spark):
    cases = [(None, False), ("", False), ("  ", False), ("\t", False), ("null", False),
             ("NULL", True), (" null ", True), (" A1 ", True)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r[0] for r in df.select(valid_key("s")).collect()] == [w for _, w in cases]


def test_facility_type(spark):
    cases = [("치과병원", "병원"), ("치과의원", "의원"), ("한의원", "의원"), ("온누리약국", "약국"),
             ("서울치과", "치과"), (None, "기타"), ("보건소", "기타")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "name string")
    assert [r[0] for r in df.select(facility_type("name")).collect()] == [w for _, w in cases]


def test_answer_cleaning(spark):
    cases = [("**Call** 02-123-4567\n\n# now", "Call 021234567 now"), ("a\tb", "a\tb"),
             ("line\\nbreak", "line break"), (None, ""), ("  `code`  ", "code"), ("a \t b", "a b")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r[0] for r in df.select(clean_answer("s")).collect()] == [w for _, w in cases]


def test_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 179.99, 0.0, -179.99)], "a double, b double, c double, d double")
    got = [round(r[0], 6) for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got == [111.194927, 2.223899]
    back = [round(r[0], 6) for r in df.select(haversine_km("c", "d", "a", "b")).collect()]
    assert back == got


def test_reading_time(spark):
    cases = [("20260305081500", dt.datetime(2026, 3, 5, 8, 15)), ("20260230101500", None), ("", None),
             ("2026-03-05 08:10:00", None), ("2026030508150", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "h string")
    assert [r[0] for r in df.select(reading_time("h")).collect()] == [w for _, w in cases]


def test_micro_km_equals_six_place_rounding(spark):
    import random
    from carepulse.functions.geo import micro_km
    rng = random.Random(7)
    values = [rng.uniform(0, 20040) for _ in range(20000)] + [rng.uniform(0, 5) for _ in range(20000)]
    # Values sitting on or next to a rounding half of the sixth decimal.
    values += [k / 1e6 + 5e-7 for k in range(0, 5000, 7)] + [1.2345675, 0.0000005, 2.5, 3.0000015]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    bad = df.filter(micro_km("d") != F.rint(F.round("d", 6) * 1e6).cast("long")).count()
    assert bad == 0
