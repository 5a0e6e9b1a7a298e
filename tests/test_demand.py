"""Site plans and demand spikes against plain Python on rows made up for the tests."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.operators.site_plan import clinic_site_plan, greedy_sites, unserved_points
from carepulse.sources import tables
from carepulse.streaming import demand
from tests.conftest import data_dir, spark_rows


def test_sites_equal_one_by_one_choice(spark):
    r = np.random.default_rng(9)
    places, sites = r.random((120, 2)) * 10, [(q, k) for q in range(6) for k in range(6)]
    n = r.integers(1, 4, 120).tolist()
    for scale in (1.0, 2.5):
        reach = {(d, s): {i for i, p in enumerate(places) if i % 2 == d and np.hypot(*(p - np.array(s) * 2)) <= scale} for d in (0, 1) for s in sites}
        rows = [(f"D{d}", q, k, i, n[i]) for (d, (q, k)), points in reach.items() for i in points]
        found = greedy_sites(spark.createDataFrame(rows, "department string, q long, r long, point int, n long")).collect()
        wanted = []
        for d in (0, 1):
            left, rank = set().union(*[p for (e, _), p in reach.items() if e == d]), 0
            while left:
                served, (q, k) = min((-sum(n[i] for i in reach[d, s] & left), s) for s in sites)
                left, rank = left - reach[d, (q, k)], rank + 1
                wanted.append((f"D{d}", q, k, -served, rank))
        assert sorted(map(tuple, found)) == sorted(wanted)


def test_site_plan_serves_all_unserved_searches(spark):
    base = data_dir("odd")
    requests, facilities = tables.search_requests(spark, base), tables.facilities(spark, base)
    planned = clinic_site_plan(requests, facilities).groupBy("department").agg(F.sum("n_served"))
    assert spark_rows(planned) == spark_rows(unserved_points(requests, facilities).groupBy("department").agg(F.sum("n").alias("sum(n_served)")))
    assert clinic_site_plan(requests.limit(0), facilities).count() == 0


def test_late_requests_change_spikes(spark, tmp_path):
    start, src, out = datetime(2026, 3, 2, 5, 30), str(tmp_path / "src"), str(tmp_path / "out")

    def land(rows):
        empty = dict.fromkeys(schemas.SEARCH_REQUESTS.fieldNames())
        made = [tuple((empty | {"request_id": i, "received_at": start + timedelta(hours=h), "route": "clinic", "lat": 37.5, "lng": 127.0, "department": d}).values())
                for i, h, d in rows]
        spark.createDataFrame(made, schemas.SEARCH_REQUESTS).coalesce(1).write.mode("append").parquet(src)
        demand.start_demand_stream(spark, src, out, str(tmp_path / "ck"), trigger={"availableNow": True}, max_files_per_trigger=1).awaitTermination()
        return {(r.department, r.hour.hour, r.n, round(r.mean, 3)) for r in demand.current_spikes(spark, out).collect()}

    busy = [(k, 30, "D001") for k in range(5)] + [(10 + k, 23, "D002") for k in range(9)] + [(30 + k, 30, "D99") for k in range(9)]
    assert land([(99, 0, "D003"), *busy[:4]]) == set()
    # The repeated requests count once; hour 23 is too early.
    assert land(busy) == {("D001", 11, 5, 0.0)}
    # A late burst in the day before makes the later hour ordinary.
    assert land([(50 + k, 26, "D001") for k in range(8)]) == {("D001", 7, 8, 0.0)}
