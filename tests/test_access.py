"""Placement against serving one request after the other."""

import numpy as np

from carepulse.operators import search
from carepulse.operators.probes import routed_probes
from carepulse.plans import search as plans
from carepulse.sources import tables
from tests.conftest import data_dir


def served_in_turn(choices, room):
    left, out = dict(room), {}
    for request, _, ranked in sorted(choices, key=lambda c: c[1]):
        for place, hpid in enumerate(ranked, 1):
            if left.get(hpid, 0) > 0:
                left[hpid] -= 1
                out[request] = place, hpid
                break
    return out


def test_emergency_placement_of_the_request_log(spark):
    base = data_dir("sf0.001")
    requests, facilities, beds = tables.search_requests(spark, base), tables.facilities(spark, base), tables.bed_status(spark, base)
    probes = routed_probes(requests, "recommend", ["request_id", "received_at", "lat", "lng", "radius_km"])
    ranked, room = {}, {}
    for c in search.bed_candidates(probes, facilities, beds).orderBy("request_id", "rank").collect():
        ranked.setdefault(c.request_id, []).append(c.hpid)
        room[c.hpid] = max((c.beds and c.beds.hvec) or 0, 0)
    received = {p.request_id: p.received_at for p in probes.collect()}
    wanted = served_in_turn([(k, (received[k], k), v) for k, v in ranked.items()], room)
    found = plans.emergency_placement(spark, base).collect()
    assert {x.request_id: (x.hpid, x.passed_over) for x in found} == {
        k: (wanted[k][1], wanted[k][0] - 1) if k in wanted else (None, len(v)) for k, v in ranked.items()}
    assert len(wanted) < len(ranked)
