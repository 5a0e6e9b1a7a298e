"""Physical plans: no nested loops in searches, pushdown, Python only where calls happen."""

import re

import pytest

from carepulse.plans import directory, search
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_searches_use_equi_joins(spark):
    base = data_dir("sf0.001")
    for fn in (search.clinic_search, search.emergency_room_search, search.emergency_bed_search,
               search.nearest_facilities, search.radius_join):
        p = _plan(fn(spark, base))
        assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p, fn.__name__
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "MapInPandas" not in p


def test_emergency_flag_is_pushed_to_the_scan(spark):
    p = _plan(directory.emergency_filter(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(er_flag), EqualTo(er_flag,1)]" in p
    assert "ReadSchema: struct<hpid:string,name:string,er_flag:string,er_tel:string,lat:double,lon:double>" in p


def _parse_calls(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"parseJson|parse_json", plan, re.IGNORECASE))
