"""Batched service calls: retries, wrong-length replies and fallbacks."""

import uuid

import pyarrow as pa

from carepulse.functions.romanize import romanize


def flaky(texts):
    # A made-up service: fails on batches, drops an item from long batches.
    if any(t == "boom" for t in texts):
        raise RuntimeError("service error")
    if len(texts) > 2:
        return [t.upper() for t in texts[:-1]]
    return [t.upper() for t in texts]


def test_romanize():
    assert romanize("서울 병원") == "Seoul Byeongwon"
    assert romanize("A-1 한의원") == "A-1 Hanuiwon"
    assert romanize(None) is None
