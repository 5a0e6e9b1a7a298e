"""Hard negatives against a comparison of all pairs, on vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse.llm.hard_negatives import Bucket, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, bucket string"


def made_vectors():
    r = np.random.default_rng(8)
    centres = r.normal(size=(4, 12))
    rows = [(k, (centres[k % 4] + r.normal(size=12) * (0.1 if k % 3 else 0.6)).tolist(), int(k % 4 if k % 5 else r.integers(4)), "clash") for k in range(300)]
    odd = [(400, None, 1), (401, [1.0, None], 1), (402, [math.nan] * 12, 1), (403, [math.inf] * 12, 1), (404, [1.0] * 12, None), (None, [1.0] * 12, 1),
           (405, [], 1), (410, [0.0] * 12, 2), (406, [0.5], 0), (420, [1e7] * 12, 3), (421, [1e7] * 12, 0), (430, [0.1] * 12, 77)]
    copies = [(500 + k, rows[7][1], k % 2) for k in range(40)]
    return [*rows, rows[10], *[(*o, "clash") for o in odd + copies]]


def brute_force(rows):
    known = {}
    for i, v, label, _ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            known[i] = [math.floor(256 * float(np.float32(x))) for x in v], label
    out = set()
    for a in (i for i in known if i % 10 == 0):
        scored = sorted((-sum(x * y for x, y in zip(known[a][0], v)), i, label) for i, (v, label) in known.items() if i != a)
        for ps, p, _ in [s for s in scored if s[2] == known[a][1]][:5]:
            near = [(i, s) for s, i, label in scored if label != known[a][1] and -80 * ps <= -100 * s <= -100 * ps][:5]
            out |= {(a, p, rank, i, -ps, -s) for rank, (i, s) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize(("bucket_rows", "block_anchors"), [(50, 10), (10_000, 10_000)])
def test_negatives_equal_brute_force(spark, bucket_rows, block_anchors):
    rows = made_vectors()
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, bucket_rows, block_anchors).collect()
    assert len(found) > 500
    assert sorted(map(tuple, found)) == sorted(brute_force(rows))


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_candidates_are_few_and_hold_all_that_score_enough():
    r = np.random.default_rng(3)
    # The rows of a bucket are of similar length.
    vectors = r.normal(size=(2000, 8))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.int64)
    bucket = Bucket(np.arange(2000), np.zeros(2000), vectors)
    for anchor in vectors[:50]:
        scores = vectors @ anchor
        least = 0.9 * scores.max()
        kept = bucket.candidates(anchor, least)
        assert set(np.flatnonzero(scores >= least)) <= set(kept.tolist())
        assert len(kept) < 1000
