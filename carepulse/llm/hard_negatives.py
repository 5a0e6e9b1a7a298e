"""Hard negatives for contrastive training, by length buckets and coordinate pruning.

For an anchor, positives are the rows of its own label with the largest inner
product; hard negatives are rows of other labels that come close to a positive
without passing it.

Rows are dealt out into buckets of similar length, and anchors into blocks; a
task compares one block with one bucket.  In a bucket, every coordinate has a
list of the rows sorted by its value.  A score that counts bounds the angle
between anchor and row, and so the row's value in each coordinate: a range of
the sorted list.  The anchor's largest coordinates bound it best.  Rows in the
ranges of all of them are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
BUCKET_ROWS = 1 << 14
BLOCK_ANCHORS = 1 << 12
FOCUS = 4
SEEDS = 256


class Bucket:
    """Rows of similar length with a sorted list for every coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
        self.longest = lengths.max(initial=0.0)
        self.units = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        # Products below 2^52 are exact in floating point, which is faster.
        self.floats = vectors.astype(np.float64)

    def _sorted(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self.lists:
            order = np.argsort(self.units[:, coordinate], kind="stable")
            self.lists[coordinate] = order, self.units[order, coordinate]
        return self.lists[coordinate]

    def scores(self, anchor: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        """Exact inner products; beyond 64 bits they wrap."""
        if self.longest * np.linalg.norm(anchor.astype(np.float64)) < 2.0**52:
            return (self.floats[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return (self.vectors[rows] * anchor).sum(1)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray | slice:
        """Rows that may score ``least`` or more."""
        length = np.linalg.norm(anchor.astype(np.float64))
        if least <= 0:
            return slice(None)
        if least > length * self.longest * (1 + 1e-9):
            return np.zeros(0, np.int64)
        widest = np.arccos(min(1.0, least / (length * self.longest)))
        unit = anchor / length
        inside = np.zeros(len(self.ids), np.uint8)
        bounded = 0
        for k in np.argsort(-np.abs(unit), kind="stable")[:FOCUS]:
            angle = np.arccos(np.clip(unit[k], -1, 1))
            low, high = np.cos(min(np.pi, angle + widest)) - 1e-9, np.cos(max(0.0, angle - widest)) + 1e-9
            order, values = self._sorted(int(k))
            first, end = np.searchsorted(values, low, "left"), np.searchsorted(values, high, "right")
            if end - first < len(values):
                inside[order[first:end]] += 1
                bounded += 1
        return np.flatnonzero(inside == bounded) if bounded else slice(None)


def best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores, ties by smaller id."""
    if len(scores) > n:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:n]


def top_rows(bucket: Bucket, anchor_id: int, anchor: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the bucket's ``n`` best rows other than the anchor.

    The n-th best of a few rows bounds the score of the rest from below.
    """
    seeds = np.arange(0, len(bucket.ids), max(1, len(bucket.ids) // SEEDS))
    seeds = seeds[bucket.ids[seeds] != anchor_id]
    least = np.sort(bucket.scores(anchor, seeds))[-n] if len(seeds) >= n else -np.inf
    rows = bucket.candidates(anchor, least)
    ids, scores = bucket.ids[rows], bucket.scores(anchor, rows)
    other = ids != anchor_id
    ids, scores = ids[other], scores[other]
    at = best(ids, scores, n)
    return ids[at], scores[at]


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a table; shorter vectors end in zeros."""
    lists = table["vector"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    width = int(sizes.max(initial=1))
    vectors = np.zeros((len(lists), width), np.int64)
    vectors[np.arange(width) < sizes[:, None]] = values
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (a, b))


def _block_positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """The best rows of each anchor's label in this bucket."""
    ids, labels, vectors = _read(rows)
    anchor_ids, anchor_labels, anchor_vectors = _read(anchors)
    vectors, anchor_vectors = _same_width(vectors, anchor_vectors)
    found = [(np.zeros(0, np.int64),) * 3]
    for label in np.intersect1d(labels, anchor_labels):
        own = labels == label
        bucket = Bucket(ids[own], labels[own], vectors[own])
        for i in np.flatnonzero(anchor_labels == label):
            partners, scores = top_rows(bucket, anchor_ids[i], anchor_vectors[i], POSITIVES)
            found.append((np.full(len(partners), anchor_ids[i]), partners, scores))
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def _block_negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """The best rows of other labels in this bucket that fit each positive of each anchor."""
    ids, labels, vectors = _read(rows)
    anchor_ids, anchor_labels, anchor_vectors = _read(anchors)
    vectors, anchor_vectors = _same_width(vectors, anchor_vectors)
    bucket = Bucket(ids, labels, vectors)
    found = [(np.zeros(0, np.int64),) * 5]
    for i, positives in enumerate(anchors["positives"].to_pylist()):
        limits = [p["positive_score"] for p in positives]
        at = bucket.candidates(anchor_vectors[i], LEAST_PERCENT / 100 * min(limits))
        scores = bucket.scores(anchor_vectors[i], at)
        fits = (labels[at] != anchor_labels[i]) & (scores <= max(limits)) & (100 * scores >= LEAST_PERCENT * min(limits))
        partners, scores = ids[at][fits], scores[fits]
        for p in positives:
            near = np.flatnonzero((scores <= p["positive_score"]) & (100 * scores >= LEAST_PERCENT * p["positive_score"]))
            near = near[best(partners[near], scores[near], NEGATIVES)]
            n = len(near)
            found.append((np.full(n, anchor_ids[i]), np.full(n, p["positive_id"]), np.full(n, p["positive_score"]), partners[near], scores[near]))
    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    return pa.table(dict(zip(names, map(np.concatenate, zip(*found, strict=True)), strict=True)))


def integer_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole steps of 1 / ``SCALE``, a row per id.

    Rows with a null id or label, or a vector that is null or holds a null or a
    value that isn't finite, are left out.  Of several rows with one id, the one
    with the smallest label and vector counts.
    """
    number = F.col("embedding").cast("array<double>")
    whole = F.forall(number, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    steps = F.transform(number, lambda x: F.floor(x * SCALE))
    return (rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).filter(whole)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), steps.alias("vector"))).alias("row"))
            .select("vec_id", "row.label", "row.vector"))


def hard_negatives(rows: DataFrame, is_anchor: Column, bucket_rows: int = BUCKET_ROWS, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """The hardest negatives for each positive of each anchor.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; see :func:`integer_vectors`.
    ``is_anchor`` picks anchors by ``vec_id``.  Their positives are the
    ``POSITIVES`` best other rows of the label.  For each, the ``NEGATIVES`` best
    rows of other labels that score at most as much and at least
    ``LEAST_PERCENT`` of it are returned with their ``rank``.  Ties go to the
    smaller id.  Anchors without a positive or a fitting negative give no row,
    and so does an empty table.
    """
    vectors = materialize(integer_vectors(rows), "vectors")
    buckets = max(1, -(-vectors.count() // bucket_rows))
    blocks = max(1, -(-vectors.filter(is_anchor).count() // block_anchors))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    dealt = materialize(vectors.repartitionByRange(buckets, length, "vec_id").withColumn("bucket", F.spark_partition_id()), "buckets")
    anchors = dealt.filter(is_anchor).drop("bucket").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    in_blocks = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("bucket", "block")
    used = dealt.agg(F.collect_set("bucket")).first()[0]

    def in_buckets(anchors: DataFrame):
        return anchors.withColumn("bucket", F.explode(F.lit(sorted(used)) if used else F.array().cast("array<int>"))).groupBy("bucket", "block")

    def first(found: DataFrame, group: list[str], score: str, partner: str, n: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(score), partner)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)

    best_rows = in_blocks.cogroup(in_buckets(anchors)).applyInArrow(_block_positives, "anchor_id long, positive_id long, positive_score long")
    positives = (first(best_rows, ["anchor_id"], "positive_score", "positive_id", POSITIVES).filter("positive_score >= 0").groupBy("anchor_id")
                 .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    paired = materialize(anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    near = in_blocks.cogroup(in_buckets(paired)).applyInArrow(
        _block_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (first(near, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
