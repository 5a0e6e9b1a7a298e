"""Connected components of a link table that may hold very large groups."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.session import materialize

# Up to this number of links (a few MB), one task finds the components at once.
FEW_LINKS = 1 << 18


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest id that each linked id is connected with."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    schema = None
    for batch in batches:
        schema = batch.schema.field("a").type
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    if parent:
        ids = list(parent)
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, schema), "label": pa.array([root(x) for x in ids], schema)})


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id of its component, for every linked id.

    ``links`` has columns ``a`` and ``b`` of one type, numbers or text.
    Alternates two steps that keep components intact: each id links its larger
    neighbours, then its smaller ones, to its smallest neighbour.  The number of
    rounds grows with the logarithm of the longest path; a round keeps at most
    one row per link and never gathers a component in one task.  ``FEW_LINKS``
    links or less need no rounds.  An id that is only linked to itself has no row.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "edges")
    if edges.count() <= FEW_LINKS:
        kind = edges.schema["a"].dataType.simpleString()
        return materialize(edges.coalesce(1).mapInArrow(_roots, f"id {kind}, label {kind}"), "components")
    while True:
        around = _both_ways(edges)
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (around.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a != b").distinct())
        large = materialize(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = materialize(joined.select("a", F.col("m").alias("b"))
                            .union(joined.select(F.col("b").alias("a"), F.col("m").alias("b"))).filter("a != b").distinct(), "edges")
        # Done when every id points at a root that points at nothing.
        if small.join(small.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and \
                small.groupBy("a").count().filter("count > 1").isEmpty():
            roots = small.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct()
            return small.select(F.col("a").alias("id"), F.col("b").alias("label")).union(roots)
        edges = small
