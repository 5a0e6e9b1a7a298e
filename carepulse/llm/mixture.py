"""Mixing sources to target weights by weighted fair queueing.

Sources are flows that share a budget of words.  Each source plays its
documents in a shuffled order, up to ``MAX_REPEATS`` times over.  A document
finishes at the virtual time (words its source has played so far) / (weight of
the source); serving all documents by finish time until the budget is spent
gives each source its weighted share, and sources that run dry leave the rest
to the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.tables import ROW_KEY, keep_rows, read_corpus, with_row_key
from carepulse.llm.words import count_words
from carepulse.session import materialize

MAX_REPEATS = 3
SHUFFLE_BUCKETS = 1024
TIME_BUCKETS = 4096


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("doc_id", "source", *ROW_KEY)}
                                         | {"size": pa.array(count_words(batch.column("text")), pa.int64())})


def _running_sum(df: DataFrame, value: str, groups: list[str], bucket: str, order: list) -> DataFrame:
    """``before``: the sum of ``value`` over the rows of a group that come earlier.

    Buckets follow the order, so one window runs over bucket totals and another
    inside each bucket; no task sees a whole group.
    """
    spent = F.coalesce(F.sum("total").over(
        Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = (df.groupBy(*groups, bucket).agg(F.sum(value).alias("total"))
              .select(*[F.col(c).alias(f"_{c}") for c in (*groups, bucket)], spent.alias("_spent")))
    same = F.lit(True)
    for c in (*groups, bucket):
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    inside = F.coalesce(F.sum(value).over(
        Window.partitionBy(*groups, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (df.withColumn("_inside", inside).join(totals, same)
            .withColumn("before", F.col("_inside") + F.col("_spent"))
            .drop("_inside", "_spent", *[f"_{c}" for c in (*groups, bucket)]))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Weight, size and target of every source.

    Sources in code point order, null last, weigh 1, 2, 3, repeating.  Targets
    share all words by weight; none exceeds ``MAX_REPEATS`` times its source's
    size, and what is cut off goes to the others by weight.  With sources
    ordered by size per weight, the first k are cut, so one running sum finds
    the virtual time at which the budget is spent.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    dry_first = Window.orderBy(F.col("source_size") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    earlier = dry_first.rowsBetween(Window.unboundedPreceding, -1)
    onwards = dry_first.rowsBetween(0, Window.unboundedFollowing)
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
              .withColumn("budget", F.sum("source_size").over(Window.partitionBy()))
              .withColumn("level", (F.col("budget") - MAX_REPEATS * F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
                          / F.sum("weight").over(onwards)))
    # The budget is spent at the first level, in that order, that its source can still fill.
    fills = F.col("level") * F.col("weight") <= MAX_REPEATS * F.col("source_size")
    place = F.struct(F.col("source_size") / F.col("weight"), "weight", F.col("source").isNull(), "source", "level")
    end = F.min(F.when(fills, place)).over(Window.partitionBy())["level"]
    return ranked.withColumn("end_time", end).select(
        "source", "source_size", "weight", "budget",
        F.least(F.col("end_time") * F.col("weight"), (MAX_REPEATS * F.col("source_size")).cast("double")).alias("target"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often the mix plays each document.

    Returns a row per document: ``doc_id``, ``size`` in words, ``source_size``,
    ``target`` of its source, ``taken`` words (whole plays, 0 to ``MAX_REPEATS``)
    and the row key.  The shuffle is a hash of the id and the size, so reruns
    agree; rows that tie in both are alike for the mix.  Null texts have size 0
    and are never taken; null sources form a source of their own.
    """
    sizes = materialize(with_row_key(docs, "doc_id", "source", "text").mapInArrow(
        _sizes, "doc_id long, source string, row_file string, row_index long, size long"), "sizes")
    targets = source_targets(sizes)
    shuffled = (sizes.withColumn("draw", F.xxhash64("doc_id", "size"))
                .withColumn("bucket", F.shiftrightunsigned("draw", 54).cast("int")))
    queued = _running_sum(shuffled, "size", ["source"], "bucket",
                          ["draw", "doc_id", *ROW_KEY])
    named = targets.withColumnRenamed("source", "_source")
    flows = materialize(queued.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "queue")
    plays = (flows.withColumn("play", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
             .withColumn("finish", (F.col("play") * F.col("source_size") + F.col("before") + F.col("size")) / F.col("weight"))
             .filter("size > 0")
             .withColumn("slot", F.floor(F.col("finish") * TIME_BUCKETS / F.greatest(F.col("budget"), F.lit(1)))))
    served = (_running_sum(plays, "size", [], "slot", ["finish", "weight", "source", "doc_id", "play", *ROW_KEY])
              .withColumnRenamed("before", "served").filter(F.col("served") < F.col("budget")))
    played = served.groupBy(*ROW_KEY).agg(F.sum("size").alias("taken"))
    queue = materialize(flows.join(played, ROW_KEY, "left").withColumn("taken", F.coalesce("taken", F.lit(0))), "queue")
    extra = _last_fits(queue).select(*ROW_KEY, F.lit(1).alias("again"))
    return (queue.join(extra, ROW_KEY, "left")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("taken") + F.coalesce(F.col("again") * F.col("size"), F.lit(0))).alias("taken"), *ROW_KEY))


def _last_fits(queue: DataFrame) -> DataFrame:
    """For each source, the largest document that fits into what its target has left.

    A long document that would finish after the end isn't played; this gives its
    place to another one.
    """
    left = (queue.groupBy("source").agg((F.first("target") - F.sum("taken")).alias("left"))
            .withColumnRenamed("source", "_source"))
    fits = (F.col("size") > 0) & (F.col("size") <= F.col("left")) & (F.col("taken") < MAX_REPEATS * F.col("size"))
    return (queue.join(left, F.col("source").eqNullSafe(F.col("_source"))).filter(fits)
            .groupBy("source").agg(F.max(F.struct("size", "draw", "doc_id", *ROW_KEY)).alias("fit"))
            .select("fit.*"))


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """The mix of the whole document table."""
    return mix_sources(read_corpus(spark, base)).drop(*ROW_KEY)


def mix_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pipeline stage: the mixed corpus, a row for every play of a document."""
    plays = (mix_sources(docs).filter("taken > 0")
             .select(*ROW_KEY, F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int")))))
    return keep_rows(docs, plays)
