"""How the filters of a corpus clean-up interact.

A document that several filters would reject counts for the one that runs
first.  The audit shows for every order of the filters, and each step of it,
what the step removes, what it would have removed had it come earlier, and what
only it can find.

Each text is read once and becomes a mask with a bit for every filter that it
fails; all orders are worked out from the number of documents per mask.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tables import read_corpus
from carepulse.llm.text_tries import TRIE_BYTES, repeated_texts

# Too short, repetitive, shouting, with odd symbols, and equal to an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))


def failed_filters(text: str) -> int:
    """A bit for each of the filters A to D that ``text`` fails."""
    data = text.encode()
    words = data.split()
    failed = (len(words) < LEAST_WORDS,
              100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
              100 * (len(data) - len(data.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(text),
              len(data.translate(None, SYMBOLS)) < len(data))
    return sum(bit << k for k, bit in enumerate(failed))


def document_masks(docs: DataFrame, limit: int = TRIE_BYTES) -> DataFrame:
    """``doc_id``, ``part`` (the source, empty for null), ``mask`` and ``copies`` (rows that are alike) of all documents."""
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    repeats = F.when(F.col("repeated"), 1 << FILTERS.index("E")).otherwise(0)
    return repeated_texts(rows, failed_filters, limit).select("doc_id", "part", F.col("mask").bitwiseOR(repeats).alias("mask"), "copies")


def order_steps() -> list[tuple[str, int, int, int]]:
    """(order, step, bit of the step's filter, bits of the filters before it) for every order of the filters."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[k] for k in order)
        steps += [(name, i + 1, 1 << k, sum(1 << e for e in order[:i])) for i, k in enumerate(order)]
    return steps


def audit_filters(docs: DataFrame, labels: DataFrame, limit: int = TRIE_BYTES) -> DataFrame:
    """What each step of each filter order does, per source.

    Returns a row per ``part``, ``filter_order`` and ``step``, zeros included:
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter, but removed before), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` among the removed by label, and ``shapley``,
    what the filter removes over all orders.  Documents without a label count as
    neither good nor toxic; several labels of an id count as one.  An empty table
    gives an empty result.
    """
    rated = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = (document_masks(docs, limit).join(rated, "doc_id", "left").groupBy("part", "mask")
              .agg(F.sum("copies").alias("n"), *[F.coalesce(F.sum(F.col("copies") * F.col(c)), F.lit(0)).alias(c) for c in ("good", "toxic")]))
    steps = ", ".join(f"('{order}', {step}, {own}, {before})" for order, step, own, before in order_steps())
    fails = F.col("mask").bitwiseAND(F.col("own")) != 0
    alive = F.col("mask").bitwiseAND(F.col("before")) == 0
    orders = len(order_steps()) // len(FILTERS)

    def total(of, where, name):
        return F.sum(F.when(where, F.col(of)).otherwise(0)).alias(name)

    # A filter is the first of the m that a document fails in one of m orders.
    share = F.when(fails, F.col("n") * (F.lit(orders) / F.bit_count("mask")).cast("long")).otherwise(0)
    return (counts.select("*", F.expr(f"inline(array({steps})) AS (filter_order, step, own, before)")).groupBy("part", "filter_order", "step")
            .agg(total("n", alive & ~fails, "kept"), total("n", alive & fails, "removed"), total("n", ~alive & fails, "redundant"),
                 total("n", F.col("mask") == F.col("own"), "unique_fails"), total("good", alive & fails, "good_lost"),
                 total("toxic", alive & fails, "toxic_lost"), F.sum(share).alias("shapley")))


def audit_document_filters(spark: SparkSession, base: str) -> DataFrame:
    """The audit of the whole document table."""
    return audit_filters(read_corpus(spark, base), read_corpus(spark, base, "labels"))
