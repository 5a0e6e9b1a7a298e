"""Exact de-duplication with mergeable counting quotient filters.

Every document gets a 64-bit fingerprint of its case-folded text.  Each
partition counts its fingerprints in a counting quotient filter: the high bits
(the quotient) name a run, and a run stores the sorted low bits (remainders)
with their counts.  Filters merge without loss by merging the sorted remainders
of equal runs.  A merged count above one means that another document may hold
the same text; only those documents go on to the byte comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.tables import ROW_KEY, as_files, keep_rows, read_corpus, with_row_key
from carepulse.llm.words import LOWER
from carepulse.session import materialize

QUOTIENT_BITS = 12
FLUSH_ROWS = 1 << 20
SALTS = 16
_REMAINDER_BITS = np.uint64(64 - QUOTIENT_BITS)


def _folded(batches: Iterator[pa.RecordBatch]):
    """Parts of the batches with their folded texts and SHA-256 digests."""
    for batch in batches:
        for i in range(0, batch.num_rows, 512):
            part = batch.slice(i, 512)
            texts = [(t or "").encode().translate(LOWER) for t in part.column("text").to_pylist()]
            yield part, texts, [hashlib.sha256(t) for t in texts]


def _prints(digests) -> pa.Array:
    return pa.array(np.frombuffer(b"".join(d.digest()[:8] for d in digests), "<i8"))


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, _, digests in _folded(batches):
        yield pa.RecordBatch.from_pydict(
            {c: part.column(c) for c in ("doc_id", *ROW_KEY)}
            | {"fingerprint": _prints(digests), "text_sha256": pa.array([d.hexdigest() for d in digests])})


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts, digests in _folded(batches):
        yield pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"), "fingerprint": _prints(digests), "folded": pa.array(texts, pa.binary()),
            "salt": pa.array(np.arange(len(texts), dtype=np.int32) % SALTS)})


def _filter_runs(prints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Runs of a counting quotient filter from sorted distinct fingerprints."""
    quotients, first = np.unique(prints >> _REMAINDER_BITS, return_index=True)
    remainders = prints & ((np.uint64(1) << _REMAINDER_BITS) - np.uint64(1))
    cut = first[1:]
    return pa.RecordBatch.from_pydict({
        "quotient": pa.array(quotients.astype(np.int32)),
        "remainders": pa.array([r.tobytes() for r in np.split(remainders, cut)], pa.binary()),
        "counts": pa.array([c.tobytes() for c in np.split(counts.astype(np.int64), cut)], pa.binary())})


def _partition_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64))
        rows += batch.num_rows
        if rows >= FLUSH_ROWS:
            yield _filter_runs(*np.unique(np.concatenate(held), return_counts=True))
            held, rows = [], 0
    if rows:
        yield _filter_runs(*np.unique(np.concatenate(held), return_counts=True))


def _merge_runs(runs: pa.Table) -> pa.Table:
    """Merge one run of all filters; return the fingerprints counted more than once."""
    quotient = np.uint64(runs.column("quotient")[0].as_py())
    remainders = np.concatenate([np.frombuffer(r, np.uint64) for r in runs.column("remainders").to_pylist()])
    counts = np.concatenate([np.frombuffer(c, np.int64) for c in runs.column("counts").to_pylist()])
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]])
    repeated = np.add.reduceat(counts, first) > 1
    prints = (quotient << _REMAINDER_BITS) | remainders[first][repeated]
    return pa.table({"fingerprint": pa.array(prints.view(np.int64))})


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """The fingerprints that occur more than once in column ``fingerprint``."""
    runs = prints.select("fingerprint").mapInArrow(_partition_filter, "quotient int, remainders binary, counts binary")
    return runs.groupBy("quotient").applyInArrow(_merge_runs, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal apart from the case of A to Z.

    Returns a row per document: ``doc_id``, ``keep_id`` (the largest id of its
    group), ``group_size``, ``kept``, ``text_sha256`` of the folded text and the
    row key.  Exactly one row of a group is kept, also where ids repeat.  Null
    and empty texts are equal; a null id never wins over another id, and a group
    of null ids has a null ``keep_id``.  An empty table gives an empty result.
    """
    rows = materialize(with_row_key(docs, "doc_id", "text").mapInArrow(
        _fingerprint_rows, "doc_id long, row_file string, row_index long, fingerprint long, text_sha256 string"),
        "fingerprints")
    # Copies of one text are dealt over SALTS tasks, and each task reduces them
    # to one row before the texts meet.
    repeated = repeated_fingerprints(rows).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    candidates = docs.select("doc_id", "text").mapInArrow(
        _text_rows, "doc_id long, fingerprint long, folded binary, salt int")
    groups = (candidates.join(repeated, ["fingerprint", "salt"], "left_semi")
              .groupBy("folded").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .filter("group_size > 1")
              .select(F.sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size"))
    # Rows are numbered before the join, while they are dealt by text and id and not by text alone.
    same_id = Window.partitionBy("text_sha256", "doc_id").orderBy(*ROW_KEY)
    found = rows.withColumn("copy", F.row_number().over(same_id)).join(groups, "text_sha256", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                         "text_sha256", "copy", *ROW_KEY)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256", *ROW_KEY))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of every group of equal texts, with all columns of ``docs``."""
    docs = as_files(docs)
    return keep_rows(docs, exact_duplicates(docs).filter("kept"))


def exact_dedup_documents(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate report of the whole document table."""
    return exact_duplicates(read_corpus(spark, base)).drop(*ROW_KEY)


def drop_duplicates_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pipeline stage: keep one document of every group of equal texts."""
    return drop_exact_duplicates(docs)
