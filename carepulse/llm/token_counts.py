"""Token counts of the documents in flat token files without an index.

A token file is nothing but token ids of a fixed width, each document followed
by an end-of-document id.  Files are read in blocks; a vectorised search finds
the end ids of a block, and a prefix scan over the blocks of a file tells where
a document that crosses block borders began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import materialize

BLOCK_TOKENS = 1 << 22


def _scan_blocks(end_id: int, width: int):
    """Ends of documents in each block of (path, block, first byte, bytes)."""
    kind = np.dtype(f"<u{width}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    tokens = np.frombuffer(file.read_at(row["bytes"], row["first"]), kind)
                if len(tokens) * width != row["bytes"]:
                    raise ValueError(f"{row['path']} ended {row['bytes'] - len(tokens) * width} bytes early")
                ends = np.flatnonzero(tokens == end_id) + row["first"] // width
                size = len(ends)
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([row["path"]] * size, pa.string()), "block": pa.array(np.full(size, row["block"], np.int64)),
                    "place": pa.array(np.arange(size)), "end": pa.array(ends),
                    "previous": pa.array(np.r_[-1, ends[:-1]][:size], mask=np.arange(size) == 0)})
    return scan


def count_document_tokens(files: DataFrame, end_id: int, width: int = 2) -> DataFrame:
    """A row for every document of the token files ``files`` (columns ``path`` and ``length``).

    ``position`` numbers the documents of a file from 0; ``first_token`` and
    ``n_tokens`` give its place and length without the end id.  ``ended`` is
    false for tokens after the last end id.  Empty documents count; empty files
    have none.  A length that is no multiple of ``width`` bytes is an error.
    """
    block_bytes = BLOCK_TOKENS * width
    whole = F.when(F.col("length") % width == 0, F.col("length")).otherwise(
        F.raise_error(F.concat(F.col("path"), F.lit(" is no whole number of tokens"))).cast("long"))
    files = files.select("path", whole.alias("length")).filter("length > 0")
    blocks = (files.select("path", "length", F.explode(F.sequence(F.lit(0), F.ceil(F.col("length") / block_bytes) - 1)).alias("block"))
              .withColumn("first", F.col("block") * block_bytes)
              .withColumn("bytes", F.least(F.lit(block_bytes), F.col("length") - F.col("first")))
              .select("path", "block", "first", "bytes").repartition("path", "block"))
    ends = materialize(blocks.mapInArrow(_scan_blocks(end_id, width), "path string, block long, place long, end long, previous long"), "ends")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    found = ends.groupBy("path", "block").agg(F.count("*").alias("found"), F.max("end").alias("last"))
    carried = found.select("path", "block", F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("before"),
                           F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("carried"))
    documents = ends.join(carried, ["path", "block"]).withColumn("first_token", F.coalesce("previous", "carried") + 1).select(
        "path", (F.col("before") + F.col("place")).alias("position"), "first_token",
        (F.col("end") - F.col("first_token")).alias("n_tokens"), F.lit(True).alias("ended"))
    last = found.groupBy("path").agg(F.sum("found").alias("found"), F.max("last").alias("last"))
    rest = (files.join(last, "path", "left").withColumn("first_token", F.coalesce(F.col("last") + 1, F.lit(0)))
            .withColumn("n_tokens", (F.col("length") / width).cast("long") - F.col("first_token")).filter("n_tokens > 0")
            .select("path", F.coalesce("found", F.lit(0)).alias("position"), "first_token", "n_tokens", F.lit(False).alias("ended")))
    return documents.union(rest)
