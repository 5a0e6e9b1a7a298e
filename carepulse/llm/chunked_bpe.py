"""Byte-level BPE over overlapping chunks.

A long text is cut into chunks that overlap, and the chunks are dealt out over
the cluster.  Each is split into pre-tokens as if a pre-token started where the
chunk starts.  That may be wrong, but how a text splits depends only on what
follows: once two neighbours share a boundary in their overlap they agree from
there on.  The text is stitched at these places, and the pieces are encoded.
Texts of one chunk need no stitching and never leave their task.

Ranks come from a ``.tiktoken`` file: a line per token with its bytes in base64
and its rank, which is also its id.  Letters and digits are those of the Unicode
version that the ``regex`` package follows.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.bpe import text_parts
from carepulse.llm.tables import ROW_KEY, as_files, keep_rows, read_corpus, with_row_key
from carepulse.session import materialize

RANKS = "byte_bpe_multi_50k.tiktoken"
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CHUNK_CHARS = 1 << 14
OVERLAP_CHARS = 1 << 9
KEPT_PIECES = 400_000
KEPT_PIECE_CHARS = 40

_KEYS = "doc_id long, row_file string, row_index long"


class PieceIds(dict):
    """Packed ids (little-endian, 32 bits) of every pre-token, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        # A pattern that takes any text as one piece: texts are split before.
        self.encoding = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(piece), "<u4").tobytes()
        if len(piece) <= KEPT_PIECE_CHARS:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """Content of a rank file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def tables_for(rank_file: bytes) -> tuple[PieceIds, dict[int, bytes]]:
    """Ids of pieces and bytes of ids, once for each Python worker."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return PieceIds(ranks), {rank: token for token, rank in ranks.items()}


def piece_ends(text: str) -> np.ndarray:
    """Where each pre-token of ``text`` ends."""
    return np.cumsum([len(p) for p in PRE_TOKEN.findall(text)], dtype=np.int64)


def resynchronised(text: str, next_start: int) -> int | None:
    """First boundary that ``text`` and its rest from ``next_start`` on have in common.

    The last pre-token of a chunk may go on behind it and doesn't count.  How
    white space splits depends on what follows, so a text is never cut behind it.
    """
    ends = piece_ends(text)
    ours = ends[(ends >= next_start) & (ends < len(text))]
    theirs = np.r_[0, piece_ends(text[next_start:])] + next_start
    return next((at for at in np.intersect1d(ours, theirs).tolist() if not text[at - 1].isspace()), None)


def _cut(chunk: int, overlap: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_parts(batch.column("text")):
                starts = [(first + i, k, t) for i, t in enumerate(texts) for k in range(-(-len(t) // chunk))]
                rows = batch.take(pa.array([i for i, _, _ in starts], pa.int64()))
                yield pa.RecordBatch.from_pydict({c: rows.column(c) for c in ("doc_id", *ROW_KEY)} | {
                    "chunk": pa.array([k for _, k, _ in starts], pa.int32()),
                    "last": pa.array([(k + 1) * chunk >= len(t) for _, k, t in starts], pa.bool_()),
                    "text": pa.array([t[k * chunk:(k + 1) * chunk + overlap] for _, k, t in starts], pa.string())})
    return cut


def _pre_tokenise(chunk: int):
    """Adds ``stop``, where the next chunk takes over (null if nowhere)."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stops = [len(text) if last else resynchronised(text, chunk)
                     for text, last in zip(batch.column("text").to_pylist(), batch.column("last").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names} | {"stop": pa.array(stops, pa.int32())})
    return split


def _encoded(rank_file):
    """Packed ids of whole texts, or of stitched chunks, which split as they do in their text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = tables_for(rank_file.value)[0].__getitem__
        for batch in batches:
            for first, texts in text_parts(batch.column("text")):
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_pydict({c: part.column(c) for c in ("doc_id", *ROW_KEY, "chunk")} | {
                    "ids": pa.array([b"".join(map(ids_of, PRE_TOKEN.findall(text))) for text in texts], pa.binary())})
    return encode


def encode_chunks(docs: DataFrame, rank_file: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
                  ) -> tuple[DataFrame, DataFrame]:
    """Token ids of all texts: a table of undivided texts and one of chunks.

    Both hold ``doc_id``, the row key, ``chunk`` and ``ids``, packed as
    little-endian 32-bit integers; the ids of a text's chunks in order are those
    of the text.  Null and empty texts have no ids.  A text with a pre-token
    longer than the overlap, which hides where two chunks meet, stays undivided.
    """
    if not 0 < overlap < chunk:
        raise ValueError("the overlap must be shorter than a chunk")
    docs = as_files(docs)
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)
    long = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    chunks = materialize(
        with_row_key(docs.filter(long), "doc_id", "text")
        .mapInArrow(_cut(chunk, overlap), f"{_KEYS}, chunk int, last boolean, text string")
        .repartition(*ROW_KEY, "chunk")
        .mapInArrow(_pre_tokenise(chunk), f"{_KEYS}, chunk int, last boolean, text string, stop int"), "chunks")
    unstitched = materialize(chunks.filter("stop IS NULL").select(*ROW_KEY).distinct(), "unstitched")
    starts = chunks.select(*ROW_KEY, (F.col("chunk") + 1).alias("chunk"), (F.col("stop") - chunk).alias("start"))
    stitched = (chunks.join(unstitched, ROW_KEY, "left_anti").join(starts, [*ROW_KEY, "chunk"], "left")
                .withColumn("start", F.coalesce("start", F.lit(0)))
                .select("doc_id", *ROW_KEY, "chunk", F.substr("text", F.col("start") + 1, F.col("stop") - F.col("start")).alias("text")))
    schema = f"{_KEYS}, chunk int, ids binary"
    whole = [with_row_key(docs.filter(~long), "doc_id", "text")]
    if not unstitched.isEmpty():
        whole.append(with_row_key(keep_rows(docs, unstitched), "doc_id", "text"))
    undivided = whole[0] if len(whole) == 1 else whole[0].union(whole[1])
    return undivided.withColumn("chunk", F.lit(0)).mapInArrow(_encoded(ranks), schema), stitched.mapInArrow(_encoded(ranks), schema)


def _digests(rank_file):
    """Decodes and digests texts whose chunks follow one another."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = tables_for(rank_file.value)[1].__getitem__
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        open_text, key = None, None

        def closed(rows: list) -> pa.RecordBatch:
            columns = zip(*[(d, n, a.hexdigest(), b.hexdigest()) for d, n, a, b in rows], strict=True) if rows else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            done = []
            for doc_id, file, index, ids in zip(*[batch.column(c).to_pylist() for c in ("doc_id", *ROW_KEY, "ids")], strict=True):
                if key != (file, index):
                    if open_text:
                        done.append(open_text)
                    open_text, key = [doc_id, 0, hashlib.sha256(), hashlib.sha256()], (file, index)
                open_text[1] += len(ids) // 4
                open_text[2].update(ids)
                open_text[3].update(b"".join(map(token_of, np.frombuffer(ids, "<u4").tolist())))
            yield closed(done)
        if open_text:
            yield closed([open_text])
    return digest


def chunked_token_digests(docs: DataFrame, rank_file: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Encode every text, decode the ids again, and digest both.

    A row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` of the packed
    ids and ``decoded_sha256`` of the decoded bytes.  Repeated rows and null ids
    stay as they are; an empty table gives an empty result.
    """
    undivided, stitched = encode_chunks(docs, rank_file, chunk, overlap)
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)
    in_order = stitched.repartition(*ROW_KEY).sortWithinPartitions(*ROW_KEY, "chunk")
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return undivided.mapInArrow(_digests(ranks), schema).union(in_order.mapInArrow(_digests(ranks), schema))


def encode_documents_in_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of the whole document table."""
    return chunked_token_digests(read_corpus(spark, base), read_ranks())
