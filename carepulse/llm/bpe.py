"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct words of a batch are laid out in one array of symbols.  An index
maps the rank of every adjacent pair to all its positions; ranks are applied in
ascending order, each to all of its positions at once, and only the lists of
the neighbouring pairs are updated.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from carepulse.llm.tables import read_corpus

VOCABULARY = "byte_bpe_50k.json"
CACHE_WORDS = 300_000
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, spec_text: str):
        spec = json.loads(spec_text)
        letters = _byte_letters()
        vocab = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        self.pair_order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_order]
        self.left = np.array([vocab[a] for a, _ in merges])
        self.right = np.array([vocab[b] for _, b in merges])
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.cache: dict[str, tuple[int, ...]] = {}

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 where the vocabulary has none."""
        keys = (a << 32) | b
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.pair_order[at], -1)

    def merge_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Token ids of each word, all words merged together."""
        if not words:
            return []
        encoded = [w.encode() for w in words]
        ends = np.cumsum([len(w) for w in encoded])
        symbols = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        n = len(symbols)
        following = np.arange(1, n + 1)
        following[ends - 1] = n
        before = np.arange(-1, n - 1)
        before[0] = -1
        before[ends[:-1]] = -1
        symbols = np.append(symbols, -1)
        alive = np.ones(n, bool)
        merged_now = np.zeros(n, bool)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            positions = positions[following[positions] < n]
            ranks = self._ranks(symbols[positions], symbols[following[positions]])
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            if len(ranks) == 0:
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, group in zip(ranks[np.r_[0, cuts]].tolist(), np.split(positions, cuts), strict=True):
                if rank in index:
                    index[rank].append(group)
                else:
                    index[rank] = [group]
                    heapq.heappush(active, rank)

        add(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            left, right = self.left[rank], self.right[rank]
            at = at[alive[at] & (symbols[at] == left)]
            at = at[symbols[following[at]] == right]
            if left == right and len(at) > 1:
                at = self._leftmost(np.sort(at), following)
            if len(at) == 0:
                continue
            gone = following[at]
            symbols[at] = self.merged[rank]
            alive[gone] = False
            after = following[gone]
            following[at] = after
            inner = after < n
            before[after[inner]] = at[inner]
            # Both neighbouring pairs changed; a position that is in ``at`` itself is added once.
            merged_now[at] = True
            previous = before[at]
            previous = previous[previous >= 0]
            add(np.concatenate([at, previous[~merged_now[previous]]]))
            merged_now[at] = False
        kept = np.flatnonzero(alive)
        ids = symbols[kept].tolist()
        cuts = np.searchsorted(kept, ends).tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *cuts], cuts, strict=False)]

    @staticmethod
    def _leftmost(at: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Of overlapping pairs of one repeated symbol, every other one from the left."""
        linked = np.r_[False, following[at[:-1]] == at[1:]]
        position = np.arange(len(at))
        run_start = np.maximum.accumulate(np.where(linked, 0, position))
        return at[(position - run_start) % 2 == 0]

    def encode_batch(self, texts: list[str], special: bool = True) -> list[list[int]]:
        """The token ids of each text; without ``special`` the names of special tokens are ordinary text."""
        split = []
        for text in texts:
            parts = self.special_split.split(text) if special and self.special_split else [text]
            words: list[str] = []
            for i, part in enumerate(parts):
                words += [part] if i % 2 else SPLIT.findall(part)
            split.append(words)
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        if not self.cache:
            self.cache.update({t: (i,) for t, i in self.special.items()})
        new = list(set().union(*split) - self.cache.keys())
        self.cache.update(zip(new, self.merge_words(new), strict=True))
        return [list(chain.from_iterable(map(self.cache.__getitem__, words))) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of a token sequence; broken UTF-8 gives replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Text of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def codec_for(spec_text: str) -> Codec:
    """One codec for each Python worker."""
    return Codec(spec_text)


def text_parts(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) of parts of about ``limit`` characters; null counts as empty."""
    held, size, first = [], 0, 0
    for i in range(0, len(column), 64):
        for text in column.slice(i, 64).to_pylist():
            held.append(text or "")
            size += len(held[-1])
            if size >= limit:
                yield first, held
                first, held, size = first + len(held), [], 0
    if held:
        yield first, held


def _token_rows(batches: Iterator[pa.RecordBatch], codec: Codec, special: bool = True) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(document ids, row offsets, token ids of all rows) of parts of the batches."""
    for batch in batches:
        for first, texts in text_parts(batch.column("text")):
            lists = codec.encode_batch(texts, special)
            ends = np.cumsum([0, *map(len, lists)])
            yield (batch.column("doc_id").slice(first, len(texts)), ends,
                   np.fromiter(chain.from_iterable(lists), np.int32, ends[-1]))


def encoded_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text.

    Null and empty texts give an empty list; null ids and repeated rows stay as
    they are.  The vocabulary (a few MB, whatever the corpus) is broadcast.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ends, ids in _token_rows(batches, codec_for(spec.value)):
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc_ids, "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def packed_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` as :func:`encoded_documents`, packed as 16-bit little-endian integers.

    This is the layout of flat token files, where a special token ends each
    document, so its name in a text is ordinary text.  Vocabularies of more than
    65,536 tokens are an error.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(spec.value)
        if max(codec.token_bytes) >= 1 << 16:
            raise ValueError("the vocabulary has ids of more than 16 bits")
        for doc_ids, ends, ids in _token_rows(batches, codec, special=False):
            packed = pa.Array.from_buffers(pa.binary(), len(doc_ids), [
                None, pa.py_buffer((2 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u2"))])
            yield pa.RecordBatch.from_pydict({"doc_id": doc_ids, "ids": packed})

    return docs.select("doc_id", "text").mapInArrow(pack, "doc_id long, ids binary")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text, decode the ids again, and digest both.

    ``n_tokens``, ``ids_sha256`` of the decimal ids joined by commas and
    ``decoded_sha256`` of the decoded text.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(spec.value)
        names = {i: str(i) for i in codec.token_bytes}
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            for first, texts in text_parts(batch.column("text")):
                lists = codec.encode_batch(texts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, len(texts)),
                    "n_tokens": pa.array([len(ids) for ids in lists], pa.int64()),
                    "ids_sha256": pa.array([sha(",".join(map(names.__getitem__, ids)).encode()) for ids in lists]),
                    "decoded_sha256": pa.array([sha(codec.decode(ids).encode()) for ids in lists])})

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of the whole document table."""
    return token_digests(read_corpus(spark, base), read_vocabulary())


def encode_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pipeline stage: the token ids of every document."""
    return encoded_documents(docs, read_vocabulary())
