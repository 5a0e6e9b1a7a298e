"""Equal texts by compressed tries over ranges of text prefixes.

Each task first inserts its own texts into a trie, whose terminals hold the
smallest document id, so that only one row of every text it holds goes on.
These rows are ranged by a prefix of the text.  Prefixes adapt: where texts that
start alike add up to more than ``TRIE_BYTES``, a longer prefix tells them apart.
Texts with one prefix meet in one trie, and its terminals show which documents
repeat the text of a smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.session import materialize

TRIE_BYTES = 32 << 20
TRIE_ROWS = 1 << 16
PREFIX_CHARS = (16, 256, 4096, 65536)

FOUND = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("mask", pa.int32()), ("repeated", pa.bool_()), ("copies", pa.int64())])
OWN = FOUND.append(pa.field("text", pa.string()))


class Node:
    """``label`` leads here from the parent; ``low`` is the smallest id of the text that ends here."""

    __slots__ = ("label", "children", "low")

    def __init__(self, label: bytes):
        self.label, self.children, self.low = label, {}, None


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` stand in ``text`` from ``at`` on."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if text.startswith(label[low:middle], at + low) else (low, middle - 1)
    return low


class TextTrie:
    """Compressed trie of whole texts."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, text: bytes, doc_id: int) -> Node:
        """The node at which ``text`` ends, with ``doc_id`` counted in."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
            elif not text.startswith(child.label, at):
                shared = _shared(child.label, text, at)
                upper = node.children[text[at]] = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                child = upper
            at += len(child.label)
            node = child
        node.low = doc_id if node.low is None else min(node.low, doc_id)
        return node


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _rows(batch: pa.RecordBatch, names: list[str]) -> Iterator[tuple]:
    for i in range(0, batch.num_rows, 256):
        piece = batch.slice(i, 256)
        yield from zip(*[piece.column(c).to_pylist() for c in names], strict=True)


def _own_tries(describe: Callable[[str], int], limit: int):
    """One trie after another over a task's own texts.

    The text stays only on rows that another task may hold for a smaller id.
    """
    def traversed(waiting: list[tuple]) -> pa.RecordBatch:
        settled, lowest = [], {}
        for doc_id, part, text, mask, node in waiting:
            if node is None or doc_id > node.low:
                settled.append((doc_id, part, mask, node is not None, 1, None))
            elif (id(node), part) in lowest:
                lowest[id(node), part][4] += 1
            else:
                lowest[id(node), part] = [doc_id, part, mask, False, 1, text]
        return _batch([*settled, *map(tuple, lowest.values())], OWN)

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, waiting, held = TextTrie(), [], 0
        for batch in batches:
            for doc_id, part, text in _rows(batch, ["doc_id", "part", "text"]):
                text = text or ""
                node = None if doc_id is None else trie.insert(text.encode(), doc_id)
                waiting.append((doc_id, part, text, describe(text), node))
                held += len(text)
                if held >= limit or len(waiting) >= TRIE_ROWS:
                    yield traversed(waiting)
                    trie, waiting, held = TextTrie(), [], 0
        yield traversed(waiting)
    return insert


def _shared_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A trie for each prefix, from rows sorted by it."""
    trie, waiting, prefix = TextTrie(), [], None

    def traversed(waiting: list[tuple]) -> Iterator[tuple]:
        return ((doc_id, part, mask, doc_id > node.low, copies) for doc_id, part, mask, copies, node in waiting)

    for batch in batches:
        done = []
        for own, doc_id, part, mask, copies, text in _rows(batch, ["prefix", "doc_id", "part", "mask", "copies", "text"]):
            if own != prefix:
                done += traversed(waiting)
                trie, waiting, prefix = TextTrie(), [], own
            waiting.append((doc_id, part, mask, copies, trie.insert(text.encode(), doc_id)))
        yield _batch(done, FOUND)
    yield _batch([*traversed(waiting)], FOUND)


def with_prefix(texts: DataFrame, limit: int) -> DataFrame:
    """``texts`` with ``prefix``, a hash of the shortest prefix whose texts fit one trie.

    Prefixes that need a longer one are at most total size / ``limit`` rows for each length.
    """
    at = [F.xxhash64(F.substring("text", 1, n)) for n in PREFIX_CHARS]
    crowded, kept = texts.select("text"), texts.withColumn("prefix", at[0])
    for depth, prefix in enumerate(at):
        sizes = crowded.groupBy(prefix.alias("prefix")).agg(F.sum(F.octet_length("text")).alias("size"))
        large = materialize(sizes.filter(F.col("size") > limit).select("prefix"), "prefixes")
        if large.isEmpty():
            break
        longer = at[depth + 1] if depth + 1 < len(at) else F.xxhash64("text")
        marked = large.withColumn("crowded", F.lit(True))
        kept = kept.join(marked, "prefix", "left").withColumn("prefix", F.when(F.col("crowded"), longer).otherwise(F.col("prefix"))).drop("crowded")
        crowded = crowded.withColumn("prefix", prefix).join(large, "prefix", "left_semi").select("text")
    return kept


def repeated_texts(docs: DataFrame, describe: Callable[[str], int], limit: int = TRIE_BYTES) -> DataFrame:
    """Which documents repeat the text of a smaller id.

    ``docs`` has ``doc_id``, ``part`` and ``text``.  Returns ``doc_id``, ``part``,
    ``mask`` (what ``describe`` makes of the text), ``repeated`` and ``copies``,
    how many rows that are alike in all of this a row stands for.  Null texts
    count as empty.  A row without an id neither repeats nor is repeated, and
    rows of one id don't repeat each other.
    """
    schema = "doc_id long, part string, mask int, repeated boolean, copies long"
    own = materialize(docs.select("doc_id", "part", "text").mapInArrow(_own_tries(describe, limit), f"{schema}, text string"), "tries")
    ranged = (with_prefix(own.filter("text IS NOT NULL").drop("repeated"), limit).withColumn("head", F.substring("text", 1, PREFIX_CHARS[0]))
              .repartitionByRange("head", "prefix").sortWithinPartitions("head", "prefix").drop("head"))
    return own.filter("text IS NULL").drop("text").union(ranged.mapInArrow(_shared_tries, schema))
