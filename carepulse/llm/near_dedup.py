"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles.  Independent trees branch the
documents by selected minwise tokens: documents that share the chosen token go
to the same node, and large nodes branch again by further tokens.  The nodes
at the ends are compared exhaustively, within one task each: first on the minwise tokens,
then, where these agree often enough, on the full shingle sets.  A node that is
still large is compared in parts that share one member; what these links do not
connect branches again.

Two documents of similarity s share a node of one tree with probability s, so
``TREES`` trees find a pair of similarity 0.8 with probability 1 - 0.2^12.  A
node that is branched again gets ``BRANCHES`` more children each time, so that
the probability stays above 0.9999 however often the pair's nodes are branched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tables import ROW_KEY, as_files, keep_rows, read_corpus, with_row_key
from carepulse.llm.words import mix, text_chunks, word_hashes, word_starts
from carepulse.operators.components import connected_components
from carepulse.session import materialize

SHINGLE_WORDS = 4
PIPELINE_SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
HASHES = 64
TREES = 12
TURNS = (range(1), range(1, TREES))
BRANCHED_ABOVE = 256
SMALL_NODE = 1024
MEMBER_SHINGLES = 1 << 13
BRANCHES = 3
BRANCH_TOKENS = 4
PAIRS_AT_ONCE = 1 << 16
# Four standard deviations below the threshold for a similarity estimated from HASHES tokens.
LEAST_SHARED = int(HASHES * (0.8 - 4 * (0.8 * 0.2 / HASHES) ** 0.5))

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every row, concatenated and sorted by row, and the row offsets.

    A row with fewer than ``width`` words has one shingle, its whole word
    sequence; a row without words has none.
    """
    starts, ends, words_before = word_starts(data, offsets)
    hashes = word_hashes(data, starts, ends)
    counts = np.diff(words_before)
    sizes = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    set_offsets = np.r_[0, np.cumsum(sizes)]
    total = int(set_offsets[-1])
    row = np.repeat(np.arange(len(counts)), sizes)
    first = words_before[:-1][row] + np.arange(total) - set_offsets[row]
    length = np.minimum(counts[row], width)
    padded = np.append(hashes, np.zeros(width, np.uint64))
    shingles = length.astype(np.uint64)
    for k in range(width):
        shingles = np.where(k < length, mix(shingles * np.uint64(0x9E3779B97F4A7C15) + padded[first + k]), shingles)
    order = np.lexsort((shingles, row))
    shingles = shingles[order]
    new = np.ones(total, bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], np.r_[0, np.cumsum(np.bincount(row[new], minlength=len(counts)))]


def _set_ids(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit name for every set; equal sets have equal names."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(sets + np.uint64(1)), dtype=np.uint64)]
    return mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def _signature_rows(width: int):
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                sets, at = shingle_sets(data, offsets, width)
                full = np.diff(at) > 0
                tokens = np.zeros((end - first, HASHES), np.int32)
                if len(sets):
                    for k, multiplier in enumerate(_MULTIPLIERS):
                        least = np.minimum.reduceat(sets * multiplier, at[:-1][full])
                        tokens[full, k] = (mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_pydict(
                    {c: part.column(c) for c in ("doc_id", *ROW_KEY)} | {
                        "n_shingles": pa.array(np.diff(at), pa.int64()),
                        "set_id": pa.array(_set_ids(sets, at), pa.int64(), mask=~full),
                        "tokens": pa.FixedSizeListArray.from_arrays(pa.array(tokens.ravel()), HASHES).cast(pa.list_(pa.int32()))})
    return signatures


def _set_rows(width: int):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                sets, at = shingle_sets(data, offsets, width)
                yield pa.RecordBatch.from_pydict({
                    "set_id": pa.array(_set_ids(sets, at), pa.int64()),
                    "shingles": pa.array([sets[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())})
    return sets_of


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold every row of their blocks, from batches sorted by ``block``."""
    held = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            blocks = rows["block"].to_numpy()
            last = int(np.searchsorted(blocks, blocks[-1]))
            if last:
                yield rows.slice(0, last).combine_chunks()
            held = rows.slice(last)
    if held is not None:
        yield held.combine_chunks()


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of each block whose minwise tokens agree with another member's often enough.

    A pair that an earlier tree compares already, in a node that was not
    branched, is left to that tree.
    """
    trees = np.arange(TREES)
    for rows in _whole_blocks(batches):
        n = rows.num_rows
        block, label, size, tree = (rows[c].to_numpy() for c in ("block", "label", "n_shingles", "tree"))
        tokens = rows["tokens"].combine_chunks().flatten().to_numpy().reshape(n, HASHES)
        compared = ((rows["branched"].to_numpy()[:, None] >> trees) & 1 == 0) & (trees < tree[:, None])
        later = np.searchsorted(block, block, "right") - np.arange(n) - 1
        before = np.r_[0, np.cumsum(later)]
        alike = np.zeros(n, bool)
        first = 0
        while first < n:
            end = max(first + 1, int(np.searchsorted(before, before[first] + PAIRS_AT_ONCE, "right")) - 1)
            i = np.repeat(np.arange(first, end), later[first:end])
            j = i + 1 + np.arange(len(i)) - (before[i] - before[first])
            fits = (label[i] != label[j]) & (100 * np.minimum(size[i], size[j]) >= THRESHOLD_PERCENT * np.maximum(size[i], size[j]))
            i, j = i[fits], j[fits]
            same = tokens[i] == tokens[j]
            near = (np.count_nonzero(same, axis=1) >= LEAST_SHARED) & ~(same[:, :TREES] & compared[i]).any(axis=1)
            alike[i[near]] = alike[j[near]] = True
            first = end
        yield from rows.select(["block", "set_id", "label"]).filter(pa.array(alike)).to_batches()


def block_links(labels: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Positions of linked sets, enough to connect all that links of this block connect.

    Sets of one label count as connected already.  Every other pair is compared
    on its full sets.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)]
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    group, links = labels.copy(), []
    for i in range(len(sets) - 1):
        if (group[i + 1:] == group[i]).all():
            continue
        present = np.zeros(len(values), np.int64)
        present[ids[starts[i]:starts[i + 1]]] = 1
        shared = np.add.reduceat(present[ids[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1])
        linked = 100 * shared >= THRESHOLD_PERCENT * (sizes[i] + sizes[i + 1:] - shared)
        for j in np.flatnonzero(linked) + i + 1:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _whole_blocks(batches):
        block, ids, labels = (rows[c].to_numpy() for c in ("block", "set_id", "label"))
        bounds = np.r_[np.flatnonzero(np.r_[True, block[1:] != block[:-1]]), len(block)]
        for first, end in zip(bounds[:-1], bounds[1:], strict=True):
            sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in rows["shingles"].slice(first, end - first)]
            links = np.array(block_links(labels[first:end], sets), np.int64).reshape(-1, 2) + first
            yield pa.RecordBatch.from_pydict({"a": pa.array(ids[links[:, 0]]), "b": pa.array(ids[links[:, 1]])})


def _in_blocks(rows: DataFrame, compare, schema: str) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block", "set_id").mapInArrow(compare, schema)


def _node(tree, *tokens):
    return F.xxhash64(tree, *tokens)


def _size():
    """Members of a node; very long documents count for several."""
    return F.greatest(F.count("*"), F.ceil(F.sum("n_shingles") / MEMBER_SHINGLES)).alias("size")


def _leaves(members: DataFrame, tokens: DataFrame, limit: int, level: int, earlier: int = 0) -> DataFrame:
    """Members of small nodes, and of the child nodes that take the place of large ones.

    ``level`` counts how often the nodes were branched before.
    ``branched`` has a bit for every tree whose root node of this document was
    large, and for the ``earlier`` trees, whose nodes aren't known any more.
    """
    sizes = members.groupBy("node").agg(_size(), F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    large = F.col("size") > limit
    bit = F.when(large, F.pow(F.lit(2), "tree").cast("int")).otherwise(0).bitwiseOR(F.lit(2**earlier - 1)) if level == 0 else F.lit(2**TREES - 1)
    by_set = (members.join(sizes.select("node", "size"), "node").groupBy("set_id", "label")
              .agg(F.bit_or(bit).alias("branched"), F.collect_list(F.struct("tree", "node", large.alias("large"))).alias("nodes"))
              .join(tokens, "set_id"))

    def child(node, branch: int):
        picks = [F.get("tokens", F.pmod(F.xxhash64(node, F.lit(branch), F.lit(k)), F.lit(HASHES)).cast("int")) for k in range(BRANCH_TOKENS)]
        return _node(node, F.lit(branch), *picks)

    rows = by_set.select("set_id", "label", "n_shingles", "branched", "tokens", F.explode("nodes").alias("at"))
    nodes = F.when(F.col("at.large"), F.array(*[child(F.col("at.node"), b) for b in range(BRANCHES * (level + 1))])).otherwise(F.array("at.node"))
    return rows.select("set_id", "label", "n_shingles", "branched", "tokens", "at.tree", F.explode(nodes).alias("node"))


def _split(leaves: DataFrame, large: DataFrame) -> DataFrame:
    """``leaves`` with a ``block``: the node, or one of a large node's parts, each of which also gets the node's head."""
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    named = leaves.join(large, "node", "left")
    heads = (leaves.join(large, "node").filter("set_id = head")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).filter(F.col("part") != part))
    return (named.withColumn("block", F.when(F.col("parts").isNull(), F.col("node")).otherwise(F.xxhash64("node", part)))
            .drop("parts", "head")
            .unionByName(heads.withColumn("block", F.xxhash64("node", "part")).drop("parts", "head", "part")))


def _compare(docs: DataFrame, tokens: DataFrame, blocks: DataFrame, width: int) -> DataFrame | None:
    """Links between the members of each block, confirmed on the full sets; None where nothing is alike."""
    alike = materialize(_in_blocks(blocks.select("block", "set_id", "label", "n_shingles", "tree", "branched", "tokens"),
                                   _alike, "block long, set_id long, label long"), "alike")
    if alike.isEmpty():
        return None
    rows = tokens.join(alike.select("set_id").distinct(), "set_id", "left_semi").select(*ROW_KEY)
    sets = materialize(keep_rows(docs, rows).select("text").mapInArrow(_set_rows(width), "set_id long, shingles binary"), "sets")
    # A set meets its shingles once, however many blocks it is in.
    members = alike.groupBy("set_id").agg(F.collect_list(F.struct("block", "label")).alias("at")).join(sets, "set_id")
    return materialize(_in_blocks(members.select("set_id", "shingles", F.inline("at")), _confirmed, "a long, b long"), "links")


def _labelled(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return members.withColumn("label", F.col("set_id"))
    return members.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))


def similarity_links(docs: DataFrame, signatures: DataFrame, width: int) -> DataFrame:
    """``set_id`` and ``label``: the component of every shingle set that has a link.

    ``signatures`` is the stored table of :func:`signature_table`.
    """
    # Equal sets have equal tokens, so any row of a set stands for it.
    row = F.min(F.struct(*ROW_KEY, "n_shingles", "tokens")).alias("row")
    tokens = materialize(signatures.filter("set_id IS NOT NULL").groupBy("set_id").agg(row).select("set_id", "row.*"), "tokens")
    links, labels = [], None
    for turn in TURNS:
        trees = [F.struct(F.lit(t).alias("tree"), _node(F.lit(t), F.get("tokens", F.lit(t))).alias("node")) for t in turn]
        members = _labelled(tokens, labels).select("set_id", "label", "n_shingles", F.inline(F.array(*trees)))
        level = 0
        while True:
            limit = SMALL_NODE << level
            leaves = materialize(_leaves(members, tokens, BRANCHED_ABOVE << level, level, turn[0]), "leaves")
            large = materialize(leaves.groupBy("node").agg(_size(), F.min("set_id").alias("head")).filter(F.col("size") > limit)
                                .select("node", "head", F.ceil(F.col("size") / limit).alias("parts")), "large")
            done = large.isEmpty()
            found = _compare(docs, tokens, leaves.withColumn("block", F.col("node")) if done else _split(leaves, large), width)
            if found is not None:
                links.append(found)
                labels = connected_components(reduce(DataFrame.union, links)).withColumnRenamed("id", "set_id")
            if done:
                break
            members = _labelled(leaves.drop("label", "tokens", "branched").join(large.select("node"), "node"), labels)
            level += 1
    return labels if labels is not None else tokens.select("set_id", F.col("set_id").alias("label")).limit(0)


def signature_table(docs: DataFrame, width: int) -> DataFrame:
    return materialize(with_row_key(docs, "doc_id", "text").mapInArrow(
        _signature_rows(width),
        "doc_id long, row_file string, row_index long, n_shingles long, set_id long, tokens array<int>"), "signatures")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents that links of similarity 0.8 or more connect.

    Returns a row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id of its group), ``kept`` for the document of that id, and
    ``keep_row``, true for exactly one row of a group even where ids repeat.
    Documents without words are linked with nothing.  Null ids never name a
    group that has another id.
    """
    docs = as_files(docs)
    signatures = signature_table(docs, width)
    labels = similarity_links(docs, signatures, width)
    rows = (signatures.drop("tokens").join(labels, "set_id", "left")
            .withColumn("label", F.coalesce("label", "set_id")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEY)).alias("first")
    # Stored, so that the join below deals its rows out anew and can split a large group.
    groups = materialize(rows.filter("label IS NOT NULL").groupBy("label").agg(first).select("label", "first"), "groups")
    alone = F.col("first").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id"))
    same_row = (F.col("row_file") == F.col("first.row_file")) & (F.col("row_index") == F.col("first.row_index"))
    return (rows.join(groups, "label", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), (alone | same_row).alias("keep_row"), *ROW_KEY))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole document table, on four-word shingles."""
    return near_duplicates(read_corpus(spark, base)).drop("keep_row", *ROW_KEY)


def drop_near_duplicates_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pipeline stage: keep one document of every near-duplicate group, on five-word shingles."""
    return keep_rows(docs, near_duplicates(docs, PIPELINE_SHINGLE_WORDS).filter("keep_row"))
