"""A hidden Markov language model over whole documents.

Words fall into classes: each frequent word is one, rarer words share classes by
their last letters.  Latent states emit classes and are trained by Baum-Welch;
within its class a word has its share of the class's counts.  The scaled forward
recursion sums over all state paths, so a score is the exact likelihood.

Word counts cover the whole training text.  The frequent words travel with the
model; counts of all others are joined to the documents that use them.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.tables import read_corpus
from carepulse.llm.words import LOWER
from carepulse.session import materialize

FOLDS = 7
HELD_OUT_FOLD = 2
END = "\n"
FREQUENT_WORDS = 1 << 16
OWN_CLASSES = 2000
SHARED_CLASSES = 1024
CLASSES = OWN_CLASSES + SHARED_CLASSES
STATES = 8
ROUNDS = 8
COUNTER_WORDS = 500_000
BLOCK_TOKENS = 1 << 20


def split_words(text: str | None) -> list[bytes]:
    """Folded words of a text, then the end mark."""
    words = (text or "").encode().translate(LOWER).split()
    words.append(END.encode())
    return words


def shared_class(word: bytes) -> int:
    """Class of a word that has none of its own."""
    return OWN_CLASSES + zlib.crc32(word[-3:]) % SHARED_CLASSES


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> Iterator[pa.RecordBatch]:
        words, n = list(counts), list(counts.values())
        for i in range(0, len(words), 50_000):
            part = words[i:i + 50_000]
            yield pa.RecordBatch.from_pydict({"word": pa.array(part, pa.binary()).cast(pa.string()),
                                              "class": pa.array([shared_class(w) for w in part], pa.int32()),
                                              "n": pa.array(n[i:i + 50_000], pa.int64())})

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(split_words(text.as_py()))
            if len(counts) >= COUNTER_WORDS:
                yield from rows(counts)
                counts = Counter()
    yield from rows(counts)


class Vocabulary:
    """Frequent words with their counts and classes, and the totals of all classes."""

    def __init__(self, frequent: list[tuple[str, int]], shared_totals: dict[int, int], tokens: int, words: int):
        self.tokens, self.words = tokens, words
        self.known = {}
        totals = np.zeros(CLASSES)
        for k, total in shared_totals.items():
            totals[k] = total
        for rank, (word, n) in enumerate(frequent):
            own = rank if rank < OWN_CLASSES else shared_class(word.encode())
            if rank < OWN_CLASSES:
                totals[own] = n + 1
                totals[shared_class(word.encode())] -= n + 1
            self.known[word.encode()] = (own, n, float(np.log10(n + 1)))
        # A shared class keeps one count for the words that training never saw.
        totals[OWN_CLASSES:] += 1
        self.log_totals = np.log10(np.maximum(totals, 1))
        self.totals = np.maximum(totals, 1e-3)


class HiddenStates:
    """Start, transition and class probabilities."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def initial(cls, totals: np.ndarray) -> HiddenStates:
        noise = np.random.default_rng(11).gamma(2.0, 0.5, (STATES, len(totals)))
        emit = noise * totals
        stay = 0.9 * np.eye(STATES) + 0.1 / STATES
        return cls(np.full(STATES, 1 / STATES), stay, emit / emit.sum(1, keepdims=True))

    def forward(self, classes: list[np.ndarray]) -> np.ndarray:
        """log10 likelihood of every sequence (longest first)."""
        table, starts = _by_position(classes)
        emit, ones = np.ascontiguousarray(self.emit.T), np.ones(STATES)
        score = np.zeros(len(classes))
        alpha = np.broadcast_to(self.start, (len(classes), STATES))
        for first, end in zip(starts[:-1], starts[1:], strict=True):
            n = end - first
            alpha = (alpha[:n] @ self.move if first else alpha) * emit[table[first:end]]
            scale = alpha @ ones
            alpha /= scale[:, None]
            score[:n] += np.log10(scale)
        return score

    def expected(self, classes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and class emissions of the sequences (longest first).

        Steps are held in single precision, sums over them in double.
        """
        table, starts = _by_position(classes)
        move, emit = self.move.astype(np.float32), np.ascontiguousarray(self.emit.T, np.float32)
        # A product with ones puts the sum over all states in every column.
        back, ones = np.ascontiguousarray(move.T), np.ones((STATES, STATES), np.float32)
        seen = emit[table]
        alphas = np.empty_like(seen)
        before = 0
        for first, end in zip(starts[:-1], starts[1:], strict=True):
            alpha, here = alphas[first:end], seen[first:end]
            if first:
                np.matmul(alphas[before:before + end - first], move, out=alpha)
                alpha *= here
            else:
                np.multiply(self.start, here, out=alpha, casting="same_kind")
            scale = alpha @ ones
            alpha /= scale
            here /= scale
            before = first
        betas, moves = np.ones((len(classes), STATES), np.float32), np.zeros((STATES, STATES))
        for k in range(len(starts) - 2, 0, -1):
            first, end, before = starts[k], starts[k + 1], starts[k - 1]
            beta, ahead = betas[:end - first], seen[first:end]
            ahead *= beta
            alphas[first:end] *= beta
            moves += alphas[before:before + end - first].T @ ahead
            np.matmul(ahead, back, out=beta)
        alphas[:len(classes)] *= betas
        emits = np.stack([np.bincount(table, alphas[:, k], CLASSES) for k in range(STATES)])
        return alphas[:len(classes)].sum(0, dtype=float), moves * self.move, emits

    @classmethod
    def from_counts(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray, totals: np.ndarray) -> HiddenStates:
        """The next model; every class keeps a little of its overall share in every state."""
        start, moves = start + 1.0, moves + 1.0
        emits = emits + 0.01 * emits.sum(1, keepdims=True) * totals / totals.sum() + 1e-6 * totals / totals.sum()
        return cls(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(1, keepdims=True))


def _by_position(classes: list[np.ndarray]) -> tuple[np.ndarray, list[int]]:
    """Classes of all sequences (longest first), first by position, and where each position starts."""
    lengths = np.array([len(c) for c in classes])
    starts = np.r_[0, np.cumsum(np.searchsorted(-lengths, -np.arange(lengths[0]), "left"))]
    row = np.repeat(np.arange(len(classes)), lengths)
    position = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    table = np.empty(len(row), np.int32)
    table[starts[position] + row] = np.concatenate(classes)
    return table, starts.tolist()


def _blocks(classes: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Indices of sequences in blocks of about BLOCK_TOKENS tokens, longest first."""
    lengths = np.array([len(c) for c in classes])
    order = np.argsort(-lengths, kind="stable")
    yield from np.split(order, np.flatnonzero(np.diff(np.cumsum(lengths[order]) // BLOCK_TOKENS)) + 1)


def _class_lists(batch: pa.RecordBatch) -> list[np.ndarray]:
    column = batch.column("classes")
    return np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1])


def train_states(sequences: DataFrame, totals: np.ndarray) -> HiddenStates:
    """Baum-Welch over ``classes`` arrays.

    Each round adds up the expected counts of all sequences.
    """
    model = HiddenStates.initial(totals)
    for _ in range(ROUNDS):
        shared = sequences.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums = None
            for batch in batches:
                # Training takes very long documents in pieces, to hold all steps in memory.
                classes = [c[i:i + BLOCK_TOKENS] for c in _class_lists(batch) for i in range(0, len(c), BLOCK_TOKENS)]
                for block in _blocks(classes):
                    found = np.concatenate([x.ravel() for x in shared.value.expected([classes[i] for i in block])])
                    sums = found if sums is None else sums + found
            if sums is not None:
                yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(len(sums), dtype=np.int32)), "n": pa.array(sums)})

        found = (sequences.select("classes").mapInArrow(expect, "cell int, n double")
                 .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
        if found.empty:
            break
        sums = np.zeros(STATES + STATES**2 + STATES * CLASSES)
        sums[found["cell"].to_numpy()] = found["n"].to_numpy()
        start, moves, emits = np.split(sums, [STATES, STATES + STATES**2])
        model = HiddenStates.from_counts(start, moves.reshape(STATES, STATES), emits.reshape(STATES, CLASSES), totals)
    return model


def count_vocabulary(training: DataFrame) -> DataFrame:
    """``word``, its shared ``class`` and count ``n`` over all training texts, stored."""
    return materialize(training.select("text").mapInArrow(_count, "word string, class int, n long")
                       .groupBy("word", "class").agg(F.sum("n").alias("n")), "vocabulary")


def _vocabulary(counts: DataFrame) -> Vocabulary:
    sizes = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    # The lowest count at which the words with that count or more still fit.
    by_count = Window.orderBy(F.desc("n"))
    least = (counts.groupBy("n").agg(F.count("*").alias("same")).withColumn("fit", F.sum("same").over(by_count))
             .filter(F.col("fit") <= FREQUENT_WORDS).agg(F.min("n")).first()[0])
    kept = (F.col("word") == END) | (F.col("n") >= (least or 2**62))
    frequent = sorted(counts.filter(kept).select("word", "n").collect(), key=lambda r: (r.word != END, -r.n, r.word))
    totals = counts.groupBy("class").agg(F.sum(F.col("n") + 1).alias("total")).collect()
    return Vocabulary([(r.word, r.n) for r in frequent], {r["class"]: r.total for r in totals}, sizes.tokens, sizes.words)


def _sequences(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Class sequences, what frequent words add to the scores, and the other words of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, log_totals = shared.value.known, shared.value.log_totals
        suffix_class: dict[bytes, int] = {}
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                rows = {k: [] for k in ("classes", "rare", "n_tokens", "n_known", "log_counts", "log_shares")}
                for text in part.column("text").to_pylist():
                    words = split_words(text)
                    found = list(map(known.get, words))
                    rare = [w for w, f in zip(words, found, strict=True) if f is None]
                    for w in rare:
                        if w[-3:] not in suffix_class:
                            suffix_class[w[-3:]] = shared_class(w)
                    rest = iter(rare)
                    classes = np.array([suffix_class[next(rest)[-3:]] if f is None else f[0] for f in found], np.int16)
                    in_class = classes >= OWN_CLASSES
                    logs = np.array([0.0 if f is None else f[2] for f in found])
                    rows["classes"].append(classes)
                    rows["rare"].append(rare)
                    rows["n_tokens"].append(len(words))
                    rows["n_known"].append(sum(f is not None and f[1] > 0 for f in found))
                    rows["log_counts"].append(float(logs.sum()))
                    rows["log_shares"].append(float(logs[in_class].sum() - log_totals[classes[in_class]].sum()))
                rare = pa.array(rows.pop("rare"), pa.list_(pa.binary())).cast(pa.list_(pa.string()))
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part.column("doc_id"), "held_out": part.column("held_out"), "rare": rare,
                     "classes": pa.array(rows.pop("classes"), pa.list_(pa.int16()))} | {k: pa.array(v) for k, v in rows.items()})

    return materialize(docs.select("doc_id", "held_out", "text").mapInArrow(
        read, "doc_id long, held_out boolean, rare array<string>, classes array<short>, n_tokens long, n_known long, "
              "log_counts double, log_shares double")
        .withColumn("row", F.monotonically_increasing_id()), "sequences")


def language_model_scores(docs: DataFrame) -> DataFrame:
    """log10 probabilities of all texts; the model learns where ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end mark),
    ``n_known`` (seen in training), ``train_tokens``, ``base_score`` under
    smoothed word counts alone, and ``score`` under the hidden Markov model.
    Null and empty texts hold just the end mark.  Repeated rows are scored each.
    """
    counts = count_vocabulary(docs.filter(~F.col("held_out")))
    vocabulary = _vocabulary(counts)
    sequences = _sequences(docs, vocabulary)
    model = docs.sparkSession.sparkContext.broadcast(train_states(sequences.filter("NOT held_out"), vocabulary.totals))

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, scores = _class_lists(batch), np.zeros(batch.num_rows)
            for block in _blocks(classes):
                scores[block] = model.value.forward([classes[i] for i in block])
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names if c != "classes"}
                                             | {"states": pa.array(scores)})

    columns = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, log_shares double"
    scored = (sequences.select(*[c.split()[0] for c in columns.split(", ")], "classes")
              .mapInArrow(likelihood, columns + ", states double"))
    # Words without a training count add nothing, so an inner join is enough.
    rare = (sequences.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    spread = float(np.log10(vocabulary.tokens + vocabulary.words + 1))
    return (scored.join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                    (F.col("log_counts") + logs - F.col("n_tokens") * spread).alias("base_score"),
                    (F.col("states") + F.col("log_shares") + logs).alias("score")))


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the whole document table, learned from six sevenths of it."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS
    return language_model_scores(read_corpus(spark, base).select("doc_id", "text", (fold == HELD_OUT_FOLD).alias("held_out")))
