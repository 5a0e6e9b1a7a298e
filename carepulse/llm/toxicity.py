"""Toxic passages by maximum-scoring segment search.

Every word gets the log-odds of toxic against other labelled text under a
Dirichlet prior.  Words that tell the classes apart score up, all others a
little down; a linear-time scan then finds every maximal passage whose score
no part can better.  Extreme-value statistics of such passages turn their
scores into significance, and a logistic curve over the total gives the score
of a document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tables import read_corpus
from carepulse.session import materialize

WORD = re.compile(r"[^\W\d_]+")
TRAINING_DOCUMENTS = 20_000
MODEL_WORDS = 20_000
PRIOR_SHARE = 0.05
LEAST_DEVIATIONS = 3.0
DRIFT = -0.05
FOLDS = 5


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def log_odds(counts: DataFrame) -> DataFrame:
    """``word`` and ``weight`` from the numbers of documents that hold it, ``toxic`` and ``other``.

    The prior adds ``PRIOR_SHARE`` of all counts to each class, spread over the
    words as in both classes together.  Words
    that are not ``LEAST_DEVIATIONS`` standard deviations from even odds are
    left out; the ``MODEL_WORDS`` surest ones stay.
    """
    totals = counts.agg(F.sum("toxic").alias("all_toxic"), F.sum("other").alias("all_other"))
    prior = PRIOR_SHARE * (F.col("toxic") + F.col("other"))
    all_prior = PRIOR_SHARE * (F.col("all_toxic") + F.col("all_other"))

    def odds(n, total):
        return F.log((F.col(n) + prior) / (F.col(total) + all_prior - F.col(n) - prior))

    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("other") + prior))
    return (counts.join(F.broadcast(totals))
            .withColumn("weight", odds("toxic", "all_toxic") - odds("other", "all_other"))
            .withColumn("sureness", F.abs("weight") / spread)
            .filter(F.col("sureness") >= LEAST_DEVIATIONS)
            .orderBy(F.desc("sureness"), "word").limit(MODEL_WORDS).select("word", "weight"))


def maximal_segments(scores: list[tuple[int, float]], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first position, end, score) in linear time.

    ``scores`` lists (position, score) of the words that have one; the words
    between score ``drift`` each.
    """
    # Each candidate: first, end, total before it, total at its end, index of the
    # nearest earlier candidate with a smaller total before it.
    held: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for position, score in scores:
        total += drift * (position - last - 1)
        last = position
        if score <= 0:
            total += score
            continue
        first, before = position, total
        total += score
        end = position + 1
        while True:
            j = len(held) - 1
            while j >= 0 and held[j][2] >= before:
                j = held[j][4]
            if j < 0 or held[j][3] >= total:
                held.append((first, end, before, total, j))
                break
            first, before = held[j][0], held[j][2]
            del held[j:]
    return [(first, end, after - before) for first, end, before, after, _ in held]


class ToxicityModel:
    """Word weights, and the law that turns passage scores into a probability."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.decay, self.rate = 1.0, 0.001
        self.slope, self.offset = 0.0, -5.0

    def passages(self, text: str) -> tuple[list[tuple[int, int, float]], int]:
        """Maximal toxic passages (first word, end, score), and the number of words."""
        words = words_of(text)
        known = self.weights
        return maximal_segments([(i, known[w]) for i, w in enumerate(words) if w in known]), len(words)

    def evidence(self, scores: list[float], length: int) -> float:
        """Sum over passages of how far, in nats, they exceed the best one expected by chance."""
        chance = math.log(max(1.0, self.rate * length))
        return sum(max(0.0, self.decay * score - chance) for score in scores)

    def probability(self, scores: list[float], length: int) -> float:
        x = self.slope * math.log1p(self.evidence(scores, length)) + self.offset
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))

    def calibrate(self, scores: list[list[float]], lengths: list[int], toxic: np.ndarray) -> None:
        """Fit the tail of chance passages on clean texts, then a logistic curve on all."""
        chance = [s for found, bad in zip(scores, toxic, strict=True) if not bad for s in found]
        if chance:
            # Scores of chance passages fall off exponentially; their mean gives the rate of the fall.
            self.decay = min(1.0, len(chance) / sum(chance))
            self.rate = len(chance) / max(1, sum(n for n, bad in zip(lengths, toxic, strict=True) if not bad))
        evidence = np.array([self.evidence(s, n) for s, n in zip(scores, lengths, strict=True)])
        design = np.c_[np.log1p(evidence), np.ones(len(toxic))]
        curve = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
            bend = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
            curve += np.clip(np.linalg.solve(bend, design.T @ (toxic - p) - 1e-2 * curve), -2, 2)
        self.slope, self.offset = max(0.0, float(curve[0])), float(curve[1])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tally: dict[str, list[int]] = {}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            for word in set(words_of(text)):
                tally.setdefault(word, [0, 0])[toxic] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(tally), pa.string()),
                                          "toxic": pa.array([n[1] for n in tally.values()], pa.int64()),
                                          "other": pa.array([n[0] for n in tally.values()], pa.int64())})


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks toxic 0 or 1.

    At most ``TRAINING_DOCUMENTS`` labelled documents are used, drawn by a hash
    of the id; equal texts count once.  Without labels nothing is toxic.
    """
    drawn = (labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    sample = materialize(docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(drawn), "doc_id")
                         .groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled")
    counts = (sample.mapInArrow(_count_words, "word string, toxic long, other long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    model = ToxicityModel({r.word: r.weight for r in log_odds(counts).collect()})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.passages(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"scores": pa.array([[s for *_, s in f] for f, _ in found], pa.list_(pa.float64())),
                                              "length": pa.array([n for _, n in found], pa.int64()),
                                              "toxic": batch.column("toxic")})

    rows = sample.mapInArrow(find, "scores array<double>, length long, toxic int").collect()
    if rows:
        model.calibrate([r.scores for r in rows], [r.length for r in rows], np.array([float(r.toxic) for r in rows]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` and ``passages`` of every text.

    ``passages`` lists the toxic passages as first word, end word and score.
    Null and empty texts have none and get the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                found = [known.passages(t or "") for t in part.column("text").to_pylist()]
                scores = [known.probability([s for *_, s in f], n) for f, n in found]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "score": pa.array(scores, pa.float64()),
                    "predicted": pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                    "passages": pa.array([[dict(zip(("first", "end", "score"), p, strict=True)) for p in f] for f, _ in found],
                                         pa.list_(passage))})

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, predicted int, passages array<struct<first:int,end:int,score:double>>")


def held_out(doc_id, folds: int = FOLDS):
    """True for the fold of ids that no model learns from; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == 0


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_corpus(spark, base)
    model = train_toxicity(docs, read_corpus(spark, base, "labels").filter(~held_out("doc_id")))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "passages")
