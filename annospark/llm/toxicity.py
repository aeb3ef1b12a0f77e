"""Toxic passages as maximum-scoring segments of a text.

Words get scores: the log-odds of standing in a toxic rather than in a clean
document, smoothed with a Dirichlet prior and lowered by their uncertainty.
All other words cost a little.  One scan over a text finds every segment whose
score can't be raised by making it longer or shorter.  The scores of such
segments in clean text follow an extreme-value distribution, which says how
much a segment's score means in a text of a given length.  The evidence of
all significant passages together gives the document's probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annospark.llm.common import id_and_text, saved

_WORD = re.compile(r"\w+")


def segments(hits: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, last word, score), in linear time.

    ``hits`` are positions and positive scores; each word between them costs ``cost``.
    """
    # Total before a segment's first word and after its last one, both words, and the place
    # of the last earlier segment with a lower total before it.
    found: list[tuple[float, float, int, int, int]] = []
    total, at = 0.0, -1
    for position, score in hits:
        total -= cost * (position - at - 1)
        low, high, first = total, total + score, position
        total, at = high, position
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][0] >= low:
                k = found[k][4]
            if k < 0 or found[k][1] >= high:
                break
            low, _, first, _, before = found[k]
            del found[k:]
            k = before
        found.append((low, high, first, position, k))
    return [(first, last, high - low) for low, high, first, last, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of words, the cost of any other word, the decay of segment scores, and the fit from evidence to probability."""

    words: dict[str, float] = field(default_factory=dict)
    cost: float = 0.5
    decay: float = 1.0
    slope: float = 0.0
    intercept: float = -13.8

    def passages(self, text: str) -> list[tuple[int, int, float]]:
        """First and last word and evidence of every significant passage."""
        words = _WORD.findall(text.lower())
        hits = [(i, self.words[w]) for i, w in enumerate(words) if w in self.words]
        if not hits:
            return []
        # The chance that clean text of this length holds such a segment is at most n * exp(-decay * score).
        scored = ((a, b, self.decay * s - math.log(len(words))) for a, b, s in segments(hits, self.cost))
        return [(a, b, e) for a, b, e in scored if e > 0]

    def evidence(self, text: str) -> float:
        return math.log1p(sum(e for *_, e in self.passages(text)))

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * evidence))))


def _word_counts(docs: DataFrame) -> DataFrame:
    """For each word, the toxic and the clean texts that hold it (``docs``: ``text``, ``toxic``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic].update(set(_WORD.findall(text.lower())))
            for toxic, found in enumerate(counts):
                n = pa.array(found.values(), pa.int64())
                zero = pa.array(np.zeros(len(found), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), *((zero, n) if toxic else (n, zero))],
                                                 ["word", "clean", "toxic"])

    return (docs.mapInArrow(run, "word string, clean long, toxic long")
            .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def _decay(words: dict[str, float], rates: dict[str, float], cost: float) -> float:
    """The positive root of sum(rate * exp(x * score)) = 1 over the words of clean text."""
    scores, shares = np.array([words[w] for w in words]), np.array([rates[w] for w in words])
    excess = lambda x: float((shares * np.exp(x * scores)).sum() + (1 - shares.sum()) * math.exp(-x * cost)) - 1
    low, high = 0.0, 50 / max(scores.max(), 1)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return max(low, 1e-3)


def _logistic(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Slope and intercept for counts of toxic and clean texts at evidence ``x``, with a weak pull towards zero."""
    design, weight = np.column_stack((x, np.ones_like(x))), np.zeros(2)
    ridge = np.diag([0.01, 1e-4])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        n = toxic + clean
        step = np.linalg.solve(design.T @ (design * (n * p * (1 - p))[:, None]) + ridge,
                               design.T @ (toxic - n * p) - ridge @ weight)
        weight = weight + np.clip(step, -2, 2)
    return float(weight[0]), float(weight[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 40_000, min_z: float = 3.5,
                 min_score: float = 2.0, cost: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn a model from texts with labels 0 or 1.

    At most ``max_labelled`` labelled rows are used, picked by a hash of their
    ids; that bounds the model and what is sent to the driver and to the tasks.
    Equal texts count once.  Words count that are clearly more frequent in toxic
    texts: by ``min_z`` standard errors, and by log-odds of ``min_score`` after
    one such error is taken off; common words that repeat then add up to nothing.
    Without labels of both kinds the model finds
    nothing and gives every text a low probability.
    """
    picked = (labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("toxic"))
              .where("doc_id is not null and toxic in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled))
    texts = id_and_text(docs, id_col, text_col)
    # One document for each text, found on hashes alone.
    alone = saved(texts.join(F.broadcast(picked), "doc_id").groupBy(F.xxhash64("text").alias("h"))
                  .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")).select("doc_id", "toxic"), "toxicity")
    sizes = dict(alone.groupBy("toxic").count().collect())
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel()
    labelled = saved(texts.join(F.broadcast(alone), "doc_id").select("text", "toxic"), "toxicity")

    counted = _word_counts(labelled)
    prior = 0.5 + 10 * (F.col("toxic") + F.col("clean")) / sum(sizes.values())
    odds = lambda column, n: F.log((F.col(column) + prior) / (n + 11 - F.col(column) - prior))
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    strong = (counted.withColumn("score", odds("toxic", sizes[1]) - odds("clean", sizes[0])).withColumn("spread", spread)
              .where(F.col("score") >= min_z * F.col("spread")).withColumn("score", F.col("score") - F.col("spread"))
              .where(F.col("score") >= min_score).select("word", "clean", "score"))
    rows = strong.collect()
    if not rows:
        return ToxicityModel(intercept=math.log(sizes[1] / sizes[0]))
    words = {r["word"]: r["score"] for r in rows}
    length = labelled.where("toxic = 0").agg(F.avg(F.size(F.split("text", " ")))).first()[0]
    decay = _decay(words, {r["word"]: (r["clean"] + 0.5) / sizes[0] / length for r in rows}, cost)
    model = ToxicityModel(words, cost, decay)

    @F.pandas_udf("double")
    def evidence(text: pd.Series) -> pd.Series:
        return text.map(model.evidence).round(1).astype(float)

    bins = (labelled.groupBy(evidence("text").alias("x")).agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
            .toPandas())
    slope, intercept = _logistic(*(bins[c].to_numpy(float) for c in ("x", "t", "c")))
    return ToxicityModel(words, cost, decay, max(slope, 0.0), intercept)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.probability(model.evidence(t))).astype(float)

    return score(F.coalesce(text, F.lit("")))


def toxic_passages(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the ``score`` of the whole text, and its significant ``passages``.

    A passage has its first and last word (from 0) and its evidence.  A null or
    empty text has none and the lowest score.  Repeated rows stay.
    """
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("evidence", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.passages(t) for t in batch.column("text").to_pylist()]
            scores = [model.probability(math.log1p(sum(e for *_, e in p))) for p in found]
            rows = [[{"first_word": a, "last_word": b, "evidence": e} for a, b, e in p] for p in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(rows, kind)],
                                             ["doc_id", "score", "passages"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, score double, passages array<struct<first_word:long,last_word:long,evidence:double>>")
