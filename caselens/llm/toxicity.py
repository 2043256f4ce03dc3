"""Severity of toxic language by cumulative-link ordinal regression.

A text's grade y is at least k with probability sigmoid(w . x - t_k): all thresholds t_1 <
t_2 < ... share the weights w, so a word that makes a text more toxic raises every grade's
odds alike. The features x mark which of some marked words occur: those whose share among
toxic texts differs from that among clean texts far beyond chance. The expected severity is
the sum of the probabilities over k.

Words are counted and marked in Spark over at most some ``MARKING_ROWS`` labelled texts, and the
fit uses at most some ``TRAIN_ROWS`` of them, of which only the marked words' numbers reach the
driver. Both samples take toxic and clean texts apart, half of them each where there are as many,
so that rare toxic texts take part; the thresholds are then set back to the labels' true
proportions. The labels chosen are broadcast, so no text is shuffled. Every text is scored as a whole.

Defined results for odd rows: a null or wordless text has no features and gets the severity
of such texts; labels without a text or with a null grade aren't used; repeated rows each
count and get their row; without a toxic label nothing is toxic and every severity is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.common import distinct_labels, in_shares, label_shares, labelled_sample, read_table, saved

#: Labelled texts used to mark words, and those used to fit.
MARKING_ROWS, TRAIN_ROWS = 500_000, 20_000
#: Marked words that a driver can hold; more are an error.
WORDS_HELD = 2_000_000
#: Least log-likelihood ratio of a marked word; chance alone exceeds it once in some ten million words.
LEAST_RATIO = 28.0
STEPS, RIDGE = 2000, 0.01
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class SeverityModel:
    words: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray
    #: Least probability of a grade above 0 at which a text counts as toxic.
    cut: float = 0.5

    def severity(self, features: list[int]) -> tuple[float, float]:
        """Expected grade, and the probability of a grade above 0."""
        if not len(self.thresholds):
            return 0.0, 0.0
        above = 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[features].sum(), -500, 500)))
        return float(above.sum()), float(above[0])

    def is_toxic(self, text: str | None) -> bool:
        chance = self.severity(marked(text, self.words))[1]
        return chance > 0 and chance >= self.cut


def marked(text: str | None, words: dict[str, int]) -> list[int]:
    """Numbers of the marked words that occur in a text, ascending."""
    return sorted({words[w] for w in set(WORD.findall((text or "").lower())) if w in words})


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``size`` features and thresholds for grades 0, 1, 2, ...

    Gradient ascent in which each weight's step is bounded by its own curvature, so that rare
    and frequent features converge alike.
    """
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([c for r in rows for c in r], np.int64)
    levels = np.arange(1, int(grades.max(initial=0)) + 1)
    shares = np.clip([(grades >= k).mean() for k in levels], 1e-6, 1 - 1e-6)
    thresholds = np.log((1 - shares) / shares) if len(levels) else np.zeros(0)
    weights = np.zeros(size)
    load = np.bincount(row, minlength=len(rows)) + 1.0
    curvature = len(levels) * np.bincount(column, load[row], size) / 4 + RIDGE
    curve_t = load.sum() / 4
    reached = grades[:, None] >= levels
    for _ in range(STEPS if len(levels) else 0):
        score = np.bincount(row, weights[column], len(rows))
        above = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -500, 500)))
        error = reached - above
        weights += (np.bincount(column, error.sum(axis=1)[row], size) - RIDGE * weights) / curvature
        thresholds = np.maximum.accumulate(thresholds - error.sum(axis=0) / curve_t)
    return weights, thresholds


def best_cut(chance: np.ndarray, toxic: np.ndarray) -> float:
    """The cut at which the shares of toxic and of clean texts judged rightly add up to most."""
    values, which = np.unique(chance, return_inverse=True)
    found = np.bincount(which, toxic)[::-1].cumsum()[::-1] / max(1, toxic.sum())
    wrong = np.bincount(which, ~toxic)[::-1].cumsum()[::-1] / max(1, (~toxic).sum())
    best = int(np.argmax(found - wrong))
    return float(values[best] + values[max(0, best - 1)]) / 2


def mark_words(examples: DataFrame) -> dict[str, int]:
    """Numbers for the words that most clearly tell toxic ``examples`` (text, toxic) from clean ones."""
    toxic, clean = examples.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not toxic or not clean:
        return {}
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    counts = (examples.select("toxic", F.explode(words).alias("word")).where("word <> ''")
              .groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")))
    expected = (F.col("a") + F.col("b")) / F.lit(toxic + clean)

    def part(seen: str, total: int):
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / (expected * total))).otherwise(0.0)

    ratio = 2 * (part("a", toxic) + part("b", clean))
    best = (counts.where((F.col("a") / toxic > F.col("b") / clean) & (ratio >= LEAST_RATIO))
            .select("word").limit(WORDS_HELD + 1).collect())
    if len(best) > WORDS_HELD:
        raise ValueError(f"more than {WORDS_HELD} words tell toxic texts from clean ones")
    return {word: i for i, word in enumerate(sorted(r[0] for r in best))}


def fit_severity(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS,
                 marking_rows: int = MARKING_ROWS) -> SeverityModel:
    """Fit on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) covers.

    The labels tell only whether a text is toxic. Toxic texts with at least the median number
    of marked words make up the upper grade 2, other toxic texts grade 1.
    """
    labels = distinct_labels(labels, "toxic")
    labelled = saved(docs.select("doc_id", "text").where("text is not null")
                     .join(labelled_sample(labels, "toxic", marking_rows), "doc_id"), "toxicity-examples")
    words = mark_words(labelled)
    shares = label_shares(labels, "toxic", train_rows)
    examples = labelled.where(in_shares("toxic", shares))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [marked(text, words) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["found", "toxic"])

    rows = examples.select("text", "toxic").mapInArrow(run, "found array<int>, toxic int").collect()
    found = [r[0] for r in rows]
    grades = np.array([r[1] for r in rows], np.int64)
    if not grades.any():
        return SeverityModel({}, np.zeros(0), np.zeros(0))
    number = np.array([len(f) for f in found])
    grades[(grades == 1) & (number > 0) & (number >= np.median(number[grades == 1]))] = 2
    weights, thresholds = fit_ordinal(found, grades, len(words))
    model = SeverityModel(words, weights, thresholds + np.log(shares[1] / shares[0]))
    model.cut = best_cut(np.array([model.severity(f)[1] for f in found]), grades > 0)
    return model


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """(doc_id, severity, toxic) for each row of ``docs`` (doc_id, text); toxic: at or above the model's cut."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.severity(marked(text, model.words)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in scores], pa.float64()),
                                              pa.array([p > 0 and p >= model.cut for _, p in scores], pa.bool_())],
                                             ["doc_id", "severity", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, severity double, toxic boolean")


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't toxic, with all their columns."""
    model, text = fit_severity(docs, labels), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not model.is_toxic(t) for t in batch.column(text).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its expected severity, from 0 to 2, and whether it is toxic."""
    docs = read_table(spark, tables_dir, "documents")
    return score_severity(docs, fit_severity(docs, read_table(spark, tables_dir, "labels")))
