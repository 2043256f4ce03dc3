"""Whole jobs that fit models to their exact minimum: training, choosing the penalty, retraining, learning curves, label audits.

All of them parse a corpus, build its dictionary, pack its examples once and let every fit they
need share the passes over these (see ``operators.minimum``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.functions import logistic as lg
from caselens.operators import examples as ex
from caselens.operators import features as fe
from caselens.operators import metrics as me
from caselens.operators import minimum as mi
from caselens.operators import parsing
from caselens.operators import scoring as sc
from caselens.operators import training as tr
from caselens.operators import vocabulary as vo
from caselens.plans import jobs
from caselens.sources import corpus as co
from caselens.sources import sinks as sk
from caselens.sources.storage import stored, written_once

L2, FOLDS = 10.0, 5
L2_GRID = (1.0, 10.0, 100.0)
PERCENTS = (10, 20, 50, 100)


def outside(fold: int, folds: int = FOLDS) -> ex.Chosen:
    """All documents but those whose checksum falls into ``fold``."""
    return lambda keys: keys % folds != fold


def inside(fold: int, folds: int = FOLDS) -> ex.Chosen:
    return lambda keys: keys % folds == fold


def first_percent(percent: int) -> ex.Chosen:
    """The documents whose checksum falls into the first ``percent`` of a hundred buckets; larger shares contain smaller ones."""
    return lambda keys: keys % 100 < percent


@dataclass
class Packed:
    """A corpus ready to fit: its dictionary, how many words that has, and the packed examples."""
    vocab: DataFrame
    size: int
    examples: DataFrame

    def models(self, weights: dict[str, np.ndarray]) -> DataFrame:
        """A weight table (model, pos, word, weight) of named weight vectors."""
        tables = [sc.with_model(tr.weights_with_words(self.vocab.sparkSession, w, self.vocab), name) for name, w in weights.items()]
        out = tables[0]
        for table in tables[1:]:
            out = out.union(table)
        return out


def packed_corpus(lines: DataFrame, folder: str, k: int) -> Packed:
    """Quarantine malformed ``lines``, store the dictionary under ``folder`` and pack the examples."""
    parsed = jobs.parse_with_quarantine(lines, f"{folder}/quarantine")
    vocab = jobs.saved_vocabulary(parsed, f"{folder}/dictionary", k)
    return Packed(vocab, vocab.count(), ex.pack_documents(fe.corpus_positions(parsed, vocab), f"{folder}/examples"))


def save_minimum(corpus: Packed, found: mi.Minimum, l2: float, folder: str, name: str = jobs.TRAINED_MODEL) -> DataFrame:
    """Write the model with its words, its settings row and its strongest words."""
    back = sk.model_export(corpus.models({name: found.weights}), f"{folder}/model", l2=l2, iterations=found.passes,
                           converged=True, final_cost=found.cost)
    written_once(jobs.top_terms(back), f"{folder}/top_terms")
    return back


def train_to_minimum(spark: SparkSession, corpus_path: str, output: str, l2: float = L2, k: int = vo.DICTIONARY_SIZE,
                     corpus_format: str = "parquet") -> DataFrame:
    """Fit the corpus to the exact minimum and save that model: (pos, word, weight).

    Fails with ``NotAtMinimumError``, and saves no weights, if the minimum isn't reached.
    """
    if l2 <= 0:
        raise ValueError("l2 must be positive")
    jobs.same_run(spark, output, job="minimum", corpus=corpus_path, format=corpus_format, k=k, l2=l2)
    corpus = packed_corpus(co.read_corpus(spark, corpus_path, corpus_format), output, k)
    found, = mi.minimise(corpus.examples, corpus.size, [mi.Fit(l2)])
    return save_minimum(corpus, found, l2, output).select("pos", "word", "weight")


def cross_validate(spark: SparkSession, corpus_path: str, output: str, grid: Sequence[float] = L2_GRID, folds: int = FOLDS,
                   k: int = vo.DICTIONARY_SIZE, corpus_format: str = "parquet") -> DataFrame:
    """Choose the penalty with the smallest held-out loss, and save the model fitted with it: (l2, documents, heldout_loss, chosen).

    The fits of all penalties and folds share each pass. Equal losses go to the larger penalty.
    """
    jobs.same_run(spark, output, job="cross-validation", corpus=corpus_path, format=corpus_format, k=k, grid=tuple(grid), folds=folds)
    corpus = packed_corpus(co.read_corpus(spark, corpus_path, corpus_format), output, k)
    cells = [(l2, fold) for l2 in grid for fold in range(folds)]
    found = mi.minimise(corpus.examples, corpus.size, [mi.Fit(l2, outside(fold, folds)) for l2, fold in cells])
    held_out = ex.data_terms(corpus.examples, [m.weights for m in found], [inside(fold, folds) for _, fold in cells])
    documents = sum(t.documents for t in held_out[:folds])
    loss = {l2: sum(t.loss for (own, _), t in zip(cells, held_out) if own == l2) / max(1, documents) for l2 in grid}
    best = min(grid, key=lambda l2: (loss[l2], -l2))
    final, = mi.minimise(corpus.examples, corpus.size, [mi.Fit(best, start=np.mean(
        [m.weights for (l2, _), m in zip(cells, found) if l2 == best], axis=0))])
    save_minimum(corpus, final, best, output)
    rows = spark.createDataFrame([(float(l2), documents, loss[l2], l2 == best) for l2 in grid],
                                 "l2 double, documents bigint, heldout_loss double, chosen boolean")
    return spark.read.schema(rows.schema).parquet(written_once(rows, f"{output}/cross_validation"))


def test_quality(parsed: DataFrame, models: DataFrame, rows: int) -> DataFrame:
    """(model, test_documents, test_loss, f1) of each model on the documents that have a dictionary word."""
    scored = stored(sc.score_corpus(parsed, models, rows), "scored")
    loss = scored.groupBy("model").agg(F.count("*").alias("test_documents"),
                                       F.avg(lg.log_loss_term(F.col("margin"), F.col("label"))).alias("test_loss"))
    return (me.with_quality(me.confusion_by_model(scored, models)).select("model", "f1").join(loss, "model", "left")
            .select("model", F.coalesce("test_documents", F.lit(0)).alias("test_documents"), "test_loss", "f1"))


def first_messages(feed: DataFrame) -> DataFrame:
    """Corpus lines (line_id, value) of a feed's messages, each in its earliest delivery."""
    return feed.groupBy("msg_id").agg(F.min_by("value", "received_at").alias("value")).withColumnRenamed("msg_id", "line_id")


def retrain_with_feed(spark: SparkSession, corpus_path: str, feed_path: str, test_path: str, output: str, l2: float = L2,
                      k: int = vo.DICTIONARY_SIZE) -> DataFrame:
    """Fit the corpus without and with the feed's messages, and compare both models on the test corpus.

    Returns (corpus, train_documents, test_documents, test_loss, f1) for ``old`` and ``new``, and
    saves the new model. Its fit starts from the old weights, carried over by word.
    """
    jobs.same_run(spark, output, job="retraining", corpus=corpus_path, feed=feed_path, test_corpus=test_path, k=k, l2=l2)
    lines = co.read_corpus(spark, corpus_path).select("line_id", "value")
    feed = first_messages(co.read_parquet(spark, feed_path, co.FEED_SCHEMA))
    test = parsing.parse_documents(co.read_corpus(spark, test_path))
    known: dict[str, float] = {}
    parts = []
    for name, rows in (("old", lines), ("new", lines.union(feed))):
        corpus = packed_corpus(rows, f"{output}/{name}", k)
        words = corpus.vocab.select("pos", "word").toPandas().sort_values("pos")["word"]
        found, = mi.minimise(corpus.examples, corpus.size, [mi.Fit(l2, start=np.array([known.get(w, 0.0) for w in words]))])
        known = dict(zip(words, found.weights))
        model = save_minimum(corpus, found, l2, f"{output}/{name}", name)
        parts.append(test_quality(test, model, corpus.size).select(
            F.col("model").alias("corpus"), F.lit(found.terms.documents).cast("bigint").alias("train_documents"),
            "test_documents", "test_loss", "f1"))
    rows = parts[0].union(parts[1])
    return spark.read.schema(rows.schema).parquet(written_once(rows, f"{output}/comparison"))


def learning_curve(spark: SparkSession, corpus_path: str, test_path: str, output: str, percents: Sequence[int] = PERCENTS,
                   l2: float = L2, k: int = vo.DICTIONARY_SIZE) -> DataFrame:
    """Quality on the test corpus by the share of the training documents used.

    Returns (percent, train_documents, court_cases, test_loss, f1). All fits share each pass.
    """
    jobs.same_run(spark, output, job="learning-curve", corpus=corpus_path, test_corpus=test_path, k=k, l2=l2, percents=tuple(percents))
    corpus = packed_corpus(co.read_corpus(spark, corpus_path), output, k)
    found = mi.minimise(corpus.examples, corpus.size, [mi.Fit(l2, first_percent(p)) for p in percents])
    models = corpus.models({str(p): m.weights for p, m in zip(percents, found)})
    used = spark.createDataFrame([(str(p), p, m.terms.documents, m.terms.positives) for p, m in zip(percents, found)],
                                 "model string, percent int, train_documents bigint, court_cases bigint")
    test = parsing.parse_documents(co.read_corpus(spark, test_path))
    rows = (used.join(test_quality(test, models, corpus.size * len(percents)), "model")
            .select("percent", "train_documents", "court_cases", "test_loss", "f1"))
    return spark.read.schema(rows.schema).parquet(written_once(rows, f"{output}/curve"))


def audit_labels(spark: SparkSession, corpus_path: str, output: str, l2: float = L2, folds: int = FOLDS,
                 threshold: float = sc.DEFAULT_THRESHOLD, k: int = vo.DICTIONARY_SIZE) -> DataFrame:
    """Documents whose label contradicts a model that never saw them: (doc_id, label, probability).

    Documents that share no word with any document outside their fold can't be judged and are left out.
    """
    jobs.same_run(spark, output, job="label-audit", corpus=corpus_path, k=k, l2=l2, folds=folds, threshold=threshold)
    corpus = packed_corpus(co.read_corpus(spark, corpus_path), output, k)
    found = mi.minimise(corpus.examples, corpus.size, [mi.Fit(l2, outside(fold, folds)) for fold in range(folds)])
    # A word adds to the curvature of a fit exactly if a document of that fit has it.
    models = spark.sparkContext.broadcast([(m.weights, (m.terms.curvature > 0).astype(float)) for m in found])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, *arrays in zip(*batch.columns):
                block, doc_ids = ex.Block.read(*(a.as_buffer() for a in arrays)), doc_ids.as_py()
                chance, judged = np.zeros(len(doc_ids)), np.zeros(len(doc_ids), bool)
                for fold, (weights, known) in enumerate(models.value):
                    mine = block.keys % folds == fold
                    chance[mine] = ex.sigmoid(block.margins(weights))[mine]
                    judged[mine] = block.margins(known)[mine] > 0
                wrong = np.flatnonzero(judged & ((chance >= threshold) != (block.labels > 0)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_ids[i] for i in wrong], pa.string()), pa.array(block.labels[wrong].astype(np.int32)), pa.array(chance[wrong])],
                    ["doc_id", "label", "probability"])

    rows = corpus.examples.mapInArrow(run, "doc_id string, label int, probability double")
    back = spark.read.schema(rows.schema).parquet(written_once(rows, f"{output}/contradictions"))
    return back
