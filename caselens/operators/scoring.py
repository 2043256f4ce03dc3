"""Scoring documents with saved weight tables, matched by word.

A weight table has rows (model, pos, word, weight). A document's features under
a model are the distinct positions whose word is one of the document's tokens;
a document with no feature is dropped. margin = sum of feature weights and
probability = sigmoid(margin), finite for every margin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions import logistic as lg
from caselens.functions import text as tx
from caselens.operators.vocabulary import BROADCAST_ROW_LIMIT, bounded_broadcast

DEFAULT_THRESHOLD = 0.3


def weight_table(weights: DataFrame) -> DataFrame:
    """Clean a weight table: rows equal in (model, pos) are copies, so keep one of each."""
    return weights.select("model", "pos", "word", "weight").distinct()


def with_model(weights: DataFrame, model: str) -> DataFrame:
    """Turn a single model's (pos, word, weight) into a weight table named ``model``."""
    return weights.select(F.lit(model).alias("model"), "pos", "word", "weight")


def document_words(parsed: DataFrame, weights: DataFrame | None = None,
                   weight_rows: int | None = None) -> DataFrame:
    """Distinct (doc_id, word) pairs; lines sharing an id merge into one document.

    A line's repeated words are dropped before they are looked up. With ``weights``, words that
    no model has are dropped before pairs are shuffled.
    """
    tokens = parsed.select("doc_id", F.explode(F.array_distinct(tx.tokens("text"))).alias("word"))
    if weights is not None:
        known = weights.select("word").distinct()
        known = known if weight_rows is None else bounded_broadcast(known, weight_rows, BROADCAST_ROW_LIMIT)
        tokens = tokens.join(known, "word", "left_semi")
    return tokens.select("doc_id", "word").distinct()


def model_features(doc_words: DataFrame, weights: DataFrame,
                   weight_rows: int | None = None) -> DataFrame:
    """(model, doc_id, pos, weight) for every model position whose word the document contains.

    The weight table is broadcast when its row count is known to be small
    (``weight_rows``); otherwise the planner chooses, from measured sizes.
    """
    table = weights.select("model", "word", "pos", "weight")
    if weight_rows is not None:
        table = bounded_broadcast(table, weight_rows, BROADCAST_ROW_LIMIT)
    return doc_words.join(table, "word", "inner").select("model", "doc_id", "pos", "weight")


def margins(features: DataFrame) -> DataFrame:
    """(model, doc_id, margin) for every kept document."""
    return features.groupBy("model", "doc_id").agg(F.sum("weight").alias("margin"))


def score_documents(features: DataFrame) -> DataFrame:
    """(model, doc_id, margin, probability)."""
    return margins(features).select(
        "model", "doc_id", "margin", lg.sigmoid(F.col("margin")).alias("probability"))


def classify(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD,
             prefix: str = tx.POSITIVE_PREFIX) -> DataFrame:
    """Add label and prediction (1 when probability >= threshold, inclusive)."""
    return scores.select(
        "*",
        tx.label("doc_id", prefix).alias("label"),
        (F.col("probability") >= F.lit(threshold)).cast("int").alias("prediction"))


def score_corpus(parsed: DataFrame, weights: DataFrame, weight_rows: int | None = None,
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Parsed corpus + weight table -> (model, doc_id, margin, probability, label, prediction)."""
    feats = model_features(document_words(parsed, weights, weight_rows), weights, weight_rows)
    return classify(score_documents(feats), threshold)


def misclassified(predictions: DataFrame) -> DataFrame:
    """Documents whose prediction differs from the label, with FP / FN outcome."""
    return (predictions.where(F.col("prediction") != F.col("label"))
            .select("model", "doc_id", "label", "probability",
                    F.when(F.col("label") == 0, F.lit("FP")).otherwise(F.lit("FN")).alias("outcome")))
