"""Cost, gradient and one update step of saved weight tables, per model, as Spark jobs.

Features are matched by word (see ``scoring.model_features``). A window per
(model, document) gives each feature row its document's margin, so the
gradient needs no join back from margins to features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens.functions import logistic as lg
from caselens.functions import text as tx

DEFAULT_L2 = 10.0
DEFAULT_RATE = 1e-7


def _with_margin(features: DataFrame) -> DataFrame:
    per_doc = Window.partitionBy("model", "doc_id")
    return features.select("model", "doc_id", "pos",
                           F.sum("weight").over(per_doc).alias("z"),
                           tx.label("doc_id").alias("label"))


def log_loss(features: DataFrame, weights: DataFrame, l2: float = DEFAULT_L2) -> DataFrame:
    """(model, nll, penalty, cost) for every model of ``weights``."""
    docs = (features.groupBy("model", "doc_id").agg(F.sum("weight").alias("z"))
            .select("model", lg.log_loss_term(F.col("z"), tx.label("doc_id")).alias("loss")))
    nll = docs.groupBy("model").agg(F.sum("loss").alias("nll"))
    penalty = weights.groupBy("model").agg(
        (F.lit(l2) * F.sum(F.col("weight") * F.col("weight"))).alias("penalty"))
    return (penalty.join(nll, "model", "left")
            .select("model", F.coalesce(F.col("nll"), F.lit(0.0)).alias("nll"), "penalty")
            .withColumn("cost", F.col("nll") + F.col("penalty")))


def loss_gradient(features: DataFrame, weights: DataFrame, l2: float = DEFAULT_L2) -> DataFrame:
    """(model, pos, gradient) for every row of ``weights``."""
    rows = _with_margin(features)
    data = rows.groupBy("model", "pos").agg(
        F.sum(lg.sigmoid(F.col("z")) - F.col("label")).alias("g"))
    return (weights.select("model", "pos", "weight")
            .join(data, ["model", "pos"], "left")
            .select("model", "pos",
                    (F.coalesce(F.col("g"), F.lit(0.0)) + F.lit(2.0 * l2) * F.col("weight"))
                    .alias("gradient")))


def gradient_step(features: DataFrame, weights: DataFrame, rate: float = DEFAULT_RATE,
                  l2: float = DEFAULT_L2) -> DataFrame:
    """(model, pos, word, weight) after one full-batch update w <- w - rate * gradient."""
    grad = loss_gradient(features, weights, l2)
    return (weights.select("model", "pos", "word", "weight")
            .join(grad, ["model", "pos"], "inner")
            .select("model", "pos", "word",
                    (F.col("weight") - F.lit(rate) * F.col("gradient")).alias("weight")))
