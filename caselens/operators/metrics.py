"""Confusion counts, precision, recall and F1, all in one aggregation pass.

precision is null when nothing is predicted positive, recall when there is no
positive label; F1 is null when nothing is predicted positive and 0.0 when
every positive prediction is wrong. f1_percent rounds half up to two places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_COLUMNS = ["tp", "fp", "fn", "tn"]
QUALITY_COLUMNS = COUNT_COLUMNS + ["precision", "recall", "f1", "f1_percent"]
# Decision thresholds of a sweep: 0.1, 0.2, ..., 0.9.
SWEEP_THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def _counts(label: Column, prediction: Column) -> list[Column]:
    return [
        F.count_if((label == 1) & (prediction == 1)).alias("tp"),
        F.count_if((label == 0) & (prediction == 1)).alias("fp"),
        F.count_if((label == 1) & (prediction == 0)).alias("fn"),
        F.count_if((label == 0) & (prediction == 0)).alias("tn"),
    ]


def confusion_counts(predictions: DataFrame, *keys: str) -> DataFrame:
    """(keys..., tp, fp, fn, tn) per group; a global count when no key is given."""
    grouped = predictions.groupBy(*keys) if keys else predictions.groupBy()
    return grouped.agg(*_counts(F.col("label"), F.col("prediction")))


def confusion_by_model(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Counts per model; a model with no scored document gets zeros."""
    counts = confusion_counts(predictions, "model")
    return (models.select("model").distinct()
            .join(counts, "model", "left")
            .select("model", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in COUNT_COLUMNS]))


def precision(tp: Column, fp: Column) -> Column:
    return F.when(tp + fp > 0, tp / (tp + fp))


def recall(tp: Column, fn: Column) -> Column:
    return F.when(tp + fn > 0, tp / (tp + fn))


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    return F.when(tp + fp > 0, (2 * tp) / (2 * tp + fp + fn))


def f1_percent(tp: Column, fp: Column, fn: Column) -> Column:
    """F1 in percent, rounded half up to two places from the counts, so that ties are exact."""
    whole = 2 * tp + fp + fn
    doubled = 40_000 * tp + whole  # twice the hundredths of a percent, plus one half
    return F.when(tp + fp > 0, (doubled - doubled % (2 * whole)) / (2 * whole) / 100.0)


def with_quality(counts: DataFrame) -> DataFrame:
    """Add precision, recall, f1 and f1_percent to a table of confusion counts."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (counts
            .withColumn("precision", precision(tp, fp).cast("double"))
            .withColumn("recall", recall(tp, fn).cast("double"))
            .withColumn("f1", f1(tp, fp, fn).cast("double"))
            .withColumn("f1_percent", f1_percent(tp, fp, fn).cast("double")))


def threshold_sweep(scored: DataFrame, models: DataFrame,
                    thresholds: list[float] | None = None) -> DataFrame:
    """Counts and F1 per model and threshold, from one aggregation over the documents.

    Each threshold contributes four conditional counts to the same aggregate,
    so documents are read once and never paired with the threshold list.
    """
    thresholds = thresholds or SWEEP_THRESHOLDS
    label = F.col("label")
    aggs = []
    for i, t in enumerate(thresholds):
        pred = (F.col("probability") >= F.lit(t)).cast("int")
        aggs.extend(c.alias(f"{name}_{i}") for c, name in
                    zip([F.count_if((label == 1) & (pred == 1)), F.count_if((label == 0) & (pred == 1)),
                         F.count_if((label == 1) & (pred == 0)), F.count_if((label == 0) & (pred == 0))],
                        COUNT_COLUMNS))
    wide = scored.groupBy("model").agg(*aggs)
    wide = models.select("model").distinct().join(wide, "model", "left")
    rows = F.explode(F.array(*[
        F.struct(F.lit(t).cast("double").alias("threshold"),
                 *[F.coalesce(F.col(f"{name}_{i}"), F.lit(0)).cast("bigint").alias(name)
                   for name in COUNT_COLUMNS])
        for i, t in enumerate(thresholds)])).alias("r")
    long = wide.select("model", rows).select("model", "r.*")
    return long.withColumn("f1", f1(F.col("tp"), F.col("fp"), F.col("fn")).cast("double"))
