"""How well models rank documents, which words carry a prediction, and which words go with a class.

Ranking measures need, for every margin, the number of documents below it. Margins are counted
first and then dealt into ranges, so that running totals come from many tasks and only one row
per range is summed in order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.functions import logistic as lg
from caselens.operators import metrics as me
from caselens.operators.scoring import DEFAULT_THRESHOLD
from caselens.operators.vocabulary import BROADCAST_ROW_LIMIT, bounded_broadcast

#: Decimals that margins are rounded to, so that equal sums in another order tie, and ranges per model.
MARGIN_DECIMALS, RANGES = 9, 200
EXPLAINED_WORDS = 5


def rounded(margin: Column) -> Column:
    # Adding zero turns -0.0 into 0.0.
    return F.round(margin, MARGIN_DECIMALS) + F.lit(0.0)


def margin_totals(scored: DataFrame, ranges: int = RANGES) -> DataFrame:
    """Per model and distinct margin of ``scored`` (model, margin, label): the documents at it, below it, and in all.

    Returns (model, m, pos, neg, pos_below, neg_below, positives, negatives).
    """
    counts = (scored.groupBy("model", rounded(F.col("margin")).alias("m"))
              .agg(F.sum("label").cast("bigint").alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
    borders = F.percentile_approx("m", F.array(*(F.lit(i / ranges) for i in range(1, ranges))))
    cuts = counts.groupBy("model").agg(borders.alias("cuts"))
    placed = (counts.join(F.broadcast(cuts), "model")
              .withColumn("range", F.size(F.filter("cuts", lambda c: c <= F.col("m")))).drop("cuts"))
    before = Window.partitionBy("model").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("model")
    offsets = (placed.groupBy("model", "range").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
               .select("model", "range", F.coalesce(F.sum("p").over(before), F.lit(0)).alias("pos_before"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("neg_before"),
                       F.sum("p").over(whole).alias("positives"), F.sum("n").over(whole).alias("negatives")))
    upto = Window.partitionBy("model", "range").orderBy("m").rowsBetween(Window.unboundedPreceding, -1)

    def below(side: str) -> Column:
        return (F.col(f"{side}_before") + F.coalesce(F.sum(side).over(upto), F.lit(0))).alias(f"{side}_below")

    return (placed.join(F.broadcast(offsets), ["model", "range"])
            .select("model", "m", "pos", "neg", below("pos"), below("neg"), "positives", "negatives"))


def ranking_quality(scored: DataFrame, models: DataFrame) -> DataFrame:
    """(model, positives, negatives, auc, average_precision) for each of ``models`` (model).

    Equal margins count half in auc; it is null if a class is empty, average_precision without label-1 documents.
    """
    from_here = F.col("positives") - F.col("pos_below")
    precision = from_here / (from_here + F.col("negatives") - F.col("neg_below"))
    sums = margin_totals(scored).groupBy("model", "positives", "negatives").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)).alias("won"), F.sum(precision * F.col("pos")).alias("precise"))
    p, n = (F.coalesce(F.col(c), F.lit(0)) for c in ("positives", "negatives"))
    return (models.select("model").distinct().join(sums, "model", "left")
            .select("model", p.alias("positives"), n.alias("negatives"),
                    F.when((p > 0) & (n > 0), F.col("won") / p.cast("double") / n).alias("auc"),
                    F.when(p > 0, F.col("precise") / p).alias("average_precision")))


def best_thresholds(scored: DataFrame, models: DataFrame) -> DataFrame:
    """(model, cut, threshold, train_f1): the margin from which on predicting 1 gives the best F1, ties to the larger margin.

    Without label-1 documents the cut is that of the default threshold and train_f1 is null.
    """
    tp, fp = F.col("positives") - F.col("pos_below"), F.col("negatives") - F.col("neg_below")
    f1 = 2 * tp / (tp + fp + F.col("positives"))
    best = (margin_totals(scored).where("positives > 0").groupBy("model")
            .agg(F.max(F.struct(f1.alias("f1"), "m")).alias("best")))
    default = math.log(DEFAULT_THRESHOLD / (1 - DEFAULT_THRESHOLD))
    return (models.select("model").distinct().join(best, "model", "left")
            .select("model", F.coalesce("best.m", F.lit(default)).alias("cut"),
                    F.when(F.col("best").isNull(), F.lit(DEFAULT_THRESHOLD)).otherwise(lg.sigmoid(F.col("best.m"))).alias("threshold"),
                    F.col("best.f1").alias("train_f1")))


def quality_at_cuts(scored: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add tp, fp, fn, tn and f1 on ``scored`` (model, margin, label) to ``cuts`` (model, cut, ...)."""
    predicted = scored.join(F.broadcast(cuts.select("model", "cut")), "model").select(
        "model", "label", (rounded(F.col("margin")) >= F.col("cut")).cast("int").alias("prediction"))
    counts = me.confusion_by_model(predicted, cuts)
    return cuts.join(counts, "model").withColumn("f1", me.f1(F.col("tp"), F.col("fp"), F.col("fn")).cast("double"))


def strongest_words(doc_words: DataFrame, weights: DataFrame, weight_rows: int, k: int = EXPLAINED_WORDS) -> DataFrame:
    """(model, doc_id, rank, word, weight): each document's ``k`` features of largest absolute weight, ties by pos.

    Spark applies the limit to each task's rows before it brings a document's rows together.
    """
    table = bounded_broadcast(weights.select("model", "word", "pos", "weight"), weight_rows, BROADCAST_ROW_LIMIT)
    order = Window.partitionBy("model", "doc_id").orderBy(F.abs("weight").desc(), "pos")
    return (doc_words.join(table, "word").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("model", "doc_id", "rank", "word", "weight"))


def class_association(examples: DataFrame, vocab: DataFrame, k: int) -> DataFrame:
    """(pos, word, court_documents, other_documents, chi_squared) for each word of ``vocab`` over ``examples`` (doc_id, label, idx).

    A position of -1 stands for every document, so that one pass counts words and documents alike.
    """
    counts = (examples.select("label", F.explode(F.concat(F.array(F.lit(-1)), "idx")).alias("pos"))
              .groupBy("pos").agg(F.sum("label").cast("bigint").alias("a"), F.count_if(F.col("label") == 0).alias("b")))
    everywhere = Window.partitionBy()  # one row per dictionary word

    def exact(count: Column) -> Column:
        return count.cast("decimal(19,0)")

    a, b = F.col("a"), F.col("b")
    c, d = F.col("courts") - a, F.col("others") - b
    gap = (exact(a) * exact(d) - exact(b) * exact(c)).cast("double")
    sides = [(a + b), (c + d), (a + c), (b + d)]
    share = gap / sides[0] / sides[1] * (gap / sides[2] / sides[3]) * (a + b + c + d)
    totals = (counts.withColumn("courts", F.max(F.when(F.col("pos") < 0, a)).over(everywhere))
              .withColumn("others", F.max(F.when(F.col("pos") < 0, b)).over(everywhere)).where("pos >= 0"))
    possible = (c + d > 0) & (a + c > 0) & (b + d > 0)
    return (totals.join(bounded_broadcast(vocab.select("pos", "word"), k), "pos")
            .select("pos", "word", a.alias("court_documents"), b.alias("other_documents"), F.when(possible, share).alias("chi_squared")))
