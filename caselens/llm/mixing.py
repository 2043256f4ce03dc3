"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but at most
``max_epochs`` times its own size; what a capped source can't use is shared among the
others by weight until no source is above its cap. A source's documents are then repeated
as whole copies plus one more copy for a seeded part of them, chosen so that the words
taken differ from the target by at most half a document.

Everything is built-in DataFrame operations. The documents are never sorted or shuffled:
the choice depends on a document's seeded key and one cut-off key per source, which is
found from a histogram of keys (summed before the shuffle, so a source that holds most of
the rows costs no more than others) and the few rows of one histogram bin.

Defined results for odd rows: a null text has size 0; a null source is a source of its own;
repeated rows are chosen together; no documents give no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.llm.common import WORD_PATTERN, free_name, read_table, saved

MAX_EPOCHS = 3.0
SEED = 20_011
#: Keys have 63 bits; the histogram uses the upper ones.
KEY_BITS, BIN_BITS = 63, 16


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def sampling_key(doc_id: Column, seed: int = SEED) -> Column:
    """A seeded, evenly spread, non-negative number for a document id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 1)


def water_level(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> float:
    """The words per unit of weight at which the capped shares of ``sources`` sum to ``total``.

    ``sources`` has (source_size, weight). Each round caps the sources that are above their
    limit and spreads what is left over the others; only three sums reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, capped = 0.0, -1
    while True:
        is_capped = cap <= F.col("weight") * F.lit(level)
        row = sources.agg(F.count(F.when(is_capped, 1)), F.sum(F.when(is_capped, cap)),
                          F.sum(F.when(~is_capped, F.col("weight")))).first()
        if not row[2]:
            return math.inf
        if row[0] == capped:
            return level
        capped, level = row[0], max(level, (total - (row[1] or 0.0)) / row[2])


def mixing_plan(sizes: DataFrame, weights: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """How often each source's documents are taken.

    ``sizes`` has (source, size, key), one row per document; ``weights`` has
    (source, source_size, weight), one row per source. Returns (source, source_size, target,
    whole, cut): every document is taken ``whole`` times, and once more if its key is at
    most ``cut``.
    """
    total = float(weights.agg(F.sum("source_size")).first()[0] or 0)
    level = water_level(weights.where("source_size > 0"), total, max_epochs)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    target = F.when(F.col("source_size") == 0, F.lit(0.0)).otherwise(
        F.least(cap, F.col("weight") * F.lit(level)))
    ratio = F.col("target") / F.greatest("source_size", F.lit(1))
    plan = (weights.select("source", "source_size", target.cast("double").alias("target"))
            .withColumn("whole", F.floor(ratio).cast("int"))
            .withColumn("quota", F.col("target") - F.col("whole") * F.col("source_size")))

    same = F.col("s.source").eqNullSafe(F.col("p.source"))
    bin_of = F.shiftright("key", KEY_BITS - BIN_BITS)
    bins = (sizes.groupBy("source", bin_of.alias("bin")).agg(F.sum("size").alias("size")))
    order = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0)))
    # The bin in which the extra copies reach the quota.
    last = (bins.alias("s").join(plan.alias("p"), same)
            .where((F.col("quota") >= 0.5) & (F.col("before") <= F.col("quota")) & (F.col("quota") < F.col("before") + F.col("s.size")))
            .select("s.source", "bin", "before", "quota"))
    rows = (sizes.alias("s").join(last.alias("p"), same & (bin_of == F.col("bin")))
            .groupBy("s.source", "key", "before", "quota", "bin").agg(F.sum("size").alias("size")))
    upto = Window.partitionBy("source").orderBy("key")
    fits = F.col("before") + F.sum("size").over(upto) - F.col("size") / 2 <= F.col("quota")
    first_key = F.shiftleft("bin", KEY_BITS - BIN_BITS)
    cuts = (rows.withColumn("fits", fits).groupBy("source")
            .agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("key"))), F.min(first_key) - 1).alias("cut")))
    return (plan.alias("s").join(cuts.alias("p"), same, "left")
            .select("s.source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")))


def cyclic_weights(source_sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating, for the sources in code point order, null last.

    ``source_sizes`` has (source, source_size), one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return source_sizes.withColumn("weight", ((rank - 1) % cycle + 1).cast("double"))


def plan_documents(docs: DataFrame, weights: DataFrame | None = None,
                   max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Sizes (doc_id, source, size, key) and the mixing plan of ``docs`` (doc_id, source, text).

    ``weights`` has (source, weight); without it weights 1, 2, 3 repeat over the sources.
    A source without a weight counts as 0 and isn't taken.
    """
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              sampling_key(F.col("doc_id"), seed).alias("key")), "mixing-sizes")
    by_source = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing-sources")
    if weights is None:
        weighted = cyclic_weights(by_source)
    else:
        weighted = (by_source.alias("s")
                    .join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
                    .select("s.source", "source_size",
                            F.coalesce(F.col("w.weight"), F.lit(0)).cast("double").alias("weight")))
    weighted = saved(weighted, "mixing-weights")
    return sizes, saved(mixing_plan(sizes, weighted, max_epochs), "mixing-plan")


def copies(key: Column) -> Column:
    """How often a document is taken, given the plan beside it under the alias p."""
    return F.col("p.whole") + (key <= F.col("p.cut")).cast("int")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None,
                max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as the mix takes it."""
    _, plan = plan_documents(docs, weights, max_epochs, seed)
    times = F.array_repeat(F.lit(True), copies(sampling_key(F.col("d.doc_id"), seed)))
    name = free_name(docs, "taken")
    return (docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("d.*", F.explode(times).alias(name)).drop(name))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its size, its source's size and target, and the words taken."""
    sizes, plan = plan_documents(read_table(spark, tables_dir, "documents"))
    return (sizes.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * copies(F.col("key"))).alias("taken"), F.col("d.source").alias("source")))
