"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.session import run_folder

#: A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The input table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor re-reads files instead of repeating the work.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also when ``body`` uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def label_shares(labels: DataFrame, grade: str, rows: int) -> tuple[float, float]:
    """The shares of the labels with grade 0 and of all others that make up some ``rows``, half of them each."""
    zero, other = labels.agg(F.count_if(F.col(grade) == 0), F.count_if(F.col(grade) > 0)).first()
    return min(1.0, rows / 2 / max(1, zero)), min(1.0, rows / 2 / max(1, other))


def in_shares(grade: str, shares: tuple[float, float]) -> Column:
    """True for the labels (doc_id and a grade) that belong to such shares, the same ones each time."""
    share = F.when(F.col(grade) == 0, shares[0]).otherwise(shares[1])
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)


def distinct_labels(labels: DataFrame, grade: str) -> DataFrame:
    """(doc_id, grade as a whole number), without nulls and repeated rows."""
    return labels.select("doc_id", F.col(grade).cast("int").alias(grade)).dropna().distinct()


def labelled_sample(labels: DataFrame, grade: str, rows: int) -> DataFrame:
    """At most some ``rows`` labels (doc_id, grade), half of them of grade 0 where there are as many.

    Their number is bounded, so they are broadcast and texts are joined where they lie.
    """
    usable = distinct_labels(labels, grade)
    return F.broadcast(usable.where(in_shares(grade, label_shares(usable, grade, rows))))


def connected_components(links: DataFrame, label: str = "components") -> DataFrame:
    """The smallest node that each linked node can reach: (node, root), roots included.

    ``links`` has two columns of comparable nodes. Alternates star contractions (every
    larger neighbour of a node is linked to the node's smallest neighbour, then every
    smaller one), which needs few rounds also for long chains. Each round aggregates before
    it joins, so that a node with very many links is spread over tasks, and is saved.
    """
    a, b = links.columns
    edges = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .where("u <> v").distinct(), label)

    def contract(stars: DataFrame, larger: bool) -> DataFrame:
        least = stars.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        near = stars.join(least, "u")
        moved = near.where("v > u" if larger else "v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return moved if larger else moved.union(least.select("u", "m"))

    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = contract(both, larger=True).where("u <> v").distinct()
        edges = saved(contract(large, larger=False).where("u <> v").distinct(), label)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())
