"""From raw documents to token files: the stages of a training corpus, in order.

Every stage takes the documents that the stage before it kept, stored as Parquet, and returns
those that it keeps itself, with the same columns; the last one stores their token ids and
describes them. Every run starts anew, in folders of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caselens.llm import decontamination, mixing, simhash, token_files, toxicity
from caselens.llm.common import read_table, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the table ``labels``."""
    return toxicity.remove_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the table ``benchmark``."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its share of the mix asks for."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Store the token ids, and say for each document where they are."""
    return token_files.stored_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
