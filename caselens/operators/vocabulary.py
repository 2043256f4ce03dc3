"""Word counts and the frequency-ranked dictionary.

The dictionary holds the K most frequent words, numbered from 0 by falling
count, ties broken by ascending word (binary order), so the cut is deterministic.
Each batch of texts is counted where it lies, and a two-phase hash aggregate adds
these counts up; the top-K is a ``TakeOrderedAndProject``, so only K rows ever reach the single ranking task.
Because the dictionary has at most K rows, it can be broadcast to every join.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.functions.words import split_words

DICTIONARY_SIZE = 20_000
# Largest number of rows a side may have and still be broadcast by hint.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when ``row_bound`` (a proven upper bound on rows) is small.

    Beyond the limit the side is left to the planner (a shuffle join, or an
    adaptive broadcast if its measured size turns out small).
    """
    return F.broadcast(df) if row_bound <= limit else df


def _rank_order() -> list[Column]:
    return [F.col("n").desc(), F.col("word").asc()]


def word_counts(parsed: DataFrame) -> DataFrame:
    """Occurrences of each word over the whole corpus: (word, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = split_words(batch.column(0))[0].value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])

    return parsed.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def top_words(counts: DataFrame, k: int = DICTIONARY_SIZE) -> DataFrame:
    """The ``k`` most frequent words (all of them if fewer): (word, n)."""
    return counts.orderBy(*_rank_order()).limit(k).select("word", "n")


def vocabulary(counts: DataFrame, k: int = DICTIONARY_SIZE) -> DataFrame:
    """The dictionary: (word, pos, n) with pos = 0 .. rows-1 by falling count, then word."""
    ranked = Window.orderBy(*_rank_order())
    return (top_words(counts, k)
            .select("word", (F.row_number().over(ranked) - 1).cast("int").alias("pos"), "n"))


def corpus_vocabulary(parsed: DataFrame, k: int = DICTIONARY_SIZE) -> DataFrame:
    """The dictionary of a parsed corpus."""
    return vocabulary(word_counts(parsed), k)


def requested_words(words: DataFrame) -> DataFrame:
    """Distinct non-null requested words, compared exactly (no trimming or case folding)."""
    return words.select("word").where(F.col("word").isNotNull()).distinct()


def vocab_filter(vocab: DataFrame, words: DataFrame) -> DataFrame:
    """Dictionary entries whose word is requested: (word, pos)."""
    return (vocab.select("word", "pos")
            .join(requested_words(words), "word", "left_semi"))


def word_positions(vocab: DataFrame, words: DataFrame, k: int = DICTIONARY_SIZE) -> DataFrame:
    """The pos of each distinct requested word, or -1 when it is not in the dictionary."""
    dictionary = bounded_broadcast(vocab.select("word", "pos"), k)
    return (requested_words(words)
            .join(dictionary, "word", "left")
            .select("word", F.coalesce(F.col("pos"), F.lit(-1)).cast("int").alias("pos")))
