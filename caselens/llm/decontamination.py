"""Benchmark decontamination by winnowing.

A document is contaminated where it repeats ``WINDOW`` consecutive words of a benchmark
item. Comparing all windows of all documents would shuffle the corpus many times over, so
both sides are first reduced to fingerprints: hashes of ``GRAM`` consecutive words, of which
each run of ``WINDOW - GRAM + 1`` hashes keeps the smallest. Equal windows keep equal
fingerprints, so joining the two sets finds every shared window. Only the documents found
are read again, and their windows are compared word by word and extended to full hits.

Items of fewer than ``WINDOW`` words count as one window; their whole word sequence serves
as an additional fingerprint. Everything is built-in DataFrame operations.

Defined results for odd rows: a null or wordless text has no words and no hits; a null or
wordless item is never found; items that share an id are one item, and hits of an item
without an id count as hits but name no item; repeated documents each get their row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.common import free_name, let, read_table, saved

#: Consecutive words that make a hit, and the words that one fingerprint spans.
WINDOW, GRAM = 10, 5
#: Item tables of up to this many rows (some 100 MB) are sent to every executor.
BROADCAST_ROWS = 2_000_000
#: ASCII characters other than letters and digits separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


def exact_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case."""
    return _split(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase))


def rough_words(text: Column) -> Column:
    """As many words as ``exact_words``, all letters in lower case: equal if those are, and faster."""
    return _split(F.lower(F.coalesce(text, F.lit(""))))


def _runs(values: Column, n: int, of: callable) -> Column:
    """``of(i)`` for the start i (from 0) of every run of n consecutive ``values``."""
    last = F.size(values) - n
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), of)).otherwise(F.array().cast("array<bigint>"))


def gram_hashes(word_hashes: Column, n: int) -> Column:
    """One hash for each run of n consecutive words."""
    return _runs(word_hashes, n, lambda i: F.xxhash64(*(F.get(word_hashes, i + k) for k in range(n))))


def fingerprints(words: Column, short: list[int], window: int = WINDOW, gram: int = GRAM) -> Column:
    """The smallest hash of each run of hashes, and those of all runs of ``short`` lengths."""
    span = window - gram + 1

    def winnow(hashes: Column) -> Column:
        return _runs(hashes, span, lambda i: F.least(*(F.get(hashes, i + k) for k in range(span))))

    def both(hashes: Column) -> Column:
        kept = let(gram_hashes(hashes, gram), winnow)
        return F.array_distinct(F.concat(kept, *(gram_hashes(hashes, n) for n in short)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), both)


def windows(words: Column, lengths: list[int]) -> Column:
    """(pos, n, words) for all runs of the given lengths, words joined by a space."""
    def runs(w: Column, n: int) -> Column:
        last = F.size(w) - n + 1
        found = F.transform(F.sequence(F.lit(1), last), lambda i: F.struct(
            i.alias("pos"), F.lit(n).alias("n"), F.array_join(F.slice(w, i, n), " ").alias("words")))
        return F.when(last >= 1, found).otherwise(F.array().cast("array<struct<pos:int,n:int,words:string>>"))

    return let(words, lambda w: F.concat(*(runs(w, n) for n in lengths)))


def small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has few enough rows; else the planner chooses the join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def covered_words(runs: Column) -> Column:
    """Number of positions under (pos, n) runs that are sorted by pos."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("upto"))

    def add(state: Column, run: Column) -> Column:
        end = run["pos"] + run["n"]
        return F.struct((state["covered"] + F.greatest(F.lit(0), end - F.greatest(state["upto"], run["pos"])))
                        .alias("covered"), F.greatest(state["upto"], end).alias("upto"))

    return F.aggregate(runs, start, add, lambda s: s["covered"])


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """One row per document: (doc_id, text_key, n_words, n_hit, item_ids).

    ``docs`` has (doc_id, text), ``items`` (item_id, text); other columns are ignored.
    ``text_key`` is a hash of the text, and ``item_ids`` the sorted ids, as strings, of the
    items of which a window occurs.
    """
    items = saved(items.select(F.col("item_id").cast("string").alias("item_id"), exact_words(F.col("text")).alias("w"))
                  .where(F.size("w") > 0), "benchmark-words")
    short = sorted(r[0] for r in items.select(F.size("w")).where(F.size("w") < window).distinct().collect())

    text_key = F.xxhash64("text").alias("text_key")
    # The rough words of an item are those of its exact words, joined.
    prints = small(saved(items.select(F.explode(fingerprints(rough_words(F.array_join("w", " ")), short, window, gram))
                                      .alias("print")).distinct(), "benchmark-prints"))
    # One row without a print for each document carries its word count.
    rows = docs.select("doc_id", text_key, rough_words(F.col("text")).alias("w")).select(
        "doc_id", "text_key", F.size("w").alias("n_words"),
        F.explode(F.concat(F.array(F.lit(None).cast("bigint")), fingerprints(F.col("w"), short, window, gram))).alias("print"))
    found = saved(rows.join(prints.withColumn("shared", F.lit(True)), "print", "left")
                  .where(F.col("print").isNull() | F.col("shared"))
                  .select("doc_id", "text_key", "n_words", F.col("shared").isNotNull().alias("shared")), "shared-prints")
    suspects = found.where("shared").select("doc_id", "text_key").distinct()

    item_windows = saved(items.select("item_id", F.explode(windows(F.col("w"), [*short, window])).alias("x"))
                         .where((F.col("x.n") == window) | (F.size("w") == F.col("x.n")) if short else F.lit(True))
                         .select("item_id", "x.words").distinct(), "benchmark-windows")
    hits = saved(docs.select("doc_id", text_key, "text").join(suspects, ["doc_id", "text_key"], "left_semi")
                 .select("doc_id", "text_key", F.explode(windows(exact_words(F.col("text")), [*short, window])).alias("x"))
                 .select("doc_id", "text_key", "x.*")
                 .join(small(item_windows.select("words").distinct()), "words")
                 .distinct(), "benchmark-hits")
    spans = (hits.groupBy("doc_id", "text_key")
             .agg(covered_words(F.sort_array(F.collect_set(F.struct("pos", "n")))).alias("n_hit")))
    named = (hits.select("doc_id", "text_key", "words").distinct().join(item_windows, "words")
             .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    dirty = spans.join(named, ["doc_id", "text_key"])
    return (found.where(~F.col("shared")).drop("shared").join(dirty, ["doc_id", "text_key"], "left")
            .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no window of a benchmark item occurs."""
    same_id, same_text = free_name(docs, "dirty_id"), free_name(docs, "dirty_key")
    dirty = (find_contamination(docs, items).where("n_hit > 0")
             .select(F.col("doc_id").alias(same_id), F.col("text_key").alias(same_text)).distinct())
    return docs.join(dirty, (docs["doc_id"] == F.col(same_id)) & (F.xxhash64(docs["text"]) == F.col(same_text)), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside a benchmark window, and the items found."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "item_ids")
