"""Phrases whose words stand together more often than chance, mined by dynamic itemset counting.

A phrase can be frequent only if the phrases without its first and without its last word are.
Counting lengths one after the other would read the corpus once per length. Instead the corpus
is dealt into ``PARTS`` parts that are scanned in a cycle, and several lengths are counted in each
scan: words from the first scan on, and a longer phrase from the scan after both of its
subphrases have reached the threshold. Every phrase is counted for one full cycle, wherever that
starts, so that its count is exact. Scanning ends when no phrase is left to count.

A scan is a Spark job over coded texts. Its tasks add up their own counts and deal them out by
the phrases' hashes, and each shard brings its counts up to date. With each phrase goes the
number of a block that holds it, so that in the end only this block spells it out. Phrases that
have reached the threshold are stored as sorted arrays that the next scan's workers map into
memory. The score then compares a phrase's count with what its parts' counts would give by chance.

Everything is counted per language. Defined results for odd rows: a null text has no words, a
null language counts as ``und``; repeated rows count as often as they occur; no documents give no
phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.llm.common import read_table, saved
from caselens.llm.repeats import mixed, run_hashes
from caselens.llm.shard_files import ShardFiles, mounted_folder, shard_count, store_arrays
from caselens.llm.token_files import slices
from caselens.session import run_folder

#: Least count of a phrase, most words in it, and phrases reported per language.
LEAST_COUNT, LONGEST, REPORTED = 100, 5, 2000
#: A phrase is dropped if a longer one around it has at least this percentage of its count.
ABSORBED_PERCENT = 100
PARTS = 3
#: Text coded at once, phrases added up in a task before they are sent on, and text per shard of counts.
SLICE_BYTES, HELD_PHRASES, SHARD_BYTES = 3 << 20, 1_500_000, 16 << 20
#: A phrase's key is its hash, with its length in the last bits.
LENGTH_BITS = np.uint64(7)
#: Columns of a shard's phrases: counts, a block that holds each, the scan from which it is counted, and the scan after
#: which it was frequent, from 1 (0: not yet).
COLUMNS = {"keys": np.uint64, "n": np.uint64, "home": np.uint64, "start": np.uint16, "reached": np.uint16}
STATE = f"shard bigint, {', '.join(f'{c} binary' for c in COLUMNS)}, grown boolean"
#: Bits for a block's number within its task.
BLOCK_BITS = 24

BLOCKS = ("block bigint, part int, words array<string>, word_langs array<int>, hashes binary, places binary, "
          "langs array<string>, n_words array<bigint>")


def tokens(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray, list[str]]:
    """Distinct words of a batch (lang, text), each token's word or -1 at a border, its language, and the languages."""
    langs = pc.dictionary_encode(pc.fill_null(batch.column(0), "und"))
    # A full stop of its own stands for every border, also at the end of a text.
    texts = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(batch.column(1), "")), ".", "")
    lists = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"[.,;:!?\n\x0B\f\r]", " . "))
    words = pc.dictionary_encode(pc.list_flatten(lists))
    which = words.indices.to_numpy().astype(np.int64)
    lang = langs.indices.to_numpy()[pc.list_parent_indices(lists).to_numpy()]
    spelled = words.dictionary
    border = pc.equal(spelled, ".").to_numpy(zero_copy_only=False)
    empty = pc.equal(spelled, "").to_numpy(zero_copy_only=False)
    real = ~empty[which]
    which = np.where(border[which], -1, which)[real]
    return spelled, which, lang[real], langs.dictionary.to_pylist()


def hashed(spelled: pa.Array, which: np.ndarray, lang: np.ndarray, langs: list[str]) -> np.ndarray:
    """A hash of each token and its language; 0 at borders."""
    words = np.array([xxhash.xxh64_intdigest(w) for w in spelled.to_pylist()], np.uint64)
    seeds = np.array([xxhash.xxh64_intdigest(x) for x in langs], np.uint64)
    return np.where(which < 0, np.uint64(0), mixed(words[which], seeds[lang]) | np.uint64(1))


def keys_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """The key of the phrase of ``length`` words that starts at each token."""
    return run_hashes(hashes, length) & ~LENGTH_BITS | np.uint64(length)


def packed(numbers: np.ndarray) -> bytes:
    """The bytes of all numbers by their weight, which compresses better, by Zstandard."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind)[:, 0]


def coded_texts(docs: DataFrame, parts: int) -> DataFrame:
    """Blocks of hashed tokens: their part of the corpus, distinct words with their hashes, these' places, and the words per language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        number = task << BLOCK_BITS
        for batch in batches:
            for start, rows in slices(batch.column(1), SLICE_BYTES):
                spelled, which, lang, langs = tokens(batch.slice(start, rows))
                distinct, first, places = np.unique(hashed(spelled, which, lang, langs), return_index=True, return_inverse=True)
                words = spelled.take(pa.array(np.maximum(which[first], 0)))
                number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.array([(task + number) % parts], pa.int32()),
                     pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
                     pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.array(lang[first].astype(np.int32))),
                     pa.array([packed(distinct)], pa.binary()),
                     pa.array([packed(places.astype(np.uint32))], pa.binary()), pa.array([langs], pa.list_(pa.string())),
                     pa.array([np.bincount(lang[which >= 0], minlength=len(langs))], pa.list_(pa.int64()))],
                    ["block", "part", "words", "word_langs", "hashes", "places", "langs", "n_words"])

    return docs.select("lang", "text").mapInArrow(run, BLOCKS)


def first_scans(hashes: np.ndarray, frequent: ShardFiles | None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length the places of the phrases that can be frequent, their keys, and the scan from which they are counted."""
    keys = keys_of(hashes, 1)
    places = np.flatnonzero(hashes)
    starts = np.zeros(len(places), np.int64)
    for length in range(1, LONGEST + 1):
        yield length, places, keys[places], starts
        if frequent is None or length == LONGEST:
            return
        distinct, back = np.unique(keys[places], return_inverse=True)
        reached = np.zeros(len(hashes) + 1, np.int64)  # the scan after which a phrase was frequent, from 1; 0: not yet
        reached[places] = frequent.find(distinct, "reached")[1][back]
        places = np.flatnonzero((reached[:-1] > 0) & (reached[1:] > 0))
        if not len(places):
            return
        starts = np.maximum(reached[places], reached[places + 1])
        keys = keys_of(hashes, length + 1)


def scan(blocks: DataFrame, number: int, parts: int, shards: int, frequent: ShardFiles | None) -> DataFrame:
    """Counts of all phrases that scan ``number`` counts, in the form of ``STATE``."""
    def dealt(held: list[tuple[np.ndarray, np.ndarray, int]]) -> pa.RecordBatch:
        """The held phrases (keys, starts, and the block of all of them) added up; empties ``held``."""
        keys, starts, homes_of = zip(*held)
        held.clear()
        ends = np.cumsum([len(k) for k in keys])
        keys, starts = np.concatenate(keys), np.concatenate(starts)
        keys, first, n = np.unique(keys, return_index=True, return_counts=True)
        homes = np.array(homes_of)[np.searchsorted(ends, first, "right")]
        shard = (keys % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        bounds = np.searchsorted(shard[order], np.arange(shards + 1))
        columns = keys, n, homes, starts[first], np.zeros(len(keys), np.uint16)
        return state_rows([(int(s), [c[order[bounds[s]:bounds[s + 1]]] for c in columns], False) for s in np.flatnonzero(np.diff(bounds))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, int]] = []
        for batch in batches:
            for i in range(len(batch)):
                block, distinct, places = (column[i].as_py() for column in batch.columns)
                hashes = unpacked(distinct, np.uint64)[unpacked(places, np.uint32)]
                for _, _, keys, starts in first_scans(hashes, frequent):
                    now = starts + parts > number
                    held.append((keys[now], starts[now].astype(np.uint16), block))
                    if sum(len(k) for k, *_ in held) >= HELD_PHRASES:
                        yield dealt(held)
        if any(len(k) for k, *_ in held):
            yield dealt(held)

    return blocks.where(F.col("part") == number % parts).select("block", "hashes", "places").mapInArrow(run, STATE)


def state_rows(rows: list[tuple[int, list[np.ndarray], bool]]) -> pa.RecordBatch:
    """Rows of ``STATE`` from shards, their ``COLUMNS``, and whether phrases that can grow became frequent."""
    shard, columns, grown = zip(*rows) if rows else [()] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(shard, pa.int64()),
         *(pa.array([packed(c[i].astype(kind)) for c in columns], pa.binary()) for i, kind in enumerate(COLUMNS.values())),
         pa.array(grown, pa.bool_())], ["shard", *COLUMNS, "grown"])


def add_up(state: DataFrame, number: int, parts: int, least: int, folder: str) -> DataFrame:
    """Bring all counts up to date after scan ``number``, and store which phrases are frequent by now.

    Phrases that were counted for a full cycle and stayed rare are dropped.
    """
    def merge(table: pa.Table) -> pa.Table:
        keys, n, home, start, reached = (np.concatenate([unpacked(x, kind) for x in table.column(c).to_pylist()])
                                         for c, kind in COLUMNS.items())
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(keys[order]) > 0))
        n, reached = np.add.reduceat(n[order], first), np.maximum.reduceat(reached[order], first)
        keys, home, start = (c[order[first]] for c in (keys, home, start))
        new = (n >= least) & (reached == 0)
        reached[new] = number + 1
        kept = (n >= least) | (start.astype(np.int64) + parts - 1 > number)
        shard = table.column("shard")[0].as_py()
        store_arrays(folder, f"frequent-{number}-{shard}", **{
            c: x[reached > 0] for c, x in (("keys", keys), ("n", n), ("home", home), ("reached", reached))})
        grown = bool((new & ((keys & LENGTH_BITS) < LONGEST)).any())
        return pa.Table.from_batches([state_rows([(shard, [c[kept] for c in (keys, n, home, start, reached)], grown)])])

    return saved(state.groupBy("shard").applyInArrow(merge, STATE), "phrase-counts")


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, parts: int = PARTS, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """All phrases that occur ``least`` times in a language, (lang, phrase, n_words, n), and all words' number, (lang, total).

    ``docs`` has (lang, text); ``folder`` must be one that all executors mount.
    """
    spark = docs.sparkSession
    folder = mounted_folder(spark, folder, "frequent-phrases")
    coded = run_folder(spark, "coded-texts")
    coded_texts(docs, parts).write.partitionBy("part").parquet(coded)
    blocks = spark.read.schema(BLOCKS).parquet(coded)
    shards = shard_count(docs, shard_bytes=SHARD_BYTES)
    state, frequent, number, last = spark.createDataFrame([], STATE), None, 0, parts - 1
    while number <= last:
        state = add_up(state.union(scan(blocks, number, parts, shards, frequent)), number, parts, least, folder)
        rows = state.select("shard", "grown").collect()
        frequent = ShardFiles(folder, f"frequent-{number}", shards, frozenset(r.shard for r in rows))
        if any(r.grown for r in rows):
            last = number + parts
        number += 1

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):  # one block at a time, as their words take much memory
                row = batch.slice(i, 1).to_pylist()[0]
                places = unpacked(row["places"], np.uint32)
                for length, at, keys, _ in first_scans(unpacked(row["hashes"], np.uint64)[places], frequent):
                    keys, first = np.unique(keys, return_index=True)
                    found, n, home = frequent.find(keys, "n", "home")
                    mine = found & (home == row["block"])
                    phrases = places[at[first[mine]][:, None] + np.arange(length)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["langs"][row["word_langs"][p[0]]] for p in phrases], pa.string()),
                         pa.array([" ".join([row["words"][w] for w in p]) for p in phrases], pa.string()),
                         pa.array(np.full(len(phrases), length, np.int32)), pa.array(n[mine])], ["lang", "phrase", "n_words", "n"])

    totals = (blocks.select(F.explode(F.arrays_zip("langs", "n_words")).alias("x"))
              .groupBy(F.col("x.langs").alias("lang")).agg(F.sum("x.n_words").alias("total")))
    phrases = (blocks.select("block", "words", "word_langs", "hashes", "places", "langs")
               .mapInArrow(spell, "lang string, phrase string, n_words int, n bigint"))
    return saved(phrases, "frequent-phrases"), totals


def part(phrase: Column, first: Column | int, n: Column | int) -> Column:
    """``n`` words of a phrase from the word ``first``, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, n_words, a, l, r, n, score) for phrases of two words or more: the lowest-scoring cut, ties to the first."""
    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    cuts = (phrases.where("n_words > 1").withColumnRenamed("n", "a")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
            .withColumn("left", part(F.col("phrase"), F.lit(1), F.col("k")))
            .withColumn("right", part(F.col("phrase"), F.col("k") + 1, F.col("n_words") - F.col("k"))))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    all_cuts = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
                .join(totals.withColumnRenamed("total", "n"), "lang")
                .withColumn("above", exact("a") * exact("n") * F.lit(1000).cast("decimal(4,0)"))
                .withColumn("below", exact("l") * exact("r"))
                .withColumn("score", F.expr("above div below")))
    return (all_cuts.groupBy("lang", "phrase", "n_words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("x"))
            .select("lang", "phrase", "n_words", "a", "x.l", "x.r", "n", "x.score"))


def without_absorbed(phrases: DataFrame, percent: int = ABSORBED_PERCENT) -> DataFrame:
    """Drop phrases (lang, phrase, n_words, a) inside a longer one that has ``percent`` of their count or more."""
    inner = (phrases.where("n_words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
             .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)))
             .groupBy("lang", part(F.col("phrase"), F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around")))
    return (phrases.join(inner, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < percent * F.col("a"))).drop("around"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED, parts: int = PARTS,
                 folder: str | None = None) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``reported`` highest-scoring phrases of ``docs`` (lang, text)."""
    phrases = without_absorbed(scored(*frequent_phrases(docs, least, parts, folder)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (phrases.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= reported)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
