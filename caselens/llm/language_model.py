"""Perplexity of texts under an interpolated modified Kneser-Ney bigram model.

Spark counts the word pairs of the training texts: each task sums up its own pairs before
they are dealt out by their first word's hash, and each shard then holds complete counts of
its contexts. A shard is stored as sorted arrays of pair hashes and counts, in files that the
workers map into memory, so a worker's memory doesn't grow with the model. A second, smaller
exchange by word gives the continuation counts. Discounts follow from the numbers of pairs
seen once to four times; unknown words share what the discounts set free.

The model's folder must lie on a file system that all executors mount under one path; the
default is a new folder in ``spark.checkpoint.dir``.

Defined results for odd rows: a null or empty text is one end token; repeated rows count as
often as they occur; without training texts every token has probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.common import read_table, saved
from caselens.llm.shard_files import ShardFiles, mounted_folder, shard_count, store_arrays
from caselens.llm.token_files import slices

#: Word hashes have 48 bits; 0 and 1 stand for the start and the end of a text.
HASH_BITS = np.uint64((1 << 48) - 1)
START, END = np.uint64(0), np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Pairs summed up in a task before they are sent on.
HELD_PAIRS = 2_000_000


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values.astype("<u8").view("<u2").reshape(-1, 4)[:, :3].T).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    part = np.frombuffer(zstandard.decompress(data), "<u2").reshape(3, -1)
    whole = np.zeros((part.shape[1], 4), "<u2")
    whole[:, :3] = part.T
    return whole.view("<u8")[:, 0]


def pair_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (context * MIX) ^ word
    return (mixed ^ (mixed >> np.uint64(29))) * MIX


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys, ascending; the place of each one's first row; each column of values summed by key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], order[first], [np.add.reduceat(v[order], first) if len(first) else v for v in values]


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, of the token before each, and each text's number of tokens, the end included."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = pc.dictionary_encode(lists.flatten())
    known = np.array([xxhash.xxh64_intdigest(w) if w else 0 for w in words.dictionary.to_pylist()], np.uint64)
    known = np.where(known > 0, np.maximum(known & HASH_BITS, np.uint64(2)), START)
    hashes = known[words.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64)
    ends = lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
    hashes = np.insert(hashes, ends, END)
    kept = hashes != START  # splitting leaves empty strings at the borders of a text
    ends = kept.cumsum()[ends + np.arange(len(ends))]
    hashes = hashes[kept]
    before = np.concatenate([[START], hashes[:-1]])
    before[before == END] = START
    return hashes, before, np.diff(ends, prepend=0)


def _pairs(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Counts of word pairs: per shard the distinct contexts, their numbers of words, the words and counts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        word, context = (np.concatenate(x) for x in zip(*held))
        _, first, (n,) = summed(pair_hash(context, word), np.ones(len(word), np.int64))
        context, word = context[first], word[first]
        order = np.lexsort((context, context % np.uint64(shards)))
        context, word, n = context[order], word[order], n[order]
        shard, rows = (context % np.uint64(shards)).astype(np.int64), []
        bounds = np.searchsorted(shard, np.arange(shards + 1))
        for s in np.unique(shard):
            part = slice(bounds[s], bounds[s + 1])
            heads, runs = np.unique(context[part], return_counts=True)
            rows.append((int(s), pack(heads), pack(runs), pack(word[part]), pack(n[part])))
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["shard", "contexts", "runs", "words", "n"])

    for batch in batches:
        for start, length in slices(batch.column(0)):
            held.append(token_hashes(batch.column(0).slice(start, length))[:2])
            if sum(len(w) for w, _ in held) >= HELD_PAIRS:
                yield flush()
    if held:
        yield flush()


def frequency_counts(n: np.ndarray) -> list[int]:
    """How many of n are 1, 2, 3 and 4."""
    return [int((n == k).sum()) for k in (1, 2, 3, 4)]


def discounts(seen: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more."""
    n = [max(1, x) for x in seen]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0.0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], [0, .1, .1, .1], [0, 1, 2, 3])


@dataclass
class BigramModel:
    """Where the arrays lie, and the few numbers that all probabilities share."""
    pair_files: ShardFiles
    context_files: ShardFiles
    word_files: ShardFiles
    tokens: int          # N: tokens in training
    words: int           # V: distinct ones, the end included
    pairs: int           # distinct pairs
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    spare: float         # probability left to all words alike

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text: tokens, known tokens, log10 probability by word frequencies alone, and by the model."""
        hashes, before, n_tokens = token_hashes(texts)
        words, of_word = np.unique(hashes, return_inverse=True)
        count, follows = self.word_files.find(words, "n", "contexts")[1:]
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.words + 1)))
        single = np.maximum(follows - self.word_discounts[np.minimum(follows, 3)], 0) / max(1, self.pairs)
        single += self.spare / (self.words + 1)

        contexts, of_context = np.unique(before, return_inverse=True)
        total, once, twice, more = self.context_files.find(contexts, "n", "once", "twice", "more")[1:]
        free = np.stack([once, twice, more], 1) @ self.pair_discounts[1:]
        free = np.where(total > 0, free / np.maximum(total, 1), 1.0)
        pairs, first, of_pair = np.unique(pair_hash(before, hashes), return_index=True, return_inverse=True)
        _, seen = self.pair_files.find(pairs, "n", shard=(before[first] % np.uint64(self.pair_files.shards)).astype(np.int64))
        kept = np.maximum(seen - self.pair_discounts[np.minimum(seen, 3)], 0)[of_pair] / np.maximum(total, 1)[of_context]
        score = np.log10(kept + free[of_context] * single[of_word])

        text = np.repeat(np.arange(len(n_tokens)), n_tokens)
        sums = [np.bincount(text, x, len(n_tokens)) for x in ((count > 0)[of_word], base[of_word], score)]
        return [n_tokens.astype(np.int64), sums[0].astype(np.int64), sums[1], sums[2]]


def train(texts: DataFrame, folder: str | None = None) -> BigramModel:
    """Count the word pairs of ``texts`` (text) and store the model in a folder that all executors see."""
    spark = texts.sparkSession
    path = mounted_folder(spark, folder, "bigram-model")
    shards = shard_count(texts)

    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        columns = [np.concatenate([unpack(x) for x in table.column(c).to_pylist()]) for c in ("contexts", "runs", "words", "n")]
        context, word, n = np.repeat(columns[0], columns[1].astype(np.int64)), columns[2], columns[3].astype(np.int64)
        keys, first, (n,) = summed(pair_hash(context, word), n)
        context, word = context[first], word[first]
        store_arrays(path, f"pairs-{shard}", keys=keys, n=n)
        heads, _, (total, once, twice, more) = summed(context, n, *((c).astype(np.int64) for c in (n == 1, n == 2, n > 2)))
        store_arrays(path, f"contexts-{shard}", keys=heads, n=total, **{
            k: v.astype(np.uint32) for k, v in (("once", once), ("twice", twice), ("more", more))})
        words, _, (uses, follows) = summed(word, n, np.ones(len(n), np.int64))
        target = (words % np.uint64(shards)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        bounds = np.searchsorted(target[order], np.arange(shards + 1))
        parts = [(s, order[bounds[s]:bounds[s + 1]]) for s in np.flatnonzero(np.diff(bounds))]
        seen = frequency_counts(n)
        return pa.table({"source": pa.array([shard] * len(parts), pa.int64()), "shard": pa.array([s for s, _ in parts], pa.int64()),
                         "words": [pack(words[p]) for _, p in parts], "n": [pack(uses[p]) for _, p in parts],
                         "contexts": [pack(follows[p]) for _, p in parts],
                         # The shard's own numbers stand in its first row alone.
                         "seen": pa.array([seen if i == 0 else [0] * 4 for i in range(len(parts))], pa.list_(pa.int64()))})

    def merge_words(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        words, n, contexts = (np.concatenate([unpack(x) for x in table.column(c).to_pylist()]) for c in ("words", "n", "contexts"))
        keys, _, (n, contexts) = summed(words, n.astype(np.int64), contexts.astype(np.int64))
        store_arrays(path, f"words-{shard}", keys=keys, n=n, contexts=contexts)
        return pa.table({"shard": [shard], "tokens": [int(n.sum())], "words": [len(keys)], "pairs": [int(contexts.sum())],
                         "seen": pa.array([frequency_counts(contexts)], pa.list_(pa.int64()))})

    pairs = texts.select("text").mapInArrow(
        lambda batches: _pairs(batches, shards), "shard bigint, contexts binary, runs binary, words binary, n binary")
    by_word = saved(pairs.groupBy("shard").applyInArrow(
        merge, "source bigint, shard bigint, words binary, n binary, contexts binary, seen array<bigint>"), "bigram-words")
    totals = saved(by_word.drop("source", "seen").groupBy("shard").applyInArrow(
        merge_words, "shard bigint, tokens bigint, words bigint, pairs bigint, seen array<bigint>"), "bigram-totals")

    def added(df: DataFrame, *names: str) -> list[int]:
        return [x or 0 for x in df.agg(*(F.sum(n) for n in names), *(F.sum(F.col("seen")[i]) for i in range(4))).first()]

    tokens, words, n_pairs, *word_seen = added(totals, "tokens", "words", "pairs")
    word_discounts = discounts(word_seen)
    # Words seen after three or more contexts are all that aren't seen after one or two.
    spare = word_discounts[1:] @ [word_seen[0], word_seen[1], words - word_seen[0] - word_seen[1]] / n_pairs if n_pairs else 1.0
    counted = frozenset(r[0] for r in by_word.select("source").distinct().collect())
    listed = frozenset(r[0] for r in totals.select("shard").collect())
    files = (ShardFiles(path, name, shards, written) for name, written in (("pairs", counted), ("contexts", counted), ("words", listed)))
    return BigramModel(*files, tokens, words, n_pairs, discounts(added(by_word)), word_discounts, float(spare))


def score_texts(docs: DataFrame, model: BigramModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for each row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n in slices(batch.column(1)):
                part = batch.slice(start, n)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, model.score(part.column(1)))],
                                                 ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document under a model of four fifths of them, the rest being held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = train(docs.where(~held_out))
    return (score_texts(docs, model).withColumn("held_out", held_out).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"))
