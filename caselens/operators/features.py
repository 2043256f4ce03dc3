"""Dictionary-encoded features: postings, positions, term frequencies, word presence.

Documents are grouped by ``doc_id``, so lines sharing an id merge into one
document, and a document with no dictionary word has no feature row.

Skew: one id may hold a large share of all lines. Every per-document grouping
therefore first aggregates on ``(doc_id, pos)``, which spreads a hot document
over many tasks, and only then gathers per document, where a group holds at
most K distinct positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens.functions import text as tx
from caselens.functions.words import split_words
from caselens.operators.parsing import token_postings
from caselens.operators.vocabulary import DICTIONARY_SIZE, bounded_broadcast


def encode_tokens(postings: DataFrame, vocab: DataFrame, k: int = DICTIONARY_SIZE) -> DataFrame:
    """Replace each in-dictionary occurrence by its pos: (doc_id, pos). Unknown words drop out."""
    dictionary = bounded_broadcast(vocab.select("word", "pos"), k)
    return postings.join(dictionary, "word", "inner").select("doc_id", "pos")


def encode_corpus(parsed: DataFrame, vocab: DataFrame, k: int = DICTIONARY_SIZE) -> DataFrame:
    """Encoded postings of a parsed corpus."""
    return encode_tokens(token_postings(parsed), vocab, k)


def position_counts(encoded: DataFrame) -> DataFrame:
    """Occurrences of each pos in each document: (doc_id, pos, n)."""
    return encoded.groupBy("doc_id", "pos").agg(F.count(F.lit(1)).alias("n"))


def presence_pairs(encoded: DataFrame) -> DataFrame:
    """Distinct (doc_id, pos) pairs: which dictionary words each document contains."""
    return encoded.select("doc_id", "pos").distinct()


def doc_positions(encoded: DataFrame) -> DataFrame:
    """Each document's positions, sorted ascending with repeats: (doc_id, positions).

    Only (pos, n) pairs travel through the per-document shuffle (at most K per
    document); the repeats are expanded afterwards in a narrow projection.
    """
    counts = position_counts(encoded)
    gathered = counts.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "n"))).alias("pn"))
    return gathered.select(
        "doc_id",
        F.flatten(F.transform("pn", lambda s: F.array_repeat(s["pos"], s["n"].cast("int"))))
        .alias("positions"))


def term_frequency(encoded: DataFrame) -> DataFrame:
    """Per-document term frequency over dictionary words: (doc_id, pos, n, tf); no IDF."""
    per_doc = Window.partitionBy("doc_id")
    return (position_counts(encoded)
            .select("doc_id", "pos", "n",
                    (F.col("n") / F.sum("n").over(per_doc)).alias("tf")))


def binary_features(encoded: DataFrame) -> DataFrame:
    """Distinct positions of each document, sorted: (doc_id, idx)."""
    return (presence_pairs(encoded)
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list("pos")).alias("idx")))


def labeled_features(features: DataFrame, prefix: str = tx.POSITIVE_PREFIX) -> DataFrame:
    """Training examples: (doc_id, label, idx)."""
    return features.select("doc_id", tx.label("doc_id", prefix).alias("label"), "idx")


def labeled_pairs(encoded: DataFrame, prefix: str = tx.POSITIVE_PREFIX) -> DataFrame:
    """Examples in long form, one row per present word: (doc_id, label, pos)."""
    return presence_pairs(encoded).select(
        "doc_id", tx.label("doc_id", prefix).alias("label"), "pos")


def corpus_examples(parsed: DataFrame, vocab: DataFrame, k: int = DICTIONARY_SIZE) -> DataFrame:
    """``labeled_pairs`` of a parsed corpus; a line's repeated words are dropped before they are looked up and shuffled."""
    words = parsed.select("doc_id", F.explode(F.array_distinct(tx.tokens("text"))).alias("word"))
    return labeled_pairs(encode_tokens(words, vocab, k))


def corpus_positions(parsed: DataFrame, vocab: DataFrame) -> DataFrame:
    """Distinct positions of a parsed corpus's documents, batch by batch: (doc_id, label, positions).

    A document whose lines lie in several batches has a row for each, of at most as many
    positions as the dictionary has, however many lines share its id.
    """
    words = pa.array(vocab.orderBy("pos").select("word").toPandas()["word"], pa.large_string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).dictionary_encode()
            found, counts = split_words(batch.column(1))
            known = pc.index_in(found, value_set=words).fill_null(-1).to_numpy(zero_copy_only=False)
            # The document in the upper half of each number, the position in the lower.
            pairs = np.repeat(ids.indices.to_numpy().astype(np.int64) << 32, counts)[known >= 0] | known[known >= 0]
            pairs.sort()
            pairs = pairs[np.diff(pairs, prepend=-1) != 0]
            sizes = np.bincount(pairs >> 32, minlength=len(ids.dictionary))
            bounds = np.append(0, np.cumsum(sizes[sizes > 0])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([ids.dictionary.filter(pa.array(sizes > 0)),
                                              pa.ListArray.from_arrays(bounds, pairs.astype(np.int32))], ["doc_id", "positions"])

    return (parsed.select("doc_id", "text").mapInArrow(run, "doc_id string, positions array<int>")
            .select("doc_id", tx.label("doc_id").alias("label"), "positions"))
