"""Corpus checks and profiles: line classes, duplicates, merged ids, lengths, coverage.

All of them are aggregations with map-side partial aggregation, so a
hot value (a blank line repeated everywhere, an id stamped on many lines)
collapses to one partial row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.functions import text as tx
from caselens.operators.parsing import corpus_tokens, documents, token_postings
from caselens.operators.vocabulary import BROADCAST_ROW_LIMIT, DICTIONARY_SIZE, bounded_broadcast, word_counts
from caselens.sources.storage import stored

LINE_CLASSES = ["filtered", "malformed", "no_tokens", "document"]
QUANTILES = [0.5, 0.9, 0.99]


def corpus_quality_report(lines: DataFrame) -> DataFrame:
    """(line_class, lines): every line in exactly one class, all four classes present."""
    v = F.col("value")
    line_class = (F.when(~tx.passes_filter(v), F.lit("filtered"))
                  .when(~tx.parses(v), F.lit("malformed"))
                  .when(F.size(tx.tokens(tx.body_text(v))) == 0, F.lit("no_tokens"))
                  .otherwise(F.lit("document")))
    counts = lines.groupBy(line_class.alias("line_class")).agg(F.count(F.lit(1)).alias("n"))
    # The four class names form a fixed four-row table, so a broadcast is safe.
    classes = lines.sparkSession.createDataFrame([(c,) for c in LINE_CLASSES], "line_class string")
    return (F.broadcast(classes).join(counts, "line_class", "left")
            .select("line_class", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("lines")))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """(value, copies) for every exact line value stored two or more times.

    A first pass counts 64-bit hashes, so that only lines whose hash recurs move as text.
    Their full values are then counted, which keeps chance matches out.
    """
    key = F.xxhash64("value")
    recurring = stored(lines.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"),
                       "recurring-lines")
    if recurring.count() <= BROADCAST_ROW_LIMIT:
        lines = lines.join(F.broadcast(recurring), key == F.col("key"), "left_semi")
    # With more of them, a join would move all texts: the grouping below does so once.
    return (lines.groupBy("value").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def merged_documents(parsed: DataFrame) -> DataFrame:
    """(doc_id, lines) for ids that occur on two or more parsing lines."""
    return (parsed.groupBy("doc_id").agg(F.count(F.lit(1)).alias("lines"))
            .where(F.col("lines") > 1))


def document_token_counts(parsed: DataFrame) -> DataFrame:
    """(doc_id, tokens) for every document, those without tokens included."""
    return (parsed.select("doc_id", F.size(tx.tokens("text")).alias("t"))
            .groupBy("doc_id").agg(F.sum("t").cast("bigint").alias("tokens")))


def document_lengths(parsed: DataFrame, encoded: DataFrame) -> DataFrame:
    """(doc_id, tokens, known_tokens, distinct_known) for every document."""
    known = (encoded.groupBy("doc_id", "pos").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("doc_id").agg(F.sum("n").cast("bigint").alias("known_tokens"),
                                    F.count(F.lit(1)).cast("int").alias("distinct_known")))
    return (document_token_counts(parsed).join(known, "doc_id", "left")
            .select("doc_id", "tokens",
                    F.coalesce(F.col("known_tokens"), F.lit(0)).cast("bigint").alias("known_tokens"),
                    F.coalesce(F.col("distinct_known"), F.lit(0)).cast("int").alias("distinct_known")))


def label_balance(spark: SparkSession, corpora: dict[str, DataFrame]) -> DataFrame:
    """(corpus, label, documents) for every named parsed corpus and both labels."""
    counted = None
    for name, parsed in corpora.items():
        part = (documents(parsed)
                .groupBy(tx.label("doc_id").alias("label")).agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(name).alias("corpus"), "label", "n"))
        counted = part if counted is None else counted.unionByName(part)
    # One row per corpus name and label: a table as small as the argument list.
    frame = spark.createDataFrame([(c, lab) for c in corpora for lab in (0, 1)],
                                  "corpus string, label int")
    return (F.broadcast(frame).join(counted, ["corpus", "label"], "left")
            .select("corpus", "label", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("documents")))


def known_documents(encoded: DataFrame) -> DataFrame:
    """Distinct ids of documents with at least one dictionary word."""
    return encoded.select("doc_id").distinct()


def dropped_documents(parsed: DataFrame, encoded: DataFrame) -> DataFrame:
    """(doc_id, label) for documents none of whose tokens is a dictionary word."""
    return (documents(parsed).join(known_documents(encoded), "doc_id", "left_anti")
            .select("doc_id", tx.label("doc_id").alias("label")))


def vocabulary_coverage(parsed: DataFrame, vocab: DataFrame, k: int = DICTIONARY_SIZE) -> DataFrame:
    """One row: test_tokens, known_tokens, known_share, test_documents, dropped_documents."""
    dictionary = bounded_broadcast(vocab.select("word", F.lit(1).alias("known")), k)
    postings = token_postings(parsed).join(dictionary, "word", "left")
    per_doc = postings.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("t"), F.count("known").alias("kn"))
    docs = documents(parsed).join(per_doc, "doc_id", "left")
    return docs.agg(
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("test_tokens"),
        F.coalesce(F.sum("kn"), F.lit(0)).cast("bigint").alias("known_tokens"),
        F.count(F.lit(1)).cast("bigint").alias("test_documents"),
        F.count_if(F.coalesce(F.col("kn"), F.lit(0)) == 0).cast("bigint").alias("dropped_documents"),
    ).select("test_tokens", "known_tokens",
             F.when(F.col("test_tokens") > 0, F.col("known_tokens") / F.col("test_tokens"))
             .cast("double").alias("known_share"),
             "test_documents", "dropped_documents")


def approx_distinct_words(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: distinct_words, a HyperLogLog++ estimate (relative error about ``rsd``)."""
    return corpus_tokens(parsed).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))


def approx_top_words(parsed: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts: (word, n_est).

    Partial aggregation bounds the shuffle by distinct words per task, so the
    counts are exact at no extra cost; exact counts satisfy any error bound.
    """
    return (word_counts(parsed).orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
            .select("word", F.col("n").cast("bigint").alias("n_est")))


def approx_length_quantiles(parsed: DataFrame, quantiles: list[float] | None = None,
                            accuracy: int = 10_000) -> DataFrame:
    """(q, tokens): approximate quantiles of document token counts (Greenwald-Khanna sketch)."""
    qs = quantiles or QUANTILES
    est = document_token_counts(parsed).agg(
        F.percentile_approx("tokens", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "tokens")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).cast("double").alias("q"),
        F.col("tokens").cast("bigint").alias("tokens"))
