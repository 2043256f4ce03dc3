"""Structured Streaming jobs over a feed of corpus lines.

The feed has rows (msg_id, sent_at, received_at, value) stored in arrival order;
a redelivered message repeats msg_id, sent_at and value with a later
received_at. Every job reads the feed with ``readStream`` and runs with a
checkpoint location, so a restart resumes from the last committed micro-batch
and neither loses nor repeats a message.

The first delivery of a message is the one with the earliest ``received_at``. A first stream
takes deliveries in as they come: each batch writes the first delivery of each of its messages
and how many there were, and keeps no state. A message delivered again in a later batch is
settled on reading, by its key and times alone. Derived outputs come from a second stream over
these rows, in which ``dropDuplicates`` lets each message through once; its state holds message
ids, never texts. No batch reads the output of earlier ones. Outputs are written to
``<output>/<name>/batch_id=N`` with dynamic partition overwrite, so a replayed batch replaces
its own files.

Hourly counts are one watermarked window aggregation, whose state, like that of its
de-duplication, is bounded by the allowed lateness.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.functions import text as tx
from caselens.operators import metrics as me
from caselens.operators import scoring as sc
from caselens.operators import vocabulary as vo
from caselens.sources.corpus import ARRIVALS_SCHEMA, FEED_SCHEMA
from caselens.sources.storage import is_file, path_exists, stored

# Without this, files a week older than the newest one seen are never read.
ANY_AGE = "36500d"
LATE_AFTER_SECONDS = 3600
HOURLY_LATENESS = "3 days"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
              schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """Stream the feed from a folder of Parquet files, or from a single Parquet file.

    Files are taken oldest first; within a file rows keep their stored (arrival) order.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def parsed_messages(kept: DataFrame) -> DataFrame:
    """Messages that parse, each its own document: (msg_id, sent_at, doc_id, text)."""
    v = F.col("value")
    return (kept.where(tx.passes_filter(v) & tx.parses(v))
            .select("msg_id", "sent_at", tx.doc_id(v).alias("doc_id"), tx.body_text(v).alias("text")))


def quarantined_messages(kept: DataFrame) -> DataFrame:
    """Messages that pass the id/url filter but do not parse."""
    v = F.col("value")
    return kept.where(tx.passes_filter(v) & ~tx.parses(v))


def late_messages(kept: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Messages received more than ``after_seconds`` after they were sent."""
    delay = F.unix_micros("received_at") - F.unix_micros("sent_at")
    return (kept.where(F.col("sent_at").isNotNull() & (delay > F.lit(after_seconds * 1_000_000)))
            .select("msg_id", "sent_at", "received_at",
                    F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


def message_word_counts(kept: DataFrame) -> DataFrame:
    """Token occurrences per word in a set of messages: (word, n)."""
    return (parsed_messages(kept).select(F.explode(tx.tokens("text")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def score_messages(kept: DataFrame, weights: DataFrame, weight_rows: int | None,
                   threshold: float = sc.DEFAULT_THRESHOLD) -> DataFrame:
    """(model, msg_id, doc_id, label, probability, prediction) for each model and message with a word of it."""
    msgs = parsed_messages(kept).select(
        F.col("msg_id").cast("string").alias("doc_key"), "msg_id", "doc_id", "text")
    words = msgs.select("doc_key", F.explode(tx.tokens("text")).alias("word")).distinct()
    feats = sc.model_features(words.withColumnRenamed("doc_key", "doc_id"), weights, weight_rows)
    scores = sc.score_documents(feats).withColumnRenamed("doc_id", "doc_key")
    return (scores.join(msgs.select("doc_key", "msg_id", "doc_id"), "doc_key")
            .select("model", "msg_id", "doc_id", tx.label("doc_id").alias("label"), "probability",
                    (F.col("probability") >= F.lit(threshold)).cast("int").alias("prediction")))


Output = Callable[[DataFrame], DataFrame]


class FeedProcessor:
    """Writes outputs derived from each micro-batch of a stream, exactly once."""

    def __init__(self, spark: SparkSession, output: str, outputs: dict[str, Output]):
        self.spark = spark
        self.output = output.rstrip("/")
        self.outputs = outputs

    def process(self, batch: DataFrame, batch_id: int) -> None:
        held = batch.persist() if len(self.outputs) > 1 else batch
        try:
            for name, derive in self.outputs.items():
                (derive(held).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(f"{self.output}/{name}"))
        finally:
            if len(self.outputs) > 1:
                held.unpersist()

    def run(self, stream: DataFrame | None, mode: str = "append") -> None:
        """Consume everything available, then stop; progress lives in ``<output>/_checkpoint``."""
        if stream is None:
            return
        before = self.spark.conf.get(STATE_STORE, None)
        self.spark.conf.set(STATE_STORE, ROCKS_DB)
        try:
            query = (stream.writeStream.outputMode(mode)
                     .foreachBatch(self.process)
                     .option("checkpointLocation", f"{self.output}/_checkpoint")
                     .trigger(availableNow=True)
                     .start())
            query.awaitTermination()
        finally:
            if before is None:
                self.spark.conf.unset(STATE_STORE)
            else:
                self.spark.conf.set(STATE_STORE, before)

    def read(self, name: str, schema: str) -> DataFrame:
        """All batches of one output (without the batch_id column)."""
        return self.read_batches(name, schema).drop("batch_id")

    def read_batches(self, name: str, schema: str) -> DataFrame:
        path, schema = f"{self.output}/{name}", f"{schema}, batch_id bigint"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read_latest(self, name: str, schema: str, key: str) -> DataFrame:
        """The row that the latest batch wrote for each value of ``key``."""
        rows = self.read_batches(name, schema)
        others = [c for c in rows.columns if c not in (key, "batch_id")]
        return (rows.groupBy(key).agg(F.max_by(F.struct(*others), "batch_id").alias("latest"))
                .select(key, *(F.col(f"latest.{c}").alias(c) for c in others)))


KEPT_SCHEMA = "msg_id bigint, sent_at timestamp, received_at timestamp, value string"
PARSED_SCHEMA = "msg_id bigint, sent_at timestamp, doc_id string, text string"
SCORED_SCHEMA = "msg_id bigint, doc_id string, label int, probability double, prediction int"
WORD_COUNT_SCHEMA = "word string, n bigint"
COUNTS_SCHEMA = "tp bigint, fp bigint, fn bigint, tn bigint"


def first_of_batch(batch: DataFrame) -> DataFrame:
    """Each message's earliest delivery in a batch, and the number of its deliveries there."""
    others = [c for c in batch.columns if c != "msg_id"]
    return (batch.groupBy("msg_id").agg(F.min_by(F.struct(*others), "received_at").alias("first"), F.count("*").alias("deliveries"))
            .select("msg_id", *(F.col(f"first.{c}").alias(c) for c in others), "deliveries"))


def first_of_all(rows: DataFrame) -> DataFrame:
    """Settle the batches' rows: one per message, its earliest delivery and the number of all deliveries.

    Only the keys and times of all rows are grouped. The few messages that came in several
    batches are then looked up, which moves no text while they are few enough to broadcast.
    """
    again = (rows.groupBy("msg_id").agg(F.count("*").alias("batches"), F.min(F.struct("received_at", "batch_id")).alias("earliest"),
                                        F.sum("deliveries").alias("total")).where("batches > 1"))
    again = stored(again, "redelivered-messages")
    first = F.col("earliest").isNull() | (F.col("earliest.batch_id") == F.col("batch_id"))
    return (rows.join(vo.bounded_broadcast(again, again.count()), "msg_id", "left").where(first)
            .withColumn("deliveries", F.coalesce("total", "deliveries")).drop("batches", "earliest", "total", "batch_id"))


def keep_deliveries(spark: SparkSession, feed_path: str, output: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> FeedProcessor:
    """Write what has arrived since the last run to ``kept``, each message once a batch."""
    proc = FeedProcessor(spark, output, {"kept": first_of_batch})
    proc.run(read_feed(spark, feed_path, max_files_per_trigger, schema))
    return proc


def take_in(spark: SparkSession, feed_path: str, output: str, schema: T.StructType = ARRIVALS_SCHEMA,
            max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in what has arrived since the last run: every message's earliest delivery so far, with its number of ``deliveries``."""
    proc = keep_deliveries(spark, feed_path, output, schema, max_files_per_trigger)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return first_of_all(proc.read_batches("kept", f"{columns}, deliveries bigint"))


def dedup_feed(spark: SparkSession, feed_path: str, output: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """First delivery of every message: (msg_id, sent_at, received_at, value)."""
    return take_in(spark, feed_path, output, FEED_SCHEMA, max_files_per_trigger).select("msg_id", "sent_at", "received_at", "value")


def first_deliveries(spark: SparkSession, feed_path: str, output: str,
                     max_files_per_trigger: int | None = None) -> DataFrame | None:
    """A stream of all first deliveries, each at least once; None while the feed is empty."""
    folder = f"{output.rstrip('/')}/first"
    keep_deliveries(spark, feed_path, folder, FEED_SCHEMA, max_files_per_trigger)
    if not path_exists(spark, f"{folder}/kept"):
        return None
    return (spark.readStream.schema(f"{KEPT_SCHEMA}, batch_id bigint").option("maxFileAge", ANY_AGE)
            .parquet(f"{folder}/kept").drop("batch_id"))


def distinct_messages(spark: SparkSession, feed_path: str, output: str,
                      max_files_per_trigger: int | None = None) -> DataFrame | None:
    """A stream of all first deliveries, each once."""
    messages = first_deliveries(spark, feed_path, output, max_files_per_trigger)
    return None if messages is None else messages.dropDuplicates(["msg_id"])


def parse_feed(spark: SparkSession, feed_path: str, output: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed first deliveries (msg_id, sent_at, doc_id, text); malformed ones go to ``quarantine``."""
    proc = FeedProcessor(spark, output, {"parsed": parsed_messages, "quarantine": quarantined_messages})
    proc.run(distinct_messages(spark, feed_path, output, max_files_per_trigger))
    return proc.read("parsed", PARSED_SCHEMA)


def late_lines(spark: SparkSession, feed_path: str, output: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """First deliveries received more than an hour after sending, with their delay."""
    return late_messages(dedup_feed(spark, feed_path, output, max_files_per_trigger))


def _word_count_processor(spark: SparkSession, output: str) -> FeedProcessor:
    return FeedProcessor(spark, output, {"word_counts": message_word_counts})


def word_counts(spark: SparkSession, feed_path: str, output: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word counts: per-batch partial counts, summed on read. (word, n)."""
    proc = _word_count_processor(spark, output)
    proc.run(distinct_messages(spark, feed_path, output, max_files_per_trigger))
    return (proc.read("word_counts", WORD_COUNT_SCHEMA)
            .groupBy("word").agg(F.sum("n").cast("bigint").alias("n")))


def vocabulary(spark: SparkSession, feed_path: str, output: str, k: int = vo.DICTIONARY_SIZE,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The frequency-ranked dictionary of the messages seen so far: (word, pos, n)."""
    return vo.vocabulary(word_counts(spark, feed_path, output, max_files_per_trigger), k)


def _run_with_model(spark: SparkSession, feed_path: str, weights: DataFrame, output: str,
                    max_files_per_trigger: int | None, name: str, derive: Output = lambda scored: scored.drop("model")) -> FeedProcessor:
    # The model is read and counted once per run, then reused by every micro-batch.
    model = weights.select("model", "pos", "word", "weight").distinct().persist()
    try:
        rows = model.count()
        proc = FeedProcessor(spark, output, {name: lambda batch: derive(score_messages(batch, model, rows))})
        proc.run(distinct_messages(spark, feed_path, output, max_files_per_trigger))
    finally:
        model.unpersist()
    return proc


def score_feed(spark: SparkSession, feed_path: str, weights: DataFrame, output: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Predictions for every first delivery that has a model word."""
    proc = _run_with_model(spark, feed_path, weights, output, max_files_per_trigger, "scored")
    return proc.read("scored", SCORED_SCHEMA)


def score_feed_models(spark: SparkSession, feed_path: str, weights: DataFrame, output: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Predictions of every model of ``weights``; those for one message are written together."""
    proc = _run_with_model(spark, feed_path, weights, output, max_files_per_trigger, "scored", lambda scored: scored)
    return proc.read("scored", f"model string, {SCORED_SCHEMA}")


def quality_counts(spark: SparkSession, feed_path: str, weights: DataFrame, output: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running confusion counts: per-batch counts, summed on read. One row (tp, fp, fn, tn)."""
    proc = _run_with_model(spark, feed_path, weights, output, max_files_per_trigger,
                           "counts", me.confusion_counts)
    return proc.read("counts", COUNTS_SCHEMA).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in me.COUNT_COLUMNS])


def hourly_counts(spark: SparkSession, feed_path: str, output: str,
                  lateness: str = HOURLY_LATENESS,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsing messages and court cases per one-hour window of sent_at.

    Messages without sent_at are excluded. The watermark on sent_at bounds the state of
    windows and of de-duplication by ``lateness``; messages later than that are dropped.
    Each batch writes the full counts of the windows it touched.
    """
    proc = FeedProcessor(spark, output, {"hourly": lambda batch: batch})
    messages = first_deliveries(spark, feed_path, output, max_files_per_trigger)
    if messages is not None:
        v = F.col("value")
        windows = (messages.where(F.col("sent_at").isNotNull())
                   .withWatermark("sent_at", lateness)
                   .dropDuplicatesWithinWatermark(["msg_id"])
                   .where(tx.passes_filter(v) & tx.parses(v))
                   .select("sent_at", tx.label(tx.doc_id(v)).alias("label"))
                   .groupBy(F.window("sent_at", "1 hour").alias("w"))
                   .agg(F.count(F.lit(1)).alias("messages"), F.sum("label").cast("bigint").alias("court_cases"))
                   .select(F.col("w.start").alias("window_start"), "messages", "court_cases"))
        proc.run(windows, "update")
    return proc.read_latest("hourly", "window_start timestamp, messages bigint, court_cases bigint", "window_start")
