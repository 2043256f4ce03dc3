"""Readers for corpora and the other inputs, always with declared schemas.

Tables are read from Parquet with an explicit schema, never inferred, so a file
whose columns do not match fails the job instead of being skipped or coerced.
Plain-text corpora (one document per line) are read with ``spark.read.text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORPUS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("value", T.StringType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

#: A feed whose rows name the arrival file that they came in.
ARRIVALS_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("file", T.StringType())])

WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

SAVED_LINES_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "train_lines": CORPUS_SCHEMA,
    "test_lines": CORPUS_SCHEMA,
    "feed_lines": FEED_SCHEMA,
    "probe_words": WORDS_SCHEMA,
    "model_reports": SAVED_LINES_SCHEMA,
    "cost_logs": SAVED_LINES_SCHEMA,
    "model_weights": WEIGHTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; unreadable or missing files fail the job."""
    return (spark.read.schema(schema)
            .option("ignoreCorruptFiles", "false")
            .option("ignoreMissingFiles", "false")
            .parquet(path))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster can run at once; on request only.

    A small corpus stored as one Parquet row group is read by a single task, which
    then tokenises everything alone; a round-robin repartition lets every core work.
    A large input already arrives in many splits and is returned unchanged, so its
    raw text is never shuffled.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known input tables from ``folder/name.parquet``."""
    return read_parquet(spark, table_path(folder, name), TABLE_SCHEMAS[name])


def corpus_scan(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    """Read a corpus table (line_id, file, value): one row per stored line, byte for byte.

    ``spread`` spreads a narrow scan for the parsing and tokenising that follow.
    """
    df = read_parquet(spark, path, CORPUS_SCHEMA).select("line_id", "file", "value")
    return spread_small_input(df) if spread else df


def read_text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read plain-text corpus files into the corpus schema.

    Lines end at ``\n``, ``\r\n`` or ``\r``, as Hadoop text input splits them.
    ``file`` is the source path; ``line_id`` is unique and increases with the
    line's position within its file (it is not a dense line number).
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_path").alias("file"),
                    F.col("value")))


def read_corpus(spark: SparkSession, path: str, fmt: str = "parquet", spread: bool = False) -> DataFrame:
    """Read a corpus stored as a Parquet table (``fmt='parquet'``) or as text files (``'text'``)."""
    if fmt == "parquet":
        return corpus_scan(spark, path, spread)
    if fmt == "text":
        df = read_text_corpus(spark, path)
        return spread_small_input(df) if spread else df
    raise ValueError("fmt must be 'parquet' or 'text'")


def read_saved_text(spark: SparkSession, path: str) -> DataFrame:
    """Read small saved text files (model reports, cost logs) as (run, line_no, value).

    Each file is read whole, so its lines can be numbered from 1 in file order;
    ``run`` is the file's path. A final newline yields a last, empty line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("run"), "value")
    return files.select("run", F.posexplode(F.split("value", "\n")).alias("i", "value")).select(
        "run", (F.col("i") + 1).cast("int").alias("line_no"), "value")


def read_saved_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Saved reports or cost logs as (run, line_no, value), from a table or from text files."""
    if fmt == "parquet":
        return read_parquet(spark, path, SAVED_LINES_SCHEMA)
    if fmt == "text":
        return read_saved_text(spark, path)
    raise ValueError("fmt must be 'parquet' or 'text'")


def read_words(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read requested words: a Parquet table with a ``word`` column, or text with one word per line."""
    if fmt == "text":
        return spark.read.text(path).select(F.col("value").alias("word"))
    return read_parquet(spark, path, WORDS_SCHEMA)
