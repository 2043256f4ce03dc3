"""File-system checks through Hadoop's FileSystem API, so they work on any storage Spark reads."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from caselens.session import run_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` has succeeded; a failed one leaves no marker."""
    return path_exists(spark, f"{path}/_SUCCESS")


def written_once(df: DataFrame, path: str, write: Callable[[DataFrame, str], None] | None = None) -> str:
    """Write ``df`` unless an earlier run has; returns the folder that holds the complete output.

    What a failed write left behind is neither used nor removed: the output then goes to
    ``path-2``, ``path-3`` and so on. ``write`` defaults to Parquet.
    """
    spark, folder = df.sparkSession, path
    for attempt in count(2):
        if is_complete(spark, folder):
            return folder
        if not path_exists(spark, folder):
            break
        folder = f"{path}-{attempt}"
    if write:
        write(df, folder)
    else:
        df.write.mode("errorifexists").parquet(folder)
    return folder


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so that its work is done once."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
