"""Writers for models, histories and small reports, each verified by reading back.

Models are stored as a weight table (model, pos, word, weight), so a reloaded
model never depends on rebuilding the dictionary, plus one settings row per
model. Reports that a person reads are written as exactly one CSV file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.sources.corpus import WEIGHTS_SCHEMA, read_parquet
from caselens.sources.storage import written_once

SETTINGS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("features", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("l2", T.DoubleType()),
    T.StructField("tolerance", T.DoubleType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("final_cost", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
])

HISTORY_EXPORT_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("iteration", T.IntegerType()),
    T.StructField("cost", T.DoubleType()),
])

# Marker written for a null field in CSV reports, so that an empty string stays empty. In text
# a backslash is doubled and line breaks are written as \\n and \\r, so no text looks like the marker.
CSV_NULL = "\\N"


def _text_columns(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*(change(F.col(c)).alias(c) if kind == "string" else c for c, kind in df.dtypes))


def escaped(text: Column) -> Column:
    for plain, code in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    def breaks(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(text, r"\\\\"), breaks), "\\")


class RoundTripError(RuntimeError):
    """Raised when rows read back differ from the rows written."""


class _Held:
    """Keep a result cached while it is written and then compared with what was read back,
    so its upstream plan runs once."""

    def __init__(self, df: DataFrame):
        self.df = df.persist()

    def __enter__(self) -> DataFrame:
        return self.df

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


def assert_same_rows(expected: DataFrame, actual: DataFrame, what: str) -> None:
    """Fail unless both tables hold the same multiset of rows (one Spark job).

    Numbers are compared as printed in full, which tells -0.0 from 0.0.
    """
    def printed(df: DataFrame) -> DataFrame:
        return df.select(*(F.col(c).cast("string") if kind == "double" else c for c, kind in df.dtypes))

    expected, actual = printed(expected), printed(actual)
    differences = expected.exceptAll(actual).unionByName(actual.exceptAll(expected))
    if differences.limit(1).count():
        raise RoundTripError(f"{what}: rows read back differ from rows written")


def model_settings(weights: DataFrame, **values) -> DataFrame:
    """One settings row per model of ``weights``; unknown settings stay null."""
    cols = [F.col("model"), F.col("features")]
    for f in SETTINGS_SCHEMA.fields[2:]:
        cols.append(F.lit(values.get(f.name)).cast(f.dataType).alias(f.name))
    return (weights.groupBy("model").agg(F.count(F.lit(1)).cast("int").alias("features"))
            .select(*cols))


def write_model(weights: DataFrame, settings: DataFrame, folder: str) -> tuple[str, str]:
    """Write ``folder/weights`` and ``folder/settings`` as Parquet, unless they are there already."""
    return (written_once(weights.select("model", "pos", "word", "weight"), f"{folder}/weights"),
            written_once(settings.select(*SETTINGS_SCHEMA.fieldNames()), f"{folder}/settings"))


def read_model(spark: SparkSession, folder: str) -> DataFrame:
    """Read a saved weight table with its declared schema."""
    return read_parquet(spark, f"{folder}/weights", WEIGHTS_SCHEMA)


def read_settings(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, f"{folder}/settings", SETTINGS_SCHEMA)


def model_export(weights: DataFrame, folder: str, **settings) -> DataFrame:
    """Save models with a settings row each, read the weights back and verify them."""
    spark = weights.sparkSession
    with _Held(weights.select("model", "pos", "word", "weight")) as rows:
        weights_at, settings_at = write_model(rows, model_settings(rows, **settings), folder)
        back = read_parquet(spark, weights_at, WEIGHTS_SCHEMA)
        assert_same_rows(rows, back, "model export")
        if read_parquet(spark, settings_at, SETTINGS_SCHEMA).select("model").distinct().count() != \
                rows.select("model").distinct().count():
            raise RoundTripError("model export: one settings row per model expected")
    return back


def history_export(history: DataFrame, folder: str) -> DataFrame:
    """Save (run, iteration, cost) rows, read them back and verify them."""
    spark = history.sparkSession
    cast = history.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_EXPORT_SCHEMA.fields])
    with _Held(cast) as rows:
        rows.write.mode("errorifexists").parquet(folder)
        back = read_parquet(spark, folder, HISTORY_EXPORT_SCHEMA)
        assert_same_rows(rows, back, "history export")
    return back


def write_single_csv(rows: DataFrame, folder: str, order_by: list[str]) -> None:
    """Write a small table as exactly one CSV file with a header, rows in ``order_by`` order.

    Only for results bounded by their inputs' small side (word lists, report rows):
    the whole table goes through one task.
    """
    (_text_columns(rows.repartition(1).sortWithinPartitions(*order_by), escaped)
     .write.mode("errorifexists")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", CSV_NULL)
     .option("escape", '"')
     .csv(folder))


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    rows = (spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", CSV_NULL)
            .option("mode", "FAILFAST")
            .csv(folder))
    return _text_columns(rows, unescaped)


def report_export(rows: DataFrame, folder: str, order_by: list[str]) -> DataFrame:
    """Write one CSV report, check it is one file, read it back and verify it."""
    spark = rows.sparkSession
    with _Held(rows) as held:
        folder = written_once(held, folder, lambda df, path: write_single_csv(df, path, order_by))
        back = read_csv(spark, folder, held.schema)
        if len(back.inputFiles()) != 1:
            raise RoundTripError("report export: expected exactly one CSV file")
        assert_same_rows(held, back, "report export")
    return back
