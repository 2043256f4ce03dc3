"""Readers for the files earlier training runs left behind, as Spark jobs.

Text model reports have eleven lines: a header, up to five ``('word', weight, pos)``
lines, a blank, ``('Final Cost:', x)``, a blank, a caption and one bracketed,
comma-separated list of weights whose index is the dictionary position. Cost
logs hold one cost per line. Both arrive as tables of (run, line_no, value);
rows equal in (run, line_no) are copies of one line, so one of each is kept.
Lines are found by their content, never by their position in the file, and
every number is parsed whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINAL_COST_PREFIX = "('Final Cost:'"
# ('word', weight, pos), optionally with a u'' string prefix; the weight is a float literal.
TOP_TERM_PATTERN = (r"^\(u?(['\"])(.*?)\1,\s*"
                    r"([-+]?(?:[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?|nan|inf)),\s*"
                    r"(-?[0-9]+)\)\s*$")
FINAL_COST_PATTERN = r"^\('Final Cost:',\s*(.*?)\)\s*$"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (run, line_no)."""
    return lines.select("run", "line_no", "value").dropDuplicates(["run", "line_no"])


def _weight_items(value: Column) -> Column:
    inner = F.regexp_replace(F.regexp_replace(value, r"^\s*\[", ""), r"\]\s*$", "")
    return F.when(F.trim(inner) == "", F.array().cast("array<string>")).otherwise(F.split(inner, ","))


def _is_weight_line(value: Column) -> Column:
    return value.startswith("[")


def model_import(report_lines: DataFrame) -> DataFrame:
    """(run, pos, weight) for every item of each run's weight line (the line starting with ``[``)."""
    weight_lines = distinct_lines(report_lines).where(_is_weight_line(F.col("value")))
    return (weight_lines
            .select("run", F.posexplode(_weight_items(F.col("value"))).alias("pos", "item"))
            .select("run", F.col("pos").cast("int").alias("pos"),
                    F.trim(F.col("item")).cast("double").alias("weight")))


def report_summary(report_lines: DataFrame) -> DataFrame:
    """(run, final_cost, weights) per run; null where the report lacks that line."""
    lines = distinct_lines(report_lines)
    v = F.col("value")
    cost = F.trim(F.regexp_extract(v, FINAL_COST_PATTERN, 1)).cast("double")
    return lines.groupBy("run").agg(
        F.max(F.when(v.startswith(FINAL_COST_PREFIX), cost)).alias("final_cost"),
        F.max(F.when(_is_weight_line(v), F.size(_weight_items(v)))).cast("int").alias("weights"))


def report_top_terms(report_lines: DataFrame) -> DataFrame:
    """(run, rank, word, weight, pos) for the listed strongest words, ranked in line order."""
    v = F.col("value")
    terms = (distinct_lines(report_lines)
             .where(v.rlike(TOP_TERM_PATTERN))
             .select("run", "line_no",
                     F.regexp_extract(v, TOP_TERM_PATTERN, 2).alias("word"),
                     F.regexp_extract(v, TOP_TERM_PATTERN, 3).cast("double").alias("weight"),
                     F.regexp_extract(v, TOP_TERM_PATTERN, 4).cast("int").alias("pos")))
    in_order = Window.partitionBy("run").orderBy("line_no")
    return terms.select("run", F.row_number().over(in_order).cast("int").alias("rank"),
                        "word", "weight", "pos")


def loss_curve(cost_lines: DataFrame) -> DataFrame:
    """(run, iteration, cost): non-blank lines of each cost file numbered from 0 in line order."""
    in_order = Window.partitionBy("run").orderBy("line_no")
    kept = distinct_lines(cost_lines).where(F.trim(F.col("value")) != "")
    return kept.select("run",
                       (F.row_number().over(in_order) - 1).cast("int").alias("iteration"),
                       F.trim(F.col("value")).cast("double").alias("cost"))


def cost_run_summary(curve: DataFrame) -> DataFrame:
    """Per run: iterations, first and last cost, minimum cost and the number of rises."""
    in_order = Window.partitionBy("run").orderBy("iteration")
    with_prev = curve.select("run", "iteration", "cost",
                             F.lag("cost").over(in_order).alias("prev"))
    return with_prev.groupBy("run").agg(
        F.count(F.lit(1)).cast("int").alias("iterations"),
        F.min_by("cost", "iteration").alias("first_cost"),
        F.max_by("cost", "iteration").alias("last_cost"),
        F.min("cost").alias("min_cost"),
        F.count_if(F.col("prev").isNotNull() & (F.col("cost") > F.col("prev"))).cast("int").alias("rises"))
