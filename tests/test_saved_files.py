"""Saved reports, cost logs, model export and CSV reports, each read back."""

from __future__ import annotations

from caselens.session import run_folder
from caselens.sources import reports as rp
from caselens.sources import sinks as sk
from caselens.sources.corpus import WEIGHTS_SCHEMA

# A made-up three-weight report in the saved text layout.
TINY_REPORT = [
    "('#####', 'Top 5 Words with the largest regression coefficients:', '#####')",
    "('of', 1.0, 1)",
    "('and', -2.5e-05, 2)",
    "(u'the', -0.5, 0)",
    "",
    "('Final Cost:', 840.7898524420723)",
    "",
    "Final Regression Coeffients:",
    "[-0.5, 1.0, -2.5e-05]",
]


def _report(spark, lines, run="r"):
    rows = [(run, i + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows + rows[:2], "run string, line_no int, value string")


def test_model_import_parses_whole_numbers(spark):
    got = sorted((r.pos, r.weight) for r in rp.model_import(_report(spark, TINY_REPORT)).collect())
    assert got == [(0, -0.5), (1, 1.0), (2, -0.000025)]


def test_report_summary_and_top_terms(spark):
    lines = _report(spark, TINY_REPORT).unionByName(_report(spark, ["header only"], "bare"))
    summary = {r.run: (r.final_cost, r.weights) for r in rp.report_summary(lines).collect()}
    assert summary == {"r": (840.7898524420723, 3), "bare": (None, None)}
    terms = [(r.rank, r.word, r.weight, r.pos)
             for r in rp.report_top_terms(lines).orderBy("rank").collect()]
    assert terms == [(1, "of", 1.0, 1), (2, "and", -2.5e-05, 2), (3, "the", -0.5, 0)]


def test_loss_curve_and_summary(spark):
    rows = [("c", 1, "3.5"), ("c", 2, "2.25"), ("c", 3, "  "), ("c", 4, "2.0"), ("c", 5, ""),
            ("d", 1, "1.0"), ("d", 2, "2.0"), ("d", 3, "1.5")]
    curve = rp.loss_curve(spark.createDataFrame(rows, "run string, line_no int, value string"))
    got = sorted((r.run, r.iteration, r.cost) for r in curve.collect())
    assert got == [("c", 0, 3.5), ("c", 1, 2.25), ("c", 2, 2.0),
                   ("d", 0, 1.0), ("d", 1, 2.0), ("d", 2, 1.5)]
    summary = {r.run: tuple(r)[1:] for r in rp.cost_run_summary(curve).collect()}
    assert summary == {"c": (3, 3.5, 2.0, 2.0, 0), "d": (3, 1.0, 1.5, 1.0, 1)}
    back = sk.history_export(curve, run_folder(spark, "history-test"))
    assert sorted(tuple(r) for r in back.collect()) == got


def test_model_export_round_trip(spark):
    weights = spark.createDataFrame(
        [("m", 0, "the", -0.0), ("m", 1, "of", 1e-300), ("m", 2, "and", 0.1 + 0.2), ("n", 0, "x", 5.0)],
        "model string, pos int, word string, weight double")
    folder = run_folder(spark, "export-test")
    back = sk.model_export(weights, folder, l2=10.0)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in weights.collect())
    settings = sk.read_settings(spark, folder).collect()
    assert sorted((r.model, r.features, r.l2) for r in settings) == [("m", 3, 10.0), ("n", 1, 10.0)]


def test_csv_report_keeps_empty_and_spaced_words(spark):
    rows = spark.createDataFrame([("the", 0), ("", -1), (" and", -1), ("a,b", -1), ('q"t', 2)],
                                 "word string, pos int")
    folder = run_folder(spark, "csv-test") + "/report"
    back = sk.report_export(rows, folder, ["word"])
    assert len(back.inputFiles()) == 1
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())
    text = spark.read.text(folder).collect()
    assert text[0].value == "word,pos"
    assert [r.value.split(",")[0] for r in text[1:3]] == ['""', " and"]


def test_reports_keep_any_text(spark):
    # Made-up words: the null marker itself, line breaks, quotes and backslashes.
    words = ["\\N", "a\nb", "c\r\nd", "\\n", "\\\\", 'q"u\\"o', "", " x ", "a,b"]
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)] + [(None, -1)], "word string, pos int")
    back = sk.report_export(rows, run_folder(spark, "any-text"), ["word"])
    assert {(r.word, r.pos) for r in back.collect()} == {(r.word, r.pos) for r in rows.collect()}


def test_model_export_keeps_negative_zero(spark):
    rows = spark.createDataFrame([("m", 0, "a", -0.0), ("m", 1, "b", 0.0)], WEIGHTS_SCHEMA)
    back = sk.model_export(rows, run_folder(spark, "zeros"))
    assert [str(r.weight) for r in back.orderBy("pos").collect()] == ["-0.0", "0.0"]
