"""Plain-text corpora, word lists, saved reports and cost logs through the same jobs."""

from __future__ import annotations

from caselens.operators import parsing as pa
from caselens.plans import jobs
from caselens.session import run_folder
from caselens.sources import corpus as co
from caselens.sources import reports as rp
from test_dictionary_features import CORPUS
from test_saved_files import TINY_REPORT


def _write_text(spark, lines, folder):
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(folder)


def test_text_corpus_and_word_list(spark):
    root = run_folder(spark, "text-inputs")
    _write_text(spark, CORPUS + ["not a document", "video url=x"], f"{root}/corpus")
    _write_text(spark, ["the", "road", "Court", ""], f"{root}/words")
    lines = co.read_corpus(spark, f"{root}/corpus", "text")
    assert lines.count() == len(CORPUS) + 2
    assert pa.parse_documents(lines).count() == len(CORPUS)
    report = jobs.word_rank_report(spark, f"{root}/corpus", f"{root}/words", f"{root}/out", k=5,
                                   corpus_format="text", words_format="text")
    assert dict(report.collect()) == {"the": 0, "road": -1, "Court": -1, "": -1}
    assert spark.read.parquet(f"{root}/out/quarantine").count() == 1


def test_text_report_and_cost_log(spark):
    root = run_folder(spark, "text-reports")
    _write_text(spark, TINY_REPORT, f"{root}/reports/run_tiny")
    _write_text(spark, ["3.5", "2.25", "2.0"], f"{root}/costs/run_c")
    reports = co.read_saved_lines(spark, f"{root}/reports/*", "text")
    weights = sorted((r.pos, r.weight) for r in rp.model_import(reports).collect())
    assert weights == [(0, -0.5), (1, 1.0), (2, -0.000025)]
    summary = rp.report_summary(reports).first()
    assert summary.final_cost == 840.7898524420723 and summary.weights == 3
    curve = rp.loss_curve(co.read_saved_lines(spark, f"{root}/costs/*", "text"))
    assert sorted((r.iteration, r.cost) for r in curve.collect()) == [(0, 3.5), (1, 2.25), (2, 2.0)]
