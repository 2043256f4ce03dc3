"""The query catalogue: one function per query, each taking (spark, tables_dir).

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(train_lines, test_lines, feed_lines, probe_words, model_reports, cost_logs,
model_weights). Every function reads the tables it needs with declared schemas
and returns a lazy DataFrame; jobs that must write (exports, whole jobs,
streams) write under a fresh run folder inside the session's checkpoint dir and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.operators import features as fe
from caselens.operators import metrics as me
from caselens.operators import objective as ob
from caselens.operators import parsing as pa
from caselens.operators import profiling as pr
from caselens.operators import ranking as rk
from caselens.operators import scoring as sc
from caselens.operators import training as tr
from caselens.operators import vocabulary as vo
from caselens.plans import fitting as ft
from caselens.plans import jobs
from caselens.session import run_folder
from caselens.sources import corpus as co
from caselens.sources import reports as rp
from caselens.sources import sinks as sk
from caselens.streaming import feed as fd

K = vo.DICTIONARY_SIZE


# ---------------------------------------------------------------- shared inputs

def _lines(spark: SparkSession, d: str, name: str = "train_lines") -> DataFrame:
    return co.read_table(spark, d, name)


def _parsed(spark: SparkSession, d: str, name: str = "train_lines") -> DataFrame:
    return pa.parse_documents(_lines(spark, d, name))


def _vocab(spark: SparkSession, d: str, k: int = K) -> DataFrame:
    return vo.corpus_vocabulary(_parsed(spark, d), k)


def _encoded(spark: SparkSession, d: str, corpus: str = "train_lines") -> DataFrame:
    return fe.encode_corpus(_parsed(spark, d, corpus), _vocab(spark, d), K)


def _weights(spark: SparkSession, d: str) -> tuple[DataFrame, int]:
    weights = sc.weight_table(co.read_table(spark, d, "model_weights"))
    return weights, weights.count()


def _features(spark: SparkSession, d: str, corpus: str) -> tuple[DataFrame, DataFrame]:
    weights, rows = _weights(spark, d)
    words = sc.document_words(_parsed(spark, d, corpus), weights, rows)
    feats = sc.model_features(words, weights, rows)
    return feats, weights


def _predictions(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    weights, rows = _weights(spark, d)
    return sc.score_corpus(_parsed(spark, d, "test_lines"), weights, rows), weights


# ---------------------------------------------------------------- scans and parsing

def corpus_scan(spark: SparkSession, d: str) -> DataFrame:
    return co.corpus_scan(spark, co.table_path(d, "train_lines"))


def valid_lines(spark: SparkSession, d: str) -> DataFrame:
    return pa.valid_lines(_lines(spark, d))


def parse_documents(spark: SparkSession, d: str) -> DataFrame:
    return jobs.parse_with_quarantine(_lines(spark, d), run_folder(spark, "quarantine"))


def malformed_lines(spark: SparkSession, d: str) -> DataFrame:
    return pa.malformed_lines(_lines(spark, d))


def tokenize(spark: SparkSession, d: str) -> DataFrame:
    return pa.tokenize(_parsed(spark, d))


def token_postings(spark: SparkSession, d: str) -> DataFrame:
    return pa.token_postings(_parsed(spark, d))


def prefix_label(spark: SparkSession, d: str) -> DataFrame:
    return pa.prefix_label(_parsed(spark, d))


# ---------------------------------------------------------------- dictionary

def word_counts(spark: SparkSession, d: str) -> DataFrame:
    return vo.word_counts(_parsed(spark, d))


def top_words(spark: SparkSession, d: str) -> DataFrame:
    return vo.top_words(vo.word_counts(_parsed(spark, d)), K)


def vocabulary(spark: SparkSession, d: str) -> DataFrame:
    return _vocab(spark, d)


def vocab_filter(spark: SparkSession, d: str) -> DataFrame:
    return vo.vocab_filter(_vocab(spark, d), co.read_table(spark, d, "probe_words"))


def word_positions(spark: SparkSession, d: str) -> DataFrame:
    return vo.word_positions(_vocab(spark, d), co.read_table(spark, d, "probe_words"), K)


def report_export(spark: SparkSession, d: str) -> DataFrame:
    rows = word_positions(spark, d)
    return sk.report_export(rows, run_folder(spark, "word-ranks") + "/report", ["word"])


def word_rank_report(spark: SparkSession, d: str) -> DataFrame:
    return jobs.word_rank_report(spark, co.table_path(d, "train_lines"),
                                 co.table_path(d, "probe_words"), run_folder(spark, "word-rank-report"))


# ---------------------------------------------------------------- features

def encode_tokens(spark: SparkSession, d: str) -> DataFrame:
    return _encoded(spark, d)


def doc_positions(spark: SparkSession, d: str) -> DataFrame:
    return fe.doc_positions(_encoded(spark, d))


def term_frequency(spark: SparkSession, d: str) -> DataFrame:
    return fe.term_frequency(_encoded(spark, d))


def binary_features(spark: SparkSession, d: str) -> DataFrame:
    return fe.binary_features(_encoded(spark, d))


def labeled_features(spark: SparkSession, d: str) -> DataFrame:
    return fe.labeled_features(fe.binary_features(_encoded(spark, d)))


# ---------------------------------------------------------------- saved reports and logs

def _report_lines(spark: SparkSession, d: str) -> DataFrame:
    return co.read_table(spark, d, "model_reports")


def _curve(spark: SparkSession, d: str) -> DataFrame:
    return rp.loss_curve(co.read_table(spark, d, "cost_logs"))


def model_import(spark: SparkSession, d: str) -> DataFrame:
    return rp.model_import(_report_lines(spark, d))


def report_summary(spark: SparkSession, d: str) -> DataFrame:
    return rp.report_summary(_report_lines(spark, d))


def report_top_terms(spark: SparkSession, d: str) -> DataFrame:
    return rp.report_top_terms(_report_lines(spark, d))


def report_weights_with_words(spark: SparkSession, d: str) -> DataFrame:
    lines = _report_lines(spark, d)
    k = max(jobs.max_report_weights(lines), 1)
    return jobs.report_weight_table(lines, _vocab(spark, d, k), k)


def loss_curve(spark: SparkSession, d: str) -> DataFrame:
    return _curve(spark, d)


def cost_run_summary(spark: SparkSession, d: str) -> DataFrame:
    return rp.cost_run_summary(_curve(spark, d))


def history_export(spark: SparkSession, d: str) -> DataFrame:
    return sk.history_export(_curve(spark, d), run_folder(spark, "history-export"))


def model_export(spark: SparkSession, d: str) -> DataFrame:
    return sk.model_export(co.read_table(spark, d, "model_weights"), run_folder(spark, "model-export"))


# ---------------------------------------------------------------- scoring saved models

def score_documents(spark: SparkSession, d: str) -> DataFrame:
    feats, _ = _features(spark, d, "test_lines")
    return sc.score_documents(feats)


def classify(spark: SparkSession, d: str) -> DataFrame:
    preds, _ = _predictions(spark, d)
    return preds.select("model", "doc_id", "label", "prediction")


def confusion_matrix(spark: SparkSession, d: str) -> DataFrame:
    preds, weights = _predictions(spark, d)
    return me.confusion_by_model(preds, weights)


def precision_recall(spark: SparkSession, d: str) -> DataFrame:
    return me.with_quality(confusion_matrix(spark, d)).select("model", "precision", "recall")


def f1_score(spark: SparkSession, d: str) -> DataFrame:
    return me.with_quality(confusion_matrix(spark, d)).select("model", "f1", "f1_percent")


def threshold_sweep(spark: SparkSession, d: str) -> DataFrame:
    preds, weights = _predictions(spark, d)
    return me.threshold_sweep(preds, weights).select(
        "model", "threshold", "tp", "fp", "fn", "tn", "f1")


def misclassified_documents(spark: SparkSession, d: str) -> DataFrame:
    preds, _ = _predictions(spark, d)
    return sc.misclassified(preds)


def top_terms(spark: SparkSession, d: str) -> DataFrame:
    weights, _ = _weights(spark, d)
    return jobs.top_terms(weights)


def bottom_terms(spark: SparkSession, d: str) -> DataFrame:
    weights, _ = _weights(spark, d)
    return jobs.top_terms(weights, ascending=True)


def log_loss(spark: SparkSession, d: str) -> DataFrame:
    feats, weights = _features(spark, d, "train_lines")
    return ob.log_loss(feats, weights)


def loss_gradient(spark: SparkSession, d: str) -> DataFrame:
    feats, weights = _features(spark, d, "train_lines")
    return ob.loss_gradient(feats, weights)


def gradient_step(spark: SparkSession, d: str) -> DataFrame:
    feats, weights = _features(spark, d, "train_lines")
    return ob.gradient_step(feats, weights)


def evaluate_weight_table(spark: SparkSession, d: str) -> DataFrame:
    return jobs.evaluate_weight_table(spark, co.table_path(d, "model_weights"),
                                      co.table_path(d, "test_lines"),
                                      run_folder(spark, "evaluate-weights"))


def evaluate_report_model(spark: SparkSession, d: str) -> DataFrame:
    return jobs.evaluate_report_model(spark, co.table_path(d, "model_reports"),
                                      co.table_path(d, "train_lines"),
                                      co.table_path(d, "test_lines"),
                                      run_folder(spark, "evaluate-reports"))


# ---------------------------------------------------------------- training

def _fit(spark: SparkSession, d: str) -> jobs.FittedModel:
    return jobs.fit(_parsed(spark, d), run_folder(spark, "train"))


def train_logistic(spark: SparkSession, d: str) -> DataFrame:
    return _fit(spark, d).weights.select("pos", "word", "weight")


def training_history(spark: SparkSession, d: str) -> DataFrame:
    return tr.history_frame(spark, _fit(spark, d).result.history)


def train_converged(spark: SparkSession, d: str) -> DataFrame:
    r = _fit(spark, d).result
    return spark.createDataFrame([(r.iterations, r.converged, r.final_cost)],
                                 "iterations int, converged boolean, final_cost double")


def train_classifier(spark: SparkSession, d: str) -> DataFrame:
    return jobs.train_classifier(spark, co.table_path(d, "train_lines"),
                                 run_folder(spark, "train-classifier"))


def resume_training(spark: SparkSession, d: str, stop_after: int = 1) -> DataFrame:
    return jobs.resume_training(spark, co.table_path(d, "train_lines"),
                                run_folder(spark, "resume-training"), stop_after)


def train_at_rate(spark: SparkSession, d: str, rate: float = 1e-3) -> DataFrame:
    fitted = jobs.fit(_parsed(spark, d), run_folder(spark, "train-at-rate"), tr.TrainSettings(learning_rate=rate))
    return tr.history_frame(spark, fitted.result.history)


def resume_training_midway(spark: SparkSession, d: str, stop_after: int = 10, rate: float = 0.01) -> DataFrame:
    history = jobs.resume_training(spark, co.table_path(d, "train_lines"), run_folder(spark, "resume-midway"),
                                   stop_after, tr.TrainSettings(learning_rate=rate))
    return history.withColumn("resumed", F.col("iteration") > stop_after)


def train_and_evaluate(spark: SparkSession, d: str) -> DataFrame:
    return jobs.train_and_evaluate(spark, co.table_path(d, "train_lines"),
                                   co.table_path(d, "test_lines"),
                                   run_folder(spark, "train-and-evaluate"))


def evaluate_on_training(spark: SparkSession, d: str) -> DataFrame:
    return jobs.train_and_evaluate(spark, co.table_path(d, "train_lines"),
                                   co.table_path(d, "train_lines"),
                                   run_folder(spark, "evaluate-on-training"), same_corpus=True)


def train_to_minimum(spark: SparkSession, d: str, l2: float = ft.L2) -> DataFrame:
    return ft.train_to_minimum(spark, co.table_path(d, "train_lines"), run_folder(spark, "train-to-minimum"), l2)


def cross_validate_lambda(spark: SparkSession, d: str) -> DataFrame:
    return ft.cross_validate(spark, co.table_path(d, "train_lines"), run_folder(spark, "cross-validation"))


def retrain_with_feed(spark: SparkSession, d: str) -> DataFrame:
    return ft.retrain_with_feed(spark, co.table_path(d, "train_lines"), co.table_path(d, "feed_lines"),
                                co.table_path(d, "test_lines"), run_folder(spark, "retraining"))


def learning_curve(spark: SparkSession, d: str) -> DataFrame:
    return ft.learning_curve(spark, co.table_path(d, "train_lines"), co.table_path(d, "test_lines"), run_folder(spark, "learning-curve"))


def audit_labels(spark: SparkSession, d: str) -> DataFrame:
    return ft.audit_labels(spark, co.table_path(d, "train_lines"), run_folder(spark, "label-audit"))


# ---------------------------------------------------------------- ranking and explaining

def ranking_quality(spark: SparkSession, d: str) -> DataFrame:
    preds, weights = _predictions(spark, d)
    return rk.ranking_quality(preds, weights)


def choose_threshold(spark: SparkSession, d: str) -> DataFrame:
    return jobs.choose_threshold(spark, co.table_path(d, "train_lines"), co.table_path(d, "test_lines"),
                                 co.table_path(d, "model_weights"), run_folder(spark, "thresholds"))


def explain_predictions(spark: SparkSession, d: str) -> DataFrame:
    weights, rows = _weights(spark, d)
    return rk.strongest_words(sc.document_words(_parsed(spark, d, "test_lines"), weights, rows), weights, rows)


def find_court_cases(spark: SparkSession, d: str, threshold: float = 0.5) -> DataFrame:
    return jobs.find_court_cases(spark, co.table_path(d, "test_lines"), co.table_path(d, "model_weights"),
                                 run_folder(spark, "court-cases"), threshold)


def word_class_association(spark: SparkSession, d: str) -> DataFrame:
    return rk.class_association(labeled_features(spark, d), _vocab(spark, d), K)


# ---------------------------------------------------------------- corpus profiles

def corpus_quality_report(spark: SparkSession, d: str) -> DataFrame:
    return pr.corpus_quality_report(_lines(spark, d))


def duplicate_lines(spark: SparkSession, d: str) -> DataFrame:
    return pr.duplicate_lines(_lines(spark, d))


def merged_documents(spark: SparkSession, d: str) -> DataFrame:
    return pr.merged_documents(_parsed(spark, d))


def document_lengths(spark: SparkSession, d: str) -> DataFrame:
    return pr.document_lengths(_parsed(spark, d), _encoded(spark, d))


def label_balance(spark: SparkSession, d: str) -> DataFrame:
    return pr.label_balance(spark, {"train": _parsed(spark, d, "train_lines"),
                                    "test": _parsed(spark, d, "test_lines")})


def vocabulary_coverage(spark: SparkSession, d: str) -> DataFrame:
    return pr.vocabulary_coverage(_parsed(spark, d, "test_lines"), _vocab(spark, d), K)


def dropped_documents(spark: SparkSession, d: str) -> DataFrame:
    vocab = _vocab(spark, d)
    parts = []
    for corpus, table in (("train", "train_lines"), ("test", "test_lines")):
        parsed = _parsed(spark, d, table)
        dropped = pr.dropped_documents(parsed, fe.encode_corpus(parsed, vocab, K))
        parts.append(dropped.select(F.lit(corpus).alias("corpus"), "doc_id", "label"))
    return parts[0].unionByName(parts[1])


def approx_distinct_words(spark: SparkSession, d: str) -> DataFrame:
    return pr.approx_distinct_words(_parsed(spark, d))


def approx_top_words(spark: SparkSession, d: str) -> DataFrame:
    return pr.approx_top_words(_parsed(spark, d))


def approx_length_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return pr.approx_length_quantiles(_parsed(spark, d))


# ---------------------------------------------------------------- streaming over the feed

def _feed(d: str) -> str:
    return co.table_path(d, "feed_lines")


def _stream_model(spark: SparkSession, d: str, model: str = "m_presence_20k") -> DataFrame:
    return co.read_table(spark, d, "model_weights").where(F.col("model") == model)


def stream_dedup_feed(spark: SparkSession, d: str) -> DataFrame:
    return fd.dedup_feed(spark, _feed(d), run_folder(spark, "stream-dedup"))


def stream_parse_feed(spark: SparkSession, d: str) -> DataFrame:
    return fd.parse_feed(spark, _feed(d), run_folder(spark, "stream-parse"))


def stream_late_lines(spark: SparkSession, d: str) -> DataFrame:
    return fd.late_lines(spark, _feed(d), run_folder(spark, "stream-late"))


def stream_word_counts(spark: SparkSession, d: str) -> DataFrame:
    return fd.word_counts(spark, _feed(d), run_folder(spark, "stream-word-counts"))


def stream_vocabulary(spark: SparkSession, d: str) -> DataFrame:
    return fd.vocabulary(spark, _feed(d), run_folder(spark, "stream-vocabulary"))


def stream_score_feed(spark: SparkSession, d: str) -> DataFrame:
    return fd.score_feed(spark, _feed(d), _stream_model(spark, d), run_folder(spark, "stream-score"))


def stream_quality_counts(spark: SparkSession, d: str) -> DataFrame:
    return fd.quality_counts(spark, _feed(d), _stream_model(spark, d), run_folder(spark, "stream-quality"))


def stream_hourly_counts(spark: SparkSession, d: str) -> DataFrame:
    return fd.hourly_counts(spark, _feed(d), run_folder(spark, "stream-hourly"))


def stream_score_feed_models(spark: SparkSession, d: str) -> DataFrame:
    return fd.score_feed_models(spark, _feed(d), co.read_table(spark, d, "model_weights"), run_folder(spark, "stream-score-models"))
