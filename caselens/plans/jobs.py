"""Whole jobs: raw corpus files in, reports and models out.

Each job takes input paths and an output folder, reads its inputs with declared
schemas, quarantines lines that pass the line filter but cannot be parsed, and
writes its results. Complete outputs that a job finds in its folder, from an earlier run
of the same job, are reused; incomplete ones are neither used nor deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.operators import examples as ex
from caselens.operators import features as fe
from caselens.operators import metrics as me
from caselens.operators import parsing as pa
from caselens.operators.profiling import corpus_quality_report
from caselens.operators import ranking as rk
from caselens.operators import scoring as sc
from caselens.operators import training as tr
from caselens.operators import vocabulary as vo
from caselens.sources import corpus as co
from caselens.sources import reports as rp
from caselens.sources import sinks as sk
from caselens.sources.storage import written_once

TRAINED_MODEL = "trained"
TOP_TERMS = 5


def same_run(spark: SparkSession, folder: str, **settings) -> None:
    """Record what a run works with; fail if the folder belongs to a run with other settings."""
    now = {k: repr(v) for k, v in settings.items()}
    rows = spark.createDataFrame(list(now.items()), "name string, value string").coalesce(1)
    before = {r.name: r.value for r in spark.read.parquet(written_once(rows, f"{folder}/run_settings")).collect()}
    if changed := sorted(k for k in now.keys() | before.keys() if now.get(k) != before.get(k)):
        raise ValueError(f"{folder} holds a run with other settings ({', '.join(changed)}); name another output folder")


def parse_with_quarantine(lines: DataFrame, folder: str) -> DataFrame:
    """Parsed lines; the lines that pass the filter but do not parse are written to ``folder``."""
    write_quarantine(lines, folder)
    return pa.parse_documents(lines)


def write_quarantine(lines: DataFrame, folder: str) -> None:
    """Keep lines that pass the filter but do not parse, for inspection."""
    written_once(pa.malformed_lines(lines), folder)


def validate_corpus(lines: DataFrame, folder: str) -> DataFrame:
    """Count lines by how far they get through filtering and parsing; stored before training."""
    spark = lines.sparkSession
    return spark.read.schema("line_class string, lines bigint").parquet(written_once(corpus_quality_report(lines), folder))


def saved_vocabulary(parsed: DataFrame, folder: str, k: int) -> DataFrame:
    """Build the dictionary once and store it; later reads (and resumed runs) reuse it."""
    spark = parsed.sparkSession
    return spark.read.schema("word string, pos int, n bigint").parquet(written_once(vo.corpus_vocabulary(parsed, k), folder))


def top_terms(model: DataFrame, k: int = TOP_TERMS, ascending: bool = False) -> DataFrame:
    """Per model, the k largest (or smallest) signed weights, ties by pos: (model, rank, word, weight, pos)."""
    order = F.col("weight").asc() if ascending else F.col("weight").desc()
    ranked = Window.partitionBy("model").orderBy(order, F.col("pos").asc())
    return (model.select("model", "word", "weight", "pos",
                         F.row_number().over(ranked).cast("int").alias("rank"))
            .where(F.col("rank") <= k)
            .select("model", "rank", "word", "weight", "pos"))


@dataclass
class FittedModel:
    vocab: DataFrame
    weights: DataFrame      # (model, pos, word, weight)
    result: tr.TrainResult


def fit(parsed: DataFrame, work: str, settings: tr.TrainSettings = tr.TrainSettings(),
        k: int = vo.DICTIONARY_SIZE, stop_after: int | None = None,
        model_name: str = TRAINED_MODEL) -> FittedModel:
    """Dictionary, examples and training, with per-iteration state under ``work/state``.

    A restarted run reads the dictionary and the examples that an earlier one stored under ``work``.
    """
    spark = parsed.sparkSession
    vocab = saved_vocabulary(parsed, f"{work}/dictionary", k)
    size = vocab.count()
    examples = ex.pack_documents(fe.corpus_positions(parsed, vocab), f"{work}/examples")
    result = tr.train(examples, size, settings, tr.StateStore(spark, f"{work}/state"), stop_after=stop_after)
    weights = sc.with_model(tr.weights_with_words(spark, result.weights, vocab), model_name)
    return FittedModel(vocab=vocab, weights=weights, result=result)


def save_fitted(fitted: FittedModel, settings: tr.TrainSettings, folder: str) -> DataFrame:
    """Write weights with words, the settings row, the history and the top words."""
    spark = fitted.weights.sparkSession
    r = fitted.result
    back = sk.model_export(fitted.weights, f"{folder}/model",
                           learning_rate=settings.learning_rate, l2=settings.l2,
                           tolerance=settings.tolerance, max_iter=settings.max_iter,
                           iterations=r.iterations, converged=r.converged,
                           final_cost=r.final_cost)
    written_once(tr.history_frame(spark, r.history), f"{folder}/history")
    written_once(top_terms(back), f"{folder}/top_terms")
    return back


def train_classifier(spark: SparkSession, corpus_path: str, output: str,
                     settings: tr.TrainSettings = tr.TrainSettings(),
                     k: int = vo.DICTIONARY_SIZE, stop_after: int | None = None,
                     corpus_format: str = "parquet") -> DataFrame:
    """Raw training corpus -> saved model, history and strongest words; returns (pos, word, weight).

    Training state is saved after every iteration under ``output/state``; running
    the job again with the same output folder resumes from the last saved iteration.
    """
    same_run(spark, output, corpus=corpus_path, format=corpus_format, k=k, settings=settings)
    lines = co.read_corpus(spark, corpus_path, corpus_format)
    validate_corpus(lines, f"{output}/corpus_quality")
    write_quarantine(lines, f"{output}/quarantine")
    fitted = fit(pa.parse_documents(lines), output, settings, k, stop_after)
    if not fitted.result.finished:
        return fitted.weights.select("pos", "word", "weight")
    return save_fitted(fitted, settings, output).select("pos", "word", "weight")


def evaluation_report(predictions: DataFrame, models: DataFrame, key: str = "model") -> DataFrame:
    """Quality per model: counts, precision, recall, f1, f1_percent."""
    counts = me.confusion_by_model(predictions, models)
    return me.with_quality(counts).withColumnRenamed("model", key)


def evaluate_weight_table(spark: SparkSession, weights_path: str, test_corpus_path: str,
                          output: str, corpus_format: str = "parquet") -> DataFrame:
    """Score the test corpus with each saved weight table; write one CSV report."""
    same_run(spark, output, job="evaluation", weights=weights_path, test_corpus=test_corpus_path, format=corpus_format)
    weights = sc.weight_table(co.read_parquet(spark, weights_path, co.WEIGHTS_SCHEMA))
    lines = co.read_corpus(spark, test_corpus_path, corpus_format)
    write_quarantine(lines, f"{output}/quarantine")
    predictions = sc.score_corpus(pa.parse_documents(lines), weights, weights.count())
    report = evaluation_report(predictions, weights)
    return sk.report_export(report, f"{output}/report", ["model"])


def report_weight_table(report_lines: DataFrame, vocab: DataFrame, k: int) -> DataFrame:
    """Weights imported from text reports, with the dictionary word at each pos (null beyond it).

    ``vocab`` holds at most ``k`` rows (the largest report's weight count).
    """
    imported = rp.model_import(report_lines)
    return (imported.join(vo.bounded_broadcast(vocab.select("pos", "word"), k), "pos", "left")
            .select("run", "pos", "weight", "word"))


def max_report_weights(report_lines: DataFrame) -> int:
    """The largest weight count of any report: the dictionary size the reports need."""
    row = rp.report_summary(report_lines).agg(F.max("weights")).first()
    return int(row[0] or 0)


def evaluate_report_model(spark: SparkSession, reports_path: str, train_corpus_path: str,
                          test_corpus_path: str, output: str, corpus_format: str = "parquet",
                          reports_format: str = "parquet") -> DataFrame:
    """Score the test corpus with weights from text reports, dictionary rebuilt from training."""
    same_run(spark, output, job="report-evaluation", reports=reports_path, corpus=train_corpus_path, test_corpus=test_corpus_path,
             format=corpus_format, reports_format=reports_format)
    report_lines = co.read_saved_lines(spark, reports_path, reports_format)
    train_parsed = pa.parse_documents(co.read_corpus(spark, train_corpus_path, corpus_format))
    k = max(max_report_weights(report_lines), 1)
    vocab = saved_vocabulary(train_parsed, f"{output}/dictionary", k)
    table = (report_weight_table(report_lines, vocab, k).where(F.col("word").isNotNull())
             .select(F.col("run").alias("model"), "pos", "word", "weight"))
    test_lines = co.read_corpus(spark, test_corpus_path, corpus_format)
    write_quarantine(test_lines, f"{output}/quarantine")
    predictions = sc.score_corpus(pa.parse_documents(test_lines), table, table.count())
    runs = report_lines.select(F.col("run").alias("model")).distinct()
    report = evaluation_report(predictions, runs, key="run")
    return sk.report_export(report, f"{output}/report", ["run"])


def train_and_evaluate(spark: SparkSession, train_corpus_path: str, test_corpus_path: str,
                       output: str, settings: tr.TrainSettings = tr.TrainSettings(),
                       k: int = vo.DICTIONARY_SIZE, same_corpus: bool = False,
                       corpus_format: str = "parquet") -> DataFrame:
    """Train, then score the test corpus with the training dictionary; one-row quality report."""
    same_run(spark, output, corpus=train_corpus_path, test_corpus=test_corpus_path, format=corpus_format, k=k, settings=settings)
    train_lines = co.read_corpus(spark, train_corpus_path, corpus_format)
    validate_corpus(train_lines, f"{output}/corpus_quality")
    write_quarantine(train_lines, f"{output}/quarantine")
    fitted = fit(pa.parse_documents(train_lines), output, settings, k)
    model = save_fitted(fitted, settings, output)
    test_parsed = pa.parse_documents(
        train_lines if same_corpus else co.read_corpus(spark, test_corpus_path, corpus_format))
    predictions = sc.score_corpus(test_parsed, model, fitted.result.weights.shape[0])
    counts = me.confusion_counts(predictions)
    report = me.with_quality(counts).select(*me.QUALITY_COLUMNS)
    return sk.report_export(report, f"{output}/report", ["tp"])


def word_rank_report(spark: SparkSession, corpus_path: str, words_path: str, output: str,
                     k: int = vo.DICTIONARY_SIZE, corpus_format: str = "parquet",
                     words_format: str = "parquet") -> DataFrame:
    """Raw corpus + requested words -> one CSV of (word, pos) ordered by word; pos -1 if absent."""
    same_run(spark, output, job="word-ranks", corpus=corpus_path, words=words_path, k=k, format=corpus_format, words_format=words_format)
    lines = co.read_corpus(spark, corpus_path, corpus_format)
    write_quarantine(lines, f"{output}/quarantine")
    vocab = vo.corpus_vocabulary(pa.parse_documents(lines), k)
    positions = vo.word_positions(vocab, co.read_words(spark, words_path, words_format), k)
    return sk.report_export(positions, f"{output}/report", ["word"])


def find_court_cases(spark: SparkSession, corpus_path: str, weights_path: str, output: str,
                     threshold: float = sc.DEFAULT_THRESHOLD, on_malformed: str = "quarantine",
                     corpus_format: str = "parquet") -> DataFrame:
    """List the documents that each saved model takes for court cases: (model, doc_id, probability).

    A probability at the threshold qualifies. With ``on_malformed="error"`` a line that passes
    the filter but doesn't parse fails the job before any prediction is written; with
    ``"quarantine"`` such lines are set aside.
    """
    if not 0 <= threshold <= 1:
        raise ValueError("threshold must lie between 0 and 1")
    if on_malformed not in ("quarantine", "error"):
        raise ValueError("on_malformed must be 'quarantine' or 'error'")
    same_run(spark, output, job="court-cases", corpus=corpus_path, weights=weights_path, threshold=threshold,
             on_malformed=on_malformed, format=corpus_format)
    lines = co.read_corpus(spark, corpus_path, corpus_format)
    if on_malformed == "error" and not pa.malformed_lines(lines).isEmpty():
        raise pa.MalformedLineError(f"{corpus_path} holds lines that don't parse")
    weights = sc.weight_table(co.read_parquet(spark, weights_path, co.WEIGHTS_SCHEMA))
    parsed = parse_with_quarantine(lines, f"{output}/quarantine")
    found = (sc.score_corpus(parsed, weights, weights.count(), threshold).where("prediction = 1")
             .select("model", "doc_id", "probability"))
    return spark.read.schema(found.schema).parquet(written_once(found, f"{output}/predictions"))


def choose_threshold(spark: SparkSession, corpus_path: str, test_corpus_path: str, weights_path: str, output: str) -> DataFrame:
    """Choose each saved model's threshold for the best F1 on the training corpus, save it, and report its quality on the test corpus."""
    same_run(spark, output, job="thresholds", corpus=corpus_path, test_corpus=test_corpus_path, weights=weights_path)
    weights = sc.weight_table(co.read_parquet(spark, weights_path, co.WEIGHTS_SCHEMA))
    rows = weights.count()

    def scored(path: str) -> DataFrame:
        return sc.score_corpus(pa.parse_documents(co.read_corpus(spark, path)), weights, rows)

    best = rk.best_thresholds(scored(corpus_path), weights)
    cuts = spark.read.schema(best.schema).parquet(written_once(best, f"{output}/thresholds"))
    return rk.quality_at_cuts(scored(test_corpus_path), cuts).select("model", "threshold", "train_f1", *me.COUNT_COLUMNS, "f1")


def resume_training(spark: SparkSession, corpus_path: str, work: str, stop_after: int,
                    settings: tr.TrainSettings = tr.TrainSettings(),
                    k: int = vo.DICTIONARY_SIZE) -> DataFrame:
    """Run training, stop it after ``stop_after`` iterations, restart it from saved state.

    Returns the history of the restarted run, which equals an uninterrupted run's.
    """
    same_run(spark, work, corpus=corpus_path, k=k, settings=settings)
    parsed = pa.parse_documents(co.corpus_scan(spark, corpus_path))
    fit(parsed, work, settings, k, stop_after=stop_after)
    resumed = fit(parsed, work, settings, k)
    return tr.history_frame(spark, resumed.result.history)
