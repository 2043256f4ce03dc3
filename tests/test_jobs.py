"""Whole jobs on the smallest tables: outputs written, resumable training, brute-force trainer check."""

from __future__ import annotations

import math
import os

import compare
import numpy as np
import pytest

from caselens.operators import examples
from caselens.operators.training import TrainSettings
from caselens.plans import jobs
from caselens.plans.reference_sql import LABELED_FEATURES, VOCABULARY
from caselens.session import run_folder
from caselens.sources import sinks as sk
from caselens.sources.corpus import table_path
from caselens.sources.storage import is_complete

SETTINGS = TrainSettings(learning_rate=1e-3, max_iter=6)


def _numpy_history(examples, k, settings):
    """Plain NumPy gradient descent over (label, idx) examples, for comparison."""
    w = np.zeros(k)
    rate, last, out = settings.learning_rate, math.inf, []
    for t in range(1, settings.max_iter + 1):
        z = np.array([w[idx].sum() for _, idx in examples])
        y = np.array([lab for lab, _ in examples], dtype=float)
        cost = float(np.sum(np.logaddexp(0.0, z) - y * z) + settings.l2 * w @ w)
        g = 2 * settings.l2 * w
        for (_, idx), r in zip(examples, 1 / (1 + np.exp(-z)) - y):
            g[idx] += r
        delta = rate * g
        w = w - delta
        step = float(np.linalg.norm(delta))
        out.append((t, cost, rate, step))
        rate *= settings.grow if cost < last else settings.shrink
        last = cost
        if step < settings.tolerance:
            break
    return out, w


def test_trainer_matches_numpy(spark, sf0001):
    con = compare.duckdb_connection(sf0001)
    rows = con.execute(LABELED_FEATURES).fetchall()
    vocab_size = con.execute(f"SELECT count(*) FROM ({VOCABULARY})").fetchone()[0]
    assert rows and vocab_size > 0
    examples = [(label, np.array(idx, dtype=int)) for _, label, idx in rows]
    expected, weights = _numpy_history(examples, vocab_size, SETTINGS)

    out = run_folder(spark, "job-train")
    model = jobs.train_classifier(spark, table_path(sf0001, "train_lines"), out, SETTINGS)
    history = spark.read.parquet(f"{out}/history").orderBy("iteration").collect()
    assert len(history) == len(expected)
    for h, e in zip(history, expected):
        assert h.iteration == e[0]
        assert (h.cost, h.learning_rate, h.step_norm) == pytest.approx(e[1:], rel=1e-9)
    got = np.zeros(vocab_size)
    for r in model.collect():
        got[r.pos] = r.weight
    assert got == pytest.approx(weights, abs=1e-12)


def test_train_classifier_outputs_and_resume(spark, sf0001):
    corpus = table_path(sf0001, "train_lines")
    out = run_folder(spark, "job-resume")
    partial = jobs.train_classifier(spark, corpus, out, SETTINGS, stop_after=2)
    assert partial.count() > 0
    assert not os.path.exists(out.replace("file:", "") + "/model")
    model = jobs.train_classifier(spark, corpus, out, SETTINGS)
    history = spark.read.parquet(f"{out}/history").orderBy("iteration").collect()
    assert [h.iteration for h in history] == list(range(1, len(history) + 1))
    fresh_out = run_folder(spark, "job-fresh")
    fresh = jobs.train_classifier(spark, corpus, fresh_out, SETTINGS)
    fresh_history = spark.read.parquet(f"{fresh_out}/history").orderBy("iteration").collect()
    assert [(h.iteration, h.converged) for h in history] == \
        [(h.iteration, h.converged) for h in fresh_history]
    for a, b in zip(history, fresh_history):
        assert (a.cost, a.learning_rate, a.step_norm) == pytest.approx((b.cost, b.learning_rate, b.step_norm))
    resumed_model = {r.pos: (r.word, r.weight) for r in model.collect()}
    fresh_model = {r.pos: (r.word, r.weight) for r in fresh.collect()}
    assert resumed_model.keys() == fresh_model.keys()
    for pos, (word, weight) in fresh_model.items():
        assert resumed_model[pos][0] == word
        assert resumed_model[pos][1] == pytest.approx(weight, abs=1e-12)
    settings = sk.read_settings(spark, f"{out}/model").first()
    assert settings.iterations == len(history) and settings.learning_rate == 1e-3
    top = spark.read.parquet(f"{out}/top_terms").orderBy("rank").collect()
    assert len(top) == 5 and all(a.weight >= b.weight for a, b in zip(top, top[1:]))
    classes = {r.line_class for r in spark.read.parquet(f"{out}/corpus_quality").collect()}
    assert classes == {"filtered", "malformed", "no_tokens", "document"}


def test_word_rank_report_job(spark, sf0001):
    out = run_folder(spark, "job-ranks")
    report = jobs.word_rank_report(spark, table_path(sf0001, "train_lines"),
                                   table_path(sf0001, "probe_words"), out)
    assert len(report.inputFiles()) == 1
    lines = spark.read.text(f"{out}/report").collect()
    assert lines[0].value == "word,pos"
    assert spark.read.parquet(f"{out}/quarantine").columns == ["line_id", "value"]


def test_evaluate_weight_table_job(spark, sf0001):
    out = run_folder(spark, "job-evaluate")
    report = jobs.evaluate_weight_table(spark, table_path(sf0001, "model_weights"),
                                        table_path(sf0001, "test_lines"), out)
    rows = report.collect()
    assert sorted(r.model for r in rows) == ["m_presence_20k", "m_presence_5k"]
    assert len(report.inputFiles()) == 1


def test_training_runs_again_safely(spark, sf0001):
    corpus, out = table_path(sf0001, "train_lines"), run_folder(spark, "job-again")
    local = out.replace("file:", "")
    for left_behind in ("dictionary", "history"):  # as failed writes leave them
        os.makedirs(f"{local}/{left_behind}")
    first = {tuple(r) for r in jobs.train_classifier(spark, corpus, out, SETTINGS).collect()}
    assert len(first) > 100
    assert {tuple(r) for r in jobs.train_classifier(spark, corpus, out, SETTINGS).collect()} == first
    with pytest.raises(ValueError, match="settings"):
        jobs.train_classifier(spark, corpus, out, TrainSettings(learning_rate=1e-2, max_iter=6))


def test_restarted_run_reads_stored_examples(spark, sf0001, monkeypatch):
    out, packed = run_folder(spark, "job-restart"), []
    write = examples.written_once
    monkeypatch.setattr(examples, "written_once", lambda df, path: packed.append(is_complete(spark, path)) or write(df, path))
    history = jobs.resume_training(spark, table_path(sf0001, "train_lines"), out, 2, TrainSettings(learning_rate=1e-3, max_iter=4))
    assert sorted(r.iteration for r in history.collect()) == [1, 2, 3, 4]
    assert packed == [False, True]
