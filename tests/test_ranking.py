"""Ranking measures, thresholds, explanations and word associations against brute force and hand-worked cases."""

from __future__ import annotations

import math
import random

import pytest

from caselens.operators import objective, ranking
from caselens.operators.parsing import MalformedLineError
from caselens.plans import catalog, jobs
from caselens.session import run_folder
from caselens.sources.storage import path_exists

SCORED = "model string, doc_id string, margin double, label int"


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(2)
    rows = [(m, f"{i}", rng.choice([-2.0, -0.5, 0.0, -0.0, 0.5, 3.0, rng.gauss(0, 2)]), int(rng.random() < share))
            for m, share in (("a", 0.3), ("b", 0.02), ("none", 0.0), ("all", 1.0)) for i in range(150)]
    return rows, spark.createDataFrame(rows, SCORED), spark.createDataFrame([("a",), ("b",), ("none",), ("all",), ("unused",)], "model string")


def test_ranking_quality(scored):
    rows, table, models = scored
    got = {r.model: r for r in ranking.ranking_quality(table, models).collect()}
    for model in ("a", "b", "none", "all", "unused"):
        pos, neg = ([m for name, _, m, y in rows if name == model and y == label] for label in (1, 0))
        auc = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg)) if pos and neg else None
        precise = sum(sum(p >= m for p in pos) / (sum(p >= m for p in pos) + sum(n >= m for n in neg)) for m in pos) / len(pos) if pos else None
        row = got[model]
        assert (row.positives, row.negatives) == (len(pos), len(neg))
        assert (row.auc, row.average_precision) == (pytest.approx(auc), pytest.approx(precise)), model


def test_best_thresholds(scored):
    rows, table, models = scored
    got = {r.model: r for r in ranking.best_thresholds(table, models).collect()}
    for model in ("a", "b", "all"):
        mine = [(round(m, 9) + 0.0, y) for name, _, m, y in rows if name == model]

        def f1(cut):
            tp = sum(y for m, y in mine if m >= cut)
            return 2 * tp / (sum(m >= cut for m, _ in mine) + sum(y for _, y in mine))

        best = max((f1(m), m) for m, _ in mine)
        assert (got[model].train_f1, got[model].cut) == pytest.approx(best)
        assert got[model].threshold == pytest.approx(1 / (1 + math.exp(-best[1])))
    for model in ("none", "unused"):
        assert (got[model].threshold, got[model].train_f1) == (0.3, None)
    at = {r.model: r for r in ranking.quality_at_cuts(table, ranking.best_thresholds(table, models)).collect()}
    assert at["a"].f1 == pytest.approx(got["a"].train_f1) and at["unused"].tn == 0


def test_strongest_words(spark):
    weights = [("m", 0, "a", 1.0), ("m", 1, "b", -2.0), ("m", 2, "c", 2.0), ("m", 3, "d", 0.0), ("n", 7, "a", -0.5)]
    words = spark.createDataFrame([("x", w) for w in "abcde"] + [("y", "d")], "doc_id string, word string")
    got = ranking.strongest_words(words, spark.createDataFrame(weights, "model string, pos int, word string, weight double"), 5, k=3)
    assert sorted(map(tuple, got.collect())) == [
        ("m", "x", 1, "b", -2.0), ("m", "x", 2, "c", 2.0), ("m", "x", 3, "a", 1.0), ("m", "y", 1, "d", 0.0), ("n", "x", 1, "a", -0.5)]


def test_word_association(spark):
    examples = [("AU1", 1, [0, 1]), ("AU2", 1, [0, 1]), ("3", 0, [0]), ("4", 0, [0, 1]), ("5", 0, [0, 2])]
    vocab = spark.createDataFrame([("every", 0), ("some", 1), ("one", 2)], "word string, pos int")
    table = spark.createDataFrame(examples, "doc_id string, label int, idx array<int>")
    got = {r.word: tuple(r)[2:] for r in ranking.class_association(table, vocab, 3).collect()}
    # some: a=2, b=1, c=0, d=2: 5 * (2*2 - 1*0)^2 / (3 * 2 * 2 * 3); one: a=0, b=1, c=2, d=2: 5 * 4 / (1 * 4 * 2 * 3)
    assert got == {"every": (2, 3, None), "some": (2, 1, pytest.approx(80 / 36)), "one": (0, 1, pytest.approx(20 / 24))}
    assert all(r.chi_squared is None for r in ranking.class_association(table.where("label = 0"), vocab, 3).collect())


def test_finding_court_cases(spark, sf0001):
    paths = f"{sf0001}/test_lines.parquet", f"{sf0001}/model_weights.parquet"

    def found(threshold):
        return {(r.model, r.doc_id) for r in jobs.find_court_cases(spark, *paths, run_folder(spark, "cases-test"), threshold).collect()}

    every, usual, strict = found(0.0), found(0.3), found(0.6)
    assert strict <= usual <= every == {(r.model, r.doc_id) for r in catalog.score_documents(spark, sf0001).collect()}
    assert usual == {(r.model, r.doc_id) for r in catalog.classify(spark, sf0001).where("prediction = 1").collect()}
    with pytest.raises(ValueError):
        found(1.5)


def test_malformed_lines_can_stop_the_search(spark, sf0001, tmp_path):
    # A made-up line that mentions id and url= but has no markers.
    spark.createDataFrame([(1, "f", 'id url= <doc>')], "line_id bigint, file string, value string").write.parquet(f"{tmp_path}/lines")
    output = run_folder(spark, "cases-test")
    with pytest.raises(MalformedLineError):
        jobs.find_court_cases(spark, f"{tmp_path}/lines", f"{sf0001}/model_weights.parquet", output, on_malformed="error")
    assert not path_exists(spark, f"{output}/predictions")


def test_gradient_by_finite_differences(spark):
    rng, present = random.Random(1), {"AU1": [0, 1], "2": [1, 2], "3": [0], "AU4": [2]}
    weights = [rng.uniform(-1, 1) for _ in range(4)]  # no document has the last feature

    def tables(w):
        table = spark.createDataFrame([("m", i, f"w{i}", x) for i, x in enumerate(w)], "model string, pos int, word string, weight double")
        return spark.createDataFrame([("m", d, i, w[i]) for d, p in present.items() for i in p],
                                     "model string, doc_id string, pos int, weight double"), table

    gradient = {r.pos: r.gradient for r in objective.loss_gradient(*tables(weights), l2=3.0).collect()}
    for i in range(4):
        costs = [objective.log_loss(*tables([x + step * (i == j) for j, x in enumerate(weights)]), l2=3.0).first().cost for step in (1e-5, -1e-5)]
        assert gradient[i] == pytest.approx((costs[0] - costs[1]) / 2e-5, abs=1e-6)
    moved = {r.pos: r.weight for r in objective.gradient_step(*tables(weights), rate=0.1, l2=3.0).collect()}
    assert moved == pytest.approx({i: x - 0.1 * gradient[i] for i, x in enumerate(weights)})


def test_report_jobs_refuse_a_folder_of_another_run(spark, sf0001):
    output = run_folder(spark, "reuse-test")
    test = f"{sf0001}/test_lines.parquet"
    jobs.word_rank_report(spark, test, f"{sf0001}/probe_words.parquet", output, k=10)
    with pytest.raises(ValueError, match="other settings"):
        jobs.word_rank_report(spark, test, f"{sf0001}/probe_words.parquet", output, k=20)
    with pytest.raises(ValueError, match="other settings"):
        jobs.evaluate_report_model(spark, f"{sf0001}/model_reports.parquet", test, test, output)
