"""Scoring with a fixed weight table, the inclusive threshold, and metric edge cases."""

from __future__ import annotations

import pytest
from conftest import lines_df

from caselens.operators import metrics as me
from caselens.operators import parsing as pa
from caselens.operators import scoring as sc

# The five-word dictionary the, court, and, car, costs with weights [0, 1, 0, -1, 1].
WEIGHTS = [("m", 0, "the", 0.0), ("m", 1, "court", 1.0), ("m", 2, "and", 0.0),
           ("m", 3, "car", -1.0), ("m", 4, "costs", 1.0)]
# Made-up test documents for the test.
TEST_LINES = [
    '<doc id="AU3" url="u" title="t">court costs</doc>',
    '<doc id="AU4" url="u" title="t">the car</doc>',
    '<doc id="AU5" url="u" title="t">court</doc>',
    '<doc id="21" url="u" title="t">the road</doc>',
    '<doc id="22" url="u" title="t">car and car</doc>',
    '<doc id="23" url="u" title="t">zebra</doc>',
    '<doc id="24" url="u" title="t">and</doc>',
]


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(WEIGHTS + [("empty", 0, "zzz", 5.0)],
                                 "model string, pos int, word string, weight double")


def _predictions(spark, weights, threshold):
    parsed = pa.parse_documents(lines_df(spark, TEST_LINES))
    return sc.score_corpus(parsed, weights, 6, threshold)


def test_margins_and_outcomes(spark, weights):
    preds = {r.doc_id: r for r in _predictions(spark, weights, 0.3).where("model = 'm'").collect()}
    assert {d: p.margin for d, p in preds.items()} == {
        "AU3": 2.0, "AU4": -1.0, "AU5": 1.0, "21": 0.0, "22": -1.0, "24": 0.0}
    assert "23" not in preds
    counts = me.confusion_by_model(_predictions(spark, weights, 0.3), weights)
    got = {r.model: (r.tp, r.fp, r.fn, r.tn) for r in counts.collect()}
    assert got == {"m": (2, 2, 1, 1), "empty": (0, 0, 0, 0)}


def test_threshold_is_inclusive(spark, weights):
    preds = {r.doc_id: r.prediction
             for r in _predictions(spark, weights, 0.5).where("model = 'm'").collect()}
    assert preds["21"] == 1 and preds["24"] == 1


@pytest.mark.parametrize("tp,fp,fn,tn,precision,recall,f1pct", [
    (2, 2, 1, 1, 0.5, 0.666667, 57.14),
    (375, 0, 2, 18347, 1.0, 0.994695, 99.73),
    (0, 0, 3, 5, None, 0.0, None),
    (0, 2, 3, 5, 0.0, 0.0, 0.0),
    (0, 0, 0, 0, None, None, None),
])
def test_quality(spark, tp, fp, fn, tn, precision, recall, f1pct):
    counts = spark.createDataFrame([(tp, fp, fn, tn)], "tp bigint, fp bigint, fn bigint, tn bigint")
    row = me.with_quality(counts).first()
    for got, want in ((row.precision, precision), (row.recall, recall), (row.f1_percent, f1pct)):
        if want is None:
            assert got is None
        else:
            assert got == pytest.approx(want, abs=1e-6)


def test_empty_input_gives_zero_counts(spark):
    empty = spark.createDataFrame([], "label int, prediction int")
    row = me.confusion_counts(empty).first()
    assert (row.tp, row.fp, row.fn, row.tn) == (0, 0, 0, 0)


def test_sweep_is_monotone(spark, weights):
    sweep = me.threshold_sweep(_predictions(spark, weights, 0.3), weights).where("model = 'm'")
    rows = sorted(sweep.collect(), key=lambda r: r.threshold)
    assert [r.threshold for r in rows] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    positives = [r.tp + r.fp for r in rows]
    assert positives == sorted(positives, reverse=True)
    assert all(r.tp + r.fp + r.fn + r.tn == 6 for r in rows)


def test_percentages_round_half_up(spark):
    counts = spark.createDataFrame([(23, 274, 0, 5), (0, 0, 3, 1), (1, 2, 0, 0)], "tp bigint, fp bigint, fn bigint, tn bigint")
    assert [r.f1_percent for r in me.with_quality(counts).collect()] == [14.38, None, 50.0]
