"""The trainer on the five-document corpus: costs, rate cuts, stop rule, resume."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import lines_df

from caselens.operators import features as fe
from caselens.operators import parsing as pa
from caselens.operators import examples as ex
from caselens.operators import training as tr
from caselens.operators import vocabulary as vo
from caselens.session import run_folder
from test_dictionary_features import CORPUS

SETTINGS = tr.TrainSettings(learning_rate=0.2, l2=10.0, tolerance=1e-3, max_iter=400)

# (iteration, cost before the update, rate used, step norm) for the corpus above,
# K = 5, rate 0.2, l2 = 10, tolerance 1e-3; the first rate overshoots on purpose.
EXPECTED = [
    (1, 2.772589, 0.200000, 0.346410),
    (2, 3.422308, 0.210000, 1.151488),
    (3, 10.921120, 0.105000, 1.941318),
    (4, 14.251557, 0.052500, 1.148870),
    (5, 2.800808, 0.026250, 0.054036),
    (6, 2.720459, 0.027563, 0.025248),
    (7, 2.704057, 0.028941, 0.011098),
    (8, 2.701098, 0.030388, 0.004557),
    (9, 2.700633, 0.031907, 0.001733),
    (10, 2.700570, 0.033502, 0.000604),
]
FINAL_WEIGHTS = [-0.001095, 0.047503, -0.000540, -0.048598, 0.047503]


@pytest.fixture(scope="module")
def examples(spark):
    parsed = pa.parse_documents(lines_df(spark, CORPUS))
    vocab = vo.corpus_vocabulary(parsed, 5)
    packed = ex.pack_examples(fe.labeled_pairs(fe.encode_corpus(parsed, vocab, 5)))
    yield packed
    packed.unpersist()


def test_cost_and_gradient_at_zero(examples):
    cost, grad = tr.objective(examples, np.zeros(5), 10.0)
    assert cost == pytest.approx(4 * math.log(2), abs=1e-12)
    assert grad == pytest.approx([0, -1, 0, 1, -1], abs=1e-12)


def test_gradient_matches_finite_differences(examples):
    w = np.array([0.3, -0.2, 0.1, 0.05, -0.4])
    _, grad = tr.objective(examples, w, 10.0)
    h = 1e-6
    for i in range(5):
        e = np.zeros(5)
        e[i] = h
        up, _ = tr.objective(examples, w + e, 10.0)
        down, _ = tr.objective(examples, w - e, 10.0)
        assert grad[i] == pytest.approx((up - down) / (2 * h), rel=1e-5, abs=1e-6)


def test_history_matches_trace(examples):
    result = tr.train(examples, 5, SETTINGS)
    got = [(h["iteration"], h["cost"], h["learning_rate"], h["step_norm"]) for h in result.history]
    assert len(got) == len(EXPECTED)
    for g, e in zip(got, EXPECTED):
        assert g[0] == e[0]
        assert g[1:] == pytest.approx(e[1:], abs=1e-6)
    assert [h["converged"] for h in result.history] == [False] * 9 + [True]
    assert result.converged and result.iterations == 10
    assert result.final_cost == pytest.approx(2.700570, abs=1e-6)
    assert result.weights == pytest.approx(FINAL_WEIGHTS, abs=1e-6)


def test_iteration_limit(examples):
    result = tr.train(examples, 5, tr.TrainSettings(learning_rate=0.2, max_iter=3))
    assert result.iterations == 3 and not result.converged and result.finished


def test_resume_equals_uninterrupted(spark, examples):
    full = tr.train(examples, 5, SETTINGS).history
    for stop in (1, 4, 9):
        store = tr.StateStore(spark, run_folder(spark, "resume-test"))
        first = tr.train(examples, 5, SETTINGS, store, stop_after=stop)
        assert first.iterations == stop and not first.finished
        resumed = tr.train(examples, 5, SETTINGS, store)
        assert [h["iteration"] for h in resumed.history] == list(range(1, 11))
        for a, b in zip(resumed.history, full):
            assert a["converged"] == b["converged"]
            assert (a["cost"], a["learning_rate"], a["step_norm"]) == pytest.approx(
                (b["cost"], b["learning_rate"], b["step_norm"]), rel=1e-12, abs=1e-15)


def test_overflow_is_finite(spark):
    from pyspark.sql import functions as F

    from caselens.functions import logistic as lg
    row = spark.range(1).select(
        lg.log_loss_term(F.lit(800.0), F.lit(0)).alias("loss"),
        (lg.sigmoid(F.lit(800.0)) - F.lit(0)).alias("residual"),
        lg.sigmoid(F.lit(-800.0)).alias("low")).first()
    assert row.loss == pytest.approx(800.0)
    assert row.residual == pytest.approx(1.0)
    assert row.low == pytest.approx(0.0) and row.low >= 0.0


def test_converged_fit_reaches_mllib_optimum(spark):
    # The same objective, scaled by 1/N, is MLlib's with regParam = 2*l2/N and no intercept.
    # MLlib sets the weight of a feature present in every document to 0, so the made-up
    # extra document below keeps every dictionary word out of at least one document.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors
    from pyspark.sql import functions as F
    parsed = pa.parse_documents(lines_df(spark, CORPUS + ['<doc id="AU9" url="u" title="t">court appeal</doc>']))
    vocab = vo.corpus_vocabulary(parsed, 5)
    pairs = fe.labeled_pairs(fe.encode_corpus(parsed, vocab, 5))
    examples = ex.pack_examples(pairs)
    try:
        rows = (pairs.groupBy("doc_id", "label")
                .agg(F.sort_array(F.collect_list("pos")).alias("idx")).collect())
        assert all(any(p not in r.idx for r in rows) for p in range(5))
        data = spark.createDataFrame(
            [(float(r.label), Vectors.sparse(5, r.idx, [1.0] * len(r.idx))) for r in rows],
            ["label", "features"])
        mllib = LogisticRegression(regParam=2 * 10.0 / len(rows), elasticNetParam=0.0,
                                   fitIntercept=False, standardization=False,
                                   maxIter=1000, tol=1e-12).fit(data)
        ours = tr.train(examples, 5, tr.TrainSettings(learning_rate=0.02, tolerance=1e-9, max_iter=400))
    finally:
        examples.unpersist()
    assert ours.converged
    assert ours.weights == pytest.approx(mllib.coefficients.toArray(), abs=1e-6)
