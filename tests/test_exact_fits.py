"""Fits to the exact minimum, and the jobs on them, against a dense Newton solver on small made-up corpora."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from caselens.operators import examples as ex
from caselens.operators import minimum as mi
from caselens.plans import fitting
from caselens.session import run_folder
from caselens.sources.storage import path_exists

WORDS = ["court", "appeal", "judge", "costs", "river", "music", "the", "of", "and", "garden"]


def make_lines(n: int, seed: int) -> list[tuple[int, str, str]]:
    rng, rows = random.Random(seed), []
    for i in range(n):
        case = rng.random() < 0.3
        own = WORDS[:4] if case != (rng.random() < 0.1) else WORDS[4:6] + WORDS[9:]
        body = " ".join(rng.choices(own + WORDS[6:9], k=rng.randint(1, 6)))
        doc_id = f"{'AU' if case else ''}{seed * 1000 + i}"
        rows.append((i, "made-up.txt", f'<doc id="{doc_id}" url="u" title="t">{body}</doc>'))
    return rows


def features(lines, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Ids, label and dense presence of ``words`` for the documents that have one of them."""
    found = {}
    for _, _, line in lines:
        doc_id, text = line.split('"')[1], line.split('">')[1][:-6]
        found.setdefault(doc_id, set()).update(text.split())
    found = {d: w for d, w in found.items() if not w.isdisjoint(words)}
    x = np.array([[w in text for w in words] for text in found.values()], float)
    return list(found), np.array([d.startswith("AU") for d in found], float), x


def newton(x: np.ndarray, y: np.ndarray, l2: float) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 2 * l2 * np.eye(len(w)), x.T @ (p - y) + 2 * l2 * w)
    return w


def losses(x, y, w):
    return np.logaddexp(0, x @ w) - y * (x @ w)


def f1(x, y, w, threshold=0.3):
    guess = 1 / (1 + np.exp(-x @ w)) >= threshold
    return 2 * (guess * y).sum() / (guess.sum() + y.sum()) if guess.sum() else None


@pytest.fixture(scope="module")
def corpora(spark, tmp_path_factory):
    """Train, test and feed tables; some messages are delivered twice."""
    folder = str(tmp_path_factory.mktemp("corpora"))
    train, test, feed = make_lines(150, 1), make_lines(60, 2), make_lines(50, 3)
    for name, rows in (("train", train), ("test", test)):
        spark.createDataFrame(rows, "line_id bigint, file string, value string").write.parquet(f"{folder}/{name}")
    messages = spark.createDataFrame([(i, v, t) for i, _, v in feed for t in ([5, 9] if i % 4 == 0 else [5])], "msg_id bigint, value string, t int")
    (messages.selectExpr("msg_id", "timestamp_seconds(t) AS sent_at", "timestamp_seconds(t) AS received_at", "value")
     .write.parquet(f"{folder}/feed"))
    return folder, train, test, feed


def dictionary(spark, path):
    rows = spark.read.parquet(path).collect()
    return [r.word for r in sorted(rows, key=lambda r: r.pos)]


@pytest.mark.parametrize("l2", [0.5, 10.0])
def test_training_reaches_the_minimum(spark, corpora, l2):
    folder, train, _, _ = corpora
    output = run_folder(spark, "minimum-test")
    model = sorted(fitting.train_to_minimum(spark, f"{folder}/train", output, l2).collect())
    _, y, x = features(train, [r.word for r in model])
    assert np.allclose([r.weight for r in model], newton(x, y, l2), atol=1e-5)
    settings = spark.read.parquet(f"{output}/model/settings").first()
    w = np.array([r.weight for r in model])
    assert settings.l2 == l2 and settings.final_cost == pytest.approx(losses(x, y, w).sum() + l2 * w @ w)
    top = [r.word for r in sorted(spark.read.parquet(f"{output}/top_terms").collect(), key=lambda r: r["rank"])]
    assert top == [r.word for r in sorted(model, key=lambda r: (-r.weight, r.pos))[:5]]
    with pytest.raises(ValueError, match="other settings"):
        fitting.train_to_minimum(spark, f"{folder}/test", output, l2)


def test_no_weights_short_of_the_minimum(spark, corpora, monkeypatch):
    monkeypatch.setattr(mi, "MOST_PASSES", 2)
    output = run_folder(spark, "minimum-test")
    with pytest.raises(mi.NotAtMinimumError):
        fitting.train_to_minimum(spark, f"{corpora[0]}/train", output, 0.01)
    assert not path_exists(spark, f"{output}/model")


def test_cross_validation(spark, corpora):
    folder, train, _, _ = corpora
    output = run_folder(spark, "folds-test")
    got = {r.l2: r for r in fitting.cross_validate(spark, f"{folder}/train", output).collect()}
    words = dictionary(spark, f"{output}/dictionary")
    ids, y, x = features(train, words)
    fold = np.array([zlib.crc32(d.encode()) % 5 for d in ids])
    expected = {l2: np.mean(np.concatenate([losses(x[fold == f], y[fold == f], newton(x[fold != f], y[fold != f], l2)) for f in range(5)]))
                for l2 in (1.0, 10.0, 100.0)}
    assert {l2: r.heldout_loss for l2, r in got.items()} == pytest.approx(expected, abs=1e-6)
    best = min(expected, key=expected.get)
    assert [l2 for l2, r in got.items() if r.chosen] == [best] and {r.documents for r in got.values()} == {len(ids)}
    model = sorted(spark.read.parquet(f"{output}/model/weights").collect(), key=lambda r: r.pos)
    assert np.allclose([r.weight for r in model], newton(x, y, best), atol=1e-5)


def test_retraining_with_a_feed(spark, corpora):
    folder, train, test, feed = corpora
    output = run_folder(spark, "retraining-test")
    got = {r.corpus: r for r in fitting.retrain_with_feed(spark, *(f"{folder}/{t}" for t in ("train", "feed", "test")), output).collect()}
    for name, lines in (("old", train), ("new", train + feed)):
        words = dictionary(spark, f"{output}/{name}/dictionary")
        ids, y, x = features(lines, words)
        w = newton(x, y, 10.0)
        _, test_y, test_x = features(test, words)
        row = got[name]
        assert (row.train_documents, row.test_documents) == (len(ids), len(test_y))
        assert (row.test_loss, row.f1) == pytest.approx((losses(test_x, test_y, w).mean(), f1(test_x, test_y, w)), abs=1e-6)


def test_learning_curve(spark, corpora):
    folder, train, test, _ = corpora
    output = run_folder(spark, "curve-test")
    rows = fitting.learning_curve(spark, f"{folder}/train", f"{folder}/test", output, percents=(0, 20, 100)).collect()
    words = dictionary(spark, f"{output}/dictionary")
    ids, y, x = features(train, words)
    bucket = np.array([zlib.crc32(d.encode()) % 100 for d in ids])
    _, test_y, test_x = features(test, words)
    assert sorted(r.percent for r in rows) == [0, 20, 100]
    for r in rows:
        used = bucket < r.percent
        w = newton(x[used], y[used], 10.0)
        assert (r.train_documents, r.court_cases) == (used.sum(), y[used].sum())
        assert r.test_loss == pytest.approx(losses(test_x, test_y, w).mean(), abs=1e-6)
        assert r.f1 == pytest.approx(f1(test_x, test_y, w))


def test_label_audit(spark, corpora, tmp_path):
    _, train, _, _ = corpora
    alone = [(900, "made-up.txt", '<doc id="77" url="u">unheard</doc>')]  # no other document has this word
    spark.createDataFrame(train + alone, "line_id bigint, file string, value string").write.parquet(f"{tmp_path}/train")
    output = run_folder(spark, "audit-test")
    got = {r.doc_id: r for r in fitting.audit_labels(spark, f"{tmp_path}/train", output).collect()}
    ids, y, x = features(train, dictionary(spark, f"{output}/dictionary"))
    fold = np.array([zlib.crc32(d.encode()) % 5 for d in ids])
    expected = {}
    for f in range(5):
        p = 1 / (1 + np.exp(-x @ newton(x[fold != f], y[fold != f], 10.0)))
        expected |= {ids[i]: p[i] for i in np.flatnonzero((fold == f) & ((p >= 0.3) != (y > 0)))}
    assert {d: r.probability for d, r in got.items()} == pytest.approx(expected, abs=1e-6) and expected
    assert all(r.label == d.startswith("AU") for d, r in got.items())


def test_sums_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ex, "BLOCK_POSITIONS", 7)
    pairs = [(f"d{d}", d % 2, p) for d in range(40) for p in range(5) if (d * 7 + p * 3) % 4]
    packed = ex.pack_examples(spark.createDataFrame(pairs, "doc_id string, label int, pos int"))
    x = np.zeros((40, 5))
    for d, _, p in pairs:
        x[int(d[1:]), p] = 1
    y, w = np.arange(40) % 2, np.array([0.5, -1, 2, 0, 900.0])
    terms, none = ex.data_terms(packed, [w, w], [ex.everyone, lambda keys: keys < 0])
    p = np.where(x @ w > 700, 1.0, 1 / (1 + np.exp(-np.minimum(x @ w, 700))))
    assert (terms.documents, terms.positives) == (40, 20) and terms.loss == pytest.approx(losses(x, y, w).sum())
    assert np.allclose(terms.gradient, x.T @ (p - y)) and np.allclose(terms.curvature, x.T @ (p * (1 - p)))
    assert none.documents == none.loss == 0 and not none.gradient.any()
    flat, = ex.data_terms(packed, [w], curved=False)
    assert flat.curvature is None and np.allclose(flat.gradient, terms.gradient) and flat.loss == pytest.approx(terms.loss)
    # Each pass moves all positions, so they take no more room than their dictionary needs.
    assert packed.selectExpr("sum(length(positions))").first()[0] == len(pairs)


def test_sums_added_up_before_the_driver(spark, monkeypatch):
    pairs = [(f"d{d}", d % 2, p) for d in range(20) for p in range(5) if (d + p) % 3]
    packed = ex.pack_examples(spark.createDataFrame(pairs, "doc_id string, label int, pos int"))
    direct = ex.data_terms(packed, [np.zeros(5), np.ones(5)])
    monkeypatch.setattr(ex, "DIRECT_NUMBERS", 1)
    monkeypatch.setattr(ex, "ROW_NUMBERS", 4)
    for a, b in zip(direct, ex.data_terms(packed, [np.zeros(5), np.ones(5)])):
        assert (a.documents, a.positives) == (b.documents, b.positives) and a.loss == pytest.approx(b.loss)
        assert np.allclose(a.gradient, b.gradient) and np.allclose(a.curvature, b.curvature)


def test_passes_use_every_core(spark, monkeypatch):
    monkeypatch.setattr(ex, "BLOCK_POSITIONS", 2)
    pairs = [(f"d{d}", 0, p) for d in range(200) for p in range(2)]
    packed = ex.pack_examples(spark.createDataFrame(pairs, "doc_id string, label int, pos int"))
    with ex.held_arrays(packed) as arrays:
        sizes = arrays.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) <= 2 * min(sizes)


def test_fits_pass_only_over_their_documents(spark, monkeypatch):
    monkeypatch.setattr(ex, "BLOCK_POSITIONS", 20)
    pairs = [(f"d{d}", d % 2, p) for d in range(200) for p in (d % 3, 300)]
    packed = ex.pack_examples(spark.createDataFrame(pairs, "doc_id string, label int, pos int"))
    chosen, weights = [fitting.first_percent(p) for p in (10, 50)], [np.zeros(301), np.ones(301)]
    with ex.held_arrays(packed, chosen) as arrays:
        for pick in chosen:
            assert {len(set(pick(ex.Block.read(*row).keys))) for row in arrays.collect()} == {1}
        for a, b in zip(ex.data_terms(arrays, weights, chosen), ex.data_terms(packed, weights, chosen)):
            assert (a.documents, a.positives) == (b.documents, b.positives) and a.loss == pytest.approx(b.loss)
            assert np.allclose(a.gradient, b.gradient) and np.allclose(a.curvature, b.curvature)
        assert sum(len(ex.Block.read(*row).keys) for row in arrays.collect()) == 200


def test_wide_dictionaries(spark):
    pairs = [("a", 1, 0), ("a", 1, 300), ("b", 0, 70_000), ("b", 0, 300)]
    packed = ex.pack_examples(spark.createDataFrame(pairs, "doc_id string, label int, pos int"))
    terms, = ex.data_terms(packed, [np.zeros(70_001)])
    assert {p: terms.gradient[p] for p in np.flatnonzero(terms.curvature)} == {0: -0.5, 300: 0.0, 70_000: 0.5}


def test_search_without_new_curvature():
    rng = np.random.default_rng(3)
    x, y = (rng.random((200, 6)) < [0.9, 0.7, 0.4, 0.2, 0.1, 0.05]).astype(float), (rng.random(200) < 0.3).astype(float)
    search, curvature = mi.search(mi.Fit(0.5), 6), x.sum(0) / 4
    w, terms = next(search), None
    with pytest.raises(StopIteration) as end:
        while True:
            p = 1 / (1 + np.exp(-x @ w))
            terms = ex.Terms(200, int(y.sum()), losses(x, y, w).sum(), x.T @ (p - y), None if terms else curvature)
            w = search.send(terms)
    assert np.allclose(end.value.value.weights, newton(x, y, 0.5), atol=1e-5)
    assert end.value.value.terms.curvature is curvature
