"""Repeated phrases, repeated byte strings and benchmark passages against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from caselens.llm.decontamination import find_contamination, remove_contaminated
from caselens.llm.language_model import train
from caselens.llm.mixing import mix_sources
from caselens.llm.repeated_bytes import large_anchors, of_anchors, recurring_places, remove_repeated_bytes, spans_by_hash
from caselens.llm.simhash import keep_one_of_each
from tests.llm.conftest import CLASHING


def repeated(symbols: dict, length: int) -> dict:
    """For each sequence, whether each symbol lies under a run that starts anywhere else too."""
    seen = Counter(tuple(s[i:i + length]) for s in symbols.values() for i in range(len(s) - length + 1))
    gone = {}
    for key, s in symbols.items():
        gone[key] = [False] * len(s)
        for i in range(len(s) - length + 1):
            if seen[tuple(s[i:i + length])] > 1:
                gone[key][i:i + length] = [True] * length
    return gone


@pytest.mark.parametrize("limit", [10_000, 3, 0])
def test_bytes(docs, texts, limit):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    gone = repeated(raw, 200)
    got = {r.doc_id: r for r in remove_repeated_bytes(docs, limit=limit).collect()}
    assert got.keys() == texts.keys()
    for i, data in raw.items():
        assert bytes(got[i].kept) == bytes(x for x, g in zip(data, gone[i]) if not g)
        spans = re.findall("1+", "".join("01"[g] for g in gone[i]))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(data), sum(gone[i]), len(spans))


def test_common_passage_is_spread(spark, tmp_path):
    # 50 different pieces share an anchor: none of them may go to a task that compares whole anchors.
    rows = [(5, i, 0, b"%c" % (65 + i) + b"x" * 200) for i in range(50)] + [(6, 50, 0, b"y" * 200)]
    found = spark.createDataFrame(rows, "anchor bigint, piece bigint, place int, text binary")
    large = large_anchors(found, str(tmp_path), 20, 8)
    assert [r.anchor for r in of_anchors(found, large, False).collect()] == [6]
    spans = spans_by_hash(of_anchors(found, large, True), str(tmp_path), 200, 8).collect()
    assert sorted(map(tuple, spans)) == [(i, 1, 201) for i in range(50)]


def test_transform_finds_every_repeat():
    rng = random.Random(1)
    for _ in range(300):
        length, m = rng.choice([1, 2, 3, 5]), rng.randint(1, 9)
        rows = [bytes(rng.choices(b"abc"[:rng.randint(1, 3)], k=rng.randint(1, 20))) for _ in range(m)]
        group, anchor = sorted(rng.choices(range(3), k=m)), [rng.randrange(len(r)) for r in rows]

        def strings(i):
            return [(group[i], p - anchor[i], rows[i][p:p + length]) for p in range(len(rows[i]) - length + 1)]

        seen = Counter(x for i in range(m) for x in strings(i))
        expected = [[p for p, x in enumerate(strings(i)) if seen[x] > 1] for i in range(m)]
        assert [x.tolist() for x in recurring_places(rows, np.array(group), np.array(anchor), length)] == expected


def test_benchmark_passages(spark, docs, no_docs, texts):
    long = texts[40].split()
    items = [("a", " ".join(long[20:45])), ("b", "É, KA-lo! " + " ".join(long[30:38])), ("c", "é ka lo"), ("d", None),
             ("e", " - "), ("a", "Ka" + " ka" * 11), (None, " ".join(long[40:52]))]
    table = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id string, text string, doc_id string")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))

    got = {r.doc_id: r for r in find_contamination(docs, table).collect()}
    for i, text in texts.items():
        w, hit, named = split(text), set(), set()
        for item, t in items:
            v = split(t)
            n = min(10, len(v))
            windows = {tuple(v[k:k + n]) for k in range(len(v) - n + 1)} if n else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    named |= {item} - {None}
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(w), len(hit), sorted(named)), i
    clean = remove_contaminated(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i in texts if not got[i].n_hit}
    assert find_contamination(no_docs, table).count() == 0
    assert find_contamination(docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_files_out_of_sight_are_an_error(spark, docs, tmp_path):
    model = train(docs, str(tmp_path / "model"))
    hidden = replace(model, **{f: replace(getattr(model, f), folder=str(tmp_path), maps={}) for f in ("pair_files", "context_files", "word_files")})
    assert model.score(pa.array(["ka lo"]))[1][0] > 0
    with pytest.raises(FileNotFoundError, match="mounted on all executors"):
        hidden.score(pa.array(["ka lo"]))


@pytest.mark.parametrize("stage", [keep_one_of_each, mix_sources, lambda d: remove_contaminated(d, d.selectExpr("'x' AS item_id", "text").limit(1))])
def test_columns_named_like_the_stages_own(spark, stage):
    table = spark.createDataFrame([(i, "ka lo " * (12 + i), "s", *["kept"] * len(CLASHING)) for i in range(4)],
                                  ", ".join(["doc_id bigint", "text string", "source string", *(f"{c} string" for c in CLASHING)]))
    rows = stage(table)
    assert rows.columns == table.columns and all(r.taken == r._taken == "kept" for r in rows.collect())
