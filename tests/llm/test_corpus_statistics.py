"""Token alignment, collocations and quality rules against brute-force versions and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from caselens.llm import alignment, collocations, quality_trees

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def tokenizer_files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, alignment.BYTE_TOKENIZER), os.path.join(folder, alignment.PIECE_TOKENIZER)


def aligned(pair: alignment.TokenizerPair, text: str | None):
    """Ids of both tokenizers, groups and links of one text; None if a tokenizer doesn't give its bytes."""
    a, b = pair.a.encode(f" {text}", add_special_tokens=False).ids, pair.b.encode(text or "")
    bytes_a, bytes_b = ([table[i].as_py() for i in ids] for table, ids in ((pair.bytes_a, a), (pair.bytes_b, b)))
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return None
    ends_a, ends_b = (np.cumsum([len(x) for x in y]).tolist() for y in (bytes_a, bytes_b))
    links, groups, i, j, first = [], [], 0, 0, (0, 0)
    while i < len(a):
        links.append((a[i], b[j]))
        i, j = i + (ends_a[i] <= ends_b[j]), j + (ends_b[j] <= ends_a[i])
        if (ends_a[i - 1] if i else 0) == (ends_b[j - 1] if j else 0):
            groups.append((a[first[0]:i], b[first[1]:j]))
            first = i, j
    return a, b, groups, links


def test_alignment(spark, docs, no_docs, texts):
    odd = ["a▁b", "<|endoftext|> <s>\0 \n\n  中文é", "  ", "a b c ", "a  b", "a\n b x\ny z\n", " x", "it's 12 a,b. <0x41>"]
    texts = texts | {100 + i: t for i, t in enumerate(odd)}
    more = spark.createDataFrame([(100 + i, t, None, "k", 0.5, 1) for i, t in enumerate(odd)], docs.schema)
    byte_file, piece_file = tokenizer_files()
    with open(byte_file, encoding="utf-8") as definition, open(piece_file, "rb") as model:
        pair = alignment.TokenizerPair(definition.read(), model.read())
    expected = {i: aligned(pair, t) for i, t in texts.items()}
    count = Counter(link for found in expected.values() if found for link in found[3])
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(docs.union(more), byte_file, piece_file).collect()}
    assert got.keys() == texts.keys() and expected[100] is None and expected[101]
    for i, found in expected.items():
        if not found:
            assert got[i] == (0, 0, 0, 0, 0, 0, "")
            continue
        a, b, groups, links = found
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert got[i] == (len(a), len(b), len(groups), len(links), sum(count[x] == most[x[1]] for x in links),
                          sum(count[x] for x in links), hashlib.sha256(written.encode()).hexdigest()), i
    assert alignment.align_documents(no_docs, byte_file, piece_file).count() == 0


def best_phrases(rows, least, percent=100):
    """{(lang, rank, phrase, a, l, r, n, score)} by counting every phrase of every text."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            f.update((lang or "und", tuple(w[i:i + k])) for k in range(1, 6) for i in range(len(w) - k + 1))
    kept = {x: a for x, a in f.items() if len(x[1]) > 1 and a >= least}
    found = defaultdict(list)
    for (lang, p), a in kept.items():
        around = [b for (other, q), b in kept.items() if other == lang and len(q) > len(p)
                  and any(q[i:i + len(p)] == p for i in range(len(q)))]
        if any(100 * b >= percent * a for b in around):
            continue
        score, k = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
        found[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]], n[lang]))
    return {(lang, i + 1, p.decode(), -a, l, r, total, -score)
            for lang, rows in found.items() for i, (score, a, p, l, r, total) in enumerate(sorted(rows))}


@pytest.mark.parametrize("parts", [1, 3])
def test_collocations(docs, no_docs, texts, parts):
    tagged = docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("l"), F.col("doc_id") % 3)))
    rows = [(f"l{i % 3}" if i % 3 else None, t) for i, t in texts.items()]
    got = collocations.collocations(tagged.repartition(5), least=4, parts=parts).collect()
    assert {tuple(r) for r in got} == best_phrases(rows, 4) and len(got) > 50
    assert collocations.collocations(no_docs.withColumn("lang", F.lit("x")), parts=parts).count() == 0


def test_scores_beyond_64_bits(spark):
    big = 4_000_000_000_000
    phrases = spark.createDataFrame([("x", "a b", 2, big), ("x", "a", 1, big), ("x", "b", 1, big + 1)],
                                    "lang string, phrase string, n_words int, n bigint")
    row = collocations.scored(phrases, spark.createDataFrame([("x", 3 * big)], "lang string, total bigint")).first()
    assert row.score == 1000 * big * 3 * big // (big * (big + 1))


def text_counts(text):
    """Words, their characters, symbols, repeated lines and words in repeated windows of one text."""
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    under = {i + k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(under)


def test_quality_counts(spark, docs, no_docs, texts):
    odd = ["a|b <c>\na|b <c>\n \n \n", "é\né\n\né", "one two three four five " * 3]
    texts = texts | {100 + i: t for i, t in enumerate(odd)}
    more = spark.createDataFrame([(100 + i, t, None, "k", 0.5, 1) for i, t in enumerate(odd)], docs.schema)
    for r in quality_trees.judge_quality(docs.union(more), None).collect():
        counts = text_counts(texts[r.doc_id])
        failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        assert tuple(r)[1:7] == (*counts, failed) and r.kept == (not failed), r.doc_id
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert quality_trees.fit_quality(docs, labels) is None and quality_trees.fit_quality(no_docs, labels) is None
    assert quality_trees.judge_quality(no_docs, None).count() == 0


def test_quality_on_held_out_texts(spark):
    # Made-up texts: bad ones shout or end words in symbols.
    rng, rows = random.Random(9), []
    for i in range(900):
        text = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(12, 80))]
        kind = i % 6
        text = [x.upper() for x in text] if kind == 0 else [x + "#" for x in text] if kind == 1 else text
        rows.append((i, " ".join(text), int(kind > 1)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    trees = quality_trees.fit_quality(table.drop("quality"), table.where("doc_id < 600").select("doc_id", "quality"))
    got = {r.doc_id: r.kept for r in quality_trees.judge_quality(table, trees).collect()}
    assert np.mean([got[i] == bool(q) for i, _, q in rows if i >= 600]) > 0.98


def test_constrained_features_never_help():
    rng = np.random.default_rng(4)
    rows = rng.random((3000, 3))
    # The sample says that the first feature helps in places; the constraint forbids it to.
    good = rng.random(3000) < np.where(rows[:, 0] > 0.7, 0.9, 0.6 - 0.5 * rows[:, 0]) * rows[:, 1]
    trees = quality_trees.fit_trees(rows, good, np.array([-1, 0, 0]), trees=30)
    steps = np.linspace(0, 1, 200)
    for other in rng.random((50, 2)):
        chance = trees.chance(np.column_stack([steps, np.tile(other, (200, 1))]))
        assert (np.diff(chance) <= 1e-12).all()
    free = quality_trees.fit_trees(rows, good, np.zeros(3, int), trees=30)
    assert (np.diff(free.chance(np.column_stack([steps, np.tile([0.5, 0.5], (200, 1))]))) > 0).any()
