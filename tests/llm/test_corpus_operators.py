"""Mixing, near-duplicates, tokens, toxicity, language model, neighbours and pages on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import string
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from caselens.llm import language_model, main_text, mixing, nearest, simhash, token_files, toxicity


def test_mix_meets_its_targets(spark, docs, no_docs, texts):
    weights = spark.createDataFrame([("s0", 1.0), ("s1", 2.0), ("s2", 0.0), (None, 50.0)], "source string, weight double")
    rows = [r.source for r in docs.select("source").distinct().collect()]
    size = Counter()
    for r in docs.select("doc_id", "source").collect():
        size[r.source] += len((texts[r.doc_id] or "").split())
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    taken, times = Counter(), Counter()
    for r in mixed.collect():
        taken[r.source] += len((texts[r.doc_id] or "").split())
        times[r.doc_id] += 1
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs, weights).collect())
    assert max(times.values()) <= 3 and taken["s2"] == 0 and set(taken) <= set(rows)
    # The null source stops at three times its size; the rest is shared one to two.
    rest = sum(size.values()) - 3 * size[None]
    assert taken[None] == 3 * size[None]
    expected = {"s0": rest / 3, "s1": rest * 2 / 3} if rest > 0 else {"s0": 0, "s1": 0}
    for source, target in expected.items():
        assert abs(taken[source] - min(target, 3 * size[source])) <= 6000 / 2
    assert mixing.mix_sources(no_docs).count() == 0


def test_near_duplicates(docs, no_docs, texts):
    prints = {}
    for i, t in texts.items():
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split()
        shingles = [" ".join(w[k:k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    kept = simhash.keep_one_of_each(docs.union(docs.where("doc_id < 5")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns
    assert simhash.near_duplicates(no_docs).count() == 0


def test_links_of_a_split_shard(spark):
    rng = random.Random(3)
    base = rng.getrandbits(62)
    values = sorted({base ^ sum(1 << b for b in rng.sample(range(62), rng.randint(0, 5))) for _ in range(300)})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), part_rows=40)

    def groups(pairs):
        label = {v: v for v in values}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                low = min(label[a], label[b])
                changed |= label[a] != low or label[b] != low
                label[a] = label[b] = low
        return label

    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    assert groups([tuple(r) for r in links.collect()]) == groups(near)


def test_tokens_come_back(spark, docs, no_docs, texts):
    tokenizer = Tokenizer.from_file(token_files.tokenizer_path())
    start = 0
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.stored_tokens(docs).collect()}
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes())), i
        start += len(ids)
    assert token_files.stored_tokens(no_docs).count() == 0


def test_pieces_equal_whole_texts():
    rng = random.Random(3)
    letters = "aabcdeLMst'''.,,!? \n\t\x0b\x1c éÉßİΣσςK09½中文̧́ªﬁ<|>endoftext"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(5000)] + ["<|endoftext|> a.<|startoftext|>b.'s", "<|ENDOFTEXT|>", "I<|EndOfText|>"]
    texts += [f"x{a}{mark} {a}.{mark}" for a in string.ascii_uppercase for mark in "\u0301\u030c\u0307\u0327"]
    with open(token_files.tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    ids, counts = token_files.PieceEncoder(definition).encode(pa.array(texts))
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [e.ids for e in whole]


def test_other_tokenizers_get_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    texts = ["The  Cat, sat.\n", "", "ÉA b"]
    ids, counts = token_files.PieceEncoder(definition).encode(pa.array(texts))
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [e.ids for e in whole]


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 300_000])
def test_coder_round_trip(size):
    ids = np.random.default_rng(size).zipf(1.3, size).clip(0, 5000).astype(np.uint32)
    coder = token_files.Coder(token_files.scaled_frequencies(np.bincount(ids, minlength=2) + (size == 0)))
    payload = coder.encode(ids)
    assert (coder.decode(payload) == ids).all()
    if size > 1024:
        damaged = bytearray(payload)
        damaged[-5] ^= 1
        with pytest.raises(ValueError):
            coder.decode(bytes(damaged))


def test_toxicity_on_held_out_texts(spark, no_docs):
    # Invented insults; a toxic text holds one to five of them.
    rng, insults = random.Random(5), [f"grobl{x}" for x in "abcdefgh"]
    plain = [a + b for a in ("ka", "lo", "mi", "ter", "an") for b in ("os", "ev", "ru", "il", "ot", "en")]
    rows = []
    for i in range(1200):
        toxic = i % 5 == 0
        text = rng.choices(plain, k=40) + (rng.sample(insults, rng.randint(1, 5)) if toxic else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text).title(), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_severity(table.select("doc_id", "text"), table.where("doc_id < 800").select("doc_id", "toxic"))
    assert list(model.thresholds) == sorted(model.thresholds)
    scored = {r.doc_id: r for r in toxicity.score_severity(table, model).collect()}
    assert all(scored[i].toxic == bool(t) for i, _, t in rows if i >= 800)
    number = {i: sum(w.startswith("Grobl") for w in text.split()) for i, text, _ in rows}
    means = [np.mean([scored[i].severity for i in number if number[i] == k]) for k in (0, 1, 5)]
    assert means == sorted(means)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    assert [r.toxic for r in toxicity.score_severity(odd, model).collect()] == [False, False]
    clean = toxicity.remove_toxic(table, table.where("doc_id < 800").select("doc_id", "toxic"))
    assert clean.columns == table.columns and clean.where("doc_id >= 800 and toxic = 1").count() == 0
    assert toxicity.remove_toxic(table, table.limit(0)).count() == len(rows)
    assert toxicity.remove_toxic(no_docs, table).count() == 0


def test_rare_toxic_texts_take_part_in_the_fit(spark):
    # An invented insult in 20 of 4,000 texts, of which some 100 are fitted.
    rows = [(i, f"ka lo {i % 7} mi" + " groblin" * (i % 200 == 0), int(i % 200 == 0)) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scored = toxicity.score_severity(table, toxicity.fit_severity(table, table, train_rows=100)).where("toxic").collect()
    assert sorted(r.doc_id for r in scored) == [i for i, _, t in rows if t]


def test_rare_toxic_words_count(spark):
    # An invented insult in 20 of 1,000 texts: too few of them are in a fitting sample of 100 to tell.
    rows = [(i, "ka lo mi" + " groblin" * (i % 50 == 0), int(i % 10 == 0)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    assert "groblin" in toxicity.fit_severity(table, table, train_rows=100).words


def test_bigram_probabilities(docs, no_docs, texts):
    model = language_model.train(docs.where("doc_id % 3 > 0"))
    split = {i: [*"".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split(), 1] for i, t in texts.items()}
    single, pairs = Counter(), Counter()
    for i, w in split.items():
        if i % 3:
            single.update(w)
            pairs.update(zip([0, *w[:-1]], w))
    follows, context = Counter(w for _, w in pairs), defaultdict(lambda: [0] * 4)
    for (h, _), n in pairs.items():
        context[h][0] += n
        context[h][min(n, 3)] += 1
    of_pair = language_model.discounts([sum(n == k for n in pairs.values()) for k in (1, 2, 3, 4)])
    of_word = language_model.discounts([sum(n == k for n in follows.values()) for k in (1, 2, 3, 4)])
    spare = sum(of_word[min(n, 3)] for n in follows.values()) / len(pairs)

    def chance(h, w):
        alone = max(follows[w] - of_word[min(follows[w], 3)], 0) / len(pairs) + spare / (len(single) + 1)
        if h not in context:
            return alone
        total, *free = context[h]
        n = pairs.get((h, w), 0)
        return max(n - of_pair[min(n, 3)], 0) / total + sum(of_pair[1:] * free) / total * alone

    assert sum(chance("ka", w) for w in single) + chance("ka", "never seen") == pytest.approx(1)
    for r in language_model.score_texts(docs, model).collect():
        w = split[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(w), sum(x in single for x in w))
        assert r.score == pytest.approx(sum(math.log10(chance(h, x)) for h, x in zip([0, *w[:-1]], w)))
    empty = language_model.train(no_docs)
    assert {r.score for r in language_model.score_texts(docs, empty).collect()} == {0.0}


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 8)).astype(np.float32)
    vectors[100:160] = vectors[5]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7), (904, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    queries = table.where("vec_id % 100 = 0")
    got = defaultdict(list)
    for r in nearest.nearest_neighbours(table, queries, factor=1.0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert sorted(got) == [0, 100, 200, 300, 400, 500, 600]
    for q, found in got.items():
        far = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(700), far)) if i != q][:10]
        assert [i for i, _ in found] == best and [s for _, s in found] == pytest.approx(far[best])
    few = nearest.nearest_neighbours(table.where("vec_id < 4"), table.where("vec_id < 2"))
    assert few.count() == 6 and nearest.nearest_neighbours(table.limit(0), queries.limit(0)).count() == 0


def test_neighbours_over_many_trees_and_blocks(spark, monkeypatch):
    for name, value in (("SHARD_ROWS", 400), ("QUERY_BLOCK", 25), ("TASK_TREES", 2)):
        monkeypatch.setattr(nearest, name, value)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(40, 16))[rng.integers(0, 40, 4000)] + 0.3 * rng.normal(size=(4000, 16))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    wide = vectors.astype(float)
    best = {}
    for q in range(0, 4000, 50):
        far = np.sqrt(((wide - wide[q]) ** 2).sum(axis=1))
        best[q] = [i for i in np.lexsort((np.arange(4000), far)) if i != q][:10]
    for factor, least in ((1.0, 1.0), (nearest.FACTOR, 0.9)):
        got = defaultdict(list)
        for r in nearest.nearest_neighbours(table, table.where("vec_id % 50 = 0"), factor=factor).orderBy("query_id", "rank").collect():
            got[r.query_id].append(r.vec_id)
        assert got.keys() == best.keys() and all(len(found) == 10 for found in got.values())
        assert sum(len(set(got[q]) & set(best[q])) for q in best) >= least * 10 * len(best)


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
      <header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
      <div id="post-{n}" class="story-{n}"><h2>Title &amp; {n}</h2><p>First&nbsp;<b>bold</b>
      line<br>next<p>Second &lt;b&gt;</div><div class="comments"><p>{long}</p></div>
      <div class="teaser"><p>{teaser}</p></div><aside>Side</aside><form>Name</form><footer>&copy;</footer></body>"""
    rows = [(n, f"https://Example.org/{n}", page.format(n=n, long="I disagree. " * 50, teaser="More" if n else "More to read " * 20))
            for n in range(4)]
    rows += [(10, "https://example.org/x", None), (11, None, "<p>Alone"), (12, "no url", ""), (13, "https://b.c", "<article>Un<i>closed")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    # The first page's teaser is longer than its story, but the other pages outvote it.
    assert [got[n] for n in range(4)] == [f"Title & {n}\n\nFirst bold line next\n\nSecond <b>" for n in range(4)]
    assert (got[10], got[11], got[12], got[13]) == ("", "Alone", "", "Unclosed")


@pytest.mark.parametrize("page", [
    "<body><article><header><h1>Title</h1></header><p>Intro</p><div class='entry-content'>{long}</div></article>",
    "<body><main><h1>Title</h1><p>Intro</p><article><div>{long}</div></article></main><div>Teaser</div>",
    "<body><div class='post'><div class='top'>Title</div><p>Intro</p><div class='text'>{long}</div></div>",
    "<body><a href='#text'>Skip</a> <h1>Title</h1><p>Intro</p><div id='text'>{long}</div><div>Teaser</div>"])
def test_titles_and_intros_stay(spark, page):
    long = "A long body. " * 20
    rows = [(n, "https://example.org/", page.format(long=long)) for n in range(2)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert [r.text for r in got] == [f"Title\n\nIntro\n\n{long.strip()}"] * 2


@pytest.mark.parametrize("start", ["article class='post category-cookies'", "article id='social'", "div class='post tag-social category-menu'",
                                   "div class='our-menu-stories'"])
def test_subjects_are_no_asides(start):
    page = main_text.parse(f"<body><div class='site-footer'>Imprint</div><div class='cookie-notice'>Cookies</div><{start}>Story")
    assert [text for _, text, _ in page.blocks] == ["Story"]


@pytest.mark.parametrize("icon", ["<svg class='icon'/>", "<math/>", "<svg><path d='M0 0'/>", "<svg><text>No</text></svg>"])
def test_text_after_an_icon_stays(icon):
    after = "" if icon.startswith("<svg><path") else "<svg></svg>"
    page = main_text.parse(f"<body><nav>{icon}Menu</nav><article>Story{after}</article>")
    assert [text for _, text, _ in page.blocks] == ["Story"]


LONG = "A long body. " * 20


def extracted(spark, pages: list[str]) -> list[str]:
    rows = [(n, "https://example.org/", page) for n, page in enumerate(pages)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    return [r.text for r in sorted(found.collect())]


def test_pages_with_their_article_elsewhere(spark):
    usual = f"<body><div class='post'>{LONG}</div></body>"
    other = f"<body><div class='story'>{LONG}</div><div class='post'>More</div></body>"
    assert extracted(spark, [usual, usual, usual, other]) == [LONG.strip()] * 4


def test_leading_containers_belong_to_the_text(spark):
    pages = [f"<body><div class='slogan'>We write</div><div class='top'>Title {n}</div><div class='intro'>Intro {n * n}</div>"
             f"<div class='text'>{LONG}</div><div class='next'>Read {n}</div></body>" for n in (2, 3, 4)]
    assert extracted(spark, pages) == [f"Title {n}\n\nIntro {n * n}\n\n{LONG.strip()}" for n in (2, 3, 4)]


def test_names_inside_articles_and_second_articles(spark):
    page = (f"<body><main>{LONG}<p>A <span class='notice'>note</span></p><ul class='menu'><li>Soup</ul><ul class='share'><li>Post</ul></main>"
            "<article>A second one</article><article><a href='/'>Another page</a></article></body>")
    assert extracted(spark, [page]) == [f"{LONG.strip()}\n\nA note\n\nSoup\n\nA second one"]


@pytest.mark.parametrize("tag", ["<div>", "<div></p>", "<section class='a'></nav>", "<svg>"])
def test_unclosed_tags_take_linear_time(tag):
    start = time.time()
    page = main_text.parse(f"<body>{tag * 100_000}Text")
    main_text.page_text(page, None, [])
    assert [text for _, text, _ in page.blocks] == ["Text"] and time.time() - start < 3
