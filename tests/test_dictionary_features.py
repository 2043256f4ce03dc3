"""Dictionary ranks, word lookups and features on a five-document corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as arrow
import pytest
from conftest import lines_df

from caselens.functions import text as tx
from caselens.functions.words import split_words
from caselens.operators import examples as ex
from caselens.operators import features as fe
from caselens.operators import parsing as pa
from caselens.operators import profiling as pr
from caselens.operators import vocabulary as vo

# A made-up five-document corpus for the test.
CORPUS = [
    '<doc id="AU1" url="u" title="t">The court orders costs. The COURT!</doc>',
    '<doc id="AU2" url="u" title="t">Court costs and the appeal</doc>',
    '<doc id="11" url="u" title="t">The car and the road</doc>',
    '<doc id="12" url="u" title="t">A car, 2 cars; the end</doc>',
    '<doc id="13" url="u" title="t">123 !!!</doc>',
]


@pytest.fixture(scope="module")
def parsed(spark):
    return pa.parse_documents(lines_df(spark, CORPUS))


def test_vocabulary_ties_break_by_word(parsed):
    vocab = vo.corpus_vocabulary(parsed, 5).orderBy("pos").collect()
    assert [(r.word, r.pos, r.n) for r in vocab] == [
        ("the", 0, 6), ("court", 1, 3), ("and", 2, 2), ("car", 3, 2), ("costs", 4, 2)]
    assert vo.corpus_vocabulary(parsed, 20_000).count() == 11


def test_word_positions_exact_match(spark, parsed):
    vocab = vo.corpus_vocabulary(parsed, 5)
    words = spark.createDataFrame([("road",), ("protein",), ("the",), ("The",), (" and",), ("",),
                                   ("the",), (None,)], "word string")
    got = dict(vo.word_positions(vocab, words, 5).collect())
    assert got == {"road": -1, "protein": -1, "the": 0, "The": -1, " and": -1, "": -1}
    assert dict(vo.vocab_filter(vocab, words).collect()) == {"the": 0}


def test_features(parsed):
    vocab = vo.corpus_vocabulary(parsed, 5)
    encoded = fe.encode_corpus(parsed, vocab, 5)
    idx = {r.doc_id: r.idx for r in fe.binary_features(encoded).collect()}
    assert idx == {"AU1": [0, 1, 4], "AU2": [0, 1, 2, 4], "11": [0, 2, 3], "12": [0, 3]}
    tf = {(r.doc_id, r.pos): r.tf for r in fe.term_frequency(encoded).collect()}
    assert tf[("AU1", 0)] == pytest.approx(0.4) and tf[("AU1", 4)] == pytest.approx(0.2)
    assert tf[("11", 0)] == pytest.approx(0.5) and tf[("11", 3)] == pytest.approx(0.25)
    labels = {r.doc_id: r.label for r in fe.labeled_features(fe.binary_features(encoded)).collect()}
    assert labels == {"AU1": 1, "AU2": 1, "11": 0, "12": 0}
    positions = {r.doc_id: r.positions for r in fe.doc_positions(encoded).collect()}
    assert positions["AU1"] == [0, 0, 1, 1, 4]


def test_examples_drop_repeats_within_and_across_lines(spark):
    parsed = pa.parse_documents(lines_df(spark, CORPUS + [CORPUS[0]]))
    vocab = vo.corpus_vocabulary(parsed, 5)
    got = sorted(fe.corpus_examples(parsed, vocab, 5).collect())
    assert got == sorted(fe.labeled_pairs(fe.encode_corpus(parsed, vocab, 5)).collect())
    assert [r.pos for r in got if r.doc_id == "11"] == [vocab.where(f"word = '{w}'").first().pos for w in ("the", "and", "car")]


def test_words_of_batches_are_those_of_columns(spark):
    texts = ["Don't e-mail café 42x U.S.", "İs K", "", None, "123 !!", "ab", "cd", "x\x00Y", "ends "]  # made-up texts
    words, counts = split_words(arrow.array(["left out", *texts]).slice(1))
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", tx.tokens("text").alias("t")).orderBy("i").collect()
    assert words.to_pylist() == [w for r in rows for w in r.t] and list(counts) == [len(r.t) for r in rows]


def test_packed_corpus_merges_lines_of_a_document(spark):
    lines = CORPUS + ['<doc id="AU1" url="u" title="t">and cars</doc>']
    parsed = pa.parse_documents(lines_df(spark, lines)).repartition(3)
    vocab = vo.corpus_vocabulary(parsed, 5)
    packed = ex.pack_documents(fe.corpus_positions(parsed, vocab)).collect()
    got = {}
    for b in packed:
        sizes, positions = np.frombuffer(b.sizes, np.int32), np.frombuffer(b.positions, np.uint8)
        for doc_id, own in zip(b.doc_ids, np.split(positions, np.cumsum(sizes)[:-1])):
            assert doc_id not in got
            got[doc_id] = own.tolist()
    assert got == {r.doc_id: r.idx for r in fe.binary_features(fe.encode_corpus(parsed, vocab, 5)).collect()}


def test_repeated_id_gives_one_document(spark):
    parsed = pa.parse_documents(lines_df(spark, CORPUS + [CORPUS[0], '<doc id="AU1" url="u">zebra car</doc>']))
    vocab = vo.corpus_vocabulary(parsed, 20_000)
    rows = fe.binary_features(fe.encode_corpus(parsed, vocab)).where("doc_id = 'AU1'").collect()
    assert len(rows) == 1
    assert pr.merged_documents(parsed).where("doc_id = 'AU1'").first().lines == 3


def test_dropped_and_lengths(spark, parsed):
    vocab = vo.corpus_vocabulary(parsed, 5)
    encoded = fe.encode_corpus(parsed, vocab, 5)
    dropped = {r.doc_id for r in pr.dropped_documents(parsed, encoded).collect()}
    assert dropped == {"13"}
    lengths = {r.doc_id: (r.tokens, r.known_tokens, r.distinct_known)
               for r in pr.document_lengths(parsed, encoded).collect()}
    assert lengths["13"] == (0, 0, 0)
    assert lengths["AU1"] == (6, 5, 3)


def test_results_survive_repartitioning(spark, parsed):
    vocab = vo.corpus_vocabulary(parsed, 5).collect()
    again = vo.corpus_vocabulary(parsed.repartition(7), 5).collect()
    assert sorted(vocab) == sorted(again)


def test_hot_document_id(spark):
    import re
    # Made-up corpus where one id is stamped on a third of all lines.
    bodies = [f"alpha{i % 7} common beta{i % 11} gamma{i}" for i in range(300)]
    ids = ["0" if i % 3 == 0 else str(i) for i in range(300)]
    lines = [f'<doc id="{d}" url="u" title="t">{b}</doc>' for d, b in zip(ids, bodies)]
    parsed = pa.parse_documents(lines_df(spark, lines).repartition(6))
    vocab = vo.corpus_vocabulary(parsed, 20_000)
    encoded = fe.encode_corpus(parsed, vocab)
    words = {r.pos: r.word for r in vocab.collect()}
    # Brute force: the hot document's tokens, computed in plain Python.
    hot_tokens = [t for d, b in zip(ids, bodies) if d == "0"
                  for t in re.sub("[^a-zA-Z]", " ", b).lower().split()]
    hot = fe.binary_features(encoded).where("doc_id = '0'").first()
    assert sorted(words[p] for p in hot.idx) == sorted(set(hot_tokens))
    assert hot.idx == sorted(set(hot.idx))
    positions = fe.doc_positions(encoded).where("doc_id = '0'").first().positions
    assert sorted(words[p] for p in positions) == sorted(hot_tokens)
    assert positions == sorted(positions)
