"""Line filter, parser, quarantine, tokeniser and labels on small hand-made lines."""

from __future__ import annotations

import pytest
from conftest import lines_df
from pyspark.sql import functions as F

from caselens.functions import text as tx
from caselens.operators import parsing as pa
from caselens.operators import profiling as pr

# Made-up corpus lines for the test, several deliberately malformed.
PARSE_CASES = [
    '<doc id="AU1" url="u" title="t">The court, the costs.</doc>',
    '<doc id="7" url="u" title="t">a "> b</doc>',
    '<doc id="8" url="u" title="t">no closing tag here',
    '<doc id="9" url="u" title="t">abc',
    'video url=x',
    'not a document',
    '',
    '<doc id="" url="u">x</doc>',
    '<doc id=" url="u" title="t">overlapping markers</doc>',
    '<doc id="AU5" url="u" title="A "> B">body</doc>\r',
]


def test_parse_documents(spark):
    got = {r.line_id: (r.doc_id, r.text)
           for r in pa.parse_documents(lines_df(spark, PARSE_CASES)).collect()}
    assert got[1] == ("AU1", "The court, the costs.")
    assert got[2] == ("7", 'a "> b')
    assert got[3] == ("8", "no closing ta")
    assert got[4] == ("9", "")
    assert 5 not in got and 6 not in got and 7 not in got
    assert got[8] == ("", "x")
    # The id="  marker's end lies after the start of '" url=', so the id is empty.
    assert got[9][0] == ""
    # The body starts after the first '">', which here sits inside the title, and
    # the trailing carriage return is one of the six characters dropped.
    assert got[10] == ("AU5", ' B">body<')


def test_valid_and_malformed_split(spark):
    lines = lines_df(spark, PARSE_CASES)
    valid = {r.line_id for r in pa.valid_lines(lines).collect()}
    malformed = {r.line_id for r in pa.malformed_lines(lines).collect()}
    parsed = {r.line_id for r in pa.parse_documents(lines).collect()}
    assert 5 in valid and 6 not in valid and 7 not in valid
    assert malformed == {5}
    assert malformed | parsed == valid and not (malformed & parsed)


def test_strict_mode_fails_on_malformed(spark):
    lines = lines_df(spark, PARSE_CASES)
    with pytest.raises(Exception, match="malformed corpus line"):
        pa.parse_documents(lines, on_malformed="error").collect()
    ok = lines_df(spark, PARSE_CASES[:4])
    assert pa.parse_documents(ok, on_malformed="error").count() == 4


def test_null_value_is_filtered(spark):
    lines = spark.createDataFrame([(1, "f", None), (2, "f", '<doc id="1" url="u">12</doc>')],
                                  "line_id bigint, file string, value string")
    assert pa.valid_lines(lines).count() == 1
    classes = {r.line_class: r.lines for r in pr.corpus_quality_report(lines).collect()}
    assert classes == {"filtered": 1, "malformed": 0, "no_tokens": 1, "document": 0}


@pytest.mark.parametrize("text,expected", [
    ("Don't e-mail café 42x U.S.", ["don", "t", "e", "mail", "caf", "x", "u", "s"]),
    ("İs", ["s"]),
    ("\u212aelvin 9", ["elvin"]),
    ("123 !!", []),
    ("", []),
    ("  Leading and trailing  ", ["leading", "and", "trailing"]),
])
def test_tokens(spark, text, expected):
    row = spark.createDataFrame([(text,)], "text string").select(tx.tokens("text").alias("t")).first()
    assert row.t == expected


def test_null_text_gives_no_tokens(spark):
    row = spark.createDataFrame([(None,)], "text string").select(tx.tokens("text").alias("t")).first()
    assert row.t == []


def test_labels(spark):
    ids = ["AU1", "au1", " AU1", "1AU", "7", "", "AU"]
    df = spark.createDataFrame([(i,) for i in ids], "doc_id string")
    got = dict(df.select("doc_id", tx.label("doc_id").alias("l")).collect())
    assert got == {"AU1": 1, "au1": 0, " AU1": 0, "1AU": 0, "7": 0, "": 0, "AU": 1}


def test_token_postings_keep_repeats_and_merge_ids(spark):
    lines = lines_df(spark, ['<doc id="1" url="u">a a b</doc>', '<doc id="1" url="u">a a b</doc>',
                             '<doc id="2" url="u">b</doc>'])
    postings = pa.token_postings(pa.parse_documents(lines))
    counts = {(r.doc_id, r.word): r.n for r in postings.groupBy("doc_id", "word")
              .agg(F.count("*").alias("n")).collect()}
    assert counts == {("1", "a"): 4, ("1", "b"): 2, ("2", "b"): 1}
    assert pa.prefix_label(pa.parse_documents(lines)).count() == 2


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_duplicate_lines(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(pr, "BROADCAST_ROW_LIMIT", broadcast_limit)
    lines = lines_df(spark, ["a", "b", "a", "", "", "", "a ", "B"])
    assert {tuple(r) for r in pr.duplicate_lines(lines).collect()} == {("a", 2), ("", 3)}
    assert pr.duplicate_lines(lines.limit(0)).count() == 0
