"""Estimates checked against exact answers within their error bounds."""

from __future__ import annotations

import math

import compare

from caselens.plans import catalog
from caselens.plans.reference_sql import WORD_COUNTS, _parsed


def test_distinct_words_within_five_percent(spark, sf001):
    con = compare.duckdb_connection(sf001)
    exact = con.execute(f"SELECT count(*) FROM ({WORD_COUNTS})").fetchone()[0]
    est = catalog.approx_distinct_words(spark, sf001).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_top_words_within_bounds(spark, sf001):
    con = compare.duckdb_connection(sf001)
    exact = dict(con.execute(WORD_COUNTS).fetchall())
    total = sum(exact.values())
    got = dict(catalog.approx_top_words(spark, sf001).collect())
    assert len(got) == min(100, len(exact))
    for word, n_est in got.items():
        assert abs(n_est - exact[word]) <= 0.001 * total
    hundredth = sorted(exact.values(), reverse=True)[99]
    assert all(w in got for w, n in exact.items() if n > hundredth + 0.002 * total)


def test_length_quantiles_within_rank_error(spark, sf001):
    con = compare.duckdb_connection(sf001)
    lengths = sorted(r[0] for r in con.execute(f"""WITH {_parsed('train_lines')}
        SELECT sum(len(regexp_extract_all(text, '[A-Za-z]+'))) FROM parsed GROUP BY doc_id""").fetchall())
    n = len(lengths)
    for row in catalog.approx_length_quantiles(spark, sf001).collect():
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, v in enumerate(lengths) if v == row.tokens]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
