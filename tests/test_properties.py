"""Random corpus lines built from known parts: the parser and the tokeniser must return those parts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caselens.operators import parsing as pa

# Pieces of text with their words written out by hand.
PIECES = {"Court": ["court"], "it's": ["it", "s"], "naïve": ["na", "ve"], "A-B": ["a", "b"], "42": [], "😀": [],
          "K": [], "İ": [], "x1y": ["x", "y"], '">': [], "id=": ["id"], "\r": [], "COSTS.": ["costs"]}
IDS = st.text(alphabet="AUau0123456789 é", max_size=8)
BODIES = st.lists(st.sampled_from(sorted(PIECES)), max_size=8)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(IDS, BODIES), min_size=100, max_size=100))
def test_parts_come_back(spark, documents):
    # A number in front keeps the made-up ids apart.
    lines = spark.createDataFrame(
        [(i, "f", f'<doc id="{i}.{doc}" url="u" title="t">{" ".join(body)}</doc>') for i, (doc, body) in enumerate(documents)],
        "line_id bigint, file string, value string")
    parsed = pa.parse_documents(lines)
    texts = {r.doc_id: r.text for r in parsed.collect()}
    words = {r.doc_id: r.tokens for r in pa.tokenize(parsed).select("doc_id", "tokens").collect()}
    assert texts == {f"{i}.{doc}": " ".join(body) for i, (doc, body) in enumerate(documents)}
    for i, (doc, body) in enumerate(documents):
        assert words.get(f"{i}.{doc}", []) == [w for piece in body for w in PIECES[piece]]
