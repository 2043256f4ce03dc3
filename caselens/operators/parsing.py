"""From raw corpus lines to documents and tokens.

A line passes the filter when it mentions ``id`` and ``url=``; it parses when it
also carries the ``id="``, ``" url=`` and ``">`` markers. Lines that pass the
filter but do not parse are quarantined (or, in strict mode, fail the job).
Lines that share a document id merge into one document downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions import text as tx


class MalformedLineError(ValueError):
    """Raised in strict mode when a line passes the filter but cannot be parsed."""


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines containing both ``id`` and ``url=``: (line_id, value)."""
    return lines.where(tx.passes_filter("value")).select("line_id", "value")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that pass the filter but lack a parser marker: (line_id, value)."""
    return (lines.where(tx.passes_filter("value") & ~tx.parses("value"))
            .select("line_id", "value"))


def parse_documents(lines: DataFrame, on_malformed: str = "quarantine") -> DataFrame:
    """Parse valid lines into (line_id, doc_id, text).

    ``on_malformed='quarantine'`` drops unparsable lines (see ``malformed_lines``
    for the quarantine itself); ``'error'`` fails the job on the first one, via
    ``raise_error`` evaluated inside the scan so nothing is collected.
    """
    if on_malformed not in ("quarantine", "error"):
        raise ValueError("on_malformed must be 'quarantine' or 'error'")
    v = F.col("value")
    valid = lines.where(tx.passes_filter(v))
    if on_malformed == "error":
        valid = valid.where(
            F.when(tx.parses(v), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed corpus line: "), F.substring(v, 1, 200)))
            ).cast("boolean"))
    else:
        valid = valid.where(tx.parses(v))
    return valid.select("line_id", tx.doc_id(v).alias("doc_id"), tx.body_text(v).alias("text"))


def tokenize(parsed: DataFrame) -> DataFrame:
    """Token arrays per parsed line: (line_id, doc_id, tokens)."""
    return parsed.select("line_id", "doc_id", tx.tokens("text").alias("tokens"))


def token_postings(parsed: DataFrame) -> DataFrame:
    """One row per token occurrence: (doc_id, word). A multiset; repeats kept.

    The tokeniser expression goes straight into ``explode`` (not through an
    aliased column), so the plan holds exactly one copy of it.
    """
    return parsed.select("doc_id", F.explode(tx.tokens("text")).alias("word"))


def corpus_tokens(parsed: DataFrame) -> DataFrame:
    """All token occurrences of a corpus, as a single ``word`` column."""
    return parsed.select(F.explode(tx.tokens("text")).alias("word"))


def documents(parsed: DataFrame) -> DataFrame:
    """Distinct document ids of parsed lines (documents without tokens included)."""
    return parsed.select("doc_id").distinct()


def prefix_label(parsed: DataFrame, prefix: str = tx.POSITIVE_PREFIX) -> DataFrame:
    """One row per document: (doc_id, label) with label 1 for ids starting with ``prefix``."""
    return documents(parsed).select("doc_id", tx.label("doc_id", prefix).alias("label"))
