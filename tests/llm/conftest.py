"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ter", "an", "os", "ev", "ru"]
#: Columns that clash with names the operators use themselves.
COLUMNS = "doc_id bigint, text string, source string, key string, target double, n int"
CLASHING = ["first_id", "dirty_id", "dirty_key", "taken", "_id", "_key", "_taken"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Plain, null, empty, tiny, repeated, overlapping and long texts."""
    rng = random.Random(7)
    passage = words(rng, 60)
    found = {i: " ".join(words(rng, rng.randint(1, 120))) for i in range(30)}
    found |= {30: None, 31: "", 32: " \n\t ", 33: "Ka", 34: "é ka\tLO\nÉ  ß.", 35: "ka " * 300}
    found |= {40 + i: " ".join(words(rng, 20) + passage[i:50 + i] + words(rng, 15)) for i in range(5)}
    found |= {50: found[3], 51: found[3], 52: " ".join(words(rng, 6000))}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "k", 0.5, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
