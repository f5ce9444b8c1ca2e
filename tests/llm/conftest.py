"""Small document tables for the text-corpus operators, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, row string, spans int"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randrange(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def prose():
    return _prose


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: copies, near copies, shared passages, nulls, empty and long texts, clashing column names."""
    rows = [(i, _prose(i, 40 + i), "xx", "r", 1) for i in range(12)]
    base = _prose(100, 300)
    rows += [(20, base, "xx", None, 2), (21, base, "yy", None, 2), (22, base + " one more", None, None, 2)]
    rows += [(30, _prose(1, 41)[:150] + " " + _prose(200, 50), "xx", "r", 3)]
    rows += [(40, None, None, None, None), (41, "", "xx", None, None), (42, " \n\t ", "xx", None, None), (43, "two words", "xx", None, None)]
    rows += [(50, _prose(300, 30_000), "xx", "long", None), (None, base, "xx", None, None), (None, None, None, None, None)]
    rows += [(43, "two words", "xx", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
