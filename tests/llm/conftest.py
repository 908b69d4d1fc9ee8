"""Small made-up tables with nulls, empty and long texts, copies and clashing column names."""

from __future__ import annotations

import random

import pytest

WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed eiusmod tempor incididunt labore magna aliqua straße été".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(60)) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    long = prose(1, 4000)
    rows = [None, "", " \n\t", "one", "Zwei Wörter", prose(2, 80), prose(2, 80), prose(2, 80) + " changed", "a" * 700, long]
    rows += [prose(3, 30) + " " + prose(4, 60), prose(5, 30) + " " + prose(4, 60), "é" * 130 + "ß", long[500:4000] + "!"]
    return [(7 * k - 3, t) for k, t in enumerate(rows)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns that an operator might use for itself."""
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "x", 1.5, None) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, id string, fp double, spans string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
