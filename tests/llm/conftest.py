"""Small tables that the tests of text operators build for themselves."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Invented texts: random words, near copies, exact copies and odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(300)]
    rows: dict[int, str | None] = {}
    for k in range(60):
        rows[3 * k] = " ".join(rng.choices(words, k=rng.choice([3, 12, 60, 200])))
    for k in range(30):
        near = rows[3 * k].split(" ")
        near[rng.randrange(len(near))] = "changed"
        rows[3 * k + 1] = " ".join(near)
    rows |= {500: None, 501: "", 502: " \n\t ", 503: "one", 504: "One", 505: rows[0], 506: rows[0].upper()}
    rows[507] = " ".join(rng.choices(words, k=30_000))
    rows[508] = "Ünïcode, 日本語 text!  12 it's x \n\n y" * 3
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with a source, a language and columns whose names operators use inside."""
    rows = [(k, t, None if k % 7 == 0 else "aa", None if k % 5 == 0 else f"s{k % 3}", 1, 2.0, "x")
            for k, t in texts.items()]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n long, score double, block string"
    ).repartition(3)
