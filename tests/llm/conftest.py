"""Small document tables with odd rows.  All texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, spans string"


def words(seed: int, n: int) -> str:
    """Made-up prose of ``n`` words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 7))) for _ in range(n))


def odd_texts() -> list[str | None]:
    shared = words(1, 60)
    base = words(2, 200)
    return [None, "", " \n\t ", "one", "one", "two words", "It's 5'll  we're ''s don't\n", base, base,
            base.replace(" ", "  "), base + " more", base[:-9] + "x", f"{words(3, 40)} {shared} {words(4, 40)}",
            f"{shared} {words(5, 50)} {shared}", words(6, 30) + " " + shared, "a" * 3000, "日本 語 " * 60,
            "ab " * 5000, words(7, 8000), "<|endoftext|> x", "\r\n\r\nWARC/1.1\r\n" * 20]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, None, "s", None, "clashing", "clashing") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def unnamed_docs(spark):
    """Rows without ids, and a row that occurs twice."""
    rows = [(None, words(2, 50)), (None, None), (5, words(2, 50)), (5, words(2, 50)), (9, words(2, 50))]
    return spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], COLUMNS)
