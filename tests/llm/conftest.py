"""Small tables for the tests of the training-text package, with odd rows among them."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and to in river stone window letter garden winter market paper silver morning quiet table".split()


def prose(seed: int, words: int) -> str:
    """Random text in sentences, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", ".\n"]) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Documents by id: ordinary, copied, nearly copied, blank, null, non-ASCII and very long ones."""
    made: dict[int, str | None] = {i: prose(i, 5 + 17 * i) for i in range(12)}
    made |= {20: made[7], 21: made[7].replace(" ", "  "), 22: made[9] + " more", 23: made[11].replace("river", "lake", 1)}
    made |= {30: None, 31: "", 32: " \t\n ", 33: "?!", 34: "Größe naïve 東京 Ωmega", 35: "a\x1cb\x0bc", 36: "na " * 700}
    made |= {40: prose(99, 6000), 41: prose(5, 40) + made[11] + prose(6, 40)}
    return made


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with the columns of the documents table, and columns named like those that operators add."""
    rows = [(i, t, None if i == 33 else "en", None if i % 5 == 0 else f"s{i % 3}", i, "x") for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, score long, size string"
    return spark.createDataFrame(rows, schema).repartition(5)
