"""Small documents, made up for the tests, with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, spans int, `odd.name` string"
SYLLABLES = {"en": ["the", "ing", "and", "er", "sh", "ou"], "de": ["der", "ung", "sch", "ein", "ü", "keit"]}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def rows() -> list[tuple]:
    """Prose in two languages, copies, near copies, repeated rows, nulls and very short or long texts."""
    rng = random.Random(4)
    texts = [(i, prose(rng, "en" if i % 3 else "de", rng.randint(60, 200)), "en" if i % 3 else "de") for i in range(60)]
    texts += [(100, texts[1][1], "en"), (101, texts[2][1] + " end", None), (102, prose(rng, "en", 20_000), "en")]
    texts += [(103, None, "en"), (104, "", None), (105, " \n\t ", None), (106, "12 %% 34", "en"), (107, "the", "en")]
    made = [(i, t, lang, "big" if i % 2 else None if i == 4 else "small", None if i % 5 == 0 else len(t or ""), "x", 1, "y") for i, t, lang in texts]
    return made + [made[0]]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
