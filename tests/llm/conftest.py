"""Small documents, made up for these tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, marks string, size int, band long"


def make_documents() -> list[tuple]:
    rng = random.Random(4)
    # Every language has words of its own.
    stems = {"xx": ["bal", "dor", "kim", "sun"], "yy": ["éta", "oui", "rue", "vçe"]}
    texts = []
    for i in range(90):
        lang = "xx" if i % 3 else "yy"
        words = ["".join(rng.choices(stems[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(25, 120))]
        texts.append((" ".join(words), lang))
    passage = " ".join(f"w{i}" for i in range(30))
    texts[10] = (f"{texts[10][0]} {passage}", "xx")
    texts[20] = (f"{passage} {texts[20][0]}", "xx")
    texts[30] = (f"start {passage}\n\n{passage} end", "xx")
    texts[40] = texts[10]
    texts[41] = (texts[11][0].replace(" ", "\t \n"), "xx")
    near = texts[50][0].split()
    near[len(near) // 2] = "other"
    texts[51] = (" ".join(near), texts[50][1])
    odd = [
        (None, None),
        ("", "xx"),
        ("", None),
        (" \n ", "xx"),
        ("12 34 !?", "xx"),
        ("one", None),
        ("one", "xx"),
        ("same same " * 3000, "xx"),
        ("x" * 30_000, "yy"),
        ("nul blank  two  spaces\r\n end ", "xx"),
    ]
    rows = [
        (i, text, lang, f"src{i % 3}" if i % 5 else None, len(text or ""), "mark", i, i) for i, (text, lang) in enumerate(texts + odd)
    ]
    return rows + [rows[12], rows[12], (None, texts[13][0], None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return make_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
