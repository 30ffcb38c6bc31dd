"""Phrases against counts kept in dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.phrases import collocations, score


def expected(rows, least, longest, percent, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        covered = defaultdict(int)
        for p, a in f.items():
            if a >= least:
                for i in range(len(p)):
                    for j in range(i + 1, len(p) + 1):
                        if j - i < len(p):
                            covered[p[i:j]] = max(covered[p[i:j]], a)
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and 100 * covered[p] < percent * a:
                cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                s, k = min(cuts)
                found.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -s))
    return out


def made_rows():
    rng = random.Random(6)
    rows = []
    for i in range(200):
        words = rng.choices(["the", "Of", "and", "été", "Éa", "x" * 40, "new", "york", "city", "a-b"], [9, 7, 5, 3, 2, 1, 1, 1, 1, 1], k=60)
        for at in range(5, 60, 17):
            words[at] = rng.choice(["new york city", "new  york\tcity hall", "of the", "one. two", "one\ntwo", "in spite of it,", "\x0b"])
        rows.append((" ".join(words), ["en", "fr", None][i % 3]))
    odd = [(None, "en"), ("", None), (" \n.", "fr"), ("...", None), ("only", "zz"), ("nul\x00l \x1f z" * 10, "en"), rows[3], rows[3]]
    return rows + odd


@pytest.mark.parametrize(("least", "longest", "percent", "top"), [(5, 5, 100, 2000), (3, 4, 80, 25), (2, 2, 100, 2000), (4, 3, 100, 10)])
def test_same_as_dictionaries(spark, monkeypatch, least, longest, percent, top):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, a int, n int").repartition(3)
    found = [tuple(r) for r in collocations(docs, least, longest, percent, top).collect()]
    assert sorted(found) == sorted(expected(rows, least, longest, percent, top))


def test_scores_beyond_64_bits(spark):
    a, left, right, n = 98_765_432_109_876, 123_456_789_012_345, 223_456_789_012_345, 99_999_999_999_999_999
    row = spark.range(1).select(score(*[F.lit(x) for x in (a, left, right, n)]).alias("score")).first()
    assert row.score == 1000 * a * n // (left * right)


def test_no_documents(no_docs):
    assert collocations(no_docs).count() == 0
