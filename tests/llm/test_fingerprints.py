"""Fingerprints against the similarity they estimate, computed from all terms."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerlens.llm.fingerprints import fingerprint_documents, likeness, sample


def similarity(a: str, b: str) -> float:
    def terms(text):
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        return Counter(tuple(words[max(i - 4, 0) : i + 1]) for i in range(len(words)))

    a, b = terms(a), terms(b)
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def test_likeness_estimates_generalised_jaccard():
    rng = np.random.default_rng(5)
    errors = []
    for trial in range(120):
        words = [f"w{x}" for x in rng.integers(0, 400, 60)]
        # Repeated lines give terms of different weights in the two texts.
        line = " ".join(words[:8])
        a = " ".join([" ".join(words), *[line] * int(rng.integers(0, 20))])
        b = " ".join([" ".join(words[: int(rng.integers(20, 60))]), *[line] * int(rng.integers(0, 20))])
        one, other = sample(pa.array([a, b]))
        errors.append(float(likeness(one, other)) - similarity(a, b))
    assert abs(np.mean(errors)) < 0.015
    assert np.sqrt(np.mean(np.square(errors))) < 0.06


def test_every_row_beside_the_next(spark, docs, rows):
    found = fingerprint_documents(docs.repartition(5)).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    texts = [r[1] or "" for r in ordered]
    expected = Counter()
    for (doc_id, *_), text, following in zip(ordered, texts, texts[1:] + texts[:1], strict=True):
        n = len(text) // 4
        edited = text[: len(text) - n] + following[:n]
        expected[doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == expected
    by_text = {}
    text_of = {r[0]: r[1] or "" for r in rows}
    for r in found:
        assert by_text.setdefault(text_of[r.doc_id], r.fingerprint) == r.fingerprint
        assert 0 <= r.near_next <= 1
        if len(text_of[r.doc_id].split()) > 20:
            assert 0.3 < r.near_edited <= 1


def test_few_documents(spark, no_docs):
    assert fingerprint_documents(no_docs).count() == 0
    (only,) = fingerprint_documents(spark.createDataFrame([(3, "one two three four", 1)], "doc_id long, text string, part int")).collect()
    assert (only.n_chars, only.near_next) == (18, 1.0)
