"""Repeated windows against a dictionary of all windows."""

from __future__ import annotations

import re

from ledgerlens.llm.repeated_passages import remove_repeated_passages


def expected(rows, size):
    seen, out = {}, {}
    split = {i: re.findall(r"[^\x20\x09-\x0d]+", text or "") for i, text in {r[0]: r[1] for r in rows}.items()}
    for i in sorted(split, key=lambda x: (x is not None, x)):
        words = split[i]
        gone = set()
        for a in range(len(words) - size + 1):
            window = tuple(words[a : a + size])
            if seen.setdefault(window, (i, a)) != (i, a):
                gone.update(range(a, a + size))
        out[i] = (len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone))
    return out


def test_every_later_window_goes(docs, rows):
    for size in (20, 6):
        found = remove_repeated_passages(docs, size).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected(rows, size)


def test_short_texts_that_repeat_themselves(spark):
    texts = [
        " ".join(f"p{period}n{length}w{i % period}" for i in range(length)) for period in range(1, 11) for length in range(21, 31)
    ]
    rows = list(enumerate(texts))
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected(rows, 20)


def test_texts_without_an_id_of_their_own_stay_apart(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(None, a), (None, b), (None, "short"), (3, c), (3, "brief"), (5, f"{c} {a}"), (6, b + " end")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str((r.doc_id, r.n_words, r.kept)) for r in found) == sorted(
        map(str, [(None, 40, a), (None, 40, b), (None, 1, "short"), (3, 40, c), (3, 1, "brief"), (5, 80, ""), (6, 41, "end")])
    )


def test_no_documents(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
