"""Near duplicates against all pairs compared exactly, and the signatures against the true similarity."""

from __future__ import annotations

import re

import numpy as np
import pytest

from ledgerlens.llm.components import components
from ledgerlens.llm.near_duplicates import dart_signatures, keep_one_of_each, near_duplicates


def runs(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {r[0]: runs(r[1]) for r in rows}
    of = {i: i for i in sets}
    ids = sorted(sets, key=lambda x: (x is not None, x))
    for n, b in enumerate(ids):
        for a in ids[:n]:
            x, y = sets[a], sets[b]
            if x and len(x & y) >= 0.8 * len(x | y):
                low, high = sorted((of[a], of[b]), key=lambda v: (v is not None, v))
                of = {k: low if v == high else v for k, v in of.items()}
    return of


def test_classes_are_those_of_all_pairs(docs, rows):
    found = near_duplicates(docs).collect()
    wanted = expected(rows)
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found} == wanted
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(k or -1 for k, v in wanted.items() if k == v)


def test_texts_without_an_id_of_their_own_stay_apart(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[0]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (9, texts[4]), (None, None)]
    made = spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], "doc_id long, text string, row int")
    kept = keep_one_of_each(made)
    assert kept.columns == made.columns
    assert sorted(str((r.doc_id, r.text)) for r in kept.collect()) == sorted(
        map(str, [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (None, None)])
    )
    found = sorted(str((r.doc_id, r.class_id)) for r in near_duplicates(made).collect())
    assert found == sorted(map(str, [(None, None)] * 4 + [(7, 7), (7, 7), (8, 7), (9, 9)]))


def test_copies_that_resemble_only_their_original_join_it(spark):
    # Made up for this test: each copy has other edits, so that two copies have fewer than 0.8 of their runs in common.
    rng = np.random.default_rng(5)
    original = [f"w{i}" for i in range(400)]
    texts = [" ".join(original)]
    for copy in range(1, 2001):
        words = list(original)
        for at in rng.choice(80, 6, replace=False) * 5:
            words[at] = f"edit{copy}"
        texts.append(" ".join(words))
    sets = [runs(t) for t in texts[:100]]
    alike = lambda x, y: len(x & y) / len(x | y)
    assert min(alike(sets[0], x) for x in sets[1:]) > 0.8
    assert np.mean([alike(x, y) < 0.8 for i, x in enumerate(sets[1:]) for y in sets[1 : i + 1]]) > 0.9
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.filter("class_id = 0").count() >= 0.999 * len(texts)


def test_no_documents(no_docs):
    assert near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("weighted", [False, True])
@pytest.mark.parametrize("size", [3, 400])
def test_signatures_agree_as_often_as_sets_do(weighted, size):
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, size).astype(np.uint64)
    share = size // 3
    weight = rng.integers(1, 4, size) if weighted else np.ones(size, np.int64)
    doc = np.concatenate([np.zeros(size - share, int), np.ones(size - share, int)])
    both = np.concatenate([elements[share:], elements[: size - share]])
    heavy = np.concatenate([weight[share:], weight[: size - share]])
    signature = dart_signatures(doc, both, 2, 4000, heavy)
    true = weight[share : size - share].sum() / weight.sum()
    assert abs((signature[0] == signature[1]).mean() - true) < 0.04


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (55, 50)]
    found = {r.a: r.b for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(11, 31)}, **{i: 100 for i in range(101, 140)}, 55: 50}
