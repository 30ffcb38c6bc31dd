"""Targets against repeated resharing, and the words the mix takes against the targets."""

from __future__ import annotations

import re
from collections import defaultdict

from ledgerlens.llm.mixture import mix, mixed_documents


def targets(sizes, weights=(5, 2, 1)):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    out, free, left = {}, set(sizes), sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > 3 * sizes[s]}
        if not over:
            return out | {s: left * weight[s] / total for s in free}
        out |= {s: 3 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    return out


def test_mix_keeps_to_its_targets(spark, docs, rows):
    more = spark.createDataFrame([(1000 + i, "tiny words here", "aaa") for i in range(9)], "doc_id long, text string, source string")
    both = docs.select("doc_id", "text", "source").unionByName(more)
    taken, documents = mix(both)
    found = documents.collect()
    assert len(found) == len(rows) + 9
    sizes = defaultdict(int)
    for r in both.collect():
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0d]+", r.text or ""))
    wanted = targets(sizes)
    assert wanted["aaa"] == 81
    key = lambda s: None if s == "~none" else s[1:]
    for r in found:
        source = key(r.doc_key.source_key)
        assert r.source_size == sizes[source] and abs(r.target - wanted[source]) < 1e-6
    given, of = defaultdict(int), defaultdict(int)
    for r in taken.collect():
        given[key(r.source_key)] += r.to_word - r.from_word
        of[r.doc_key] += r.to_word - r.from_word
    assert all(n <= 3 * k.size for k, n in of.items())
    assert all(abs(given[s] - wanted[s]) <= 200 for s in wanted)


def test_mixed_documents_are_whole_but_for_one_of_each_source(docs, no_docs):
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    parts = [r for r in mixed.collect() if (r.doc_id, r.text) not in texts]
    assert len(parts) <= 8
    assert mixed_documents(no_docs).count() == 0
