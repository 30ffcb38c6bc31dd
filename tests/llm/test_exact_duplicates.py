"""Exact deduplication against a plain dictionary, over one and over several batches."""

from __future__ import annotations

import hashlib
import re

from ledgerlens.llm.exact_duplicates import DigestIndex, deduplicate, keep_first_copies
from ledgerlens.plans.storage import new_run_folder


def new_index(spark):
    return DigestIndex(spark, f"{new_run_folder(spark, 'index')}/index", 4)


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0d]+", " ", text or "").encode()).hexdigest()


def test_copies_are_judged_as_by_a_dictionary(spark, docs, rows):
    found = deduplicate(docs, new_index(spark)).collect()
    groups = {}
    for row in rows:
        groups.setdefault(digest(row[1]), []).append(row[0])
    order = lambda x: (x is not None, x)
    expected = [
        (i, min(groups[d], key=order), len(groups[d]), d) for d in groups for i in groups[d]
    ]
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found if r.doc_id is not None) == sorted(
        x for x in expected if x[0] is not None
    )
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_later_batches_lose_to_earlier_ones(spark):
    index = new_index(spark)
    schema = "doc_id long, text string"
    first = {r.doc_id: r.kept for r in deduplicate(spark.createDataFrame([(5, "a b"), (6, "c")], schema), index).collect()}
    second = deduplicate(spark.createDataFrame([(1, "a  b"), (2, "d"), (3, "d")], schema), index).collect()
    assert first == {5: True, 6: True}
    assert {r.doc_id: (r.keep_id, r.kept) for r in second} == {1: (5, False), 2: (2, True), 3: (2, False)}
    assert sorted(r.keep_id for r in index.read().collect()) == [2, 5, 6]


def test_repeated_batch_keeps_what_it_kept(spark):
    index = new_index(spark)
    batch = spark.createDataFrame([(5, "a b"), (6, "c"), (7, "c")], "doc_id long, text string")
    first = sorted(map(tuple, deduplicate(batch, index).collect()))
    assert sorted(map(tuple, deduplicate(batch, index).collect())) == first
    assert index.read().count() == 2


def test_index_opens_with_other_settings(spark):
    path = f"{new_run_folder(spark, 'index')}/index"
    index = DigestIndex(spark, path, 8)
    known = spark.range(200).selectExpr("id as doc_id", "concat('text ', id) as text")
    deduplicate(known, index).collect()
    # Forgotten by the catalog, as in another session.
    spark.sql(f"DROP TABLE {index.name}")
    again = DigestIndex(spark, path, 4)
    assert again.buckets == 8
    later = known.selectExpr("doc_id + 1000 as doc_id", "text")
    assert deduplicate(later, again).filter("kept").count() == 0


def test_kept_documents_have_all_columns_once(spark, docs, rows, no_docs):
    kept = keep_first_copies(docs, new_index(spark))
    assert kept.columns == docs.columns
    texts = [digest(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({digest(r[1]) for r in rows})
    assert keep_first_copies(no_docs, new_index(spark)).count() == 0
