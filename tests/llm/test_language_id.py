"""Languages of held-out texts, and rows without anything to tell."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.llm.language_id import identify, train


def test_held_out_texts_are_told_apart(docs, rows, no_docs):
    held = F.coalesce(F.col("doc_id") % 4 == 2, F.lit(False))
    model = train(docs.filter(~held))
    found = identify(docs, model)
    assert found.columns == [*docs.columns, "lang_pred", "score", "accepted"]
    found = found.collect()
    assert len(found) == len(rows)
    known = [r for r in found if r.doc_id is not None and r.doc_id < 90]
    unseen = [r for r in known if r.doc_id % 4 == 2]
    assert sum(r.lang_pred == r.lang for r in unseen) >= 0.95 * len(unseen)
    assert sum(r.accepted for r in known) >= 0.95 * len(known)
    for r in found:
        blank = not any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred == "und") == blank and 0 <= r.score <= 1 and not (blank and r.accepted)
    nothing = train(no_docs)
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(no_docs, model).count() == 0
