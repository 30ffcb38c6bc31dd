"""Removing passages that other documents have already, by doubling windows.

To find repeated windows of 20 words, windows of 10 are counted first, and only
of those that occur again are the 20-word windows around them looked at.  Of
the 11 short windows in each long one, the one with the smallest hash stands
for it: two equal long windows have the same one, so the others need no count.

Tasks exchange packed arrays of hashes.  Each task settles what repeats within
its own documents and asks about every hash once, so a passage that most
documents share is no burden on the task that judges it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import Keys, partitions, stored, table
from ledgerlens.llm.words import Words, chunks, mix, run_hashes, split_words

WINDOW = 20
MOST_ENTRIES = 1_000_000
ASKED = "bucket int, hashes binary, docs binary, places binary"
PART = "part int, docs binary, marks binary"
FOUND = "doc_id long, marks array<long>"

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def _join(parts: list[Entries]) -> Entries:
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _sorted(entries: Entries) -> tuple[Entries, np.ndarray, np.ndarray]:
    """The entries by hash, document and place; whether each is its hash's first; whether its hash repeats."""
    hashes, docs, places = entries
    order = np.lexsort((places, docs, hashes))
    hashes, docs, places = hashes[order], docs[order], places[order]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    again = ~first
    again[:-1] |= ~first[1:]
    return (hashes, docs, places), first, again


def _repeated(entries: Entries, all_but_first: bool) -> tuple[Entries, np.ndarray, np.ndarray]:
    """As `_sorted`, with the entries to report: of a repeated hash all, or all after the first place."""
    ordered, first, again = _sorted(entries)
    if all_but_first:
        # A row that repeats a document has the same places, none of them earlier.
        _, docs, places = ordered
        head = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        again = (docs != docs[head]) | (places != places[head])
    return ordered, first, again


def _asks(parts: list[Entries], buckets: int, all_but_first: bool, task: int) -> Iterator[pa.RecordBatch]:
    """Pack one entry of each hash by bucket, and the entries already known to repeat in a bucket of their own."""
    (hashes, docs, places), first, known = _repeated(_join(parts), all_but_first)
    bucket = (mix(hashes[first]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    own = [x[first][order] for x in (hashes, docs, places)]
    rows = [
        (i, *(x[a:b].tobytes() for x in own)) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if a < b
    ]
    if known.any():
        rows.append((task % buckets, b"", docs[known].tobytes(), (places if all_but_first else hashes)[known].astype(np.int64).tobytes()))
    columns = zip(*rows, strict=True)
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "hashes", "docs", "places"]
    )


def _by_document(found: pa.Table) -> pa.Table:
    """One row per document of the part, with all its marks."""
    docs, marks = (np.frombuffer(b"".join(found[c].to_pylist()), np.int64) for c in ("docs", "marks"))
    order = np.argsort(docs, kind="stable")
    docs, marks = docs[order], marks[order]
    edges = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
    offsets = np.append(edges, len(docs)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(marks))
    return pa.table({"doc_id": pa.array(docs[edges]), "marks": lists})


def _answer(all_but_first: bool, parts: int) -> Callable[[pa.Table], pa.Table]:
    """Judge a bucket: the documents with repeated hashes, marked by hash, or by place where one stays.

    What is found is packed by parts of the documents, so that the rows don't grow with them.
    """

    def answer(asked: pa.Table) -> pa.Table:
        entries, docs, marks = [], [], []
        for row in asked.to_pylist():
            whose, places = (np.frombuffer(row[c], np.int64) for c in ("docs", "places"))
            if row["hashes"]:
                entries.append((np.frombuffer(row["hashes"], np.uint64), whose, places))
            else:
                docs.append(whose)
                marks.append(places)
        if entries:
            (hashes, whose, places), _, again = _repeated(_join(entries), all_but_first)
            docs.append(whose[again])
            marks.append((places if all_but_first else hashes.view(np.int64))[again])
        whose, marked = np.concatenate(docs), np.concatenate(marks)
        part = (mix(whose.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        spans = [(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if a < b]
        return pa.table(
            {
                "part": pa.array([i for i, _, _ in spans], pa.int32()),
                "docs": pa.array([whose[order[a:b]].tobytes() for _, a, b in spans], pa.binary()),
                "marks": pa.array([marked[order[a:b]].tobytes() for _, a, b in spans], pa.binary()),
            }
        )

    return answer


def _repeats(docs: DataFrame, entries: Callable[[pa.RecordBatch], Entries], all_but_first: bool) -> DataFrame:
    """(doc_id, marks) of the entries whose hash occurs again anywhere."""
    buckets = partitions(docs.sparkSession)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[Entries] = []
        task = 0
        for batch in batches:
            for part in chunks(batch):
                own = entries(part)
                if len(own[0]):
                    parts.append(own)
                    task = int(own[0][0] % np.uint64(2**31))
                if sum(len(x[0]) for x in parts) > MOST_ENTRIES:
                    yield from _asks(parts, buckets, all_but_first, task)
                    parts = []
        if parts:
            yield from _asks(parts, buckets, all_but_first, task)

    found = docs.mapInArrow(ask, ASKED).groupBy("bucket").applyInArrow(_answer(all_but_first, buckets), PART)
    return stored(found.groupBy("part").applyInArrow(_by_document, FOUND), "repeats")


def _stand_ins(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows of `size` words, their document, and the least hash of the half-length windows in each.

    Also the first and the last place in the window where a half-length window has that hash.
    """
    half = max(1, size // 2)
    left = words.left()
    at = np.flatnonzero(left >= half)
    short = np.full(len(left), np.uint64(2**64 - 1))
    short[at] = run_hashes(words.hashes(), at, at + half)
    # Least of size - half + 1 neighbours, by doubling.
    span, least = 1, short
    first = last = np.arange(len(left))
    while span < size - half + 1:
        step = min(span, size - half + 1 - span)
        # Values past the end are not part of any whole window.
        here, there = least[:-step], least[step:]
        first = np.where(there < here, first[step:], first[:-step])
        last = np.where(there <= here, last[step:], last[:-step])
        least = np.minimum(here, there)
        span += step
    start = np.flatnonzero(left >= size)
    return start, np.searchsorted(words.first, start, "right") - 1, least[start], first[start], last[start]


def _half_windows(size: int) -> Callable[[pa.RecordBatch], Entries]:
    def entries(part: pa.RecordBatch) -> Entries:
        start, doc, least, first, last = _stand_ins(split_words(part.column(1)), size)
        # One window stands for a row of neighbours, and counts twice if it occurs at two places under them.
        new = np.ones(len(start), bool)
        new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
        at = np.flatnonzero(new)
        end = np.append(at[1:], len(start))[: len(at)] - 1
        at = np.concatenate([at, at[first[at] != last[end]]])
        return least[at], part.column(0).to_numpy()[doc[at]], np.arange(len(at))

    return entries


def _windows(size: int) -> Callable[[pa.RecordBatch], Entries]:
    def entries(part: pa.RecordBatch) -> Entries:
        words = split_words(part.column(1))
        start, doc, least, _, _ = _stand_ins(words, size)
        marks = part.column(2)
        whose = np.repeat(np.arange(part.num_rows), np.diff(marks.offsets.to_numpy()))
        known = marks.flatten().to_numpy().view(np.uint64)
        own = lambda h, d: mix(h + d.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        able = np.isin(own(least, doc), own(known, whose))
        start, doc = start[able], doc[able]
        return run_hashes(words.hashes(), start, start + size), part.column(0).to_numpy()[doc], start - words.first[doc]

    return entries


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, marks): in each document, the starts of windows of `size` words that begin earlier elsewhere.

    Earlier is in a document with a smaller id or before in the same one.
    `docs` has doc_id and text.  Equality is that of 64-bit hashes.
    """
    again = _repeats(docs, _half_windows(size), all_but_first=False)
    candidates = docs.join(again, "doc_id").select("doc_id", "text", "marks")
    return _repeats(candidates, _windows(size), all_but_first=True)


def _rest(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc_id, n_words, n_removed, kept): what is left, joined by single spaces."""

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = split_words(part.column(1))
                marks = part.column(2)
                count = len(words.start)
                at = np.repeat(words.first[:-1], np.diff(marks.offsets.to_numpy())) + marks.flatten().to_numpy()
                change = np.bincount(at, minlength=count + size + 1) - np.bincount(at + size, minlength=count + size + 1)
                keep = np.cumsum(change)[:count] == 0
                start, length = words.start[keep], (words.end - words.start)[keep] + 1
                edges = np.concatenate([[0], np.cumsum(length)])
                source = np.arange(edges[-1]) + np.repeat(start - edges[:-1], length)
                text = np.append(words.data, np.uint8(32))[source]
                text[edges[1:] - 1] = 32
                kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
                spans = zip(edges[kept[:-1]], edges[kept[1:]], strict=True)
                texts = [text[a : max(a, b - 1)].tobytes() for a, b in spans]
                total = np.diff(words.first)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(total), pa.array(total - np.diff(kept)), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return rest


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the words kept, joined by single spaces.

    A word goes if any window of `size` words over it also begins earlier,
    judged on the texts as given.  A null text has no words.  Rows that repeat
    a doc_id and its text are one document and get the same result.  Documents
    without an id, or with one that another text has too, come before all
    others (see `Keys`).
    """
    keys = Keys(docs)
    docs = keys.docs
    repeats = repeated_windows(docs, size)
    marked = docs.join(repeats, "doc_id", "left").select(
        "doc_id", "text", F.coalesce("marks", F.array().cast("array<long>")).alias("marks")
    )
    left = marked.mapInArrow(_rest(size), "doc_id long, n_words long, n_removed long, kept string")
    return keys.shown(left, "doc_id").select("doc_id", "n_words", "n_removed", "kept")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and the digest of the rest."""
    left = remove_repeated_passages(table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
