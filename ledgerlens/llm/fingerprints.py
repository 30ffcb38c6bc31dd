"""Document fingerprints by consistent weighted sampling.

A text's terms are the runs of five words that end at each of its words
(shorter ones at its start), weighted by how often they occur.  For every term
and every sample, two gamma variables and a uniform one are drawn from the
term's hash.  They give the term a level, which rises with the logarithm of
its weight, and a value that falls with the level.  The smallest value of all
terms is the sample.  Two texts agree in a sample with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights of all
terms over the sum of the larger ones.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored, table
from ledgerlens.llm.words import chunks, mix, run_hashes, split_words

SAMPLES = 128
TERM_WORDS = 5
TERMS_AT_ONCE = 1 << 12
# Terms share their draws when their hashes are equal in this many bits.
DRAWS_LOG2 = 16
# Logarithms are kept as whole multiples of 2**-20, so that all machines agree.
UNIT = 2.0**20
NO_TERM = np.iinfo(np.int32).max

RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per hash and sample: the log of a term's value at level 0, the step between levels, and its shift."""
    rng = np.random.default_rng(20240607)
    value, step, shift = (np.empty((1 << DRAWS_LOG2, SAMPLES), kind) for kind in (np.int32, np.float32, np.float32))
    for at in range(0, len(value), 4096):
        u = 1 - rng.random((5, 4096, SAMPLES))
        r, c = -np.log(u[0] * u[1]), -np.log(u[2] * u[3])
        beta = 1 - u[4]
        value[at : at + 4096] = np.floor(UNIT * (np.log(c) - r * (1 - beta)))
        step[at : at + 4096], shift[at : at + 4096] = r, beta
    return value, step, shift


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the number of the text each belongs to."""
    words = split_words(texts)
    at = np.arange(len(words.start))
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    begin = np.maximum(at - TERM_WORDS + 1, words.first[text])
    return run_hashes(words.hashes(), begin, at + 1), text


def sample(texts: pa.Array) -> np.ndarray:
    """SAMPLES bytes for each text; a text without words, or a null, has zeros only."""
    value, step, shift = _draws()
    hashes, text = _terms(texts)
    low = np.full((len(texts), SAMPLES), NO_TERM, np.int32)
    place = (hashes >> np.uint64(64 - DRAWS_LOG2)).astype(np.int64)

    def offer(of: np.ndarray, values: np.ndarray) -> None:
        bounds = np.flatnonzero(np.r_[True, of[1:] != of[:-1], True])
        for first, end in zip(bounds, bounds[1:], strict=False):
            np.minimum(low[of[first]], values[first:end].min(axis=0), out=low[of[first]])

    for at in range(0, len(place), TERMS_AT_ONCE):
        offer(text[at : at + TERMS_AT_ONCE], value.take(place[at : at + TERMS_AT_ONCE], axis=0))
    # Terms that a text repeats stand on a higher level, where their values are smaller.
    _, where, weight = np.unique(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    order = np.flatnonzero(weight > 1)
    order = order[np.argsort(where[order])]
    where, weight = where[order], weight[order]
    for at in range(0, len(where), TERMS_AT_ONCE):
        part = where[at : at + TERMS_AT_ONCE]
        r = step[place[part]].astype(np.float64)
        level = np.floor(np.log(weight[at : at + TERMS_AT_ONCE])[:, None] / r + shift[place[part]])
        raised = value[place[part]] - np.floor(UNIT * r * level)
        offer(text[part], np.maximum(raised, np.iinfo(np.int32).min).astype(np.int32))
    codes = (mix(low.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
    codes[low[:, 0] == NO_TERM] = 0
    return codes


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated similarity of fingerprints, 0 to 1, without the bytes that are equal by chance."""
    equal = (a == b).mean(axis=-1)
    return np.clip((equal - 1 / 256) / (1 - 1 / 256), 0, 1)


def as_text(codes: np.ndarray) -> list[str]:
    return [base64.b64encode(row.tobytes()).decode() for row in codes]


def _edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the beginning of another."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def _compared(ids: list[int | None], texts: list[str], codes: np.ndarray) -> pa.RecordBatch:
    """Result rows of all texts but the last, each beside the one after it."""
    edited = [_edited(a, b) for a, b in zip(texts, texts[1:], strict=False)]
    edited_codes = _sampled(edited)
    columns = [
        pa.array(ids[: len(edited)], pa.int64()),
        pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array(as_text(codes[:-1]), pa.string()),
        pa.array(as_text(edited_codes), pa.string()),
        pa.array(likeness(codes[:-1], edited_codes)),
        pa.array(likeness(codes[:-1], codes[1:])),
    ]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in RESULT.split(", ")])


def _sampled(texts: list[str]) -> np.ndarray:
    """Fingerprints of a list of texts, a bounded part at a time."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
    parts = [sample(part.column(0)) for part in chunks(batch)]
    return np.concatenate([np.zeros((0, SAMPLES), np.uint8), *parts])


def _along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the documents of one range with the one after each; hand on the first and the last text."""
    part = TaskContext.get().partitionId()

    def end(place: str, doc: int | None, text: str) -> pa.RecordBatch:
        row = {"doc_id": doc, "part": part, "place": place, "text": text}
        return pa.RecordBatch.from_pylist([row], schema).select(schema.names)

    schema = None
    ids, texts, codes = [], [], np.zeros((0, SAMPLES), np.uint8)
    for batch in batches:
        for piece in chunks(batch):
            ids += piece.column(0).to_pylist()
            more = [t or "" for t in piece.column(1).to_pylist()]
            texts += more
            codes = np.concatenate([codes, _sampled(more)])
            done = _compared(ids, texts, codes)
            if schema is None:
                extra = [("part", pa.int32()), ("place", pa.string()), ("text", pa.string())]
                schema = pa.schema([*done.schema, *[pa.field(*x) for x in extra]])
                yield end("first", ids[0], texts[0])
            empty = [pa.nulls(done.num_rows, kind) for _, kind in extra]
            yield pa.RecordBatch.from_arrays([*done.columns, *empty], schema=schema)
            ids, texts, codes = ids[-1:], texts[-1:], codes[-1:]
    if schema is not None:
        yield end("last", ids[0], texts[0])


def _over_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            texts = [row["text"], row["following"]]
            yield _compared([row["doc_id"]], texts, _sampled(texts))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited ones: the columns of RESULT.

    The edited text has its last quarter replaced by the beginning of the next
    document's, by ascending doc_id; after the last comes the first, and a
    single document follows itself.  Missing ids come first, and rows with one
    id are ordered by their texts' hashes.  A null text is empty.  Texts
    without words are alike, and unlike all others.  Repeated rows each return
    a row; other columns of `docs` play no part.

    Texts are sorted into ranges once; only each range's first and last text
    meet the neighbouring range.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    in_order = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    found = stored(in_order.mapInArrow(_along, f"{RESULT}, part int, place string, text string"), "fingerprints")
    # One row for each end of a range.
    ends = found.filter("place is not null")
    ranges = ends.groupBy("part").agg(F.count(F.lit(1)).alias("ends"))
    up = Window.orderBy("part")
    after = F.coalesce(F.lead("part").over(up), F.first("part").over(up)).alias("after")
    seams = (
        ends.filter("place = 'last'")
        .join(ranges.select("part", after), "part")
        .join(ends.filter("place = 'first'").select(F.col("part").alias("after"), F.col("text").alias("following")), "after")
    )
    rest = seams.select("doc_id", "text", "following").mapInArrow(_over_seams, RESULT)
    return found.filter("place is null").select(*rest.columns).unionByName(rest)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprints of every document."""
    return fingerprint_documents(table(spark, root, "documents"))
