"""Identifying the language of a text from hashed subwords.

Each run of 3 or 4 bytes of the lower-cased text is a subword and has an
embedding in a hashed table.  The average over the whole text goes through a
linear softmax.  Both layers are trained by stochastic gradient descent on a
bounded, balanced sample of labelled documents.  The scores are calibrated on
a part of the sample held back from training, which also sets the score under
which a prediction is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import table
from ledgerlens.llm.words import chunks, text_bytes

LENGTHS = (3, 4)
BUCKETS = 1 << 16
WIDTH = 16
SAMPLE_PER_LANGUAGE = 600
EPOCHS = 6
RATE = 20.0
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")


def _has_letter(text: str | None) -> bool:
    found = _LETTER.search(text or "")
    # The class also has number signs such as the superscript two, so look on from there.
    return bool(found) and (found[0].isalpha() or any(c.isalpha() for c in text[found.start() :]))


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length, the table row of every subword and where each text's begin.

    A text's last subwords run into the blank that is put after it.
    """
    data, offsets = text_bytes(texts)
    low = (data + (((data >= 65) & (data <= 90)) * np.uint8(32))).astype(np.uint32)
    low = np.concatenate([low, np.full(max(LENGTHS), 32, np.uint32)])
    for n in LENGTHS:
        h = np.zeros(len(data), np.uint32)
        for i in range(n):
            h = (h ^ low[i : i + len(data)]) * np.uint32(0x01000193)
        yield (h ^ (h >> np.uint32(16))) & np.uint32(BUCKETS - 1), offsets


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, rows, shares): each text's subwords with their share of the text."""
    for batch in batches:
        for part in chunks(batch, size=200_000):
            own = [np.concatenate([h[o[i] : o[i + 1]] for h, o in subwords(part.column(0))]) for i in range(part.num_rows)]
            counts = [np.unique(x, return_counts=True) for x in own]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(1),
                    pa.array([r.astype(np.int32) for r, _ in counts], pa.list_(pa.int32())),
                    pa.array([(c / max(c.sum(), 1)).astype(np.float32) for _, c in counts], pa.list_(pa.float32())),
                ],
                ["lang", "rows", "shares"],
            )


@dataclass
class LanguageModel:
    """`weights` has the contribution of each subword to each language's score."""

    languages: list[str]
    weights: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def chances(self, averages: np.ndarray) -> np.ndarray:
        z = averages * self.sharpness
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def averages(self, texts: pa.Array) -> np.ndarray:
        total = np.zeros((len(texts), len(self.languages)))
        for rows, offsets in subwords(texts):
            filled = np.flatnonzero(np.diff(offsets))
            if len(filled):
                for i in range(len(self.languages)):
                    total[filled, i] += np.add.reduceat(self.weights[i][rows], offsets[filled], dtype=np.float64)
        return total / np.maximum(np.diff(offsets) * len(LENGTHS), 1)[:, None]


def _calibrate(model: LanguageModel, averages: np.ndarray, truth: np.ndarray) -> None:
    """Choose the sharpness with the best likelihood on held-back texts, then the least score to accept."""

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return -np.log(model.chances(averages)[np.arange(len(truth)), truth] + 1e-12).mean()

    model.sharpness = min((2.0**i for i in range(-4, 5)), key=loss)
    chances = model.chances(averages)
    right = chances.argmax(axis=1) == truth
    # Half of the lowest score of a text rightly identified: good texts stay, noise between languages goes.
    model.least_score = chances.max(axis=1)[right].min() / 2 if right.any() else 0.0


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, seed: int = 5) -> LanguageModel:
    """Learn from the labelled documents (text, lang) of `docs`.

    About `per_language` documents of each language are used, chosen by a hash
    of the text, so the sample doesn't grow with the table.  Rows without text
    or label teach nothing; without any, every text is of unknown language.
    """
    labelled = docs.select("text", F.col("lang").cast("string").alias("lang")).filter(
        F.col("lang").isNotNull() & (F.length("text") > 0)
    )
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / counts[k]))])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    sample = labelled.filter(chosen).mapInArrow(_features, "lang string, rows array<int>, shares array<float>")
    sample = sample.toArrow()
    if not sample.num_rows:
        sample = labelled.limit(per_language).mapInArrow(_features, "lang string, rows array<int>, shares array<float>").toArrow()
    rows = [x.values.to_numpy() for x in sample["rows"]]
    shares = [x.values.to_numpy() for x in sample["shares"]]
    truth = np.searchsorted(languages, sample["lang"].to_pylist())
    rng = np.random.default_rng(seed)
    order = sorted(range(len(rows)), key=lambda i: (int(truth[i]), len(rows[i]), rows[i].tobytes(), shares[i].tobytes()))
    order = rng.permutation(order)
    held, learn = order[: len(order) // 5], order[len(order) // 5 :]
    inner = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    outer = np.zeros((WIDTH, len(languages)), np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(learn):
            hidden = shares[i] @ inner[rows[i]]
            z = np.exp((z := hidden @ outer) - z.max())
            wrong = z / z.sum()
            wrong[truth[i]] -= 1
            inner[rows[i]] -= rate * shares[i][:, None] * (outer @ wrong)
            outer -= rate * 0.05 * np.outer(hidden, wrong)
    model = LanguageModel(languages, np.ascontiguousarray((inner @ outer).T))
    test = held if len(held) else learn
    _calibrate(model, np.array([model.weights[:, rows[i]] @ shares[i] for i in test]), truth[test])
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of `docs` with lang_pred, score and accepted.

    Whole texts are read.  A text that is null or has no letter is `und` with
    score 0.  A score under the model's least is still given, but not accepted.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                texts = part.column(part.schema.get_field_index("text"))
                known = np.array([_has_letter(x) for x in texts.to_pylist()]) & bool(model.languages)
                names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if known.any():
                    chances = model.chances(model.averages(texts))
                    names[known] = np.array(model.languages, object)[chances.argmax(axis=1)][known]
                    scores[known] = chances.max(axis=1)[known]
                accepted = known & (scores >= model.least_score)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)],
                    [*part.schema.names, "lang_pred", "score", "accepted"],
                )

    schema = docs.schema
    for name, kind in (("lang_pred", "string"), ("score", "double"), ("accepted", "boolean")):
        schema = type(schema)(list(schema)).add(name, kind)
    return docs.mapInArrow(predict, schema)


def held_out_fold(doc_id: Column, folds: int, fold: int = 2) -> Column:
    """Whether the document is kept out of training: by the checksum of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that saw three quarters of them."""
    docs = table(spark, root, "documents")
    held = held_out_fold(F.col("doc_id"), 4)
    model = train(docs.filter(~held))
    return identify(docs.select("doc_id", held.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
