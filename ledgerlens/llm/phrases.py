"""Phrases whose words occur together more often than by chance.

Phrases are counted in streams: the words first, then phrases made of pairs of
frequent words that are frequent themselves.  The stream of all frequent
phrases is read in two orders.  In prefix order, the phrases that
begin alike stand together, so one pass sees the count of each beginning and
of each longer phrase with one more word at the end.  In suffix order, a pass
sees the count of each ending and of each phrase with one more word in front.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import join_groups, partitions, stored, table
from ledgerlens.llm.words import chunks, mix, run_hashes, text_bytes

MOST_WORDS = 5
LEAST_COUNT = 100
CONTAINED_PERCENT = 100
TOP = 2000
# The filter of frequent phrases has this many bits at any size of the corpus.
# It only spares work: phrases that pass it by chance are counted and dropped.
FILTER_LOG2 = 26

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANK = _BREAK.copy()
_BLANK[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240911).integers(1, 2**63, 256).astype(np.uint64)

COUNTS = "lang string, phrase string, a long"


class _Pieces:
    """The words of some texts, lower-cased, and how many follow each within its piece."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column(0))
        data = _LOWER[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        word = ~_BLANK[data]
        start, end = word.copy(), word.copy()
        start[1:] &= ~word[:-1] | begins[1:-1]
        end[:-1] &= ~word[1:] | begins[1:-1]
        self.start, self.end = np.flatnonzero(start), np.flatnonzero(end) + 1
        text = np.searchsorted(offsets, self.start, "right") - 1
        # A piece ends where a text or a break lies between two words.
        breaks = np.cumsum(_BREAK[data])[self.start] if len(data) else np.zeros(0, np.int64)
        new = np.ones(len(self.start), bool)
        new[1:] = (breaks[1:] != breaks[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        self.left = np.repeat(np.r_[first[1:], len(new)], np.diff(np.r_[first, len(new)])) - np.arange(len(new))
        self.langs = batch.column(1).fill_null("und").dictionary_encode()
        self.lang = self.langs.indices.to_numpy()[text]
        inside = np.zeros(len(data) + 1, np.int64)
        np.cumsum(word, out=inside[1:])
        packed = pa.py_buffer(data[word])
        spans = pa.py_buffer(np.append(inside[self.start], inside[-1]))
        self.text = pa.LargeStringArray.from_buffers(len(self.start), spans, packed)
        self.hashes = run_hashes(_BYTE_VALUES[data], self.start, self.end)
        tongue = np.array([int(h) for h in _text_hashes(self.langs.dictionary)], np.uint64)
        self.hashes = mix(self.hashes ^ tongue[self.lang]) if len(self.lang) else self.hashes


def _text_hashes(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    return run_hashes(_BYTE_VALUES[data], offsets[:-1], offsets[1:])


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Two places in the filter for each hash."""
    return np.stack([hashes >> np.uint64(64 - FILTER_LOG2), hashes & np.uint64((1 << FILTER_LOG2) - 1)]).astype(np.int64)


def _pass(places: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return ((bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=0)


def _phrase_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of `size` words that begin at each word but the last ones."""
    at = np.arange(max(len(hashes) - size + 1, 0))
    return run_hashes(hashes, at, at + size)


def _frequent_at(pieces: _Pieces, size: int, bitmap: np.ndarray) -> np.ndarray:
    """Whether a frequent phrase of `size` words begins at each word; also true for a few others."""
    out = np.zeros(len(pieces.start), bool)
    hashes = _phrase_hashes(pieces.hashes, size)
    out[: len(hashes)] = _pass(_bits(hashes), bitmap)
    return out


def _counted_pairs(batch: pa.RecordBatch, bitmap: np.ndarray) -> pa.RecordBatch:
    """Hashes of all pairs of frequent words in a part of the documents, with their counts there."""
    pieces = _Pieces(batch)
    frequent = _frequent_at(pieces, 1, bitmap)
    pair = np.flatnonzero((pieces.left[:-1] > 1) & frequent[:-1] & frequent[1:])
    hashes, count = np.unique(run_hashes(pieces.hashes, pair, pair + 2), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(count)], ["hash", "a"])


def _counted(batch: pa.RecordBatch, sizes: range, bitmap: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Each different phrase of the given sizes in a part of the documents, with its count there.

    With a filter of frequent phrases of the smallest size, only phrases made
    of these are counted.
    """
    pieces = _Pieces(batch)
    n = len(pieces.start)
    if not n:
        return
    names = pieces.text.dictionary_encode()
    # Equal phrases have equal numbers: one word more turns two numbers into a new one.
    number = names.indices.to_numpy().astype(np.int64) * len(pieces.langs.dictionary) + pieces.lang
    part = sizes[0]
    frequent = np.ones(n, bool) if bitmap is None else _frequent_at(pieces, part, bitmap)
    where = np.arange(n)
    numbers = number
    for size in range(1, sizes[-1] + 1):
        if size > 1:
            keep = pieces.left[where] >= size
            if size > part:
                keep[keep] &= frequent[where[keep] + size - part]
            where = where[keep]
            numbers = numbers[keep] * (number.max() + 1) + number[where + size - 1]
        if size == part:
            where, numbers = where[frequent[where]], numbers[frequent[where]]
        different, first, again, count = np.unique(numbers, return_index=True, return_inverse=True, return_counts=True)
        numbers = again.reshape(-1)
        if size not in sizes or not len(different):
            continue
        found = where[first]
        words = [pieces.text.take(pa.array(found + i)) for i in range(size)]
        phrases = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())).cast(pa.string())
        langs = pieces.langs.dictionary.take(pa.array(pieces.lang[found]))
        yield pa.RecordBatch.from_arrays([langs, phrases, pa.array(count)], ["lang", "phrase", "a"])


def _count(docs: DataFrame, sizes: range, bitmap: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, a) of the phrases of the given sizes, their words joined by one space."""
    held = docs.sparkSession.sparkContext.broadcast(bitmap)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                yield from _counted(part, sizes, held.value)

    return docs.mapInArrow(task, COUNTS).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _hashes(words: DataFrame) -> DataFrame:
    """The hash that each word of a language has in its documents."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = mix(_text_hashes(batch.column(1)) ^ _text_hashes(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array(_phrase_hashes(words, 1).view(np.int64))], ["hash"])

    return words.select("lang", "phrase").mapInArrow(task, "hash long")


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """A bitmap that phrases with the given hashes pass."""
    places = F.array(F.shiftrightunsigned("hash", 64 - FILTER_LOG2), F.col("hash").bitwiseAND((1 << FILTER_LOG2) - 1))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    spread = hashes.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("at"))
    # At most 2**(FILTER_LOG2 - 6) rows.
    rows = spread.agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_LOG2 - 6), np.int64)
    bitmap[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return bitmap.view(np.uint8)


def _frequent(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The counts of all words; those of all phrases of 2 to `longest` words with a >= least; each language's n.

    Most pairs are rare, so they are first counted by their hashes, which are
    shorter.  Pairs whose hash is frequent, and longer phrases made of these,
    are then counted by their words.
    """
    words = stored(_count(docs, range(1, 2)), "word_counts")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = F.col("a") >= least
    words = words.filter(frequent)
    held = docs.sparkSession.sparkContext.broadcast(_filter_of(_hashes(words)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                yield _counted_pairs(part, held.value)

    pairs = docs.mapInArrow(task, "hash long, a long").groupBy("hash").agg(F.sum("a").alias("a")).filter(frequent)
    found = _count(docs, range(2, longest + 1), _filter_of(pairs.select("hash"))).filter(frequent)
    return words, stored(found, "phrase_counts"), totals


def _in_order(phrases: DataFrame, words: Column, side: str, longest: int) -> DataFrame:
    """Read the stream of phrases sorted by `words`, where phrases that begin alike stand together.

    Adds `side`, the counts of the phrase's first 2, 3, ... words in that
    order, and `side`_more, the largest count of a phrase with one word more.
    """
    keys = [f"{side}{i}" for i in range(longest)]
    found = phrases.withColumns({k: F.get(words, F.lit(i)) for i, k in enumerate(keys)})
    for i in range(2, longest):
        alike = Window.partitionBy("lang", *keys[:i])
        # The first two words deal out the stream; the windows after that stay within it.
        found = found.withColumns(
            {
                f"{side}_own{i}": F.max(F.when(F.col("size") == i, F.col("a"))).over(alike),
                f"{side}_more{i}": F.max(F.when(F.col("size") == i + 1, F.col("a"))).over(alike),
            }
        )
    own = [F.col(f"{side}_own{i}") for i in range(2, longest)]
    more = [F.when(F.col("size") == i, F.col(f"{side}_more{i}")) for i in range(2, longest)]
    return found.select(
        *phrases.columns,
        F.array(*own).cast("array<long>").alias(side),
        F.coalesce(*more, F.lit(0)).cast("long").alias(f"{side}_more"),
    )


def _with_word(phrases: DataFrame, word: Column, words: DataFrame, name: str, total: int) -> DataFrame:
    """Add the count of one word of each phrase; a word can stand in very many of them."""
    rows = phrases.withColumn("word", word)
    groups = rows.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("group_size"))
    counts = words.select("lang", F.col("phrase").alias("word"), F.col("a").alias(name))
    return join_groups(rows, groups.join(counts, ["lang", "word"]), ["lang", "word"], total).drop("word", "group_size")


def score(a: Column, left: Column, right: Column, n: Column) -> Column:
    """floor(1000 * a * n / (left * right)), exact for counts of up to 17 digits."""
    a, left, right, n = (x.cast("decimal(17,0)") for x in (a, left, right, n))
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, left * right)


def collocations(
    docs: DataFrame,
    least: int = LEAST_COUNT,
    longest: int = MOST_WORDS,
    contained_percent: int = CONTAINED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """Each language's strongest phrases of 2 to `longest` words: lang, rank, phrase, a, l, r, n, score.

    Words are runs without blanks, with A-Z made lower-case; phrases end at
    punctuation and line ends.  a counts a phrase, n all words of the language.
    A phrase is cut in two where that gives the lowest score, a * n over the
    counts l and r of its parts; the score is given in thousandths.  Phrases
    that occur fewer than `least` times are left out, and so are those of which
    `contained_percent` of the occurrences stand within one longer phrase.
    Higher scores come first, then higher counts, then phrases by their bytes.

    A null text is empty and a null language is 'und'.  Repeated rows count
    again.  Other columns of `docs` play no part.
    """
    words, phrases, totals = _frequent(docs.select("text", "lang"), least, longest)
    split = F.split("phrase", " ")
    phrases = phrases.withColumn("size", F.size(split))
    total = phrases.count()
    phrases = _in_order(phrases, split, "head", longest)
    phrases = stored(_in_order(phrases, F.reverse(split), "tail", longest), "phrase_parts")
    phrases = phrases.filter(100 * F.greatest("head_more", "tail_more") < contained_percent * F.col("a"))
    phrases = _with_word(phrases, F.element_at(split, 1), words, "first", total)
    phrases = _with_word(phrases, F.element_at(split, -1), words, "last", total).join(totals, "lang")

    def cut(k: Column) -> Column:
        rest = F.col("size") - k
        left = F.when(k == 1, F.col("first")).otherwise(F.get("head", k - 2))
        right = F.when(rest == 1, F.col("last")).otherwise(F.get("tail", rest - 2))
        return F.struct(score(F.col("a"), left, right, F.col("n")).alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    lowest = F.array_min(F.transform(F.sequence(F.lit(1), F.col("size") - 1), cut))
    scored = phrases.select("lang", "phrase", "a", "n", lowest.alias("cut")).select("lang", "phrase", "a", "n", "cut.*")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's phrases are first ranked in parts, so that no task has to sort them all.
    part = F.pmod(F.xxhash64("phrase"), F.lit(partitions(docs.sparkSession)))
    few = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
    ranked = few.filter(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    return ranked.filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return collocations(table(spark, root, "documents"))
