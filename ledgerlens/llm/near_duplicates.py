"""Near-duplicate documents by DartMinHash signatures.

A document is the set of its runs of five words.  For every run, darts are
thrown by hashing into unit cells of (weight, rank); each dart has a
coordinate of the signature and a rank, and the earliest dart of each
coordinate is kept.  Two documents agree in a coordinate with the probability
of their weighted Jaccard similarity, and the work depends on the size of the
document plus that of the signature, not on their product.

Signatures are cut into bands.  Documents that agree in a whole band form a
bucket.  A bucket is sorted by the bands that follow, so that the documents most
alike stand together, and each is compared with the next.  One global sort
spreads even the largest bucket over many tasks, and most similar documents are
joined by this alone.  Where a bucket still holds several classes, the documents
outside its largest class are compared with all others of the bucket, in blocks
of bounded size.  So any two similar documents that share a bucket end in one
class.  Each comparison is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.tables import Keys, join_groups, only_ids, partitions, stored, table
from ledgerlens.llm.words import Words, chunks, mix, run_hashes, split_words

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 4
# So many of the following bands sort a bucket, by two bytes each.
AFTER = 8
PLACE_BYTES = 8 + 2 * AFTER
# Most documents, or thousands of runs of words, on each side of a block of comparisons.
BLOCK = 1000
# Cells of the table of documents and runs that a block fills at a time.
CELLS = 4_000_000
EMPTY = np.uint64(2**64 - 1)
# Chance that a unit cell has at most 0, 1, 2... darts: the Poisson distribution with mean 1.
DARTS = np.cumsum([np.exp(-1.0) / f for f in np.cumprod([1, 1, 2, 3, 4, 5, 6, 7, 8, 9])])


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, hash) of all runs of `size` words; a shorter document is one run."""
    hashes, left = words.hashes(), words.left()
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    start = np.concatenate([np.flatnonzero(left >= size), words.first[short]])
    end = np.concatenate([start[: len(start) - len(short)] + size, words.first[short + 1]])
    doc = np.searchsorted(words.first, start, "right") - 1
    value = run_hashes(hashes, start, end)
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[new], value[new]


def dart_signatures(
    doc: np.ndarray, element: np.ndarray, documents: int, size: int, weight: np.ndarray | None = None
) -> np.ndarray:
    """A row of `size` values per document; EMPTY throughout for one without elements.

    `weight` holds the whole-numbered weight of each element, 1 by default.
    """
    if weight is not None:
        layer = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
        doc, element = np.repeat(doc, weight), mix(np.repeat(element, weight) + layer.astype(np.uint64))
    signature = np.full(documents * size, EMPTY)
    total = np.bincount(doc, minlength=documents)
    done = np.zeros(documents, np.int64)
    # Enough ranks for all coordinates of nearly every document; the rest go on.
    upto = np.ceil(size * (np.log(size) + 3) / np.maximum(total, 1)).astype(np.int64)
    while len(doc):
        cells = (upto - done)[doc]
        cell = np.repeat(done[doc], cells) + np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        at = np.repeat(doc, cells)
        seed = mix(np.repeat(element, cells) ^ (cell.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
        darts = np.searchsorted(DARTS, (seed >> np.uint64(11)) / 2.0**53)
        number = np.arange(darts.sum()) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(np.repeat(seed, darts) + (number + 1).astype(np.uint64))
        slot = np.repeat(at, darts) * size + (dart >> np.uint64(44)).astype(np.int64) % size
        rank = np.repeat(cell, darts).astype(np.uint64) << np.uint64(44) | dart & np.uint64(2**44 - 1)
        np.minimum.at(signature, slot, rank)
        missing = (signature.reshape(documents, size) == EMPTY).any(axis=1)
        more = missing[doc]
        doc, element = doc[more], element[more]
        done, upto = upto, upto * 2
    return signature.reshape(documents, size)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, whole, sum, bands): two hashes that only copies share, and a hash per band."""
    for batch in batches:
        for part in chunks(batch):
            words = split_words(part.column(1))
            doc, element = shingles(words)
            signature = dart_signatures(doc, element, part.num_rows, BANDS * ROWS)
            bands = np.full((part.num_rows, BANDS), np.uint64(0x9E3779B97F4A7C15)) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                bands = mix(bands ^ signature[:, i::ROWS])
            filled = np.diff(words.first) > 0
            total = np.zeros(part.num_rows, np.uint64)
            np.add.at(total, doc, mix(element))
            offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).cast(pa.int64()),
                    pa.array(run_hashes(words.hashes(), words.first[:-1], words.first[1:]).view(np.int64)),
                    pa.array(total.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[filled].ravel().view(np.int64))),
                ],
                ["doc_id", "whole", "sum", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, runs, load): the sorted short hashes of the document's runs of words, and its share of a block."""
    for batch in batches:
        for part in chunks(batch):
            doc, element = shingles(split_words(part.column(1)))
            short = (element >> np.uint64(32)).astype(np.uint32)
            edges = np.searchsorted(doc, np.arange(part.num_rows + 1))
            runs = [np.unique(short[a:b]).tobytes() for a, b in zip(edges, edges[1:], strict=False)]
            load = 1 + np.diff(edges) / 1000
            yield pa.RecordBatch.from_arrays(
                [part.column(0).cast(pa.int64()), pa.array(runs, pa.binary()), pa.array(load)], ["doc_id", "runs", "load"]
            )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, near) from the runs of both documents."""
    for batch in batches:
        near = []
        for one, other in zip(batch.column(2), batch.column(3), strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (one, other))
            both = len(np.intersect1d(x, y, assume_unique=True))
            near.append(both >= SIMILARITY * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near, pa.bool_())], ["a", "b", "near"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(place, doc_id), one row per band: the band's hash, then a part of the hashes of the bands after it."""
    for batch in batches:
        bands = batch.column(1).flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, BANDS)
        place = np.empty((batch.num_rows, BANDS, 4 + AFTER), np.uint16)
        place[:, :, :4] = bands.view(np.uint16).reshape(batch.num_rows, BANDS, 4)
        for i in range(AFTER):
            place[:, :, 4 + i] = np.roll(bands, -1 - i, axis=1) >> np.uint64(48)
        rows = batch.num_rows * BANDS
        ends = pa.array(np.arange(rows + 1, dtype=np.int32) * PLACE_BYTES)
        yield pa.RecordBatch.from_arrays(
            [
                pa.Array.from_buffers(pa.binary(), rows, [None, ends.buffers()[1], pa.py_buffer(place.tobytes())]),
                pa.array(np.repeat(batch.column(0).to_numpy(), BANDS)),
            ],
            ["place", "doc_id"],
        )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, band) next to each other in a bucket; and the partition's first and last row, with their part."""

    def made(a: np.ndarray, b: np.ndarray | None, band: np.ndarray, last: bool) -> pa.RecordBatch:
        part = TaskContext.get().partitionId() if b is None else None
        return pa.RecordBatch.from_arrays(
            [
                pa.array(a),
                pa.nulls(len(a), pa.int64()) if b is None else pa.array(b),
                pa.array(band),
                pa.array([part] * len(a), pa.int32()),
                pa.array([last] * len(a), pa.bool_()),
            ],
            ["a", "b", "band", "part", "last"],
        )

    doc, band = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        place = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(batch.num_rows, -1)
        if not len(doc):
            yield made(batch.column(1).to_numpy()[:1], None, place[:1, 0], False)
        doc = np.concatenate([doc[-1:], batch.column(1).to_numpy()])
        band = np.concatenate([band[-1:], place[:, 0]])
        same = band[1:] == band[:-1]
        yield made(doc[1:][same], doc[:-1][same], band[1:][same], False)
    yield made(doc[-1:], None, band[-1:], True)


def _side_by_side(signed: DataFrame) -> DataFrame:
    """(band, a, b) of documents that stand next to each other in the bucket of that band's hash."""
    places = stored(signed.mapInArrow(_places, "place binary, doc_id long"), "places")
    in_order = places.repartitionByRange(partitions(signed.sparkSession), "place", "doc_id")
    in_order = in_order.sortWithinPartitions("place", "doc_id")
    found = stored(in_order.mapInArrow(_neighbours, "a long, b long, band long, part int, last boolean"), "neighbours")
    # Buckets go on from one partition to the next: two rows of each partition are enough to see where.
    along = Window.orderBy("part", "last")
    borders = found.filter("part is not null").select(
        "band", "a", F.lag("a").over(along).alias("b"), (F.col("band") == F.lag("band").over(along)).alias("same")
    )
    pairs = found.filter("part is null").select("band", "a", "b")
    return pairs.unionByName(borders.filter("same").select("band", "a", "b")).filter("a != b")


def _similar_across(block: pa.Table) -> pa.Table:
    """(a, b): links that connect the similar documents of a block, of which one at least is `asking`.

    The sizes of all intersections come from one product of tables that tell
    which document has which run; runs that only one document has are left out.
    """
    ids, row = np.unique(block["doc_id"].to_numpy(), return_index=True)
    asking = np.flatnonzero(np.isin(ids, block["doc_id"].to_numpy()[block["asking"].to_numpy()]))
    group = block["class_id"].to_numpy()[row]
    sets = [np.frombuffer(v.as_buffer(), np.uint32) for v in block["runs"].take(pa.array(row))]
    size = np.array([len(x) for x in sets])
    _, run, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    doc = np.repeat(np.arange(len(ids)), size)
    shared = times > 1
    column = np.cumsum(shared) - 1
    doc, run = doc[shared[run]], column[run[shared[run]]]
    order = np.argsort(run, kind="stable")
    doc, run = doc[order], run[order]
    both = np.zeros((len(asking), len(ids)), np.int64)
    width = max(1, CELLS // len(ids))
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(run, [start, start + width])
        has = np.zeros((len(ids), min(width, int(shared.sum()) - start)), np.float32)
        has[doc[a:b], run[a:b] - start] = 1
        both += (has[asking] @ has.T).astype(np.int64)
    near = both >= SIMILARITY * (size[asking][:, None] + size - both)
    one, other = np.nonzero(near & (group[asking][:, None] != group))
    one = asking[one]
    # Every document takes the smallest label around it, until those linked have the same.
    label, before = np.arange(len(ids)), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, one, before[other])
        np.minimum.at(label, other, before[one])
        label = label[label]
    linked = label != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[label[linked]]})


def _links_across(beside: DataFrame, runs: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) between similar documents of one bucket that are in different classes so far.

    `beside` has (band, a, b), `runs` (doc_id, runs, load), and `classes` (a, b)
    the smallest id b of the class of a.
    """
    named = runs.select("doc_id", "load").join(classes.toDF("doc_id", "class_id"), "doc_id", "left")
    named = named.withColumn("class_id", F.coalesce("class_id", "doc_id"))
    members = beside.select("band", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    members = stored(members.join(named, "doc_id"), "members")
    by_class = members.groupBy("band", "class_id").agg(F.count(F.lit(1)).alias("n"), F.sum("load").alias("load"))
    buckets = by_class.groupBy("band").agg(
        F.sum("n").alias("group_size"),
        F.count(F.lit(1)).alias("classes"),
        F.max(F.struct("load", "class_id")).alias("largest"),
        F.sum("load").alias("all"),
    )
    # The two documents of a smaller bucket stood next to each other.
    still_open = buckets.filter("classes > 1 and group_size > 2").select(
        "band",
        "group_size",
        F.col("largest.class_id").alias("largest"),
        F.ceil((F.col("all") - F.col("largest.load")) / BLOCK).cast("int").alias("rows"),
        F.ceil(F.col("all") / BLOCK).cast("int").alias("columns"),
    )
    members = join_groups(members, stored(still_open, "open"), ["band"], members.count())
    salt = F.xxhash64("doc_id", "band")
    own_row, own_column = F.pmod(salt, "rows").cast("int"), F.pmod(salt, "columns").cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = members.filter("class_id != largest").select(
        "band", own_row.alias("row"), every("columns").alias("column"), "doc_id", "class_id", F.lit(True).alias("asking")
    )
    asked = members.select(
        "band", every("rows").alias("row"), own_column.alias("column"), "doc_id", "class_id", F.lit(False).alias("asking")
    )
    blocks = asking.unionByName(asked).join(runs.select("doc_id", "runs"), "doc_id")
    return blocks.groupBy("band", "row", "column").applyInArrow(_similar_across, "a long, b long")


def _links(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar documents that share a bucket; `signed` has (doc_id, bands)."""
    beside = stored(_side_by_side(signed), "beside")
    pairs = stored(beside.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = only_ids(docs.select("doc_id", "text"), stored(paired, "paired"))
    runs = stored(texts.mapInArrow(_sets, "doc_id long, runs binary, load double").dropDuplicates(["doc_id"]), "runs")
    sets = runs.select("doc_id", "runs")
    both = pairs.join(sets.toDF("a", "runs_a"), "a").join(sets.toDF("b", "runs_b"), "b")
    judged = both.select("a", "b", "runs_a", "runs_b").mapInArrow(_compared, "a long, b long, near boolean")
    classes = components(judged.filter("near").select("a", "b"))
    return classes.unionByName(_links_across(beside, runs, classes))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document of `docs` (doc_id, text): doc_id and class_id.

    The class is the smallest doc_id among the documents connected by pairs of
    similarity 0.8 or more.  Equal word sequences are always in one class,
    however short.  A document without words, or a null text, is in a class of
    its own.  Rows that repeat a doc_id and its text are one document; each
    returns a row.  Documents without an id, or with one that another text has
    too, count as the smallest (see `Keys`).
    """
    keys = Keys(docs)
    return keys.shown(_classes(keys.docs), "doc_id", "class_id").select("doc_id", "class_id")


def _classes(docs: DataFrame) -> DataFrame:
    """The classes of near duplicates, as (doc_id, class_id), of documents that each have an id of their own."""
    signed = stored(
        docs.mapInArrow(_signed, "doc_id long, whole long, sum long, bands array<long>"), "signatures"
    )
    filled = signed.filter(F.size("bands") > 0)
    copies = filled.groupBy("whole", "sum").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size"))
    same = join_groups(filled, stored(copies, "copies"), ["whole", "sum"], filled.count())
    same = stored(same.select("doc_id", "first_id", F.when(F.col("doc_id") == F.col("first_id"), F.col("bands")).alias("bands")), "same")
    signed_once = same.filter("bands is not null").select("doc_id", "bands").dropDuplicates(["doc_id"])
    near = components(
        _links(docs, signed_once).unionByName(same.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    )
    classes = near.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id"))
    return signed.select("doc_id").join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with the smallest doc_id of their class, with all their columns.

    Of rows that repeat both doc_id and text one stays.  Documents without
    words, nulls among them, are no copies of each other.
    """
    keys = Keys(docs, rows=True)
    kept = _classes(keys.docs.select("doc_id", "text")).filter("doc_id = class_id").select("doc_id")
    once = keys.docs.select("doc_id", "row").join(kept, "doc_id", "left_semi")
    once = once.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")))
    return once.filter("copy = 1").select("row.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document, and whether it is the one to keep."""
    keys = Keys(table(spark, root, "documents"))
    classes = _classes(keys.docs).withColumn("kept", F.col("doc_id") == F.col("class_id"))
    return keys.shown(classes, "doc_id", "class_id").select("doc_id", "class_id", "kept")
