"""Exact top-k search by inner product, by selecting on histograms of scores.

Every query is scored against every vector, but no score is kept.  Each pass
counts the scores of all vectors in a histogram per query, which shows the
interval that holds the k-th best; the next pass divides that interval, until
the k-th score itself is known.  A last pass returns the vectors above it and,
of those equal to it, the ones with the smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored, table

SCALE = 1024
BINS_LOG2 = 10
QUERY_BLOCK = 1024
ROWS_AT_ONCE = 2048


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with each component x made floor(scale * x).

    Rows without an id or a vector, or with a component that is null, infinite
    or not a number, are left out.  Of rows that repeat an id one stays.
    """
    real = F.forall(
        "embedding",
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(real)
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(whole).alias("vector"))


def _matrix(vectors: pa.Array, width: int, kind: type) -> np.ndarray:
    """Vectors as rows, short ones filled with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), kind)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class _Block:
    """A bounded block of queries, sent to every task, with the interval each is searching."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int, low: int, bits: int):
        self.ids, self.matrix, self.k = ids, matrix, k
        self.low = np.full(len(ids), low, np.int64)
        self.bits = bits
        self.missing = np.full(len(ids), k, np.int64)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of some vectors and the scores of all queries with them; a query's own row is lowest."""
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = part.column(0).to_numpy()
                rows = _matrix(part.column(1), self.matrix.shape[1], self.matrix.dtype.type)
                scores = (self.matrix @ rows.T).astype(np.int64)
                scores[self.ids[:, None] == ids] = np.iinfo(np.int64).min
                yield ids, scores

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This task's histograms, from the best bin down to the one that completes the missing rows."""
        shift = max(self.bits - BINS_LOG2, 0)
        bins = 1 << (self.bits - shift)
        total = np.zeros((len(self.ids), bins), np.int64)
        for _, scores in self.scores(batches):
            own = scores != np.iinfo(np.int64).min
            bin_of = np.where(own, scores - self.low[:, None], -1) >> shift
            query, column = np.nonzero((bin_of >= 0) & (bin_of < bins))
            flat = query * bins + bin_of[query, column]
            total += np.bincount(flat, minlength=total.size).reshape(total.shape)
        above = np.cumsum(total[:, ::-1], axis=1)[:, ::-1] - total
        query, bin_of = np.nonzero((total > 0) & (above < self.missing[:, None]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(bin_of), pa.array(total[query, bin_of])], ["query", "bin", "n"]
        )

    def narrow(self, vectors: DataFrame) -> None:
        """Find the bin that holds each query's k-th score and search within it from now on."""
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        bins = vectors.mapInArrow(self.count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        above = bins.withColumn("above", F.sum("n").over(down) - F.col("n"))
        missing = F.element_at(F.lit(self.missing.tolist()), (F.col("query") + 1).cast("int"))
        # At most one row per query of this block; a query with fewer than k vectors ends in its lowest bin.
        last = above.filter(F.col("above") < missing).groupBy("query").agg(F.min(F.struct("bin", "above")).alias("at"))
        shift = max(self.bits - BINS_LOG2, 0)
        for row in last.select("query", "at.*").collect():
            self.low[row["query"]] += row["bin"] << shift
            self.missing[row["query"]] -= row["above"]
        self.bits = shift

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors above each query's k-th score, and this task's first ones equal to it by id."""
        tied: list[tuple[np.ndarray, np.ndarray]] = []
        schema = ["query_id", "vec_id", "score"]
        for ids, scores in self.scores(batches):
            query, column = np.nonzero(scores > self.low[:, None])
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.ids[query]), pa.array(ids[column]), pa.array(scores[query, column])], schema
            )
            query, column = np.nonzero(scores == self.low[:, None])
            tied.append((query, ids[column]))
            if sum(len(x) for x, _ in tied) > 1_000_000:
                tied = [self._first(tied)]
        if tied:
            query, ids = self._first(tied)
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.ids[query]), pa.array(ids), pa.array(self.low[query])], schema
            )

    def _first(self, tied: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        query, ids = (np.concatenate(x) for x in zip(*tied, strict=True))
        order = np.lexsort((ids, query))
        query, ids = query[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < self.missing[query]
        return query[keep], ids[keep]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have (vec_id, vector of longs); a row is no answer to the query
    with its own id.  Ties go to the smaller vec_id; a query with fewer than k
    others gets them all.  Shorter vectors count as filled up with zeros.
    Scores must fit 64 bits; larger vectors raise an error.  Queries are taken
    in blocks of QUERY_BLOCK, so memory depends on neither table's size.
    """
    spark = vectors.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    width, norm = vectors.agg(F.max(F.size("vector")), F.max(squares)).first()
    out = "query_id long, vec_id long, score long"
    if width is None:
        found = spark.createDataFrame([], out)
    else:
        # No inner product exceeds the largest square of a norm.
        bits = int(norm + 1).bit_length() + 1
        if bits > 62:
            raise ValueError("the vectors are too large for 64-bit scores")
        kind = np.float64 if bits < 53 else np.int64
        queries = stored(queries.select("vec_id", "vector"), "queries")
        found = None
        last = None
        while True:
            block = queries if last is None else queries.filter(F.col("vec_id") > last)
            rows = block.orderBy("vec_id").limit(QUERY_BLOCK).toArrow().combine_chunks()
            if not rows.num_rows:
                break
            ids = rows.column(0).to_numpy()
            last = int(ids[-1])
            matrix = _matrix(rows.column(1).combine_chunks(), width, kind)
            search = _Block(ids, matrix, k, -(1 << (bits - 1)), bits)
            while search.bits:
                search.narrow(vectors)
            part = stored(vectors.mapInArrow(search.best, out), "nearest")
            found = part if found is None else found.unionByName(part)
        found = spark.createDataFrame([], out) if found is None else found
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = stored(whole_vectors(table(spark, root, "embeddings")), "vectors")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
