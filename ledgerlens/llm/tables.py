"""Reading the input tables and keeping intermediate results on the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.storage import new_run_folder

NO_ID = -(2**63)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = f"{new_run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_id(column: str = "doc_id") -> Column:
    """An id that can be joined on: a missing id becomes the smallest long."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def shown_id(column: str = "doc_id") -> Column:
    """The id as it was given: undoes `row_id`."""
    return F.when(F.col(column) != F.lit(NO_ID), F.col(column))


# Ids given to documents without one, and to those that share theirs with another text.
WITHOUT_ID = (NO_ID, 2**62)
SHARED_ID = (-(2**62), 2**61)


class Keys:
    """An id of its own for every different document (doc_id, text), and the way back.

    Documents without an id, or with one that another text has too, get ids
    from their texts' hashes.  These are smaller than all others, so such
    documents count as the first ones.  `docs` gets the columns doc_id, text
    and, if wanted, `row` with all columns as they were.
    """

    def __init__(self, docs: DataFrame, rows: bool = False):
        def hashed(first: int, size: int) -> Column:
            return F.xxhash64(F.coalesce("text", F.lit("")), "doc_id").bitwiseAND(size - 1) + F.lit(first)

        row = [F.struct(*docs.columns).alias("row")] if rows else []
        columns = ["text", *["row"] * rows]
        docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *row)
        own, shared = F.coalesce("doc_id", hashed(*WITHOUT_ID)), hashed(*SHARED_ID)
        digest = F.xxhash64(F.coalesce("text", F.lit("")))
        texts = docs.filter("doc_id is not null").groupBy("doc_id").agg(F.min(digest).alias("a"), F.max(digest).alias("b"))
        ids = stored(texts.filter("a != b").select("doc_id"), "shared_ids")
        self.names = None
        self.docs = docs.select(own.alias("doc_id"), *columns)
        if not ids.isEmpty():
            marked = docs.join(ids.withColumn("shared", F.lit(True)), "doc_id", "left")
            self.docs = marked.select(F.when(F.col("shared"), shared).otherwise(own).alias("doc_id"), *columns)
            self.names = stored(docs.join(ids, "doc_id", "left_semi").select(shared.alias("key"), "doc_id").distinct(), "names")

    def shown(self, rows: DataFrame, *columns: str) -> DataFrame:
        """The rows with the documents' given ids in place of their own ones."""
        for c in columns:
            given = F.when(F.col(c) >= sum(WITHOUT_ID), F.col(c))
            if self.names is None:
                rows = rows.withColumn(c, given)
            else:
                names = self.names.select(F.col("key").alias(c), F.col("doc_id").alias("__given"))
                rows = rows.join(names, c, "left").withColumn(c, F.coalesce("__given", given)).drop("__given")
        return rows


def partitions(spark: SparkSession) -> int:
    """The number of shuffle partitions, which users set in proportion to their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


FILTER_WORDS = 2**18


def only_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is in `ids`, most others being dropped before the shuffle.

    A bitmap of the hashed ids, of FILTER_WORDS longs at most, is broadcast.  It
    lets every wanted row pass and, while the ids are fewer than its bits, few
    others; the join after it is exact at any size.
    """
    place = F.xxhash64("doc_id")
    word, bit = F.pmod(place, F.lit(FILTER_WORDS)), F.expr("shiftleft(1L, cast(shiftrightunsigned(place, 58) as int))")
    bits = ids.withColumn("place", place).groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    marked = rows.select("*", place.alias("place")).select("*", word.alias("at"), bit.alias("bit"))
    found = marked.join(F.broadcast(bits), F.expr("at = word and (bits & bit) != 0"), "left_semi")
    return found.select(*rows.columns).join(ids, "doc_id", "left_semi")


HEAVY_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Attach to each row its group's columns, without gathering a large group in one task.

    `groups` has one row per key, with the number of its rows in group_size,
    and `total` is the number of rows in all.  Fewer than HEAVY_SHARE groups
    can hold more than 1/HEAVY_SHARE of the rows each, so these few are
    broadcast; the others are joined by a shuffle.
    """
    heavy = F.col("group_size") * HEAVY_SHARE > F.lit(total)
    few = groups.filter(heavy)
    light = rows.join(F.broadcast(few.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(few), keys).unionByName(light.join(groups.filter(~heavy), keys))
