"""Exact deduplication against a persistent index of text digests.

The index is a table of (digest, keep_id), bucketed and sorted by digest, that
outlives a run.  New documents are reduced to digests, a sort-merge anti-join
finds those the index lacks, and these are appended.  Texts never move: only
ids and digests are shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import NO_ID, join_groups, partitions, row_id, shown_id, stored, table
from ledgerlens.plans.storage import new_run_folder
from ledgerlens.sources.files import file_names, write_text

BLANKS = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with every run of blanks made one space; a null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " "), 256)


class DigestIndex:
    """A table of known digests at `path`, clustered into buckets sorted by digest.

    The number of buckets is fixed when the index is made and written beside
    it, so that it can be opened with any settings and from any catalog.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = path
        folder, own = path.rsplit("/", 1)
        if f"{own}.buckets" not in file_names(spark, folder):
            write_text(spark, f"{path}.buckets", f"{buckets or partitions(spark)}\n")
        self.buckets = int(spark.read.text(f"{path}.buckets").first()[0])
        self.name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, digests: DataFrame) -> None:
        (
            digests.select("text_sha256", "keep_id")
            .repartition(self.buckets, "text_sha256")
            .write.mode("append")
            .format("parquet")
            .bucketBy(self.buckets, "text_sha256")
            .sortBy("text_sha256")
            .option("path", self.path)
            .saveAsTable(self.name)
        )
        self.spark.catalog.refreshTable(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256; the index learns the new texts.

    Of equal texts the smallest doc_id stays, unless the index already knows
    the text: then the earlier document stays and all others go.  The earlier
    document itself, met again, stays too, so a batch can be repeated.  A null
    text is empty.  Of rows that repeat both id and text one stays.  A missing
    doc_id sorts before all others.  group_size counts the rows of `docs`.
    """
    rows = docs.select(row_id().alias("doc_id"), text_digest(F.col("text")).alias("text_sha256"))
    rows = stored(rows.groupBy("text_sha256", "doc_id").agg(F.count(F.lit(1)).alias("copies")), "digests")
    groups = rows.groupBy("text_sha256").agg(
        F.min("doc_id").alias("first_id"), F.sum("copies").alias("group_size")
    )
    groups = stored(groups, "digest_groups")
    new = groups.join(index.read().select("text_sha256").hint("merge"), "text_sha256", "left_anti")
    new = stored(new.select("text_sha256", F.col("first_id").alias("keep_id")), "new_digests")
    groups = groups.join(index.read().hint("merge"), "text_sha256", "left").select(
        "text_sha256",
        "group_size",
        F.coalesce("keep_id", "first_id").alias("keep_id"),
    )
    groups = stored(groups, "judged_groups")
    index.append(new)
    total = rows.agg(F.sum("copies")).first()[0] or 0
    return (
        join_groups(rows, groups, ["text_sha256"], total)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(
            shown_id().alias("doc_id"),
            shown_id("keep_id").alias("keep_id"),
            "group_size",
            ((F.col("doc_id") == F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def keep_first_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = deduplicate(docs, index).filter("kept").select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("__id"), F.col("text_sha256").alias("__digest")
    )
    rows = docs.withColumns({"__id": row_id(), "__digest": text_digest(F.col("text"))})
    same = Window.partitionBy("__id", "__digest").orderBy("__id")
    once = rows.join(kept, ["__id", "__digest"], "left_semi").withColumn("__copy", F.row_number().over(same))
    return once.filter("__copy = 1").select(*docs.columns)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents, judged against a new, empty index."""
    index = DigestIndex(spark, f"{new_run_folder(spark, 'digest_index')}/index")
    return deduplicate(table(spark, root, "documents"), index)
