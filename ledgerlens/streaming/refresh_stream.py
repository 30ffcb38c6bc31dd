"""The refresh as a Structured Streaming job over the landing folder.

Each landed register file version is a file; the stream reads new files in
modification-time order under a declared all-string schema.  Snapshots are
complete restatements, so a streaming aggregate would double count: each
micro-batch is instead handed to the batch operators through `foreachBatch`.
Per date, the first accepted version is processed; a date already done in the
output folder is skipped, which makes a replayed batch harmless.  The only
streaming state is the file checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import RAW_COLUMNS, SNAPSHOT, YEAR
from ledgerlens.functions.parsing import is_four_digit_year, raw_file_date
from ledgerlens.plans.refresh import publish_results
from ledgerlens.plans.results import Results
from ledgerlens.sources.register import RAW_SCHEMA


def first_accepted_versions(batch: DataFrame) -> DataFrame:
    """Per snapshot date of a batch: the earliest version with a four-digit year on some line."""
    versions = batch.groupBy("source_file", "landed_at").agg(
        F.count_if(is_four_digit_year(F.col(YEAR))).alias("__ok")
    )
    named = versions.withColumn(SNAPSHOT, raw_file_date(F.col("source_file")))
    accepted = named.filter(F.col(SNAPSHOT).isNotNull() & (F.col("__ok") > 0))
    return accepted.groupBy(SNAPSHOT).agg(
        F.min_by("source_file", "landed_at").alias("source_file"), F.min("landed_at").alias("landed_at")
    )


def process_batch(spark: SparkSession, batch: DataFrame, ridings: DataFrame, out_dir: str) -> None:
    """Publish the results of the dates first seen, accepted, in this batch, with the histories."""
    results = Results(spark, out_dir)
    stored = results.dates()
    # One row for each snapshot date of the batch.
    found = first_accepted_versions(batch).withColumn("at", F.unix_micros("landed_at")).collect()
    chosen = [r for r in found if r[SNAPSHOT] not in stored]
    if not chosen:
        return
    versions = spark.createDataFrame(
        [(r[SNAPSHOT], r["source_file"], r["at"]) for r in chosen], f"{SNAPSHOT} date, source_file string, at bigint"
    )
    rows = batch.withColumn("at", F.unix_micros("landed_at")).join(F.broadcast(versions), ["source_file", "at"])
    publish_results(results, rows.select(SNAPSHOT, *RAW_COLUMNS), ridings, {r[SNAPSHOT]: r["at"] for r in chosen})


def streaming_refresh(
    spark: SparkSession,
    landing: str,
    ridings: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Consume every file version available under `landing` and keep the results current.

    `landing` is a path or glob of ';'-delimited register files with a header
    line; the file name is the source file and its modification time the
    landing time.  Gzipped files have '.gz' after that name.  Runs with the available-now trigger and returns
    (snapshot_date, kind, rows_written) of every date written so far.
    """
    reader = (
        spark.readStream.schema(RAW_SCHEMA)
        .option("header", True)
        .option("sep", ";")
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(landing).select(
        F.regexp_replace("_metadata.file_name", r"\.gz\z", "").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *RAW_COLUMNS,
    )
    query = (
        rows.writeStream.foreachBatch(lambda batch, _id: process_batch(spark, batch, ridings, out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return Results(spark, out_dir).written()
