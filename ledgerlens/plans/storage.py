"""Where jobs write, and how.

Result tables are Parquet, partitioned by their date column and written with
dynamic partition overwrite: writing a date replaces that date's partition and
leaves the others alone, so a retried or repeated write is idempotent.

Scratch and run folders live under the session's checkpoint directory
(`spark.checkpoint.dir`), the shared folder a cluster names for this purpose.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.functions import joins


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; jobs that need scratch space require it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint directory for one run of a job."""
    return f"{checkpoint_root(spark)}/ledgerlens/{name}-{uuid.uuid4().hex}"


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in `df`, never appending to one.

    Rows are rebalanced by the partition column first, so each date is
    written into few files; with adaptive execution a date larger than the
    advisory partition size is split over several tasks instead of one.
    """
    (
        clustered_by(df, partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def clustered_by(df: DataFrame, column: str) -> DataFrame:
    """Rows grouped by `column` for a partitioned write, big groups split, small ones merged."""
    return df.hint("rebalance", column)


def write_table(df: DataFrame, path: str) -> None:
    """Write `df` as one table of files with a bounded number of rows, replacing any previous content."""
    df.write.mode("overwrite").options(maxRecordsPerFile=joins.ROWS_PER_TASK, compression="zstd").parquet(path)


@contextmanager
def each_file_alone(spark: SparkSession) -> Iterator[None]:
    """While this lasts, a task reads no more than one file.

    Spark deals files to tasks by their size, and well compressed ones may hold
    more rows than a task can keep in memory when it sends them to others.
    """
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    # Opening a file counts as much, so no second one fits.
    spark.conf.set(size, spark.conf.get("spark.sql.files.openCostInBytes"))
    try:
        yield
    finally:
        spark.conf.set(size, before)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a written table, or None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def drop_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made with `new_run_folder`, after its last use."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
