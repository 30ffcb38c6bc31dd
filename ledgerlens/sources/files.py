"""Folders of delimited text on any file system that Spark can reach.

Files are listed by name without reading them, read by the names in their own
header lines, and written under exact names.
"""

from __future__ import annotations

import csv
import re
import unicodedata
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING = "path string, modified_at timestamp"
ORIGIN = "source_path string, source_file string, landed_at timestamp, line_order struct<a:long,b:long>"


def folder_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The files directly in a folder, a missing one being empty: (path, modified_at).

    Paths are the folder as given, a slash and the file name.  Files whose name
    begins with '.' or '_' are not listed.
    """
    folder = folder.rstrip("/")
    if not _system(spark, folder).exists(_path(spark, folder)):
        return spark.createDataFrame([], LISTING)
    files = spark.read.format("binaryFile").load(folder)
    name = F.regexp_extract("path", r"([^/]*)\z", 1)
    return files.select(F.concat(F.lit(f"{folder}/"), name).alias("path"), F.col("modificationTime").alias("modified_at"))


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _system(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of everything in a folder; none if it doesn't exist."""
    system = _system(spark, folder)
    if not system.exists(_path(spark, folder)):
        return []
    return [status.getPath().getName() for status in system.listStatus(_path(spark, folder))]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that appears whole; one of this name must not exist yet."""
    folder, name = path.rsplit("/", 1)
    system, part = _system(spark, path), _path(spark, f"{folder}/_{spark._jvm.java.util.UUID.randomUUID()}-{name}")
    out = system.create(part, False)
    out.write(text.encode())
    out.close()
    if system.exists(_path(spark, path)) or not system.rename(part, _path(spark, path)):
        raise FileExistsError(path)


def charset(spark: SparkSession, encoding: str) -> str:
    """The encoding, after Spark is told to accept it.

    Spark reads a few encodings only, unless its Java charsets are turned on
    for the session; Windows-1252 needs them.
    """
    if encoding.upper() not in ("UTF-8", "US-ASCII", "ISO-8859-1", "UTF-16"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return encoding


def column_name(header: str) -> str:
    """A header as a plain name: no accents or apostrophes, lower case, '_' between words."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", header) if not unicodedata.combining(c))
    return re.sub(r"[^0-9a-z]+", "_", re.sub(r"['’]", "", plain).lower()).strip("_")


def _header(spark: SparkSession, path: str, sep: str, encoding: str) -> list[str]:
    """The cells of a file's first line."""
    java = spark._jvm.java.io
    stream = _system(spark, path).open(_path(spark, path))
    try:
        line = java.BufferedReader(java.InputStreamReader(stream, encoding)).readLine()
    finally:
        stream.close()
    return next(csv.reader([(line or "").lstrip("\ufeff")], delimiter=sep), [])


@dataclass
class NamedColumns:
    """Lines of several files under one set of columns, and what some of the files lack."""

    rows: DataFrame
    missing: dict[str, list[str]] = field(default_factory=dict)


def read_named_columns(
    spark: SparkSession,
    paths: list[str],
    columns: list[str],
    optional: tuple[str, ...] = (),
    sep: str = ";",
    encoding: str = "UTF-8",
) -> NamedColumns:
    """Read delimited files by the names in their header lines, whatever the order of their columns.

    All values are strings; nothing is trimmed, and empty text and 'NA' are
    null.  Other columns of the files are left out.  A file without one of the
    columns gives no rows and is named in `missing`, unless the column is
    `optional`, which makes it null.  The rows also carry the line's file as
    source_path and source_file, the file's time as landed_at, and line_order,
    which sorts the lines of a file as they stand in it.

    Only first lines are read beforehand, one for each file.  All files are
    then scanned at once, however many different headers they have.
    """
    encoding = charset(spark, encoding)
    places, missing, width = [], {}, 1
    for path in paths:
        cells = _header(spark, path, sep, encoding)
        names = [column_name(c) for c in cells]
        lacking = [c for c in columns if c not in names and c not in optional]
        if lacking:
            missing[path] = lacking
            continue
        at = [names.index(c) if c in names else -1 for c in columns]
        width = max(width, len(cells))
        address = _system(spark, path).makeQualified(_path(spark, path)).toUri().toString()
        places.append((address.replace("///", "/").replace("//", "/"), at, [cells[i] if i >= 0 else None for i in at]))
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    found = [p for p in paths if p not in missing]
    if not found:
        kinds = ", ".join(f"{c} string" for c in columns)
        return NamedColumns(spark.createDataFrame([], f"{kinds}, {ORIGIN}"), missing)
    text = spark.read.schema(schema).options(sep=sep, encoding=encoding, header=False, escape='"').csv(found)
    # The slashes after a scheme are written in several ways.
    address = reduce(lambda path, slashes: F.replace(path, F.lit(slashes), F.lit("/")), ("///", "//"), F.col("_metadata.file_path"))
    lines = text.select(
        F.array(*schema.names).alias("cells"),
        address.alias("source_path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.struct(F.col("_metadata.file_block_start").alias("a"), F.monotonically_increasing_id().alias("b")).alias("line_order"),
    )
    # One row for each file.
    where = F.broadcast(spark.createDataFrame(places, "source_path string, at array<int>, names array<string>"))
    # A place of -1 gives null.
    cells = [F.get("cells", F.get("at", F.lit(i))) for i in range(len(columns))]
    header = reduce(lambda a, b: a & b, [cell.eqNullSafe(F.get("names", F.lit(i))) for i, cell in enumerate(cells)])
    named = lines.join(where, "source_path").filter(~header)
    values = [F.when(~cell.isin("", "NA"), cell).alias(name) for cell, name in zip(cells, columns, strict=True)]
    return NamedColumns(named.select(*values, "source_path", "source_file", "landed_at", "line_order"), missing)


def write_named_files(
    df: DataFrame, name: str, folder: str, order: list[str], hidden: tuple[str, ...] = (), sep: str = ","
) -> list[str]:
    """Write a table as delimited files in `folder`, one for each value of its column `name`.

    That column gives the file's exact name and isn't written; rows are sorted
    by `order`, `hidden` columns aren't written either, and nulls are written NA.  The folder must not hold files of
    these names yet.  Returns the names.  One task writes each file.
    """
    spark = df.sparkSession
    stage = f"{folder}/_{df.sparkSession._jvm.java.util.UUID.randomUUID()}"
    rows = df.repartition(F.col(name)).sortWithinPartitions(name, *order)
    rows.drop(*hidden).write.partitionBy(name).options(
        header=True, sep=sep, nullValue="NA", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(stage)
    system = _system(spark, folder)
    names = []
    for status in system.globStatus(_path(spark, f"{stage}/*/part-*")) or []:
        part = status.getPath()
        target = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName(
            part.getParent().getName().split("=", 1)[1]
        )
        names.append(target)
        if not system.rename(part, _path(spark, f"{folder}/{target}")):
            raise OSError(f"cannot write {folder}/{target}")
    system.delete(_path(spark, stage), True)
    return names
