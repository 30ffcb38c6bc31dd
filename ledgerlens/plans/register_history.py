"""The versioned register: a stored table of lines with validity dates, kept by merging snapshots into it.

Each merge writes the table anew beside the old one, then adds a small file
that lists the merged dates.  The last such file names the table that counts,
so a merge that was stopped changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import SNAPSHOT
from ledgerlens.operators.changes import merge_snapshot, register_versions
from ledgerlens.sources.files import file_names, write_text


class RegisterHistory:
    """The table under `folder`, as of its last merge."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        merges = sorted(n for n in file_names(spark, f"{self.folder}/merges") if n[0] != "_" and n.endswith(".csv"))
        self.number, self.table, self.dates = 0, None, set()
        if merges:
            self.number = int(merges[-1].removesuffix(".csv"))
            rows = spark.read.schema("merged date, table string").csv(f"{self.folder}/merges/{merges[-1]}").collect()
            self.table, self.dates = rows[0]["table"], {r["merged"] for r in rows}

    def read(self) -> DataFrame:
        """The versions of all lines; an error before the first merge."""
        return self.spark.read.parquet(f"{self.folder}/tables/{self.table}")

    def merge(self, contributions: DataFrame) -> None:
        """Merge the snapshots of `contributions` that aren't merged yet, whatever their order.

        A first merge takes all snapshots at once; later ones take them one by one.
        """
        # One row for each snapshot date.
        found = {r[0] for r in contributions.select(SNAPSHOT).distinct().collect()}
        if not self.dates:
            self._publish(register_versions(contributions), found)
            return
        for day in sorted(found - self.dates):
            rows = contributions.filter(F.col(SNAPSHOT) == F.lit(day))
            self._publish(merge_snapshot(self.read(), rows, day, self.dates), self.dates | {day})

    def _publish(self, versions: DataFrame, dates: set[dt.date]) -> None:
        table = uuid.uuid4().hex
        versions.write.parquet(f"{self.folder}/tables/{table}")
        if dates:
            lines = "".join(f"{day},{table}\n" for day in sorted(dates))
            write_text(self.spark, f"{self.folder}/merges/{self.number + 1:08d}.csv", lines)
            self.number += 1
        self.table, self.dates = table, dates
