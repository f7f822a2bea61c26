"""Stored tables as folders of Parquet files that loads append to.

A warehouse has a root folder holding one folder per table. It may start
from seed tables (for example an existing export of ``games`` and
``prize_tiers``); reading a table returns the seed rows plus every row
appended under the root. Nothing is ever rewritten in place: appends add
files, and jobs that change rows write a new table folder. A job that changes
games together with their tiers writes both anew and then moves one pointer,
the newest row of ``_generations``; until then readers see the old tables.
Only one job may write to a warehouse at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise import schemas
from tierwise.sources.tables import read_path


GENERATIONS = "_generations"
#: Tables that are replaced together.
REPLACED = ("games", "prize_tiers")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.seed_dir = seed_dir

    def _generation(self) -> tuple[int, str]:
        """The number and folder of the tables in use; (0, "") until they are first replaced."""
        try:
            rows = self.spark.read.schema("number int, folder string").parquet(os.path.join(self.root, GENERATIONS))
        except AnalysisException:
            return 0, ""
        newest = rows.orderBy("number", ascending=False).first()
        return tuple(newest) if newest else (0, "")

    def path(self, name: str) -> str:
        folder = self._generation()[1] if name in REPLACED else ""
        return os.path.join(self.root, folder, name)

    def appended(self, name: str) -> DataFrame | None:
        """What was written to table ``name`` under the root; None if nothing was."""
        try:
            if name in schemas.TABLES:
                return read_path(self.spark, self.path(name), name)
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None

    def table(self, name: str) -> DataFrame:
        """Seed rows, if any and not replaced since, plus everything appended under the root."""
        parts = []
        if self.seed_dir is not None and not (name in REPLACED and self._generation()[0]):
            seed = os.path.join(self.seed_dir, f"{name}.parquet")
            try:
                parts.append(read_path(self.spark, seed, name))
            except AnalysisException:
                pass
        appended = self.appended(name)
        if appended is not None:
            parts.append(appended)
        if not parts:
            return self.spark.createDataFrame([], schemas.TABLES[name])
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def replace(self, games: DataFrame, prize_tiers: DataFrame,
                quarantine: dict[str, DataFrame] | None = None) -> None:
        """Put these rows in place of all stored games and tiers, both at once or not at all.

        ``quarantine`` has the rows taken out of each table; :meth:`quarantined` returns them once the
        replacement is complete.
        """
        number = self._generation()[0] + 1
        folder = f"tables-{number}-{uuid.uuid4().hex}"
        for name, df in (quarantine or {}).items():
            df.withColumn("folder", F.lit(folder)).write.mode("append").parquet(self.path(f"quarantined_{name}"))
        for name, df in zip(REPLACED, (games, prize_tiers)):
            df.select(schemas.TABLES[name].names).write.parquet(os.path.join(self.root, folder, name))
        pointer = self.spark.createDataFrame([(number, folder)], "number int, folder string").coalesce(1)
        pointer.write.mode("append").parquet(os.path.join(self.root, GENERATIONS))

    def quarantined(self, name: str) -> DataFrame | None:
        """All rows that completed replacements took out of table ``name``; None if none ever were."""
        rows, done = self.appended(f"quarantined_{name}"), self.appended(GENERATIONS)
        if rows is None or done is None:
            return None
        return rows.join(done, "folder", "left_semi").drop("folder")

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows as new files of table ``name`` (one Spark job, one commit)."""
        cols = [f.name for f in schemas.TABLES[name].fields] if name in schemas.TABLES else df.columns
        df.select(cols).write.mode("append").parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a job-owned table (staging, results) and return it read back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))
