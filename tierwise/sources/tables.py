"""Read landed and stored tables from a folder of Parquet files with fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` cast to the table's fixed schema.

    The projection is a plain select of casts, so Catalyst still prunes
    columns and pushes filters into the Parquet scan.
    """
    schema = schemas.TABLES[name]
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table stored at an explicit path (file or folder) with its fixed schema."""
    schema = schemas.TABLES[name]
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """The named inputs of the jobs, all read from one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
