"""Small shared steps: reading text tables, staging results, bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.session import read_table, scratch_path, ship_package


def text_table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """The table ``name``; also makes this package importable by Python workers."""
    ship_package(spark)
    return read_table(spark, data_dir, name)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Cuts the lineage with files that every executor can read, so a lost
    executor costs only its own running tasks.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hashed_share(df: DataFrame, key: str, rows: int, total: int) -> DataFrame:
    """About ``rows`` of the ``total`` rows, chosen by a hash of ``key`` (the same ones every time)."""
    if total <= rows:
        return df
    cut = int(rows / total * 2**20)
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(2**20)) < cut)
