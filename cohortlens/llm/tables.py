"""Corpus tables and stored intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources import storage


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def col(name: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def among_smallest(draw: Column, share: Column) -> Column:
    """True for about ``share`` of all rows: those whose 64-bit hash ``draw`` is smallest.

    Who wants the few rows with the smallest hashes can leave most others out
    where they lie, so that only a bounded number meets in one task.
    """
    return draw.cast("double") <= (2 * share - 1) * F.lit(2.0 ** 63)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the files, so they neither repeat the work nor lose it
    with an executor.
    """
    path = storage.run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
