"""What changed between two versions of an extract, so that only that needs to be taken in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEW, CHANGED, VANISHED = "new", "changed", "vanished"


def extract_changes(earlier: DataFrame, later: DataFrame, keys: Sequence[str], ignored: Sequence[str] = ()) -> DataFrame:
    """One row per distinct row that the versions hold in different numbers of copies.

    Columns: those of the extracts but for the ignored ones, ``copies`` (later less
    earlier, never 0) and ``change``: ``new`` if the earlier version has no row with
    these keys, ``vanished`` if the later one has none, else ``changed``.  Nulls are
    equal to each other.

    All rows with the same keys meet in one task, so each row is shuffled once.
    They are sorted before: like rows lie together and take half the space.
    """
    columns = [c for c in later.columns if c not in ignored]
    both = earlier.select(*columns, F.lit(-1).alias("side")).unionByName(later.select(*columns, F.lit(1).alias("side")))
    alike = both.sortWithinPartitions(F.xxhash64(*([c for c in columns if c not in keys] or columns)))
    # A sum of doubles, exact here: Spark drops the sort before a sum of whole numbers.
    counted = alike.repartition(*keys).groupBy(*columns).agg(
        F.sum(F.col("side").cast("double")).cast("long").alias("copies"),
        F.min("side").alias("first side"), F.max("side").alias("last side"))
    same_keys = Window.partitionBy(*keys)
    change = F.when(F.min("first side").over(same_keys) == 1, NEW).when(
        F.max("last side").over(same_keys) == -1, VANISHED).otherwise(CHANGED)
    return counted.withColumn("change", change).where("copies != 0").select(*columns, "copies", "change")
