"""Per-group selections and shares, written to survive a hot key.

A single key (a placeholder id, a popular session) may hold a large share of
all rows.  These operators therefore reduce each group with aggregates that
Spark combines map-side before the shuffle, and bring rows back with
equi-joins that adaptive execution can split, rather than windowing raw rows
over the whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.relational import left_join_null_safe

def rows_at_group_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """All rows tied at their group's maximum ``value``, repeats kept; NULL keys are a group.

    A group with any NULL ``value`` contributes nothing, as a maximum over a
    column with a missing value is itself missing.
    """
    keys = list(keys)
    tops = (
        df.groupBy(*keys)
        .agg(
            F.max(value).alias(value),
            (F.count(F.lit(1)) == F.count(value)).alias("__complete"),
        )
        .where("__complete")
        .drop("__complete")
    )
    return left_join_null_safe(df, tops, keys + [value], "left_semi")


def row_at_group_min(
    df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """One row per group taken at the smallest non-NULL ``order`` value.

    NULL ``order`` values are skipped and a group with none gives no row.  Of
    several rows tied at the minimum, any one may be returned.  ``min_by`` is
    combined map-side, so a hot group never lands whole in one task.
    """
    keys = list(keys)
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order))
    return (
        df.where(F.col(order).isNotNull())
        .groupBy(*keys)
        .agg(F.min(order).alias(order), picked.alias("__row"))
        .select(*keys, order, *[F.col(f"__row.{c}").alias(c) for c in columns if c != order])
    )


def count_by(df: DataFrame, keys: Sequence[str], weight: str | None = None, name: str = "n"):
    """Rows per combination of ``keys`` (NULL is a group); a weight column counts that many."""
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.cast("long").alias(name))


def with_share(df: DataFrame, by: Sequence[str], count: str, total: str = "total",
               share: str = "share") -> DataFrame:
    """Add each row's fraction of its ``by`` group's summed ``count``.

    Meant for aggregated rows (a handful per group); the totals are summed by
    key and joined back.
    """
    by = list(by)
    totals = df.groupBy(*by).agg(F.sum(count).cast("long").alias(total))
    return df.join(totals, by, "left").withColumn(share, F.col(count) / F.col(total))


def rank_levels(levels: DataFrame, by: Sequence[str], level: str, name: str = "rank") -> DataFrame:
    """Dense rank of distinct ``level`` values within ``by`` in binary text order.

    Input is one row per level (aggregated), so a window per group is small.
    """
    w = Window.partitionBy(*by).orderBy(F.col(level).asc_nulls_last())
    return levels.withColumn(name, F.dense_rank().over(w))
