"""Table operations of the study: filters, null-safe joins, levels and fills.

Where an operation is one built-in call (``select``, ``withColumns``,
``withColumnsRenamed``) callers use the DataFrame API directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.logic import not_marker


def drop_marker(df: DataFrame, column: str, marker: str = ".") -> DataFrame:
    """Rows whose ``column`` is a real value: NULL and the marker are dropped."""
    return df.where(not_marker(column, marker))


def left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, keeping one copy of each key.

    Each matching right row gives one output row, so duplicate right keys
    multiply left rows.  Spark plans ``<=>`` keys as ordinary equi-join keys,
    so the join still shuffles or broadcasts by key.
    """
    renamed = {k: f"__right_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    return left.join(r, cond, how).drop(*renamed.values())


def join_with_suffixes(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join on ``keys``; other columns that both sides have get the side's suffix."""
    clashing = (set(left.columns) & set(right.columns)) - set(keys)
    left, right = (side.withColumnsRenamed({c: c + suffix for c in clashing})
                   for side, suffix in zip((left, right), suffixes))
    return left_join_null_safe(left, right, keys, how)


def fill_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Zero-fill NULL counts in ``columns`` only; labels stay NULL."""
    return df.fillna(0, subset=list(columns))


def level_of(x: Column | str, levels: Column) -> Column:
    """``x`` when it is exactly one of the declared ``levels``, else NULL.

    With NULL ``levels`` (no declared domain) the value is kept as is.
    """
    c = F.col(x) if isinstance(x, str) else x
    return F.when(levels.isNull(), c).when(F.array_contains(levels, c), c)


def level_position(x: Column | str, levels: Column) -> Column:
    """1-based index of ``x`` in ``levels``, NULL when absent or NULL."""
    c = F.col(x) if isinstance(x, str) else x
    pos = F.array_position(levels, c).cast("int")
    return F.when(pos > 0, pos)
