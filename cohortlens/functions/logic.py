"""Three-valued predicates and conditionals.

Spark's ``otherwise`` catches a NULL test and would give the else branch; the
helpers here keep a NULL test NULL, as nested conditionals in statistical
scripts do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def if_else(test: Column, yes, no) -> Column:
    """``yes`` when the test is true, ``no`` when false, NULL when the test is NULL."""
    yes_c = yes if isinstance(yes, Column) else F.lit(yes)
    no_c = no if isinstance(no, Column) else F.lit(no)
    return F.when(test, yes_c).when(~test, no_c)


def is_member(x: Column | str, values: Column | Sequence) -> Column:
    """Membership in a list or an array column; false for NULL ``x``."""
    if isinstance(values, Column):
        return F.coalesce(F.array_contains(values, _col(x)), F.lit(False))
    return F.coalesce(_col(x).isin(list(values)), F.lit(False))


def not_member(x: Column | str, values: Column | Sequence) -> Column:
    """Negated membership, true for NULL ``x``."""
    return ~is_member(x, values)


def not_marker(x: Column | str, marker: str = ".") -> Column:
    """True for a real value: not NULL and not the missing-value marker."""
    c = _col(x)
    return c.isNotNull() & (c != marker)
