"""Column expressions for chi-square tests and report formatting.

Spark SQL has no chi-square distribution, error function or log-gamma, so the
upper tail comes from ``regularizedGammaQ`` of Apache Commons Math, which ships
with Spark, called through ``try_reflect``.  The call is evaluated per row and
falls outside whole-stage code generation, so apply it to aggregated test rows,
never to raw input rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA_CLASS = "org.apache.commons.math3.special.Gamma"

# Star marks for a p-value, tested in this order: below 0.001, 0.01 and 0.05.
STAR_THRESHOLDS = ((0.001, "***"), (0.01, "**"), (0.05, "*"))

# Decimals kept when a p-value is reported.
P_VALUE_DIGITS = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def chi2_upper_tail(statistic: Column | str, dof: Column | str | int) -> Column:
    """P(X > statistic) for X chi-square with ``dof`` degrees of freedom.

    Equals Q(dof / 2, statistic / 2), the regularized upper incomplete gamma
    function; 1 at a statistic of 0.  NULL when the statistic is NULL or
    negative, or when dof is NULL or not positive.
    """
    x = _col(statistic).cast("double")
    k = (F.lit(dof) if isinstance(dof, int) else _col(dof)).cast("double")
    q = F.call_function(
        "try_reflect", F.lit(_GAMMA_CLASS), F.lit("regularizedGammaQ"), k / 2.0, x / 2.0
    ).cast("double")
    return F.when(x.isNotNull() & (x >= 0) & k.isNotNull() & (k > 0), q)


def round_half_even(x: Column | str, digits: int = P_VALUE_DIGITS) -> Column:
    """Round to ``digits`` decimals, exact ties going to the even digit."""
    return F.bround(_col(x), digits)


def significance_stars(p_value: Column | str) -> Column:
    """``***``, ``**``, ``*`` or empty text from a (rounded) p-value; NULL stays NULL."""
    p = _col(p_value)
    out = None
    for threshold, mark in STAR_THRESHOLDS:
        out = F.when(p < threshold, mark) if out is None else out.when(p < threshold, mark)
    return out.when(p.isNotNull(), F.lit(""))


def percent_label(part: Column | str, whole: Column | str) -> Column:
    """Truncated percentage as text: 2 of 3 gives "66 %"; NULL when whole is 0.

    The multiplication comes first and the division is exact integer
    division, so 29 of 100 gives 29 rather than a floating-point 28.
    """
    a, b = _col(part).cast("long"), _col(whole).cast("long")
    scaled = a * 100
    quotient = ((scaled - scaled % b) / b).cast("long")
    return F.when(b > 0, F.concat(quotient.cast("string"), F.lit(" %")))


def two_cell_chi_square(o1: Column, e1: Column, o2: Column, e2: Column) -> Column:
    """Sum of (O - E)^2 / E over two cells, no continuity correction.

    NULL when either expected count is 0 or NULL.
    """
    return F.try_divide(F.pow(o1 - e1, 2), e1) + F.try_divide(F.pow(o2 - e2, 2), e2)
