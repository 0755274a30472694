"""Two-way contingency tables and Pearson's test of independence, per group.

A table is a long DataFrame ``(by..., row_level, col_level, observed)``.
Counting pairs is a partial aggregation, so a skewed level costs one row per
map task.  The test statistic needs only the non-zero cells and the margins:

    chi2 = sum over non-zero cells of (O - E)^2 / E  +  sum over zero cells of E
         = sum over non-zero cells of (O - E)^2 / E  +  (n - sum over non-zero cells of E)

and for a 2x2 table every cell has the same |O - E|, so the continuity
correction also follows from one cell and the margins.  The completed grid,
with its zero cells, is built only where it is the requested output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.stats import chi2_upper_tail
from cohortlens.operators.groups import rank_levels

ROW, COL, OBS = "row_level", "col_level", "observed"

# Expected counts below this make the chi-square approximation doubtful.
LOW_EXPECTED = 5.0
# Residual bands of an association display: beyond +-2 and +-4.
RESIDUAL_BANDS = (4.0, 2.0)
# Row levels kept by ``head_levels``.
HEAD_ROWS = 6


def cells(df: DataFrame, a: str, b: str, by: Sequence[str], weight: str | None = None) -> DataFrame:
    """Non-zero cells of the ``a`` by ``b`` table within each ``by`` group.

    Rows with a NULL on either side are left out.  Text compares exactly.
    """
    by = list(by)
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    return (
        df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(*by, F.col(a).alias(ROW), F.col(b).alias(COL))
        .agg(measure.cast("long").alias(OBS))
    )


def transpose(table: DataFrame) -> DataFrame:
    """Swap the axes of a long table; transposing twice gives it back."""
    others = [c for c in table.columns if c not in (ROW, COL)]
    return table.select(F.col(COL).alias(ROW), F.col(ROW).alias(COL), *others).select(
        *[c for c in table.columns]
    )


def complete(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the zero cells: every row level present times every column level present.

    The result has one row per pair of levels within each ``by`` group; that
    grid is the requested output, so its size is the product of level counts.
    """
    by = list(by)
    rows = table.select(*by, ROW).distinct()
    cols = table.select(*by, COL).distinct()
    grid = rows.join(cols, by, "inner")
    return grid.join(table, by + [ROW, COL], "left").withColumn(
        OBS, F.coalesce(F.col(OBS), F.lit(0)).cast("long")
    )


def head_levels(table: DataFrame, by: Sequence[str], n: int = HEAD_ROWS) -> DataFrame:
    """Cells of the first ``n`` row levels (binary text order) of each group."""
    by = list(by)
    ranked = rank_levels(table.select(*by, ROW).distinct(), by, ROW, "__rank")
    kept = ranked.where(F.col("__rank") <= n).drop("__rank")
    return table.join(kept, by + [ROW], "left_semi")


def with_expected(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add margins and expected counts E = row total * column total / n."""
    by = list(by)
    row_tot = table.groupBy(*by, ROW).agg(F.sum(OBS).alias("row_total"))
    col_tot = table.groupBy(*by, COL).agg(F.sum(OBS).alias("col_total"))
    n_tot = table.groupBy(*by).agg(F.sum(OBS).alias("n"))
    return (
        table.join(row_tot, by + [ROW])
        .join(col_tot, by + [COL])
        .join(n_tot, by)
        .withColumn("expected", F.try_divide(F.col("row_total").cast("double") * F.col("col_total"), F.col("n")))
    )


def with_residuals(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add expected counts, Pearson residuals (O - E) / sqrt(E) and their band."""
    t = with_expected(table, by)
    resid = F.try_divide(F.col(OBS) - F.col("expected"), F.sqrt("expected"))
    hi, lo = RESIDUAL_BANDS
    band = (
        F.when(resid > hi, "+4").when(resid > lo, "+2").when(resid < -hi, "-4")
        .when(resid < -lo, "-2").otherwise("0")
    )
    return t.withColumn("residual", resid).withColumn("band", band)


def independence_test(table: DataFrame, by: Sequence[str], correct: bool = True) -> DataFrame:
    """Pearson chi-square test of independence per ``by`` group.

    ``table`` holds non-zero cells (zero cells may be present too).  Returns
    n, row_levels, col_levels, chi_square, dof, p_value and low_expected (any
    expected count below 5, zero cells included).  With ``correct``, 2x2
    tables get the continuity correction min(0.5, |O - E|).  dof 0 gives a
    NULL p-value.
    """
    by = list(by)
    t = table.where(F.col(OBS) > 0)
    # Each margin is computed once; n is the sum of the row margins.
    row_tot = t.groupBy(*by, ROW).agg(F.sum(OBS).alias("row_total"))
    col_tot = t.groupBy(*by, COL).agg(F.sum(OBS).alias("col_total"))
    row_stats = row_tot.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("row_levels"),
        F.min("row_total").alias("min_row"),
        F.sum(1.0 / F.col("row_total")).alias("inv_rows"),
        F.sum("row_total").cast("long").alias("n"),
    )
    col_stats = col_tot.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("col_levels"),
        F.min("col_total").alias("min_col"),
        F.sum(1.0 / F.col("col_total")).alias("inv_cols"),
    )
    e = (
        t.join(row_tot, by + [ROW])
        .join(col_tot, by + [COL])
        .join(row_stats.select(*by, "n"), by)
        .withColumn("expected", F.try_divide(F.col("row_total").cast("double") * F.col("col_total"), F.col("n")))
    )
    dev = F.col(OBS) - F.col("expected")
    cell_stats = e.groupBy(*by).agg(
        F.sum(F.pow(dev, 2) / F.col("expected")).alias("nonzero_part"),
        F.sum("expected").alias("nonzero_expected"),
        F.max(F.abs(dev)).alias("abs_dev"),
    )
    s = cell_stats.join(row_stats, by).join(col_stats, by)
    n = F.col("n").cast("double")
    plain = F.col("nonzero_part") + (n - F.col("nonzero_expected"))
    is_2x2 = (F.col("row_levels") == 2) & (F.col("col_levels") == 2)
    yates = F.least(F.lit(0.5), F.col("abs_dev"))
    corrected = F.pow(F.col("abs_dev") - yates, 2) * n * F.col("inv_rows") * F.col("inv_cols")
    stat: Column = F.when(is_2x2, corrected).otherwise(plain) if correct else plain
    dof = ((F.col("row_levels") - 1) * (F.col("col_levels") - 1)).cast("int")
    return (
        s.withColumn("chi_square", F.greatest(stat, F.lit(0.0)))
        .withColumn("dof", dof)
        .withColumn("p_value", F.when(F.col("dof") > 0, chi2_upper_tail("chi_square", "dof")))
        .withColumn("low_expected", (F.col("min_row").cast("double") * F.col("min_col") / n) < LOW_EXPECTED)
        .select(*by, "n", "row_levels", "col_levels", "chi_square", "dof", "p_value",
                "low_expected")
    )


def relative_sizes(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each cell's count relative to the largest cell of its group."""
    by = list(by)
    largest = table.groupBy(*by).agg(F.max(OBS).alias("__largest"))
    return (
        table.join(largest, by)
        .withColumn("relative_size", F.try_divide(F.col(OBS).cast("double"), F.col("__largest")))
        .drop("__largest")
    )
