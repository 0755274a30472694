"""Per-session retention counts and their chi-square tests against a baseline.

Both the baseline and the report derive from one small aggregate of the
weighted joined snapshot, ``(cohort, academic_year, group_name, outcome) -> n``,
so the joined rows are scanned once.  Tables keyed by cohort alone (baselines)
have at most one row per specification row and are broadcast under the same
size check as the specification.

Each session is tested against a rate that includes its own students; only
``with_adjusted_p`` adjusts for testing many sessions.  A student whose second Fall
lies beyond the end of the extract counts as not retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.stats import (
    chi2_upper_tail,
    percent_label,
    round_half_even,
    significance_stars,
    two_cell_chi_square,
)
from cohortlens.operators.relational import level_position
from cohortlens.plans.cohorts import NOT_RETAINED, RETAINED
from cohortlens.sources.tables import CohortSpec

REPORT_COLUMNS = ["cohort", "group_name", "retained", "not_retained", "total",
                  "percent_retained", "chi_square", "p_value", "significance"]


def outcome_cells(exposure_w: DataFrame) -> DataFrame:
    """Weighted row counts per cohort, academic year, session and outcome."""
    return exposure_w.groupBy("cohort", "academic_year", "group_name", "outcome").agg(
        F.sum("weight").cast("long").alias("n")
    )


def baseline_rates(cells: DataFrame) -> DataFrame:
    """Per cohort, the shares of all joined rows with each outcome.

    Rows with a NULL outcome stay in the denominator.  Each share is picked by
    its label, never computed as one minus the other.
    """
    rows = F.sum("n")
    return cells.groupBy("cohort").agg(
        rows.cast("long").alias("rows"),
        (F.sum(F.when(F.col("outcome") == RETAINED, F.col("n")).otherwise(0)) / rows)
        .alias("p_retained"),
        (F.sum(F.when(F.col("outcome") == NOT_RETAINED, F.col("n")).otherwise(0)) / rows)
        .alias("p_not_retained"),
    )


def report_year_cells(cells: DataFrame, spec: CohortSpec) -> DataFrame:
    """Cells of each cohort's report year; a cohort with levels keeps only listed sessions."""
    s = spec.side("cohort", "report_year", F.col("levels").alias("__levels"))
    return (
        cells.join(s, "cohort")
        .where(F.col("academic_year") == F.col("report_year"))
        .where(F.col("__levels").isNull() | F.array_contains("__levels", F.col("group_name")))
        .drop("report_year", "__levels")
    )


def pivot_outcomes(cells: DataFrame, spec: CohortSpec) -> DataFrame:
    """Wide report-year counts per session: retained, not_retained, unlabelled.

    A count is NULL, not 0, when no row has that outcome.
    """
    yearly = report_year_cells(cells, spec).withColumn(
        "__outcome", F.coalesce(F.col("outcome"), F.lit(""))
    )
    wide = yearly.groupBy("cohort", "group_name").pivot(
        "__outcome", [RETAINED, NOT_RETAINED, ""]
    ).agg(F.sum("n"))
    # Pivot columns follow the declared values, in order.
    named = wide.toDF("cohort", "group_name", "retained", "not_retained", "unlabelled")
    return named.select(
        "cohort", "group_name",
        *[F.col(c).cast("long").alias(c) for c in ("retained", "not_retained", "unlabelled")],
    )


def with_cohort_baseline(cells: DataFrame) -> DataFrame:
    """Add each cohort's baseline shares to its outcome cells.

    ``cells`` are aggregated (a few rows per cohort, year and session), so a
    window per cohort is cheap, and the baseline and the report then come from
    one pass over the cells instead of a self-join.
    """
    w = Window.partitionBy("cohort")
    rows = F.sum("n").over(w)
    return cells.withColumns(
        {
            "p_retained": F.sum(F.when(F.col("outcome") == RETAINED, F.col("n")).otherwise(0))
            .over(w) / rows,
            "p_not_retained": F.sum(
                F.when(F.col("outcome") == NOT_RETAINED, F.col("n")).otherwise(0)
            ).over(w) / rows,
        }
    )


def retention_by_group(cells: DataFrame, spec: CohortSpec, carry: tuple[str, ...] = ()
                       ) -> DataFrame:
    """Report-year retained, not-retained and total rows per session, with the percentage.

    ``carry`` names columns constant within a cohort (such as baseline shares)
    to keep on the result.
    """
    return count_outcomes(report_year_cells(cells, spec), ["cohort", "group_name"], carry)


def count_outcomes(cells: DataFrame, by: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """Retained, not-retained and total of the cells per ``by`` group, with the percentage."""
    counted = cells.groupBy(*by).agg(
        F.sum(F.when(F.col("outcome") == RETAINED, F.col("n")).otherwise(0)).cast("long")
        .alias("retained"),
        F.sum(F.when(F.col("outcome") == NOT_RETAINED, F.col("n")).otherwise(0)).cast("long")
        .alias("not_retained"),
        *[F.max(c).alias(c) for c in carry],
    )
    return counted.withColumn("total", F.col("retained") + F.col("not_retained")).withColumn(
        "percent_retained", percent_label("retained", "total")
    )


def attach_baseline(counts: DataFrame, baseline: DataFrame, spec: CohortSpec,
                    baseline_cohort: int | None = None) -> DataFrame:
    """Add p_retained and p_not_retained: the row's own cohort's, or one fixed cohort's."""
    b = baseline.select("cohort", "p_retained", "p_not_retained")
    if baseline_cohort is None:
        side = F.broadcast(b) if spec.bounded else b
        return counts.join(side, "cohort", "left")
    fixed = b.where(F.col("cohort") == baseline_cohort).withColumnRenamed("cohort", "__base")
    side = F.broadcast(fixed) if spec.bounded else fixed
    return (
        counts.withColumn("__base", F.lit(baseline_cohort))
        .join(side, "__base", "left")
        .drop("__base")
    )


def with_expected(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "expected_retained": F.col("total") * F.col("p_retained"),
            "expected_not_retained": F.col("total") * F.col("p_not_retained"),
        }
    )


def with_tests(expected: DataFrame) -> DataFrame:
    """Add chi_square (two cells, no correction), p_raw, p_value (3 decimals) and stars."""
    chi = two_cell_chi_square(
        F.col("retained"), F.col("expected_retained"),
        F.col("not_retained"), F.col("expected_not_retained"),
    )
    return (
        expected.withColumn("chi_square", chi)
        .withColumn("p_raw", chi2_upper_tail("chi_square", 1))
        .withColumn("p_value", round_half_even("p_raw"))
        .withColumn("significance", significance_stars("p_value"))
    )


def session_report(cells: DataFrame, spec: CohortSpec, baseline_cohort: int | None = None
                   ) -> DataFrame:
    """Per cohort and session: counts, percentage and test against the baseline.

    ``baseline_cohort`` None tests each cohort against its own baseline;
    a cohort code tests every cohort against that cohort's baseline.
    """
    if baseline_cohort is None:
        counts = retention_by_group(with_cohort_baseline(cells), spec,
                                    carry=("p_retained", "p_not_retained"))
    else:
        counts = attach_baseline(retention_by_group(cells, spec), baseline_rates(cells), spec,
                                 baseline_cohort)
    return with_tests(with_expected(counts)).select(*REPORT_COLUMNS)


def with_display_position(report: DataFrame, spec: CohortSpec) -> DataFrame:
    """Add ``position``: declared level order, else binary text order, NULL last.

    Report rows are aggregated (one per cohort and session), so numbering them
    with a window per cohort is cheap.
    """
    s = spec.side("cohort", F.col("levels").alias("__levels"))
    w = Window.partitionBy("cohort").orderBy(
        level_position("group_name", F.col("__levels")).asc_nulls_last(),
        F.col("group_name").asc_nulls_last(),
    )
    return report.join(s, "cohort", "left").withColumn(
        "position", F.row_number().over(w).cast("int")
    ).drop("__levels")


# Column headers of the presented report, in order: session description, retained,
# not retained, total, percentage retained, significance stars.
DISPLAY_HEADERS = ["Orientation Code", "Retained", "Not Retained", "Total", "Percent Retained",
                   "Statistical Significance"]


def presented_report(positioned: DataFrame) -> DataFrame:
    """The report as presented: six display columns renamed by position, in display order.

    ``positioned`` is a report with ``position`` (see ``with_display_position``);
    the statistic and the unrounded p-value are left out, as in the presented table.
    """
    shown = positioned.select("cohort", "position", "group_name", "retained", "not_retained",
                              "total", "percent_retained", "significance")
    return shown.toDF("cohort", "position", *DISPLAY_HEADERS).orderBy("cohort", "position")


def with_adjusted_p(report: DataFrame) -> DataFrame:
    """Add ``p_adjusted`` by Holm's method within each cohort and base the stars on it.

    A cohort has one row per session, so its rows fit in one window.
    """
    p = chi2_upper_tail("chi_square", 1)
    family = Window.partitionBy("cohort").orderBy(F.col("p_raw").asc_nulls_last())
    tests = F.count("p_raw").over(Window.partitionBy("cohort"))
    step = F.least(F.lit(1.0), (tests - F.rank().over(family) + 1) * F.col("p_raw"))
    adjusted = round_half_even(F.max("step").over(family))
    known = F.col("p_raw").isNotNull()
    return (report.withColumn("p_raw", p).withColumn("step", step)
            .withColumn("p_adjusted", F.when(known, adjusted))
            .withColumn("significance", F.when(known, significance_stars("p_adjusted")))
            .drop("p_raw", "step"))
