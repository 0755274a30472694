"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet input
tables and returns a lazy DataFrame (jobs that write tables return the
written rows read back).  They are thin compositions of the operators in
``cohortlens.plans`` and ``cohortlens.operators``; the docstring of each says
what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import terms as T
from cohortlens.functions.logic import if_else
from cohortlens.operators import contingency as CT
from cohortlens.operators import groups as G
from cohortlens.operators import relational as R
from cohortlens.plans import cohorts as C
from cohortlens.plans import reports as RP
from cohortlens.sources.storage import cut_lineage
from cohortlens.sources.tables import (COHORT_SPEC, HISTORY, ROSTER, CohortSpec, load_inputs, load_spec,
                                       read_table)

# The cohort whose declared levels and baseline the single-cohort views use.
FIRST_COHORT = 1149

HISTORY_COLUMNS = ["student_id", "cohort", "admit_type", "admit_term", "term", "term_name",
                   "quarters", "major_desc", "extracted_at"]
ROSTER_COLUMNS = ["student_id", "cohort", "admit_term", "admit_type", "group_name",
                  "group_code", "dta_flag", "session_date"]


def _plan(spark: SparkSession, data_dir: str):
    inputs = load_inputs(spark, data_dir)
    return inputs, C.build(inputs.history, inputs.spec)


def _exposure_w(spark, data_dir, apply_levels=True):
    inputs, plan = _plan(spark, data_dir)
    return inputs, plan.exposure_w(inputs.roster, inputs.spec, apply_levels)


def _cells(spark, data_dir):
    """Outcome cells per cohort, year, session and outcome, computed once.

    The cells are small and feed several branches (baseline, counts, margins),
    so they are checkpointed rather than recomputed from the history per branch.
    """
    inputs, exp_w = _exposure_w(spark, data_dir)
    return inputs, cut_lineage(RP.outcome_cells(exp_w))


# ---------------------------------------------------------------- filters and projections

def filter_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows whose admit type is a real value (not NULL, not ".")."""
    return R.drop_marker(read_table(spark, data_dir, HISTORY), "admit_type").select(*HISTORY_COLUMNS)


def eligible_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with a real admit type and an admit term on their cohort's list."""
    inputs = load_inputs(spark, data_dir)
    return C.eligible_records(inputs.history, inputs.spec).select(*HISTORY_COLUMNS)


def filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows whose admit term is NULL or off their cohort's admit list."""
    inputs = load_inputs(spark, data_dir)
    return inputs.history.join(
        inputs.spec.admit_terms(), ["cohort", "admit_term"], "left_anti"
    ).select(*HISTORY_COLUMNS)


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows at their cohort's entry term with a quarter counter of one."""
    inputs = load_inputs(spark, data_dir)
    return C.entry_rows(inputs.history, inputs.spec).select(*HISTORY_COLUMNS)


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-cohort roster rows whose session name is one of the cohort's declared levels."""
    roster = read_table(spark, data_dir, ROSTER).where(F.col("cohort") == FIRST_COHORT)
    spec = load_spec(spark, data_dir)
    levels = spec.side("cohort", F.col("levels").alias("__levels"))
    return (
        roster.join(levels, "cohort")
        .where(F.array_contains("__levels", F.col("group_name")))
        .select(*ROSTER_COLUMNS)
    )


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster columns the study joins and tests on, in order."""
    return read_table(spark, data_dir, ROSTER).select(
        "student_id", "admit_term", "admit_type", "group_name", "group_code", "dta_flag"
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season digit, calendar year, next-year term and Fall flag from each term code."""
    h = read_table(spark, data_dir, HISTORY)
    return (
        h.withColumn("season_digit", T.season_digit("term"))
        .withColumn("code_year", T.code_year("term"))
        .withColumn("next_year_term", F.col("term") + T.ONE_YEAR)
        .withColumn("is_fall", F.col("season_digit") == T.SEASON_DIGITS["Fall"])
        .select("student_id", "cohort", "term", "season_digit", "code_year", "next_year_term",
                "is_fall")
    )


def split_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two single-space pieces of each term name."""
    h = read_table(spark, data_dir, HISTORY)
    return h.select("student_id", "term", "term_name",
                    T.name_piece("term_name", 0).alias("name1"),
                    T.name_piece("term_name", 1).alias("name2"))


def regex_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each term name mentions Spring, Winter or Summer (case-sensitive)."""
    h = read_table(spark, data_dir, HISTORY)
    return h.select("student_id", "term", "term_name", T.off_season("term_name").alias("off_season"))


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year piece of each term name as a number; bad text gives NULL."""
    h = read_table(spark, data_dir, HISTORY)
    name2 = T.name_piece("term_name", 1)
    return h.select("student_id", "term", name2.alias("name2")).withColumn(
        "year_num", T.lenient_number("name2")
    ).withColumn("year_int", T.truncate_to_int("year_num"))


def categorical_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-cohort session names mapped onto the declared levels, with positions."""
    roster = read_table(spark, data_dir, ROSTER).where(F.col("cohort") == FIRST_COHORT)
    spec = load_spec(spark, data_dir)
    levels = spec.side("cohort", F.col("levels").alias("__levels"))
    lv = F.when(F.array_contains("__levels", F.col("group_name")), F.col("group_name"))
    return (
        roster.join(levels, "cohort", "left")
        .withColumn("level", lv)
        .withColumn("position", R.level_position("level", F.col("__levels")))
        .select("student_id", "group_name", "level", "position")
    )


# ---------------------------------------------------------------- cohort operators

def academic_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible history rows with season, calendar year and academic year."""
    _, plan = _plan(spark, data_dir)
    return plan.rows.select("cohort", "student_id", "term", "term_name", "quarters", "season",
                            "calendar_year", "academic_year")


def max_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profiled student, the highest quarter counter and the rows holding it."""
    _, plan = _plan(spark, data_dir)
    return plan.profile.where("complete").select("cohort", "student_id", "max_quarters", "tie_rows")


def first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student, the earliest academic year among eligible rows."""
    _, plan = _plan(spark, data_dir)
    return plan.rows.groupBy(*C.KEYS).agg(F.min("academic_year").alias("first_year")).where(
        F.col("first_year").isNotNull())


def first_year_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student, the non-Summer rows in the first academic year (students with none omitted)."""
    _, plan = _plan(spark, data_dir)
    return plan.profile.where(F.col("first_year_terms").isNotNull()).select(
        "cohort", "student_id", "first_year_terms")


def return_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student with a Fall row, the earliest Fall term and the term one year later."""
    _, plan = _plan(spark, data_dir)
    return plan.profile.where(F.col("first_fall").isNotNull()).select(
        "cohort", "student_id", "first_fall", "target_term")


def returned_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student with a target, the rows in exactly the target term and whether any exist."""
    _, plan = _plan(spark, data_dir)
    return plan.profile.where(F.col("target_term").isNotNull()).select(
        "cohort", "student_id", "target_term", (F.col("return_rows") > 0).alias("returned"),
        "return_rows")


def retention_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profiled student: tenure, first-year terms, return, multiplicity and status."""
    _, plan = _plan(spark, data_dir)
    return plan.status.select("cohort", "student_id", "max_quarters", "first_year_terms",
                              "returned", "multiplicity", "status")


def retention_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profiled student, the status and the two-way outcome."""
    _, plan = _plan(spark, data_dir)
    return plan.status.select("cohort", "student_id", "status", "outcome")


def entry_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry-term rows with labels, repeated as many times as the student's multiplicity."""
    _, plan = _plan(spark, data_dir)
    return C.expand(plan.snapshot_w, C.SNAPSHOT_COLUMNS)


def attach_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows with the orientation session attached and declared levels applied."""
    _, exp_w = _exposure_w(spark, data_dir)
    return C.expand(exp_w, C.EXPOSED_COLUMNS)


def left_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows joined to roster rows on student, admit term and admit type, as stored."""
    _, exp_w = _exposure_w(spark, data_dir, apply_levels=False)
    return C.expand(exp_w, C.EXPOSED_COLUMNS)


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible row with its student's first academic year."""
    _, plan = _plan(spark, data_dir)
    # Dealt anew by another key, the students don't tie the join to one task each.
    fy = plan.rows.groupBy(*C.KEYS).agg(F.min("academic_year").alias("first_year")).repartition(
        "first_year", "student_id")
    return R.left_join_null_safe(plan.rows, fy, C.KEYS).select(
        "cohort", "student_id", "term", "season", "academic_year", "first_year")


def left_join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows repeated as the chained tenure, first-year and return joins repeat them."""
    _, plan = _plan(spark, data_dir)
    return C.expand(plan.status.withColumnRenamed("multiplicity", "weight"),
                    ["cohort", "student_id", "max_quarters", "first_year_terms", "returned"])


def rows_at_group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rows at each student's highest quarter counter, ties kept."""
    _, plan = _plan(spark, data_dir)
    return G.rows_at_group_max(plan.eligible, C.KEYS, "quarters").select(
        "cohort", "student_id", "term", "term_name", "quarters")


def row_at_group_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """One eligible row per student at the smallest academic year."""
    _, plan = _plan(spark, data_dir)
    return G.row_at_group_min(plan.rows, C.KEYS, "academic_year", ["term"]).select(
        "cohort", "student_id", "academic_year", "term")


def null_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-valued tests on profiled students."""
    _, plan = _plan(spark, data_dir)
    s = plan.status
    return s.select(
        "cohort", "student_id",
        F.col("status").isNull().alias("unlabelled"),
        (~F.col("returned") & (F.col("max_quarters") <= C.DEFAULT_RULES.max_short))
        .alias("short_no_return"),
        (F.col("first_year_terms") >= C.DEFAULT_RULES.full_year).alias("full_first_year"),
    )


def cohort_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, profiled students per status and outcome, and their share."""
    _, plan = _plan(spark, data_dir)
    counts = G.count_by(plan.status, ["cohort", "status", "outcome"], name="students")
    return G.with_share(counts, ["cohort"], "students", total="__all").select(
        "cohort", "status", "outcome", "students", "share")


def approx_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, approximate median and 90th percentile of students' highest counter."""
    _, plan = _plan(spark, data_dir)
    t = plan.profile.where("complete")
    return t.groupBy("cohort").agg(
        F.count(F.lit(1)).cast("long").alias("students"),
        F.percentile_approx("max_quarters", 0.5, 10000).cast("int").alias("p50"),
        F.percentile_approx("max_quarters", 0.9, 10000).cast("int").alias("p90"),
    )


# ---------------------------------------------------------------- joined snapshot and reports

def if_else_attended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each joined row marked attended Yes/No; an unknown session stays unknown."""
    _, exp_w = _exposure_w(spark, data_dir)
    attended = if_else(F.col("group_name") == "No Session ", "No", "Yes")
    return C.expand(exp_w.withColumn("attended", attended),
                    ["cohort", "student_id", "group_name", "attended"])


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined snapshot rows per cohort, session and outcome, all years."""
    _, exp_w = _exposure_w(spark, data_dir)
    return G.count_by(exp_w, ["cohort", "group_name", "outcome"], weight="weight")


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, each outcome's joined rows and their share of all joined rows."""
    _, exp_w = _exposure_w(spark, data_dir)
    counts = G.count_by(exp_w, ["cohort", "outcome"], weight="weight")
    return G.with_share(counts, ["cohort"], "n").select("cohort", "outcome", "n", "total", "share")


def approx_session_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and session, joined rows and an approximate count of distinct students."""
    _, exp_w = _exposure_w(spark, data_dir)
    return exp_w.groupBy("cohort", "group_name").agg(
        F.sum("weight").cast("long").alias("rows"),
        F.approx_count_distinct("student_id", 0.01).cast("double").alias("students"),
    )


def baseline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, shares of joined rows Retained and not retained, over all years and sessions."""
    _, cells = _cells(spark, data_dir)
    return RP.baseline_rates(cells)


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-year outcome counts per session, wide, absent cells NULL."""
    inputs, cells = _cells(spark, data_dir)
    return RP.pivot_outcomes(cells, inputs.spec)


def fill_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome pivot with NULL counts zero-filled; labels stay NULL."""
    return R.fill_counts(pivot_counts(spark, data_dir), ["retained", "not_retained", "unlabelled"])


def retention_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-year retained, not-retained and total rows per session, with the percentage."""
    inputs, cells = _cells(spark, data_dir)
    return RP.retention_by_group(cells, inputs.spec)


def percent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated percentage text of retained over total per session."""
    return retention_by_group(spark, data_dir).select(
        "cohort", "group_name", "retained", "total", "percent_retained")


def scalar_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session counts of every cohort with the first cohort's baseline shares."""
    inputs, cells = _cells(spark, data_dir)
    counts = RP.retention_by_group(cells, inputs.spec)
    return RP.attach_baseline(counts, RP.baseline_rates(cells), inputs.spec, FIRST_COHORT).select(
        "cohort", "group_name", "total", "p_retained", "p_not_retained")


def _expected(spark, data_dir):
    inputs, cells = _cells(spark, data_dir)
    counts = RP.retention_by_group(cells, inputs.spec)
    return RP.with_expected(RP.attach_baseline(counts, RP.baseline_rates(cells), inputs.spec))


def expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, expected retained and not-retained rows under the cohort baseline."""
    return _expected(spark, data_dir).select(
        "cohort", "group_name", "retained", "not_retained", "total",
        "expected_retained", "expected_not_retained")


def arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviations of observed from expected counts and their squares."""
    e = _expected(spark, data_dir)
    dr = F.col("retained") - F.col("expected_retained")
    dn = F.col("not_retained") - F.col("expected_not_retained")
    return e.select("cohort", "group_name", dr.alias("dev_retained"), dn.alias("dev_not_retained"),
                    F.pow(dr, 2).alias("sq_retained"), F.pow(dn, 2).alias("sq_not_retained"))


def group_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the two-cell chi-square statistic against the cohort baseline."""
    return RP.with_tests(_expected(spark, data_dir)).select("cohort", "group_name", "chi_square")


def group_p_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the chi-square upper tail (1 dof), raw and rounded to 3 decimals."""
    return RP.with_tests(_expected(spark, data_dir)).select(
        "cohort", "group_name", "chi_square", "p_raw", "p_value")


def round_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the p-value rounded half-even to 3 decimals."""
    return RP.with_tests(_expected(spark, data_dir)).select("cohort", "group_name", "p_raw",
                                                             "p_value")


def significance_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, star marks from the rounded p-value."""
    return RP.with_tests(_expected(spark, data_dir)).select("cohort", "group_name", "p_value",
                                                             "significance")


def multi_cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and session: retention counts and a test against the cohort's own baseline."""
    inputs, cells = _cells(spark, data_dir)
    return RP.session_report(cells, inputs.spec)


def multi_cohort_report_fixed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-session report with every cohort tested against the first cohort's baseline."""
    inputs, cells = _cells(spark, data_dir)
    return RP.session_report(cells, inputs.spec, baseline_cohort=FIRST_COHORT)


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-session report of the first cohort, with its declared levels and own baseline."""
    history, roster, spec = (read_table(spark, data_dir, name).where(F.col("cohort") == FIRST_COHORT)
                             for name in (HISTORY, ROSTER, COHORT_SPEC))
    spec = CohortSpec(spec)
    exposure_w = C.build(history, spec).exposure_w(roster, spec)
    return RP.session_report(cut_lineage(RP.outcome_cells(exposure_w)), spec)


def order_by_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with display positions, returned in cohort and position order."""
    inputs, cells = _cells(spark, data_dir)
    rep = RP.with_display_position(RP.session_report(cells, inputs.spec), inputs.spec)
    return rep.select("cohort", "position", "group_name", "retained", "not_retained", "total",
                      "percent_retained", "significance").orderBy("cohort", "position")


def session_outcome_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, test of independence of outcome and session among report-year rows."""
    inputs, cells = _cells(spark, data_dir)
    yearly = cells.join(inputs.spec.side("cohort", "report_year"), "cohort").where(
        F.col("academic_year") == F.col("report_year"))
    table = CT.cells(yearly, "outcome", "group_name", ["cohort"], weight="n")
    return CT.independence_test(table, ["cohort"])


def flag_by_outcome_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, test of independence of transfer-degree flag and outcome among report-year rows."""
    inputs, exposed = _exposure_w(spark, data_dir)
    yearly = exposed.join(inputs.spec.side("cohort", "report_year"), "cohort").where(
        F.col("academic_year") == F.col("report_year"))
    return CT.independence_test(CT.cells(yearly, "dta_flag", "outcome", ["cohort"], weight="weight"), ["cohort"])


def session_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session tests with p-values adjusted for testing every session of a cohort."""
    return RP.with_adjusted_p(multi_cohort_report(spark, data_dir)).select(
        "cohort", "group_name", "chi_square", "p_value", "p_adjusted", "significance")


# ---------------------------------------------------------------- roster contingency tables

def _flag_by_code(spark, data_dir):
    """Non-zero flag by session-code cells of the roster, computed once."""
    return cut_lineage(
        CT.cells(read_table(spark, data_dir, ROSTER), "dta_flag", "group_code", ["cohort"]))


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, complete flag by session-code table, zero cells included."""
    return CT.complete(_flag_by_code(spark, data_dir), ["cohort"]).select(
        "cohort", CT.ROW, CT.COL, CT.OBS)


def crosstab_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flag by session-code table with its axes swapped."""
    return CT.transpose(crosstab(spark, data_dir))


def head_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of each cohort's first six flag levels (binary order)."""
    return CT.head_levels(crosstab(spark, data_dir), ["cohort"])


def independence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, Pearson test of independence of transfer-degree flag and session code."""
    return CT.independence_test(_flag_by_code(spark, data_dir), ["cohort"])


def cell_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, session-code by flag cells and their size relative to the largest."""
    t = CT.transpose(crosstab(spark, data_dir))
    return CT.relative_sizes(t, ["cohort"]).select("cohort", CT.ROW, CT.COL, CT.OBS,
                                                   "relative_size")


def association_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, Pearson residuals of the first six flag levels by session code."""
    kept = CT.head_levels(crosstab(spark, data_dir), ["cohort"])
    return CT.with_residuals(kept, ["cohort"]).select(
        "cohort", CT.ROW, CT.COL, CT.OBS, "expected", "residual", "band")


# ---------------------------------------------------------------- raw extracts

def _lines(spark, data_dir):
    from cohortlens.sources.tables import EXTRACT_LINES
    return read_table(spark, data_dir, EXTRACT_LINES)


def _ingest(spark, data_dir, layout, job):
    from cohortlens.sources import extracts as X
    from cohortlens.sources.storage import job_dir
    good, _ = X.write_ingest(spark, _lines(spark, data_dir), layout, job_dir(spark, job, data_dir))
    return X.read_ingested(spark, good, layout)


def history_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the good history extract lines, written by cohort and read back.

    Bad lines are written to the job's quarantine table.
    """
    from cohortlens.sources.extracts import HISTORY_LAYOUT
    return _ingest(spark, data_dir, HISTORY_LAYOUT, "history_extract")


def orientation_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the good orientation extract lines, written by cohort and read back."""
    from cohortlens.sources.extracts import ORIENTATION_LAYOUT
    return _ingest(spark, data_dir, ORIENTATION_LAYOUT, "orientation_extract")


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract line that fails validation, with the reason."""
    from cohortlens.sources.extracts import quarantine
    return quarantine(_lines(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history extract lines read leniently by header, nothing rejected."""
    from cohortlens.sources.extracts import HISTORY_LAYOUT, lenient_scan
    return lenient_scan(_lines(spark, data_dir), HISTORY_LAYOUT)


# ---------------------------------------------------------------- end-to-end jobs

def cohort_retention_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study: writes snapshot, joined and report tables; returns the report.

    Each cohort is tested against its own baseline.
    """
    from cohortlens.plans.study import run_study
    from cohortlens.sources.storage import job_dir
    _, report = run_study(spark, load_inputs(spark, data_dir), job_dir(spark, "retention_study", data_dir))
    return report


def labelled_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled entry snapshot written as header CSV per cohort and read back."""
    from cohortlens.plans.study import export_snapshot_csv
    from cohortlens.sources.storage import job_dir
    return export_snapshot_csv(load_inputs(spark, data_dir), job_dir(spark, "snapshot_csv", data_dir))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session-joined snapshot written as header CSV per cohort and read back."""
    from cohortlens.plans.study import export_joined_csv
    from cohortlens.sources.storage import job_dir
    return export_joined_csv(load_inputs(spark, data_dir), job_dir(spark, "joined_csv", data_dir))


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, rows in and out of the snapshot-to-roster join, misses and repeated keys."""
    from cohortlens.plans.study import join_audit as audit
    inputs, plan = _plan(spark, data_dir)
    return audit(plan.snapshot_w, inputs.roster, inputs.spec)


def orientation_independence_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, test of flag by session code in the raw roster; writes the cell table."""
    from cohortlens.plans.study import roster_independence_study
    from cohortlens.sources.storage import job_dir
    _, tests = roster_independence_study(read_table(spark, data_dir, ROSTER),
                                         job_dir(spark, "roster_independence", data_dir))
    return tests


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort's report as presented, with display headers and display order."""
    inputs, cells = _cells(spark, data_dir)
    positioned = RP.with_display_position(RP.session_report(cells, inputs.spec), inputs.spec)
    return RP.presented_report(positioned)
