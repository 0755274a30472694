"""Properties of the plans: order independence, cohort composition and plan shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens import runs
from cohortlens.plans import cohorts as C
from cohortlens.plans import reports as RP
from cohortlens.sources.tables import load_inputs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_report_does_not_depend_on_row_order(spark, small_dir):
    inputs = load_inputs(spark, small_dir)
    shuffled = inputs.history.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    a = RP.session_report(RP.outcome_cells(C.build(inputs.history, inputs.spec)
                                           .exposure_w(inputs.roster, inputs.spec)), inputs.spec)
    b = RP.session_report(RP.outcome_cells(C.build(shuffled, inputs.spec)
                                           .exposure_w(inputs.roster, inputs.spec)), inputs.spec)
    assert _rows(a) == _rows(b)


def test_multi_cohort_report_is_union_of_single_cohorts(spark, small_dir):
    inputs = load_inputs(spark, small_dir)
    whole = runs.multi_cohort_report(spark, small_dir)
    cohorts = [r.cohort for r in inputs.spec.df.select("cohort").collect()]
    parts = None
    for c in cohorts:
        one = inputs.history.where(F.col("cohort") == c)
        rep = RP.session_report(RP.outcome_cells(C.build(one, inputs.spec).exposure_w(
            inputs.roster.where(F.col("cohort") == c), inputs.spec)), inputs.spec)
        parts = rep if parts is None else parts.unionByName(rep)
    assert _rows(whole) == _rows(parts)


def test_fixed_baseline_keeps_counts(spark, small_dir):
    own = runs.multi_cohort_report(spark, small_dir)
    fixed = runs.multi_cohort_report_fixed_baseline(spark, small_dir)
    cols = ["cohort", "group_name", "retained", "not_retained", "total", "percent_retained"]
    assert _rows(own.select(*cols)) == _rows(fixed.select(*cols))
    assert _rows(own.where("cohort = 1149")) == _rows(fixed.where("cohort = 1149"))


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_run_no_python(spark, small_dir):
    for query in (runs.multi_cohort_report, runs.retention_status, runs.extract_quarantine,
                  runs.independence_test, runs.join_audit):
        text = _plan_text(query(spark, small_dir))
        assert "Python" not in text and "ArrowEval" not in text


def test_profile_shuffles_reduced_rows_once_per_student(spark, small_dir):
    text = _plan_text(runs.retention_status(spark, small_dir))
    # One partial aggregation over raw rows, then one exchange by student for the window.
    assert text.count("hashpartitioning(cohort") == 2
    assert "Window" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    df = runs.retention_status(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "major_desc" not in text and "extracted_at" not in text


def test_session_join_takes_counted_roster_rows(spark, small_dir):
    inputs = load_inputs(spark, small_dir)
    plan = C.build(inputs.history, inputs.spec)
    text = C.weighted_exposure(plan.snapshot_w, inputs.roster, inputs.spec)\
        ._jdf.queryExecution().optimizedPlan().toString()
    # The roster reaches the join through an aggregate counting copies, never as raw rows.
    join_at = text.index("Join LeftOuter")
    assert "AS copies" in text[join_at:]


def test_expansion_spreads_pieces_over_a_fixed_number_of_partitions(spark, small_dir):
    text = _plan_text(runs.entry_snapshot(spark, small_dir))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert "hashpartitioning(__piece" in text and f", {partitions}), REPARTITION_BY_NUM" in text
