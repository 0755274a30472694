"""Writing jobs: reruns replace their output, and the written rows equal the lazy plans.

Inputs are the made-up edge-case students of the fixture tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.plans import cohorts as C
from cohortlens.plans import reports as RP
from cohortlens.plans import study
from cohortlens.sources import extracts as X
from cohortlens.sources.tables import StudyInputs
from tests.test_extracts import ODD_LINES
from tests.test_fixtures import build_fixture_a


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_study_rerun_replaces_tables(spark):
    history, roster, spec, _ = build_fixture_a(spark)
    inputs = StudyInputs(history, roster, spec)
    out = os.path.join(tempfile.mkdtemp(prefix="study-test-"), "study")
    paths, report = study.run_study(spark, inputs, out)
    first = (_rows(report), spark.read.parquet(paths.snapshot).count(),
             spark.read.parquet(paths.joined).count())
    paths, report = study.run_study(spark, inputs, out)
    second = (_rows(report), spark.read.parquet(paths.snapshot).count(),
              spark.read.parquet(paths.joined).count())
    assert first == second
    assert first[1:] == (15, 16)
    plan = C.build(history, spec)
    expected = RP.session_report(RP.outcome_cells(plan.exposure_w(roster, spec)), spec)
    assert first[0] == _rows(expected.select(*RP.REPORT_COLUMNS))
    snap = spark.read.parquet(paths.snapshot)
    assert snap.where(F.col("student_id") == 12).count() == 4


def test_ingest_rerun_replaces_tables(spark):
    lines = spark.createDataFrame(ODD_LINES, "file_name string, line_no int, line string")
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-test-"), "history")
    for _ in range(2):
        good, bad = X.write_ingest(spark, lines, X.HISTORY_LAYOUT, out)
    back = X.read_ingested(spark, good, X.HISTORY_LAYOUT)
    assert _rows(back) == _rows(X.good_rows(lines, X.HISTORY_LAYOUT))
    assert _rows(spark.read.parquet(bad)) == _rows(X.bad_lines(lines, X.HISTORY_LAYOUT))


def test_join_audit_counts(spark):
    history, roster, spec, _ = build_fixture_a(spark)
    plan = C.build(history, spec)
    r = study.join_audit(plan.snapshot_w, roster, spec).first()
    # 15 snapshot rows; student 1 has two roster rows, student 11 has none;
    # roster rows for students 10 and 13 do not exist, so no key is orphaned.
    assert (r.rows_in, r.rows_out, r.unmatched, r.duplicate_keys, r.orphan_keys) == (15, 16, 1, 1, 0)
