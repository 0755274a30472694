"""The streaming labels and report against the batch plan, across a stop and restart.

The history rows are the made-up edge-case students of the fixture tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.plans import cohorts as C
from cohortlens.plans import reports as RP
from cohortlens.streaming import retention as S
from tests.test_fixtures import HISTORY_DDL, build_fixture_a, history_rows


def _batch_labels(history, spec):
    return sorted(tuple(r) for r in C.build(history, spec).status
                  .select("cohort", "student_id", "status", "outcome").collect())


def test_restart_resumes_without_loss_or_doubling(spark):
    _, roster, spec, _ = build_fixture_a(spark)
    rows = history_rows()
    early = [r for r in rows if r[4] <= 1153]
    late = [r for r in rows if r[4] > 1153]
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, ckpt, state, table, report = (os.path.join(root, d) for d in
                                           ("landing", "ckpt", "state", "table", "report"))
    spark.createDataFrame(early, HISTORY_DDL).coalesce(1).write.mode("append").parquet(landing)

    q = S.start(spark, landing, spec, ckpt, state, table, report, roster)
    q.awaitTermination()
    first = sorted(tuple(r) for r in S.current_labels(spark, table).collect())
    assert first == _batch_labels(spark.createDataFrame(early, HISTORY_DDL), spec)

    # Late rows arrive after a stop; the restarted query picks up only the new file.
    spark.createDataFrame(late, HISTORY_DDL).coalesce(1).write.mode("append").parquet(landing)
    q = S.start(spark, landing, spec, ckpt, state, table, report, roster)
    q.awaitTermination()
    full = spark.createDataFrame(rows, HISTORY_DDL)
    got = sorted(tuple(r) for r in S.current_labels(spark, table).collect())
    assert got == _batch_labels(full, spec)

    plan = C.build(full, spec)
    expected = RP.session_report(RP.outcome_cells(plan.exposure_w(roster, spec)), spec)
    streamed = spark.read.parquet(report)
    cols = ["cohort", "group_name", "retained", "not_retained", "total", "percent_retained",
            "p_value", "significance"]
    assert sorted(map(tuple, streamed.select(*cols).collect()), key=repr) == sorted(
        map(tuple, expected.select(*cols).collect()), key=repr)
    snap = S.current_snapshot(spark, table).agg(F.sum("weight")).first()[0]
    assert snap == 15


def test_students_are_profiled_in_one_pass(spark):
    _, _, spec, _ = build_fixture_a(spark)
    cells = C.cell_counts(S.marked_rows(spark.createDataFrame(history_rows(), HISTORY_DDL), spec))
    cells = spark.createDataFrame(cells.collect(), cells.schema)
    found = S.student_rows(cells)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    students = sorted(map(tuple, cells.select(*C.KEYS).distinct().collect()))
    assert sorted(map(tuple, found.where("entry_rows = 0").select(*C.KEYS).collect())) == students
    entries = cells.where("entry").agg(F.sum("n")).first()[0]
    assert entries and found.agg(F.sum("entry_rows")).first()[0] == entries


def test_state_is_dealt_out_once_a_batch(spark):
    _, _, spec, _ = build_fixture_a(spark)
    rows = history_rows()
    cells = C.cell_counts(S.marked_rows(spark.createDataFrame(rows, HISTORY_DDL), spec)).collect()
    log = spark.createDataFrame(cells, "cohort int, student_id long, term int, quarters int, academic_year int, "
                                "counted boolean, anchor boolean, entry boolean, entry_admit_type string, "
                                "entry_admit_term int, entry_term_name string, n long")
    one = cells[0].student_id
    found = S.student_rows(S.merged_cells(log.union(log), log.where(F.col("student_id") == one)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # One shuffle of the log and one of the batch's students.
    assert plan.count("Exchange hashpartitioning") == 2
    assert {r.student_id for r in found.select("student_id").collect()} == {one}


def test_latest_labels_are_read_without_a_join(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="stream-test-"), "labels")
    every = [(s, o) for s in [None, *S.STATUSES] for o in [None, *S.OUTCOMES]]
    schema = "cohort int, student_id long, profiled boolean, status string, outcome string, entry_rows long"
    old = [(1149, k, True, C.DROP, C.NOT_RETAINED, 0) for k in [*range(len(every)), 98, 99, None]]
    new = [(1149, k, True, *labels, 0) for k, labels in enumerate(every)] + [(1149, 98, False, None, None, 0)]
    for batch, rows in enumerate([old, new]):
        spark.createDataFrame(rows, schema).write.parquet(f"{table}/batch_id={batch}")
    found = S.current_labels(spark, table)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    expected = [(1149, k, *labels) for k, labels in enumerate(every)]
    expected += [(1149, k, C.DROP, C.NOT_RETAINED) for k in (99, None)]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
