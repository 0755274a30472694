"""The further analyses against plain SQL and against the reports they build on."""

from __future__ import annotations

import os

import pytest

from cohortlens import findings, runs
from cohortlens.operators.relational import join_with_suffixes
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (findings.persistence_by_term, findings.PERSISTENCE_BY_TERM),
    (findings.attendance_effect, findings.ATTENDANCE_COUNTS),
    (findings.admission_mismatches, findings.ADMISSION_MISMATCHES),
    (findings.history_identity_audit, findings.HISTORY_IDENTITY_AUDIT),
    (findings.return_observability, findings.RETURN_OBSERVABILITY),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    columns = con.sql(sql).columns
    found = rows_of_spark(query(spark, data_dir), columns)
    assert found
    assert_same_rows(found, rows_of_sql(con, sql, columns))


def test_admit_types_share_the_cohort_baseline(spark, small_dir):
    snapshot = runs.entry_snapshot(spark, small_dir).toPandas()
    years = runs.load_spec(spark, small_dir).df.select("cohort", "report_year").toPandas()
    people = snapshot.merge(years, on="cohort")
    everyone = people.drop_duplicates(["cohort", "student_id", "admit_type"])
    reported = people[people.academic_year == people.report_year].drop_duplicates(
        ["cohort", "student_id", "admit_type"])
    rows = findings.retention_by_admit_type(spark, small_dir).collect()
    assert len(rows) == len(reported.drop_duplicates(["cohort", "admit_type"]))
    for r in rows:
        mine = reported[(reported.cohort == r.cohort) & (reported.admit_type == r.admit_type)]
        outcomes = everyone[everyone.cohort == r.cohort].outcome
        expected = [r.total * (outcomes == label).mean() for label in ("Retained", "Drop/Trans/Stop")]
        assert (r.retained, r.not_retained) == tuple(
            (mine.outcome == label).sum() for label in ("Retained", "Drop/Trans/Stop"))
        if min(expected) > 0:
            statistic = sum((o - e) ** 2 / e for o, e in zip((r.retained, r.not_retained), expected))
            assert r.chi_square == pytest.approx(statistic)


def test_cohort_comparison_tests_each_session_over_its_cohorts(spark, medium_dir):
    spec = {r.cohort: r for r in runs.load_spec(spark, medium_dir).df.collect()}
    sessions = {}
    for r in runs.multi_cohort_report(spark, medium_dir).collect():
        s = spec[r.cohort]
        if r.group_name is not None and r.total > 0 and s.entry_term + 10 <= s.extract_end_term:
            sessions.setdefault(r.group_name, []).append((r.retained, r.not_retained))
    found = {r.group_name: r for r in findings.cohort_comparison(spark, medium_dir).collect()}
    assert found.keys() == sessions.keys() and found
    for name, cells in sessions.items():
        r, n, columns = found[name], sum(map(sum, cells)), [sum(c) for c in zip(*cells)]
        assert (r.cohorts, r.n) == (len(cells), n)
        assert r.lowest_share == pytest.approx(min(a / (a + b) for a, b in cells))
        assert r.dof == (len(cells) - 1) * (sum(c > 0 for c in columns) - 1)
        if r.dof > 1:
            expected = [[sum(c) * t / n for t in columns] for c in cells]
            assert r.chi_square == pytest.approx(sum(
                (o - e) ** 2 / e for row, es in zip(cells, expected) for o, e in zip(row, es)))
        assert (r.p_value is None) == (r.dof == 0)


def test_join_suffixes_only_clashing_columns(spark):
    left = spark.createDataFrame([(1, "a", 5)], "id int, name string, size int")
    right = spark.createDataFrame([(1, "b", 7), (2, "c", 8)], "id int, name string, rank int")
    joined = join_with_suffixes(left, right, ["id"])
    assert joined.columns == ["id", "name_x", "size", "name_y", "rank"]
    assert [tuple(r) for r in joined.collect()] == [(1, "a", 5, "b", 7)]
