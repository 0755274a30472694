"""Approximate headcounts and tenure quantiles against exact answers from reference SQL.

Each estimate must lie within the stated tolerance of the exact value: distinct
students within 5%, and quantile values whose rank lies within 1% of the
requested rank among the cohort's sorted values.
"""

from __future__ import annotations

import os

import pytest

from cohortlens import runs
from cohortlens.plans import reference_sql as S
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    return data_dir, duck(data_dir)


def test_session_headcount_within_five_percent(spark, tables):
    data_dir, con = tables
    exact = {
        (c, g): (rows, students)
        for c, g, rows, students in con.sql(
            f"SELECT cohort, group_name, count(*), count(DISTINCT student_id) "
            f"FROM ({S.ATTACH_EXPOSURE}) GROUP BY cohort, group_name"
        ).fetchall()
    }
    got = {(r.cohort, r.group_name): (r.rows, r.students)
           for r in runs.approx_session_headcount(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for key, (rows, students) in exact.items():
        est_rows, est_students = got[key]
        assert est_rows == rows
        assert abs(est_students - students) <= 0.05 * students, key


def test_tenure_quantiles_within_one_percent_of_rank(spark, tables):
    data_dir, con = tables
    values: dict[int, list[int]] = {}
    for cohort, mq in con.sql(f"SELECT cohort, max_quarters FROM ({S.MAX_TENURE})").fetchall():
        values.setdefault(cohort, []).append(mq)
    got = {r.cohort: r for r in runs.approx_tenure_quantiles(spark, data_dir).collect()}
    assert got.keys() == values.keys()
    for cohort, vs in values.items():
        vs.sort()
        n = len(vs)
        r = got[cohort]
        assert r.students == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            # Ranks (1-based) holding the value; one of them must be near q * n.
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (cohort, q, v)
