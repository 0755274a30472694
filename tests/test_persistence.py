"""Survival, spells and nearest sessions against plain SQL and worked examples."""

from __future__ import annotations

import os

import pytest

from cohortlens import persistence as P
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (P.session_survival, P.SESSION_SURVIVAL),
    (P.session_log_rank, P.SESSION_LOG_RANK),
    (P.enrollment_spells, P.ENROLLMENT_SPELLS),
    (P.nearest_earlier_session, P.NEAREST_EARLIER_SESSION),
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


def test_each_row_of_the_survival_table_leads_to_the_next(spark, small_dir):
    rows = {}
    for r in P.session_survival(spark, small_dir).collect():
        rows.setdefault(r.group_name, {})[r.term_offset] = r
    for group in rows.values():
        staying = 1.0
        for k in range(len(group)):
            staying *= 1 - group[k].departed / group[k].at_risk
            assert group[k].share_staying == pytest.approx(staying)
            rest = group[k].at_risk - group[k].departed - group[k].censored
            assert rest == (group[k + 1].at_risk if k + 1 in group else 0)
