"""Each query against its reference SQL (run by DuckDB) on the medium tables and on the odd
tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from cohortlens import runs
from cohortlens.plans import reference_sql as S
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (runs.eligible_records, S.ELIGIBLE_RECORDS),
    (runs.academic_year, S.ACADEMIC_YEAR),
    (runs.max_tenure, S.MAX_TENURE),
    (runs.first_year, S.FIRST_YEAR),
    (runs.first_year_terms, S.FIRST_YEAR_TERMS),
    (runs.return_target, S.RETURN_TARGET),
    (runs.returned_flag, S.RETURNED_FLAG),
    (runs.retention_status, S.RETENTION_STATUS),
    (runs.retention_outcome, S.RETENTION_OUTCOME),
    (runs.entry_snapshot, S.ENTRY_SNAPSHOT),
    (runs.attach_exposure, S.ATTACH_EXPOSURE),
    (runs.left_join_composite, S.LEFT_JOIN_COMPOSITE),
    (runs.baseline_rates, S.BASELINE_RATES),
    (runs.retention_by_group, S.RETENTION_BY_GROUP),
    (runs.expected_counts, S.EXPECTED_COUNTS),
    (runs.group_chi_square, S.GROUP_CHI_SQUARE),
    (runs.group_p_value, S.GROUP_P_VALUE),
    (runs.significance_stars, S.SIGNIFICANCE_STARS),
    (runs.group_count, S.GROUP_COUNT),
    (runs.multi_cohort_report, S.MULTI_COHORT_REPORT),
    (runs.multi_cohort_report_fixed_baseline, S.MULTI_COHORT_REPORT_FIXED_BASELINE),
    (runs.retention_report, S.RETENTION_REPORT),
    (runs.independence_test, S.INDEPENDENCE_TEST),
    (runs.crosstab, S.CROSSTAB_COMPLETE),
    (runs.filter_sentinel, S.FILTER_SENTINEL),
    (runs.filter_not_in, S.FILTER_NOT_IN),
    (runs.filter_compare, S.FILTER_COMPARE),
    (runs.filter_in, S.FILTER_IN),
    (runs.project, S.PROJECT),
    (runs.derive_columns, S.DERIVE_COLUMNS),
    (runs.split_columns, S.SPLIT_COLUMNS),
    (runs.regex_match, S.REGEX_MATCH),
    (runs.lenient_cast, S.LENIENT_CAST),
    (runs.categorical_levels, S.CATEGORICAL_LEVELS),
    (runs.left_join, S.LEFT_JOIN),
    (runs.left_join_chain, S.LEFT_JOIN_CHAIN),
    (runs.rows_at_group_max, S.ROWS_AT_GROUP_MAX),
    (runs.null_logic, S.NULL_LOGIC),
    (runs.cohort_status_summary, S.COHORT_STATUS_SUMMARY),
    (runs.if_else_attended, S.IF_ELSE),
    (runs.share_of_total, S.SHARE_OF_TOTAL),
    (runs.pivot_counts, S.PIVOT_COUNTS),
    (runs.fill_null, S.FILL_NULL),
    (runs.percent_label, S.PERCENT_LABEL),
    (runs.scalar_lookup, S.SCALAR_LOOKUP),
    (runs.arithmetic, S.ARITHMETIC),
    (runs.round_digits, S.ROUND_DIGITS),
    (runs.order_by_levels, S.ORDER_BY_LEVELS),
    (runs.join_audit, S.JOIN_AUDIT),
    (runs.crosstab_transpose, S.CROSSTAB_TRANSPOSE),
    (runs.head_levels, S.HEAD_LEVELS),
    (runs.cell_magnitudes, S.CELL_MAGNITUDES),
    (runs.association_residuals, S.ASSOCIATION_RESIDUALS),
    (runs.session_outcome_independence, S.SESSION_OUTCOME_INDEPENDENCE),
    (runs.orientation_independence_study, S.ORIENTATION_INDEPENDENCE_STUDY),
    (runs.csv_sink, S.CSV_SINK),
    (runs.labelled_snapshot_export, S.LABELLED_SNAPSHOT_EXPORT),
    (runs.cohort_retention_study, S.COHORT_RETENTION_STUDY),
    (runs.rename_columns, S.RENAME_COLUMNS),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    return data_dir, duck(data_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    data_dir, con = tables
    df = query(spark, data_dir)
    cols = [c for c in df.columns if c != "extracted_at"]
    assert_same_rows(rows_of_spark(df, cols), rows_of_sql(con, sql, cols))
