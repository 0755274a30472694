"""Contingency helpers on tables with many levels and odd text, and test properties on the roster.

The rows of the helper tests are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import contingency as CT
from cohortlens.operators import groups as G
from cohortlens.sources.tables import ROSTER, read_table


def _table(spark):
    # Eight row levels in scrambled order, including case and space variants,
    # with NULLs on either side that must be left out.
    rows = []
    levels = ["b", "B", "a", " a", "c", "A", "d", "e"]
    for i, lv in enumerate(levels):
        for j in range(3):
            rows += [(1, lv, f"c{j}")] * (i + j + 1)
    rows += [(1, None, "c0"), (1, "a", None), (2, "x", "c0"), (2, "y", "c1")]
    return spark.createDataFrame(rows, "cohort int, a string, b string")


def test_head_keeps_first_six_levels_in_binary_order(spark):
    table = CT.complete(CT.cells(_table(spark), "a", "b", ["cohort"]), ["cohort"])
    kept = CT.head_levels(table, ["cohort"])
    got = sorted({r.row_level for r in kept.where("cohort = 1").collect()})
    assert got == sorted(sorted(["b", "B", "a", " a", "c", "A", "d", "e"])[:6])
    assert kept.where("cohort = 1").count() == 6 * 3
    assert kept.where("cohort = 2").count() == table.where("cohort = 2").count()


def test_complete_grid_has_zero_cells_and_no_null_levels(spark):
    table = CT.complete(CT.cells(_table(spark), "a", "b", ["cohort"]), ["cohort"])
    two = {(r.row_level, r.col_level): r.observed for r in table.where("cohort = 2").collect()}
    assert two == {("x", "c0"): 1, ("x", "c1"): 0, ("y", "c0"): 0, ("y", "c1"): 1}
    assert table.where(F.col("row_level").isNull() | F.col("col_level").isNull()).count() == 0


def test_transpose_twice_is_identity(spark):
    table = CT.complete(CT.cells(_table(spark), "a", "b", ["cohort"]), ["cohort"])
    back = CT.transpose(CT.transpose(table))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))


def test_relative_sizes_peak_at_one(spark):
    table = CT.complete(CT.cells(_table(spark), "a", "b", ["cohort"]), ["cohort"])
    sized = CT.relative_sizes(table, ["cohort"])
    peaks = {r.cohort: r.m for r in sized.groupBy("cohort").agg(F.max("relative_size").alias("m"))
             .collect()}
    assert peaks == {1: 1.0, 2: 1.0}


def test_row_at_group_min_skips_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, None, 10), (1, 1, 2015, 11), (1, 1, 2014, 12), (1, 2, None, 13)],
        "cohort int, student_id long, academic_year int, term int")
    got = {(r.student_id, r.academic_year, r.term) for r in
           G.row_at_group_min(df, ["cohort", "student_id"], "academic_year", ["term"]).collect()}
    assert got == {(1, 2014, 12)}


def test_rows_at_group_max_drops_groups_with_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, 3), (1, 1, 3), (1, 1, 2), (1, 2, 5), (1, 2, None)],
        "cohort int, student_id long, quarters int")
    got = sorted(map(tuple, G.rows_at_group_max(df, ["cohort", "student_id"], "quarters")
                     .collect()))
    assert got == [(1, 1, 3), (1, 1, 3)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def roster(request, spark, data_root):
    return read_table(spark, os.path.join(data_root, request.param), ROSTER)


def _tests(df):
    return {r.cohort: r for r in df.collect()}


def test_swapping_the_two_columns_changes_nothing(roster):
    ab = _tests(CT.independence_test(CT.cells(roster, "dta_flag", "group_code", ["cohort"]),
                                     ["cohort"]))
    ba = _tests(CT.independence_test(CT.cells(roster, "group_code", "dta_flag", ["cohort"]),
                                     ["cohort"]))
    assert ab.keys() == ba.keys() and ab
    for cohort, x in ab.items():
        y = ba[cohort]
        assert (x.n, x.dof, x.low_expected) == (y.n, y.dof, y.low_expected)
        assert (x.row_levels, x.col_levels) == (y.col_levels, y.row_levels)
        assert x.chi_square == pytest.approx(y.chi_square, rel=1e-9, abs=1e-9)
        assert (x.p_value is None) == (y.p_value is None)
        if x.p_value is not None:
            assert x.p_value == pytest.approx(y.p_value, rel=1e-9, abs=1e-12)


def test_squared_residuals_sum_to_the_uncorrected_statistic(roster):
    table = CT.cells(roster, "dta_flag", "group_code", ["cohort"])
    plain = _tests(CT.independence_test(table, ["cohort"], correct=False))
    resid = CT.with_residuals(CT.complete(table, ["cohort"]), ["cohort"])
    sums = {r.cohort: r.s for r in
            resid.groupBy("cohort").agg(F.sum(F.pow("residual", 2)).alias("s")).collect()}
    assert sums.keys() == plain.keys()
    for cohort, s in sums.items():
        assert s == pytest.approx(plain[cohort].chi_square, rel=1e-9, abs=1e-9)
