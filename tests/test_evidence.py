"""Stratified and simulated tests, intervals and changes against SQL, exact chances and worked examples."""

from __future__ import annotations

import collections
import math
import os

import numpy as np
import pytest

from cohortlens import evidence as E
from cohortlens import runs
from cohortlens.sources.changes import extract_changes
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stratified_effect_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    columns = con.sql(E.ATTENDANCE_EFFECT_STRATIFIED).columns
    found = rows_of_spark(E.attendance_effect_stratified(spark, data_dir), columns)
    assert found
    assert_same_rows(found, rows_of_sql(con, E.ATTENDANCE_EFFECT_STRATIFIED, columns))


def test_permuted_p_values_agree_with_exact_chances(spark):
    def exact(rows, columns, statistic):
        """Fisher's exact chance of a 2 by 2 table at least as far from its expectation."""
        (a, b), (c, d) = rows, columns
        n, chance = a + b, 0.0
        for k in range(max(0, a - d), min(a, c) + 1):
            cells = ((k, a, c), (a - k, a, d), (c - k, b, c), (b - c + k, b, d))
            if sum((o - r * s / n) ** 2 * n / (r * s) for o, r, s in cells) >= statistic - 1e-9:
                chance += math.comb(c, k) * math.comb(d, a - k) / math.comb(n, a)
        return chance

    cases = [([3, 5], [4, 4], 2.0), ([10, 2], [6, 6], 2.4), ([40, 30], [35, 35], 0.2), ([5], [2, 3], 0.0)]
    tables = spark.createDataFrame([(k, r, c, s) for k, (r, c, s) in enumerate(cases)],
                                   "id int, rows array<long>, columns array<long>, chi_square double")
    found = {r.id: r.p_value for r in E.permuted_p_values(tables, ["id"]).collect()}
    assert found[3] is None
    for k, (rows, columns, statistic) in enumerate(cases[:3]):
        assert found[k] == pytest.approx(exact(rows, columns, statistic), abs=0.02)


def test_thin_tests_cover_the_studys_tests(spark, small_dir):
    rows = {(r.test, r.cohort): r for r in E.thin_table_tests(spark, small_dir).collect()}
    again = {(r.test, r.cohort): r.p_value for r in E.thin_table_tests(spark, small_dir).collect()}
    assert again == {k: r.p_value for k, r in rows.items()}
    count = 0
    for query in (runs.independence_test, runs.session_outcome_independence, runs.flag_by_outcome_independence):
        for r in query(spark, small_dir).collect():
            thin = rows[query.__name__, r.cohort]
            count += 1
            assert (thin.n, thin.low_expected) == (r.n, r.low_expected)
            if r.dof and r.dof > 1:
                assert thin.chi_square == pytest.approx(r.chi_square)
            if not r.low_expected and r.dof and r.dof > 1:
                assert thin.p_value == pytest.approx(r.p_value, abs=0.03)
    assert count == len(rows)


def test_intervals_agree_with_drawing_students_one_by_one(spark, medium_dir):
    rates = {r.cohort: r.p_retained for r in runs.baseline_rates(spark, medium_dir).collect()}
    report = {(r.cohort, r.group_name): r for r in runs.multi_cohort_report(spark, medium_dir).collect() if r.total}
    found = {(r.cohort, r.group_name): r for r in E.session_retention_intervals(spark, medium_dir).collect()}
    assert found.keys() == report.keys()
    exposed = runs.attach_exposure(spark, medium_dir).toPandas()
    years = {r.cohort: r.report_year for r in runs.load_spec(spark, medium_dir).df.collect()}
    for key, r in found.items():
        assert r.difference == pytest.approx(report[key].retained / report[key].total - rates[key[0]])
        assert r.low is None or -1 <= r.low <= r.high <= 1
    (cohort, name), r = max(((k, r) for k, r in found.items() if k[1]), key=lambda x: x[1].students)
    rows = exposed[exposed.cohort == cohort]
    people = collections.defaultdict(lambda: [0, 0, 0, 0])
    for student, group, year, outcome in zip(rows.student_id, rows.group_name, rows.academic_year, rows.outcome):
        mine = group == name and year == years[cohort] and isinstance(outcome, str)
        for k, add in enumerate((mine and outcome == "Retained", mine, outcome == "Retained", True)):
            people[student][k] += bool(add)
    people = np.array(list(people.values()))
    random = np.random.default_rng(0)
    drawn = [people[random.integers(0, len(people), len(people))].sum(0) for _ in range(3000)]
    low, high = np.quantile([a / b - c / d for a, b, c, d in drawn], [0.025, 0.975])
    assert r.low == pytest.approx(low, abs=0.1 * (high - low)) and r.high == pytest.approx(high, abs=0.1 * (high - low))


def test_power_of_a_worked_example(spark, small_dir):
    for r in E.session_test_power(spark, small_dir).collect():
        assert r.power is None or 0.05 - 1e-6 <= r.power <= 1
    # A hundred students and a baseline of one half: standard error 0.05.
    assert E.FOUND_OFTEN * 0.05 == pytest.approx(0.1401, abs=1e-4)


def test_changes_turn_the_earlier_extract_into_the_later(spark):
    # Rows are made up for this test: (student, term, text), nulls and copies included.
    earlier = [(1, 1, "a"), (1, 1, "a"), (2, 1, None), (3, 1, "x"), (4, None, "n"), (5, 1, "same")]
    later = [(1, 1, "a"), (2, 1, "b"), (2, 1, None), (4, None, None), (5, 1, "same"), (6, 2, ""), (6, 2, "")]
    kind = "id int, term int, text string"
    found = extract_changes(spark.createDataFrame(earlier, kind), spark.createDataFrame(later, kind), ["id", "term"])
    assert {tuple(r) for r in found.collect()} == {
        (1, 1, "a", -1, "changed"), (2, 1, "b", 1, "changed"), (3, 1, "x", -1, "vanished"), (4, None, "n", -1, "changed"),
        (4, None, None, 1, "changed"), (6, 2, "", 2, "new")}


def test_changes_shuffle_each_row_once_and_like_rows_together(spark):
    rows = spark.createDataFrame([(1, 1, "a")], "id int, term int, first string")
    found = extract_changes(rows, rows.limit(0), ["id", "term"])
    assert [tuple(r) for r in found.collect()] == [(1, 1, "a", -1, "vanished")]
    plan = extract_changes(rows, rows, ["id", "term"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Sort [xxhash64(" in plan
