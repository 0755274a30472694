"""Edge cases of the retention rules, the baseline tests and the contingency tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import contingency as CT
from cohortlens.plans import cohorts as C
from cohortlens.plans import reports as RP
from cohortlens.sources.tables import CohortSpec

SEASONS = {1: "Winter", 3: "Spring", 6: "Summer", 9: "Fall"}
HISTORY_DDL = ("student_id bigint, cohort int, admit_type string, admit_term int, term int, "
               "term_name string, quarters int, major_desc string, extracted_at timestamp")
ROSTER_DDL = ("student_id bigint, cohort int, admit_term int, admit_type string, "
              "group_name string, group_code string, dta_flag string, session_date date")
SPEC_DDL = ("cohort int, entry_term int, admit_terms array<int>, report_year int, "
            "levels array<string>, extract_end_term int")
ADMIT_TERMS = [1149, 1151, 1153, 1156, 1159, 1161, 1163, 1166, 1169, 1171, 1173, 1176, 1179]
LEVELS = ["Campus", "None Attended ", "Online", "Transfer"]
T0 = dt.datetime(2017, 10, 1)


def term_name(code: int) -> str:
    return f"{SEASONS[code % 10]} {1900 + code // 10}"


# Each student's history as (term, quarters) pairs.
HISTORIES = {
    1: [(1149, 1), (1151, 2), (1153, 3), (1159, 4)],
    2: [(1149, 1)],
    3: [(1149, 1), (1151, 2), (1153, 3)],
    4: [(1149, 1), (1151, 2), (1153, 3), (1161, 4)],
    5: [(1149, 1), (1151, 2), (1159, 3)],
    6: [(1149, 1), (1151, 2), (1156, 3), (1159, 4)],
    7: [(1146, 0), (1149, 1), (1151, 2), (1153, 3), (1159, 4)],
    8: [(1149, 1), (1151, 2), (1153, 2)],
    9: [(1149, 1), (1151, None), (1159, 3)],
    10: [(1151, 1), (1153, 2), (1159, 3), (1169, 4)],
    11: [(1149, 1), (1169, 2)],
    12: [(1149, 1), (1151, 2), (1153, 3), (1159, 4), (1159, 4)],
    13: [(1151, 1), (1153, 2)],
}

# Expected (max_quarters, first_year_terms, returned, status, outcome, multiplicity).
EXPECTED = {
    1: (4, 3, True, "Retained", "Retained", 1),
    2: (1, 1, False, "Drop", "Drop/Trans/Stop", 1),
    3: (3, 3, False, "Drop", "Drop/Trans/Stop", 1),
    4: (4, 3, False, "Stop-Out", "Drop/Trans/Stop", 1),
    5: (3, 2, True, "Stop-Out", "Retained", 1),
    6: (4, 2, True, "Stop-Out", "Retained", 1),
    7: (4, None, True, None, None, 1),
    8: (2, 3, False, "Drop", "Drop/Trans/Stop", 2),
    10: (4, 2, True, "Stop-Out", "Retained", 1),
    11: (2, 1, False, "Drop", "Drop/Trans/Stop", 1),
    12: (4, 3, True, "Retained", "Retained", 4),
    13: (2, 2, False, "Drop", "Drop/Trans/Stop", 1),
}

ROSTER = [
    (8, "Campus"), (2, "None Attended "), (5, "None Attended "), (9, "None Attended "),
    (1, "Online"), (1, "Transfer"), (4, "Transfer"), (6, "Transfer"), (7, "Transfer"),
    (12, "Transfer"), (3, "None Attended"),
]


def history_rows():
    rows = []
    for sid, items in HISTORIES.items():
        for term, q in items:
            rows.append((sid, 1149, "TR", 1149, term, term_name(term), q, "Biology", T0))
    # Students removed by the eligibility filter: missing-marker and NULL admit
    # types, and an admit term off the list.
    rows.append((14, 1149, ".", 1149, 1149, "Fall 2014", 1, "Biology", T0))
    rows.append((15, 1149, None, 1149, 1149, "Fall 2014", 1, "Biology", T0))
    rows.append((16, 1149, "TR", 1139, 1149, "Fall 2014", 1, "Biology", T0))
    return rows


def build_fixture_a(spark):
    """History, roster, and the specification with and without declared levels."""
    history = spark.createDataFrame(history_rows(), HISTORY_DDL)
    roster = spark.createDataFrame(
        [(sid, 1149, 1149, "TR", g, "W01", "Y", None) for sid, g in ROSTER], ROSTER_DDL)

    def spec(levels):
        return CohortSpec(spark.createDataFrame(
            [(1149, 1149, ADMIT_TERMS, 2014, levels, 1179)], SPEC_DDL))

    return history, roster, spec(LEVELS), spec(None)


@pytest.fixture(scope="module")
def fixture_a(spark):
    return build_fixture_a(spark)


def test_status_rules(fixture_a):
    history, _, spec, _ = fixture_a
    plan = C.build(history, spec)
    got = {
        r.student_id: (r.max_quarters, r.first_year_terms, r.returned, r.status, r.outcome,
                       r.multiplicity)
        for r in plan.status.collect()
    }
    assert got == EXPECTED


def test_snapshot_multiplies_rows(fixture_a):
    history, roster, spec, _ = fixture_a
    plan = C.build(history, spec)
    snap = C.expand(plan.snapshot_w, C.SNAPSHOT_COLUMNS)
    assert snap.count() == 15
    per_student = {r.student_id: r["count"] for r in snap.groupBy("student_id").count().collect()}
    assert per_student[12] == 4 and per_student[8] == 2
    assert snap.where("student_id = 9").first().status is None
    joined = C.expand(plan.exposure_w(roster, spec), C.EXPOSED_COLUMNS)
    outcomes = {r.outcome: r["count"] for r in joined.groupBy("outcome").count().collect()}
    assert joined.count() == 16
    assert outcomes == {"Retained": 8, "Drop/Trans/Stop": 6, None: 2}


def test_report_with_levels(fixture_a):
    history, roster, spec, _ = fixture_a
    plan = C.build(history, spec)
    cells = RP.outcome_cells(plan.exposure_w(roster, spec))
    base = RP.baseline_rates(cells).first()
    assert base.p_retained == pytest.approx(0.5) and base.p_not_retained == pytest.approx(0.375)
    rows = {r.group_name: r for r in RP.session_report(cells, spec).collect()}
    assert set(rows) == {"Campus", "None Attended ", "Online", "Transfer"}
    expect = {
        "Campus": (0, 2, "0 %", 3.083333, 0.079),
        "None Attended ": (1, 1, "50 %", 0.083333, 0.773),
        "Online": (1, 0, "100 %", 0.875, 0.350),
        "Transfer": (6, 1, "85 %", 2.791667, 0.095),
    }
    for g, (ret, nret, pct, chi, p) in expect.items():
        r = rows[g]
        assert (r.retained, r.not_retained, r.percent_retained) == (ret, nret, pct)
        assert r.chi_square == pytest.approx(chi, abs=1e-6)
        assert r.p_value == pytest.approx(p)
        assert r.significance == ""


def test_report_without_levels(fixture_a):
    history, roster, _, spec = fixture_a
    plan = C.build(history, spec)
    rows = {r.group_name: r for r in
            RP.session_report(RP.outcome_cells(plan.exposure_w(roster, spec)), spec).collect()}
    assert (rows["None Attended"].retained, rows["None Attended"].not_retained) == (0, 1)
    assert (rows[None].retained, rows[None].not_retained) == (0, 1)


BASELINE_CASES = [
    # retained, not_retained, percent, chi_square, unrounded p, rounded p, stars
    (75, 25, "75 %", 0.0, 1.0, 1.0, ""),
    (85, 15, "85 %", 5.333333, 0.020921, 0.021, "*"),
    (88, 12, "88 %", 9.013333, 0.002680, 0.003, "**"),
    (29, 71, "29 %", 112.853333, 0.0, 0.0, "***"),
    (2, 1, "66 %", 0.111111, 0.738883, 0.739, ""),
    (4, 0, "100 %", 1.333333, 0.248213, 0.248, ""),
    (3, 4, "42 %", 3.857143, 0.049535, 0.05, ""),
]


def test_tests_against_fixed_baseline(spark):
    counts = spark.createDataFrame(
        [(i, r, n) for i, (r, n, *_) in enumerate(BASELINE_CASES)],
        "group_name int, retained long, not_retained long",
    ).withColumns({
        "total": F.col("retained") + F.col("not_retained"),
        "p_retained": F.lit(0.75),
        "p_not_retained": F.lit(0.25),
    })
    from cohortlens.functions.stats import percent_label

    tested = RP.with_tests(RP.with_expected(counts)).withColumn(
        "percent_retained", percent_label("retained", "total"))
    got = {r.group_name: r for r in tested.collect()}
    for i, (_, _, pct, chi, p_raw, p_value, stars) in enumerate(BASELINE_CASES):
        r = got[i]
        assert r.percent_retained == pct
        assert r.chi_square == pytest.approx(chi, abs=1e-6)
        assert r.p_raw == pytest.approx(p_raw, abs=1e-6)
        assert r.p_value == pytest.approx(p_value, abs=1e-12)
        assert r.significance == stars


def test_zero_expected_gives_null_test(spark):
    counts = spark.createDataFrame([(1, 3, 0, 3, 1.0, 0.0)],
                                   "group_name int, retained long, not_retained long, total long, "
                                   "p_retained double, p_not_retained double")
    r = RP.with_tests(RP.with_expected(counts)).first()
    assert r.chi_square is None and r.p_value is None and r.significance is None


CONTINGENCY_CASES = [
    # counts, chi_square (corrected), dof, p_value, uncorrected, first residual, low expected
    ([[12, 5], [7, 9]], 1.455996, 1, 0.227568, 2.430576, 0.707074, False),
    ([[5, 5], [5, 6]], 0.0, 1, 1.0, 0.043388, 0.109109, True),
    ([[30, 10, 10], [10, 20, 20]], 16.666667, 2, 0.000240, 16.666667, 2.236068, False),
    ([[3, 0, 1], [1, 2, 2]], 3.2625, 2, 0.195685, 3.2625, 0.916667, True),
]


def _expand(spark, counts, with_nulls=True):
    rows = []
    for i, row in enumerate(counts):
        for j, n in enumerate(row):
            rows += [(1, f"r{i}", f"c{j}")] * n
    if with_nulls:
        rows += [(1, None, "c0"), (1, "r0", None), (1, None, None)]
    return spark.createDataFrame(rows, "cohort int, a string, b string")


@pytest.mark.parametrize("case", CONTINGENCY_CASES)
def test_independence(spark, case):
    counts, chi, dof, p, plain, resid0, low = case
    table = CT.cells(_expand(spark, counts), "a", "b", ["cohort"])
    r = CT.independence_test(table, ["cohort"]).first()
    assert r.chi_square == pytest.approx(chi, abs=1e-6)
    assert r.dof == dof
    assert r.p_value == pytest.approx(p, abs=1e-6)
    assert r.low_expected == low
    assert r.n == sum(map(sum, counts))
    u = CT.independence_test(table, ["cohort"], correct=False).first()
    assert u.chi_square == pytest.approx(plain, abs=1e-6)
    resid = CT.with_residuals(CT.complete(table, ["cohort"]), ["cohort"])
    first = resid.where("row_level = 'r0' AND col_level = 'c0'").first()
    assert first.residual == pytest.approx(resid0, abs=1e-6)
    squares = resid.agg(F.sum(F.pow("residual", 2))).first()[0]
    assert squares == pytest.approx(plain, abs=1e-6)
    swapped = CT.independence_test(CT.transpose(table), ["cohort"]).first()
    assert swapped.chi_square == pytest.approx(r.chi_square, abs=1e-9)


def test_single_level_has_no_p_value(spark):
    table = CT.cells(_expand(spark, [[3, 4]], with_nulls=False), "a", "b", ["cohort"])
    r = CT.independence_test(table, ["cohort"]).first()
    assert r.dof == 0 and r.p_value is None
