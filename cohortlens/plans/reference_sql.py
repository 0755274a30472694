"""Reference SQL for the study's queries, for checking the Spark plans.

Each student's raw rows give one row of counts, from which status and outcome
follow; entry rows are then repeated one by one.  The Spark plans work on counted
cells with weights instead.  The SQL is written for DuckDB over the input tables
registered as views under their table names.

DuckDB has no chi-square distribution; its upper tail is 1 minus the series
P(a, h) = sum over j of exp(-h + (a + j) ln h - lgamma(a + j + 1)) with
a = dof / 2 and h = statistic / 2, summed to 2000 terms.
"""

from __future__ import annotations


def _upper_tail(stat: str, dof: str) -> str:
    return (
        f"CASE WHEN {stat} IS NULL OR ({dof}) <= 0 THEN NULL WHEN {stat} = 0 THEN 1.0 "
        f"ELSE 1 - (SELECT sum(exp(-({stat}) / 2 + (({dof}) / 2.0 + j) * ln(({stat}) / 2) "
        f"- lgamma(({dof}) / 2.0 + j + 1))) FROM range(0, 2000) AS series(j)) END"
    )


ELIGIBLE = """
eligible AS (
  SELECT h.* FROM enrollment_history h
  WHERE h.admit_type IS NOT NULL AND h.admit_type <> '.'
    AND EXISTS (SELECT 1 FROM cohort_spec s
                WHERE s.cohort = h.cohort AND list_contains(s.admit_terms, h.admit_term))
)"""

YEARS = ELIGIBLE + """,
years AS (
  SELECT e.*, string_split(e.term_name, ' ')[1] AS season,
         TRY_CAST(string_split(e.term_name, ' ')[2] AS INTEGER) AS calendar_year,
         CASE WHEN regexp_matches(e.term_name, 'Spring|Winter|Summer')
              THEN TRY_CAST(string_split(e.term_name, ' ')[2] AS INTEGER) - 1
              ELSE TRY_CAST(string_split(e.term_name, ' ')[2] AS INTEGER) END AS academic_year
  FROM eligible e
)"""

PROFILE = YEARS + """,
placed AS (
  SELECT *, max(quarters) OVER student AS most, min(academic_year) OVER student AS first_year,
         min(term) FILTER (season = 'Fall') OVER student AS first_fall
  FROM years WINDOW student AS (PARTITION BY cohort, student_id)
),
students AS (
  SELECT cohort, student_id, most AS max_quarters, first_year, first_fall, first_fall + 10 AS target_term,
         bool_and(quarters IS NOT NULL) AS complete,
         count(*) FILTER (quarters = most) AS tie_rows,
         nullif(count(*) FILTER (season <> 'Summer' AND academic_year = first_year), 0) AS first_year_terms,
         count(*) FILTER (term = first_fall + 10) AS return_rows
  FROM placed GROUP BY ALL
),
status AS (
  SELECT cohort, student_id, max_quarters, tie_rows, first_year_terms, return_rows > 0 AS returned,
         tie_rows * greatest(return_rows, 1) AS multiplicity,
         CASE WHEN return_rows = 0 THEN if(max_quarters > 3, 'Stop-Out', 'Drop')
              WHEN first_year_terms IS NOT NULL THEN if(first_year_terms < 3, 'Stop-Out', 'Retained')
              END AS status,
         CASE WHEN return_rows = 0 THEN 'Drop/Trans/Stop'
              WHEN first_year_terms IS NOT NULL THEN 'Retained' END AS outcome
  FROM students WHERE complete
)"""

SNAPSHOT = PROFILE + """,
snapshot AS (
  SELECT * EXCLUDE (copy) FROM (
    SELECT y.cohort, y.student_id, y.admit_type, y.admit_term, y.term, y.term_name, y.quarters,
           y.academic_year, p.status, p.outcome, unnest(range(coalesce(p.multiplicity, 1))) AS copy
    FROM years y
    JOIN cohort_spec s ON s.cohort = y.cohort AND s.entry_term = y.term
    LEFT JOIN status p ON p.cohort = y.cohort AND p.student_id = y.student_id
    WHERE y.quarters = 1)
),
joined_raw AS (
  SELECT s.cohort, s.student_id, s.admit_term, s.admit_type, s.academic_year, s.status,
         s.outcome, o.group_name, o.group_code, o.dta_flag
  FROM snapshot s LEFT JOIN orientation_roster o
    ON o.cohort = s.cohort AND o.student_id = s.student_id
   AND o.admit_term IS NOT DISTINCT FROM s.admit_term
   AND o.admit_type IS NOT DISTINCT FROM s.admit_type
),
joined AS (
  SELECT j.cohort, j.student_id, j.admit_term, j.admit_type, j.academic_year, j.status,
         j.outcome,
         CASE WHEN sp.levels IS NULL THEN j.group_name
              WHEN list_contains(sp.levels, j.group_name) THEN j.group_name END AS group_name,
         j.group_code, j.dta_flag
  FROM joined_raw j JOIN cohort_spec sp ON sp.cohort = j.cohort
)"""

REPORT = SNAPSHOT + f""",
baseline AS (
  SELECT cohort, CAST(count(*) AS BIGINT) AS rows,
         CAST(sum(CASE WHEN outcome = 'Retained' THEN 1 ELSE 0 END) AS DOUBLE) / count(*)
           AS p_retained,
         CAST(sum(CASE WHEN outcome = 'Drop/Trans/Stop' THEN 1 ELSE 0 END) AS DOUBLE) / count(*)
           AS p_not_retained
  FROM joined GROUP BY cohort
),
counts AS (
  SELECT j.cohort, j.group_name,
         CAST(sum(CASE WHEN j.outcome = 'Retained' THEN 1 ELSE 0 END) AS BIGINT) AS retained,
         CAST(sum(CASE WHEN j.outcome = 'Drop/Trans/Stop' THEN 1 ELSE 0 END) AS BIGINT)
           AS not_retained
  FROM joined j JOIN cohort_spec sp ON sp.cohort = j.cohort
  WHERE j.academic_year = sp.report_year
    AND (sp.levels IS NULL OR coalesce(list_contains(sp.levels, j.group_name), false))
  GROUP BY j.cohort, j.group_name
),
totals AS (
  SELECT c.*, c.retained + c.not_retained AS total,
         CASE WHEN c.retained + c.not_retained > 0
              THEN CAST((100 * c.retained) // (c.retained + c.not_retained) AS VARCHAR) || ' %'
         END AS percent_retained
  FROM counts c
),
expected_own AS (
  SELECT t.*, b.p_retained, b.p_not_retained,
         t.total * b.p_retained AS expected_retained,
         t.total * b.p_not_retained AS expected_not_retained
  FROM totals t LEFT JOIN baseline b ON b.cohort = t.cohort
),
expected_fixed AS (
  SELECT t.*, b.p_retained, b.p_not_retained,
         t.total * b.p_retained AS expected_retained,
         t.total * b.p_not_retained AS expected_not_retained
  FROM totals t LEFT JOIN baseline b ON b.cohort = 1149
),
chi_own AS (
  SELECT e.*,
    CASE WHEN e.expected_retained = 0 OR e.expected_not_retained = 0 THEN NULL
         ELSE pow(e.retained - e.expected_retained, 2) / e.expected_retained
            + pow(e.not_retained - e.expected_not_retained, 2) / e.expected_not_retained
    END AS chi_square
  FROM expected_own e
),
chi_fixed AS (
  SELECT e.*,
    CASE WHEN e.expected_retained = 0 OR e.expected_not_retained = 0 THEN NULL
         ELSE pow(e.retained - e.expected_retained, 2) / e.expected_retained
            + pow(e.not_retained - e.expected_not_retained, 2) / e.expected_not_retained
    END AS chi_square
  FROM expected_fixed e
),
tested_own AS (
  SELECT c.*, {_upper_tail('c.chi_square', '1')} AS p_raw FROM chi_own c
),
tested_fixed AS (
  SELECT c.*, {_upper_tail('c.chi_square', '1')} AS p_raw FROM chi_fixed c
),
report_own AS (
  SELECT t.*, round_even(t.p_raw, 3) AS p_value FROM tested_own t
),
report_fixed AS (
  SELECT t.*, round_even(t.p_raw, 3) AS p_value FROM tested_fixed t
)"""

_STARS = """CASE WHEN p_value < 0.001 THEN '***' WHEN p_value < 0.01 THEN '**'
                 WHEN p_value < 0.05 THEN '*' WHEN p_value IS NOT NULL THEN '' END"""

_REPORT_SELECT = f"""SELECT cohort, group_name, retained, not_retained, total, percent_retained,
       chi_square, p_value, {_STARS} AS significance"""

CROSSTAB = """
flag_cells AS (
  SELECT cohort, dta_flag AS row_level, group_code AS col_level,
         CAST(count(*) AS BIGINT) AS observed
  FROM orientation_roster WHERE dta_flag IS NOT NULL AND group_code IS NOT NULL
  GROUP BY cohort, dta_flag, group_code
),
row_levels AS (SELECT DISTINCT cohort, row_level FROM flag_cells),
col_levels AS (SELECT DISTINCT cohort, col_level FROM flag_cells),
grid AS (
  SELECT r.cohort, r.row_level, c.col_level, coalesce(f.observed, 0) AS observed
  FROM row_levels r JOIN col_levels c ON c.cohort = r.cohort
  LEFT JOIN flag_cells f ON f.cohort = r.cohort AND f.row_level = r.row_level
                        AND f.col_level = c.col_level
)"""


def _independence(grid: str) -> str:
    """Pearson test over a completed grid CTE named ``grid``."""
    return f""",
margins AS (
  SELECT g.*,
         sum(observed) OVER (PARTITION BY cohort, row_level) AS row_total,
         sum(observed) OVER (PARTITION BY cohort, col_level) AS col_total,
         sum(observed) OVER (PARTITION BY cohort) AS n
  FROM {grid} g
),
shape AS (
  SELECT cohort, CAST(any_value(n) AS BIGINT) AS n,
         CAST(count(DISTINCT row_level) AS INTEGER) AS row_levels,
         CAST(count(DISTINCT col_level) AS INTEGER) AS col_levels
  FROM margins GROUP BY cohort
),
terms AS (
  SELECT m.cohort, CAST(m.row_total AS DOUBLE) * m.col_total / m.n AS e, m.observed AS o,
         s.row_levels, s.col_levels
  FROM margins m JOIN shape s ON s.cohort = m.cohort
),
stat AS (
  SELECT cohort,
         sum(pow(abs(o - e) - CASE WHEN row_levels = 2 AND col_levels = 2
                                   THEN least(0.5, abs(o - e)) ELSE 0 END, 2) / e) AS chi_square,
         bool_or(e < 5) AS low_expected
  FROM terms GROUP BY cohort
)
SELECT s.cohort, s.n, s.row_levels, s.col_levels, t.chi_square,
       (s.row_levels - 1) * (s.col_levels - 1) AS dof,
       {_upper_tail('t.chi_square', '(s.row_levels - 1) * (s.col_levels - 1)')} AS p_value,
       t.low_expected
FROM shape s JOIN stat t ON t.cohort = s.cohort WHERE s.n > 0"""


def _with(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select.strip() + "\n"


ELIGIBLE_RECORDS = _with(ELIGIBLE, "SELECT * FROM eligible")

ACADEMIC_YEAR = _with(YEARS, """SELECT cohort, student_id, term, term_name, quarters, season,
  calendar_year, academic_year FROM years""")

MAX_TENURE = _with(PROFILE, "SELECT cohort, student_id, max_quarters, tie_rows FROM status")

FIRST_YEAR = _with(PROFILE, """SELECT cohort, student_id, first_year FROM students
  WHERE first_year IS NOT NULL""")

FIRST_YEAR_TERMS = _with(PROFILE, """SELECT cohort, student_id, first_year_terms FROM students
  WHERE first_year_terms IS NOT NULL""")

RETURN_TARGET = _with(PROFILE, """SELECT cohort, student_id, first_fall, target_term FROM students
  WHERE first_fall IS NOT NULL""")

RETURNED_FLAG = _with(PROFILE, """SELECT cohort, student_id, target_term, return_rows > 0 AS returned,
  return_rows FROM students WHERE first_fall IS NOT NULL""")

RETENTION_STATUS = _with(PROFILE, """SELECT cohort, student_id, max_quarters, first_year_terms,
  returned, multiplicity, status FROM status""")

RETENTION_OUTCOME = _with(PROFILE, "SELECT cohort, student_id, status, outcome FROM status")

ENTRY_SNAPSHOT = _with(SNAPSHOT, "SELECT * FROM snapshot")

ATTACH_EXPOSURE = _with(SNAPSHOT, "SELECT * FROM joined")

LEFT_JOIN_COMPOSITE = _with(SNAPSHOT, "SELECT * FROM joined_raw")

MULTI_COHORT_REPORT = _with(REPORT, _REPORT_SELECT + " FROM report_own")

MULTI_COHORT_REPORT_FIXED_BASELINE = _with(REPORT, _REPORT_SELECT + " FROM report_fixed")

RETENTION_REPORT = _with(REPORT, _REPORT_SELECT + " FROM report_own WHERE cohort = 1149")

BASELINE_RATES = _with(REPORT, "SELECT cohort, rows, p_retained, p_not_retained FROM baseline")

RETENTION_BY_GROUP = _with(REPORT, """SELECT cohort, group_name, retained, not_retained, total,
  percent_retained FROM totals""")

EXPECTED_COUNTS = _with(REPORT, """SELECT cohort, group_name, retained, not_retained, total,
  expected_retained, expected_not_retained FROM expected_own""")

GROUP_CHI_SQUARE = _with(REPORT, "SELECT cohort, group_name, chi_square FROM report_own")

GROUP_P_VALUE = _with(REPORT, """SELECT cohort, group_name, chi_square, p_raw, p_value
  FROM report_own""")

SIGNIFICANCE_STARS = _with(REPORT, f"""SELECT cohort, group_name, p_value, {_STARS} AS significance
  FROM report_own""")

GROUP_COUNT = _with(SNAPSHOT, """SELECT cohort, group_name, outcome, CAST(count(*) AS BIGINT) AS n
  FROM joined GROUP BY ALL""")

INDEPENDENCE_TEST = _with(CROSSTAB, _independence("grid"))

CROSSTAB_COMPLETE = _with(CROSSTAB, "SELECT cohort, row_level, col_level, observed FROM grid")

# ---------------------------------------------------------------- single-table operations

_HISTORY_COLS = ("student_id, cohort, admit_type, admit_term, term, term_name, quarters, "
                 "major_desc, extracted_at")

FILTER_SENTINEL = f"""SELECT {_HISTORY_COLS} FROM enrollment_history
WHERE admit_type IS NOT NULL AND admit_type <> '.'
"""

FILTER_NOT_IN = f"""SELECT {_HISTORY_COLS} FROM enrollment_history h
WHERE h.admit_term IS NULL OR NOT EXISTS (
  SELECT 1 FROM cohort_spec s WHERE s.cohort = h.cohort AND list_contains(s.admit_terms, h.admit_term))
"""

FILTER_COMPARE = f"""SELECT {", ".join("h." + c for c in _HISTORY_COLS.split(", "))}
FROM enrollment_history h JOIN cohort_spec s ON s.cohort = h.cohort
WHERE h.quarters = 1 AND h.term = s.entry_term
"""

FILTER_IN = """SELECT o.student_id, o.cohort, o.admit_term, o.admit_type, o.group_name, o.group_code,
       o.dta_flag, o.session_date
FROM orientation_roster o JOIN cohort_spec s ON s.cohort = o.cohort
WHERE o.cohort = 1149 AND list_contains(s.levels, o.group_name)
"""

PROJECT = """SELECT student_id, admit_term, admit_type, group_name, group_code, dta_flag
FROM orientation_roster
"""

DERIVE_COLUMNS = """SELECT student_id, cohort, term, CAST(term % 10 AS INTEGER) AS season_digit,
       CAST(1900 + term // 10 AS INTEGER) AS code_year, term + 10 AS next_year_term,
       term % 10 = 9 AS is_fall
FROM enrollment_history
"""

SPLIT_COLUMNS = """SELECT student_id, term, term_name, string_split(term_name, ' ')[1] AS name1,
       string_split(term_name, ' ')[2] AS name2
FROM enrollment_history
"""

REGEX_MATCH = """SELECT student_id, term, term_name,
       coalesce(regexp_matches(term_name, 'Spring|Winter|Summer'), false) AS off_season
FROM enrollment_history
"""

LENIENT_CAST = """SELECT student_id, term, string_split(term_name, ' ')[2] AS name2,
       TRY_CAST(string_split(term_name, ' ')[2] AS DOUBLE) AS year_num,
       TRY_CAST(trunc(TRY_CAST(string_split(term_name, ' ')[2] AS DOUBLE)) AS INTEGER) AS year_int
FROM enrollment_history
"""

CATEGORICAL_LEVELS = """SELECT o.student_id, o.group_name,
       CASE WHEN list_contains(s.levels, o.group_name) THEN o.group_name END AS level,
       CASE WHEN list_contains(s.levels, o.group_name)
            THEN CAST(list_position(s.levels, o.group_name) AS INTEGER) END AS position
FROM orientation_roster o JOIN cohort_spec s ON s.cohort = o.cohort
WHERE o.cohort = 1149
"""

# ---------------------------------------------------------------- joins and selections

LEFT_JOIN = _with(PROFILE, """SELECT y.cohort, y.student_id, y.term, y.season, y.academic_year,
  m.first_year FROM years y LEFT JOIN students m ON m.cohort = y.cohort AND m.student_id = y.student_id""")

LEFT_JOIN_CHAIN = _with(PROFILE, """SELECT * EXCLUDE (copy) FROM (
  SELECT cohort, student_id, max_quarters, first_year_terms, returned, unnest(range(multiplicity)) AS copy
  FROM status)""")

ROWS_AT_GROUP_MAX = _with(PROFILE, """SELECT y.cohort, y.student_id, y.term, y.term_name, y.quarters
  FROM years y JOIN status p ON p.cohort = y.cohort AND p.student_id = y.student_id
  WHERE y.quarters = p.max_quarters""")

ROW_AT_GROUP_MIN_YEARS = _with(PROFILE, """SELECT cohort, student_id, first_year AS academic_year
  FROM students WHERE first_year IS NOT NULL""")

NULL_LOGIC = _with(PROFILE, """SELECT cohort, student_id, status IS NULL AS unlabelled,
  (NOT returned) AND max_quarters <= 3 AS short_no_return,
  first_year_terms >= 3 AS full_first_year FROM status""")

COHORT_STATUS_SUMMARY = _with(PROFILE, """SELECT cohort, status, outcome,
  CAST(count(*) AS BIGINT) AS students,
  count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share
  FROM status GROUP BY cohort, status, outcome""")

IF_ELSE = _with(SNAPSHOT, """SELECT cohort, student_id, group_name,
  CASE WHEN group_name = 'No Session ' THEN 'No' WHEN group_name IS NOT NULL THEN 'Yes' END
    AS attended FROM joined""")

SHARE_OF_TOTAL = _with(SNAPSHOT, """SELECT cohort, outcome, CAST(count(*) AS BIGINT) AS n,
  CAST(sum(count(*)) OVER (PARTITION BY cohort) AS BIGINT) AS total,
  count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share
  FROM joined GROUP BY cohort, outcome""")

# ---------------------------------------------------------------- report pieces

PIVOT_COUNTS = _with(SNAPSHOT, """SELECT j.cohort, j.group_name,
  CAST(sum(CASE WHEN j.outcome = 'Retained' THEN 1 END) AS BIGINT) AS retained,
  CAST(sum(CASE WHEN j.outcome = 'Drop/Trans/Stop' THEN 1 END) AS BIGINT) AS not_retained,
  CAST(sum(CASE WHEN j.outcome IS NULL THEN 1 END) AS BIGINT) AS unlabelled
  FROM joined j JOIN cohort_spec sp ON sp.cohort = j.cohort
  WHERE j.academic_year = sp.report_year
    AND (sp.levels IS NULL OR coalesce(list_contains(sp.levels, j.group_name), false))
  GROUP BY j.cohort, j.group_name""")

FILL_NULL = _with(SNAPSHOT, """SELECT j.cohort, j.group_name,
  CAST(coalesce(sum(CASE WHEN j.outcome = 'Retained' THEN 1 END), 0) AS BIGINT) AS retained,
  CAST(coalesce(sum(CASE WHEN j.outcome = 'Drop/Trans/Stop' THEN 1 END), 0) AS BIGINT)
    AS not_retained,
  CAST(coalesce(sum(CASE WHEN j.outcome IS NULL THEN 1 END), 0) AS BIGINT) AS unlabelled
  FROM joined j JOIN cohort_spec sp ON sp.cohort = j.cohort
  WHERE j.academic_year = sp.report_year
    AND (sp.levels IS NULL OR coalesce(list_contains(sp.levels, j.group_name), false))
  GROUP BY j.cohort, j.group_name""")

PERCENT_LABEL = _with(REPORT, """SELECT cohort, group_name, retained, total, percent_retained
  FROM totals""")

SCALAR_LOOKUP = _with(REPORT, """SELECT cohort, group_name, total, p_retained, p_not_retained
  FROM expected_fixed""")

ARITHMETIC = _with(REPORT, """SELECT cohort, group_name,
  retained - expected_retained AS dev_retained,
  not_retained - expected_not_retained AS dev_not_retained,
  pow(retained - expected_retained, 2) AS sq_retained,
  pow(not_retained - expected_not_retained, 2) AS sq_not_retained FROM expected_own""")

ROUND_DIGITS = _with(REPORT, "SELECT cohort, group_name, p_raw, p_value FROM report_own")

ORDER_BY_LEVELS = _with(REPORT, f"""SELECT r.cohort,
  CAST(row_number() OVER (PARTITION BY r.cohort ORDER BY
       CASE WHEN list_contains(sp.levels, r.group_name)
            THEN list_position(sp.levels, r.group_name) END NULLS LAST,
       r.group_name NULLS LAST) AS INTEGER) AS position,
  r.group_name, r.retained, r.not_retained, r.total, r.percent_retained,
  {_STARS.replace('p_value', 'r.p_value')} AS significance
  FROM report_own r JOIN cohort_spec sp ON sp.cohort = r.cohort""")

JOIN_AUDIT = "WITH " + SNAPSHOT.strip() + """,
right_keys AS (
  SELECT cohort, student_id, admit_term, admit_type, count(*) AS copies
  FROM orientation_roster GROUP BY ALL
),
left_keys AS (
  SELECT cohort, student_id, admit_term, admit_type, count(*) AS rows
  FROM snapshot GROUP BY ALL
),
audit_left AS (
  SELECT l.cohort, sum(l.rows) AS rows_in, sum(l.rows * coalesce(r.copies, 1)) AS rows_out,
         sum(CASE WHEN r.copies IS NULL THEN l.rows ELSE 0 END) AS unmatched
  FROM left_keys l LEFT JOIN right_keys r
    ON r.cohort = l.cohort AND r.student_id = l.student_id
   AND r.admit_term IS NOT DISTINCT FROM l.admit_term
   AND r.admit_type IS NOT DISTINCT FROM l.admit_type
  GROUP BY l.cohort
),
orphans AS (
  SELECT r.* FROM right_keys r WHERE NOT EXISTS (
    SELECT 1 FROM left_keys l WHERE l.cohort = r.cohort AND l.student_id = r.student_id
      AND l.admit_term IS NOT DISTINCT FROM r.admit_term
      AND l.admit_type IS NOT DISTINCT FROM r.admit_type)
),
audit_right AS (
  SELECT cohort, count(*) FILTER (WHERE copies > 1) AS duplicate_keys FROM right_keys GROUP BY cohort
),
audit_orphans AS (SELECT cohort, count(*) AS orphan_keys FROM orphans GROUP BY cohort)
SELECT s.cohort, CAST(coalesce(a.rows_in, 0) AS BIGINT) AS rows_in,
       CAST(coalesce(a.rows_out, 0) AS BIGINT) AS rows_out,
       CAST(coalesce(a.unmatched, 0) AS BIGINT) AS unmatched,
       CAST(coalesce(b.duplicate_keys, 0) AS BIGINT) AS duplicate_keys,
       CAST(coalesce(o.orphan_keys, 0) AS BIGINT) AS orphan_keys
FROM cohort_spec s LEFT JOIN audit_left a ON a.cohort = s.cohort
LEFT JOIN audit_right b ON b.cohort = s.cohort
LEFT JOIN audit_orphans o ON o.cohort = s.cohort
"""

# ---------------------------------------------------------------- contingency tables

CROSSTAB_TRANSPOSE = _with(CROSSTAB, """SELECT cohort, col_level AS row_level, row_level AS col_level,
  observed FROM grid""")

_HEAD = CROSSTAB + """,
head AS (
  SELECT g.* FROM grid g
  WHERE (SELECT count(*) FROM row_levels r
         WHERE r.cohort = g.cohort AND r.row_level < g.row_level) < 6
)"""

HEAD_LEVELS = _with(_HEAD, "SELECT cohort, row_level, col_level, observed FROM head")

CELL_MAGNITUDES = _with(CROSSTAB, """SELECT cohort, col_level AS row_level, row_level AS col_level,
  observed, CAST(observed AS DOUBLE) / max(observed) OVER (PARTITION BY cohort) AS relative_size
  FROM grid""")

ASSOCIATION_RESIDUALS = _with(_HEAD + """,
head_margins AS (
  SELECT h.*,
         CAST(sum(observed) OVER (PARTITION BY cohort, row_level) AS DOUBLE)
           * sum(observed) OVER (PARTITION BY cohort, col_level)
           / sum(observed) OVER (PARTITION BY cohort) AS expected
  FROM head h
),
head_residuals AS (
  SELECT m.*, CASE WHEN m.expected > 0
                   THEN (m.observed - m.expected) / sqrt(m.expected) END AS residual
  FROM head_margins m
)""", """SELECT cohort, row_level, col_level, observed, expected, residual,
  CASE WHEN residual > 4 THEN '+4' WHEN residual > 2 THEN '+2' WHEN residual < -4 THEN '-4'
       WHEN residual < -2 THEN '-2' ELSE '0' END AS band
  FROM head_residuals""")

SESSION_OUTCOME_INDEPENDENCE = "WITH " + SNAPSHOT.strip() + """,
so_cells AS (
  SELECT j.cohort, j.outcome AS row_level, j.group_name AS col_level,
         CAST(count(*) AS BIGINT) AS observed
  FROM joined j JOIN cohort_spec sp ON sp.cohort = j.cohort
  WHERE j.academic_year = sp.report_year AND j.outcome IS NOT NULL AND j.group_name IS NOT NULL
  GROUP BY ALL
),
so_rows AS (SELECT DISTINCT cohort, row_level FROM so_cells),
so_cols AS (SELECT DISTINCT cohort, col_level FROM so_cells),
so_grid AS (
  SELECT r.cohort, r.row_level, c.col_level, coalesce(f.observed, 0) AS observed
  FROM so_rows r JOIN so_cols c ON c.cohort = r.cohort
  LEFT JOIN so_cells f ON f.cohort = r.cohort AND f.row_level = r.row_level
                      AND f.col_level = c.col_level
)""" + _independence("so_grid") + "\n"

# Queries whose rows equal another query's rows.
ORIENTATION_INDEPENDENCE_STUDY = INDEPENDENCE_TEST
CSV_SINK = ATTACH_EXPOSURE
LABELLED_SNAPSHOT_EXPORT = ENTRY_SNAPSHOT
COHORT_RETENTION_STUDY = MULTI_COHORT_REPORT
STREAMING_COHORT_REPORT = MULTI_COHORT_REPORT
STREAMING_RETENTION_STATUS = RETENTION_OUTCOME

RENAME_COLUMNS = "SELECT cohort, position, group_name AS \"Orientation Code\", " \
    "retained AS \"Retained\", not_retained AS \"Not Retained\", total AS \"Total\", " \
    "percent_retained AS \"Percent Retained\", significance AS \"Statistical Significance\" " \
    "FROM (" + ORDER_BY_LEVELS.strip() + ") AS ordered\n"
