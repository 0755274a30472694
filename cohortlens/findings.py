"""Further analyses of the retention study: where students are lost, and how far its data can be trusted.

As in ``cohortlens.runs``, each function takes a SparkSession and the folder
holding the Parquet input tables.  The SQL beside a query states the same result
in plain relational terms; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens import runs
from cohortlens.functions.terms import ONE_YEAR
from cohortlens.operators import contingency as CT
from cohortlens.operators.relational import join_with_suffixes, left_join_null_safe
from cohortlens.plans import cohorts as C
from cohortlens.plans import reference_sql as S
from cohortlens.plans import reports as RP
from cohortlens.sources.storage import cut_lineage, job_dir
from cohortlens.sources.tables import HISTORY, load_inputs, read_table

#: Last digits of term codes: Winter, Spring, Summer and Fall.
SEASON_DIGITS = (1, 3, 6, 9)


def _plan(spark: SparkSession, data_dir: str):
    inputs = load_inputs(spark, data_dir)
    return inputs, C.build(inputs.history, inputs.spec)


def persistence_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and term since entry, the share of entering students enrolled in that term.

    Every term from entry to the end of the extract has a row, Summers included,
    even if nobody was enrolled.
    """
    inputs, plan = _plan(spark, data_dir)
    # A student's distinct terms are few; the null stands for the student as such.
    students = plan.labelled.groupBy(*C.KEYS).agg(
        F.max("entry").alias("entered"), F.collect_set("term").alias("terms")).where("entered")
    counts = cut_lineage(students.select(
        "cohort", F.explode(F.concat(F.array(F.lit(None).cast("int")), "terms")).alias("term")
    ).groupBy("cohort", "term").agg(F.count("*").alias("n")))
    codes = F.filter(F.sequence("entry_term", "extract_end_term"), lambda t: (t % 10).isin(*SEASON_DIGITS))
    terms = inputs.spec.df.where("entry_term <= extract_end_term").select(
        "cohort", F.posexplode(codes).alias("term_offset", "term"))
    entered = counts.where("term is null").select("cohort", F.col("n").alias("students"))
    enrolled = F.coalesce("n", F.lit(0)).cast("long")
    return terms.join(entered, "cohort").join(counts, ["cohort", "term"], "left").select(
        "cohort", "term_offset", "term", "students", enrolled.alias("enrolled"),
        (enrolled / F.col("students")).alias("share"))


PERSISTENCE_BY_TERM = f"""WITH snapshot AS ({S.ENTRY_SNAPSHOT}), eligible_rows AS ({S.ELIGIBLE_RECORDS}),
students AS (SELECT DISTINCT cohort, student_id FROM snapshot),
codes AS (
  SELECT cohort, unnest(range(entry_term, extract_end_term + 1)) AS term FROM cohort_spec
),
numbered AS (
  SELECT cohort, CAST(term AS INTEGER) AS term,
         CAST(row_number() OVER (PARTITION BY cohort ORDER BY term) - 1 AS INTEGER) AS term_offset
  FROM codes WHERE term % 10 IN (1, 3, 6, 9)
)
SELECT n.cohort, n.term_offset, n.term, count(DISTINCT s.student_id) AS students,
       count(DISTINCT e.student_id) AS enrolled,
       count(DISTINCT e.student_id) / count(DISTINCT s.student_id) AS share
FROM numbered n JOIN students s ON s.cohort = n.cohort
LEFT JOIN eligible_rows e ON e.cohort = s.cohort AND e.student_id = s.student_id AND e.term = n.term
GROUP BY ALL"""


def retention_by_admit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and admit type, students retained or not, tested against the cohort's baseline.

    Each student counts once per admit type, however often their rows repeat.
    """
    inputs, plan = _plan(spark, data_dir)
    years = inputs.spec.side("cohort", "report_year")
    reported = F.coalesce(F.col("academic_year") == F.col("report_year"), F.lit(False))
    students = plan.snapshot_w.join(years, "cohort").groupBy(*C.KEYS, "admit_type").agg(
        F.max("outcome").alias("outcome"), F.max(reported).alias("reported"))
    cells = students.groupBy("cohort", "admit_type", "outcome", "reported").agg(F.count("*").alias("n"))
    counts = RP.count_outcomes(RP.with_cohort_baseline(cells).where("reported"), ["cohort", "admit_type"],
                               carry=("p_retained", "p_not_retained"))
    return RP.with_tests(RP.with_expected(counts)).select(
        "cohort", "admit_type", *[c for c in RP.REPORT_COLUMNS if c not in ("cohort", "group_name")])


def attended_students(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    """(cohort, student_id, by, attended, outcome) for students of the report year with a known outcome.

    A student with any session attended counts as attended; one with only "No
    Session" rows as absent; one about whom the roster says nothing has a null.
    """
    inputs, plan = _plan(spark, data_dir)
    joined = plan.exposure_w(inputs.roster, inputs.spec, apply_levels=False).where("outcome is not null").join(
        inputs.spec.side("cohort", "report_year"), "cohort").where("academic_year = report_year")
    name = F.lower(F.regexp_replace("group_name", r"[\s\p{Z}]+", ""))
    return joined.withColumn("attended", F.when(name != "", name != "nosession")).groupBy(*C.KEYS, *by).agg(
        F.max("attended").alias("attended"), F.max("outcome").alias("outcome"))


def attendance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, whether students who attended an orientation session are retained more often than others."""
    students = attended_students(spark, data_dir)
    table = cut_lineage(CT.cells(students, "attended", "outcome", ["cohort"]))

    def number(condition):
        return F.coalesce(F.sum(F.when(condition, F.col(CT.OBS))), F.lit(0)).cast("long")

    retained = F.col(CT.COL) == C.RETAINED
    counts = table.groupBy("cohort").agg(
        number(F.col(CT.ROW)).alias("attended"), number(F.col(CT.ROW) & retained).alias("attended_retained"),
        number(~F.col(CT.ROW)).alias("absent"), number(~F.col(CT.ROW) & retained).alias("absent_retained"))
    difference = F.try_divide("attended_retained", "attended") - F.try_divide("absent_retained", "absent")
    tests = CT.independence_test(table, ["cohort"]).select("cohort", "chi_square", "p_value")
    return counts.withColumn("difference", difference).join(tests, "cohort")


ATTENDANCE_COUNTS = f"""WITH joined_rows AS ({S.LEFT_JOIN_COMPOSITE}),
named AS (
  SELECT j.cohort, j.student_id, j.outcome,
         lower(regexp_replace(j.group_name, '[\\s\\p{{Z}}]+', '', 'g')) AS name
  FROM joined_rows j JOIN cohort_spec s ON s.cohort = j.cohort AND s.report_year = j.academic_year
  WHERE j.outcome IS NOT NULL
),
students AS (
  SELECT cohort, student_id, outcome, bool_or(name <> 'nosession') AS attended
  FROM named WHERE name <> '' GROUP BY ALL
)
SELECT cohort, count(*) FILTER (attended) AS attended,
       count(*) FILTER (attended AND outcome = 'Retained') AS attended_retained,
       count(*) FILTER (NOT attended) AS absent,
       count(*) FILTER (NOT attended AND outcome = 'Retained') AS absent_retained
FROM students GROUP BY cohort"""


def admission_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions at entry that no roster row of the student has, beside those that the roster has.

    An admission is an admit term and type, null equal to null.  These are the
    students whom the study's session join misses although the roster lists them.
    """
    inputs, plan = _plan(spark, data_dir)
    entered = C.entry_rows(plan.eligible, inputs.spec).groupBy(*C.JOIN_KEYS).agg(F.count("*").alias("rows"))
    listed = inputs.roster.groupBy(*C.JOIN_KEYS).agg(F.count("*").alias("rows"))
    missed = left_join_null_safe(entered, listed, C.JOIN_KEYS, how="left_anti")
    return join_with_suffixes(missed, listed, C.KEYS).select(
        *C.KEYS, "admit_term_x", "admit_type_x", "rows_x", "admit_term_y", "admit_type_y", "rows_y")


ADMISSION_MISMATCHES = f"""WITH eligible_rows AS ({S.ELIGIBLE_RECORDS}),
entered AS (
  SELECT e.cohort, e.student_id, e.admit_term, e.admit_type, count(*) AS n
  FROM eligible_rows e JOIN cohort_spec s ON s.cohort = e.cohort AND s.entry_term = e.term
  WHERE e.quarters = 1 GROUP BY ALL
),
listed AS (
  SELECT cohort, student_id, admit_term, admit_type, count(*) AS n FROM orientation_roster GROUP BY ALL
)
SELECT e.cohort, e.student_id, e.admit_term AS admit_term_x, e.admit_type AS admit_type_x, e.n AS rows_x,
       r.admit_term AS admit_term_y, r.admit_type AS admit_type_y, r.n AS rows_y
FROM entered e JOIN listed r ON r.cohort = e.cohort AND r.student_id = e.student_id
WHERE NOT EXISTS (
  SELECT 1 FROM listed m WHERE m.cohort = e.cohort AND m.student_id = e.student_id
    AND m.admit_term IS NOT DISTINCT FROM e.admit_term AND m.admit_type IS NOT DISTINCT FROM e.admit_type)"""


def history_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, how far an id is one student with one history row per term.

    Counts repeated and conflicting terms, students with several admissions, ids
    shared between cohorts, and the rows of the largest student, which shows up
    placeholder ids.
    """
    rows = read_table(spark, data_dir, HISTORY)
    # Counting equal rows first leaves little of a placeholder id to shuffle.
    kinds = rows.groupBy(*C.KEYS, "term", "quarters", "admit_term", "admit_type").agg(F.count("*").alias("n"))

    def several(*columns):
        value = F.struct(*columns)
        return F.min(value) != F.max(value)

    terms = kinds.groupBy(*C.KEYS, "term").agg(
        F.sum("n").alias("n"), several("quarters").alias("conflicting"),
        F.min(F.struct("admit_term", "admit_type")).alias("least"),
        F.max(F.struct("admit_term", "admit_type")).alias("most"))
    students = terms.groupBy(*C.KEYS).agg(
        F.sum("n").alias("n"), F.count_if(F.col("n") > 1).alias("repeated"), F.count_if("conflicting").alias("conflicting"),
        (F.min("least") != F.max("most")).alias("split"))
    cohorts = F.count("*").over(Window.partitionBy("student_id"))
    return students.withColumn("cohorts", cohorts).groupBy("cohort").agg(
        F.sum("n").alias("rows"), F.count("*").alias("students"), F.sum("repeated").alias("repeated_terms"),
        F.sum("conflicting").alias("conflicting_terms"), F.count_if("split").alias("split_students"),
        F.count_if(F.col("cohorts") > 1).alias("shared_ids"), F.max("n").alias("largest_student"))


HISTORY_IDENTITY_AUDIT = """WITH terms AS (
  SELECT cohort, student_id, term, count(*) AS n,
         count(DISTINCT coalesce(CAST(quarters AS VARCHAR), 'none')) AS counters
  FROM enrollment_history GROUP BY ALL
),
admissions AS (
  SELECT cohort, student_id, count(*) AS n
  FROM (SELECT DISTINCT cohort, student_id, admit_term, admit_type FROM enrollment_history) GROUP BY ALL
),
students AS (
  SELECT cohort, student_id, sum(n) AS n, count(*) FILTER (n > 1) AS repeated,
         count(*) FILTER (counters > 1) AS conflicting
  FROM terms GROUP BY ALL
)
SELECT s.cohort, CAST(sum(s.n) AS BIGINT) AS rows, count(*) AS students,
       CAST(sum(repeated) AS BIGINT) AS repeated_terms, CAST(sum(conflicting) AS BIGINT) AS conflicting_terms,
       count(*) FILTER (a.n > 1) AS split_students,
       count(*) FILTER (s.student_id IN (
         SELECT student_id FROM students GROUP BY student_id HAVING count(*) > 1)) AS shared_ids,
       CAST(max(s.n) AS BIGINT) AS largest_student
FROM students s JOIN admissions a ON a.cohort = s.cohort AND a.student_id = s.student_id
GROUP BY s.cohort"""


def return_observability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, retention with and without students whose second Fall lies beyond the extract.

    Writes each student's outcome with that flag, by cohort, and counts from the
    written table.
    """
    inputs, plan = _plan(spark, data_dir)
    beyond = F.coalesce(F.col("target_term") > F.col("extract_end_term"), F.lit(False))
    students = plan.status.join(inputs.spec.side("cohort", "extract_end_term"), "cohort").select(
        "student_id", "status", "outcome", "target_term", beyond.alias("beyond_extract"), "cohort")
    path = f"{job_dir(spark, 'return_observability', data_dir)}/students"
    students.write.mode("overwrite").partitionBy("cohort").parquet(path)

    written = spark.read.schema(students.schema).parquet(path)
    observed = F.col("target_term").isNotNull() & ~F.col("beyond_extract")
    retained = F.coalesce(F.col("outcome") == C.RETAINED, F.lit(False))
    return written.groupBy("cohort").agg(
        F.count("*").alias("students"), F.count_if(observed).alias("observed"),
        F.count_if("beyond_extract").alias("beyond_extract"),
        F.count_if(F.col("target_term").isNull()).alias("no_target"),
        (F.count_if(retained) / F.count("*")).alias("share_studied"),
        F.try_divide(F.count_if(retained & observed), F.count_if(observed)).alias("share_observed"))


RETURN_OBSERVABILITY = f"""WITH outcomes AS ({S.RETENTION_OUTCOME}), targets AS ({S.RETURN_TARGET}),
students AS (
  SELECT o.cohort, coalesce(o.outcome = 'Retained', false) AS retained,
         CASE WHEN t.target_term IS NULL THEN 'none'
              WHEN t.target_term > s.extract_end_term THEN 'beyond' ELSE 'observed' END AS kind
  FROM outcomes o JOIN cohort_spec s ON s.cohort = o.cohort
  LEFT JOIN targets t ON t.cohort = o.cohort AND t.student_id = o.student_id
)
SELECT cohort, count(*) AS students, count(*) FILTER (kind = 'observed') AS observed,
       count(*) FILTER (kind = 'beyond') AS beyond_extract, count(*) FILTER (kind = 'none') AS no_target,
       count(*) FILTER (retained) / count(*) AS share_studied,
       count(*) FILTER (retained AND kind = 'observed') / nullif(count(*) FILTER (kind = 'observed'), 0)
         AS share_observed
FROM students GROUP BY cohort"""


def cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, whether retention differs from one cohort to another.

    Cohorts whose second Fall lies beyond the extract are left out, as nobody in
    them can have returned yet.
    """
    inputs = load_inputs(spark, data_dir)
    complete = inputs.spec.df.where(F.col("entry_term") + ONE_YEAR <= F.col("extract_end_term")).select("cohort")
    report = cut_lineage(runs.multi_cohort_report(spark, data_dir).where(
        "group_name is not null and total > 0").join(complete, "cohort", "left_semi"))
    share = F.col("retained") / F.col("total")
    sessions = report.groupBy("group_name").agg(
        F.count("*").cast("int").alias("cohorts"), F.min(share).alias("lowest_share"),
        F.max(share).alias("highest_share"))
    table = report.unpivot(["group_name", "cohort"], ["retained", "not_retained"], CT.COL, CT.OBS)
    tests = CT.independence_test(table.withColumnRenamed("cohort", CT.ROW), ["group_name"])
    return sessions.join(tests, "group_name").select(
        "group_name", "cohorts", "n", "lowest_share", "highest_share", "chi_square", "dof", "p_value", "low_expected")
