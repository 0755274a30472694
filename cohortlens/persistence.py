"""How long students stay enrolled, and where their terms and sessions break off.

Each query takes a SparkSession and the folder holding the Parquet input tables.
The SQL beside it states the same result in plain relational terms; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.findings import SEASON_DIGITS
from cohortlens.functions.stats import chi2_upper_tail
from cohortlens.operators.relational import left_join_null_safe
from cohortlens.plans import cohorts as C
from cohortlens.plans import reference_sql as S
from cohortlens.sources.storage import cut_lineage
from cohortlens.sources.tables import CohortSpec, load_inputs


def observed_terms(spec: CohortSpec) -> DataFrame:
    """(cohort, term, term_offset, last) for all terms from a cohort's entry to the end of its extract."""
    codes = F.filter(F.sequence("entry_term", "extract_end_term"), lambda t: (t % 10).isin(*SEASON_DIGITS))
    return spec.df.where("entry_term <= extract_end_term").select(
        "cohort", F.size(codes).alias("terms"), F.posexplode(codes).alias("term_offset", "term")).select(
        "cohort", "term", "term_offset", (F.col("term_offset") == F.col("terms") - 1).alias("last"))


def session_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cohort, student_id, group_name, last_offset, departed), once per student and session.

    ``last_offset`` counts terms from entry to the last one enrolled.  Who is
    still enrolled when the extract ends hasn't departed.
    """
    inputs = load_inputs(spark, data_dir)
    plan = C.build(inputs.history, inputs.spec)
    # Cells are already dealt by student, so the last term costs no shuffle of its own.
    known = plan.labelled.join(F.broadcast(observed_terms(inputs.spec)), ["cohort", "term"], "left")
    latest = F.max(F.struct("term_offset", "last")).over(Window.partitionBy(*C.KEYS))
    entered = known.withColumn("latest", F.when(latest["term_offset"].isNotNull(), latest)).where(
        "entry and latest is not null").select(
        *C.KEYS, F.col("entry_admit_term").alias("admit_term"), F.col("entry_admit_type").alias("admit_type"),
        F.col("latest.term_offset").alias("last_offset"), (~F.col("latest.last")).alias("departed"),
        F.lit(1).alias("weight"))
    return C.weighted_exposure(entered, inputs.roster, inputs.spec).select(
        *C.KEYS, "group_name", "last_offset", "departed").distinct()


def session_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and term since entry, the share of students who stay beyond it (Kaplan-Meier)."""
    ends = cut_lineage(session_students(spark, data_dir).groupBy("group_name", "last_offset").agg(
        F.count_if("departed").alias("departed"), F.count_if(~F.col("departed")).alias("censored")))
    offsets = ends.groupBy("group_name").agg(F.max("last_offset").alias("longest")).select(
        "group_name", F.explode(F.sequence(F.lit(0), "longest")).alias("last_offset"))
    rows = left_join_null_safe(offsets, ends, ["group_name", "last_offset"]).fillna(0, ["departed", "censored"])
    by_offset = Window.partitionBy("group_name").orderBy("last_offset")
    later = by_offset.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.withColumn("at_risk", F.sum(F.col("departed") + F.col("censored")).over(later))
    return rows.select(
        "group_name", F.col("last_offset").alias("term_offset"), "at_risk", "departed", "censored",
        F.product(1 - F.col("departed") / F.col("at_risk")).over(by_offset).alias("share_staying"))


SESSION_STUDENTS = f"""WITH exposed AS ({S.ATTACH_EXPOSURE}), eligible_rows AS ({S.ELIGIBLE_RECORDS}),
codes AS (SELECT cohort, unnest(range(entry_term, extract_end_term + 1)) AS term FROM cohort_spec),
numbered AS (
  SELECT cohort, term, row_number() OVER (PARTITION BY cohort ORDER BY term) - 1 AS term_offset,
         term = max(term) OVER (PARTITION BY cohort) AS last
  FROM codes WHERE term % 10 IN (1, 3, 6, 9)
),
stays AS (
  SELECT e.cohort, e.student_id, max(n.term_offset) AS last_offset, NOT bool_or(n.last) AS departed
  FROM eligible_rows e JOIN numbered n ON n.cohort = e.cohort AND n.term = e.term GROUP BY ALL
)
SELECT DISTINCT x.cohort, x.student_id, x.group_name, s.last_offset, s.departed
FROM exposed x JOIN stays s ON s.cohort = x.cohort AND s.student_id = x.student_id"""

SESSION_SURVIVAL = f"""WITH people AS ({SESSION_STUDENTS}),
offsets AS (
  SELECT group_name, unnest(range(max(last_offset) + 1)) AS term_offset FROM people GROUP BY group_name
),
counts AS (
  SELECT o.group_name, o.term_offset, count(*) AS at_risk,
         count(*) FILTER (p.last_offset = o.term_offset AND p.departed) AS departed,
         count(*) FILTER (p.last_offset = o.term_offset AND NOT p.departed) AS censored
  FROM offsets o JOIN people p ON p.group_name IS NOT DISTINCT FROM o.group_name AND p.last_offset >= o.term_offset
  GROUP BY ALL
)
SELECT group_name, CAST(term_offset AS INTEGER) AS term_offset, at_risk, departed, censored,
       product(1 - departed / at_risk) OVER (PARTITION BY group_name ORDER BY term_offset) AS share_staying
FROM counts"""


def session_log_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, whether its students leave earlier or later than the others of their cohorts (log-rank test).

    Each cohort and term is a stratum.  Students without a known session are left out.
    """
    students = session_students(spark, data_dir).where("group_name is not null")
    # Students of several sessions count once among all; the null session stands for everyone.
    ends = cut_lineage(students.groupBy(*C.KEYS, "last_offset", "departed").agg(
        F.collect_set("group_name").alias("names")).select(
        "cohort", "last_offset", "departed",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), "names")).alias("group_name")).groupBy(
        "cohort", "group_name", "last_offset").agg(F.count("*").alias("students"), F.count_if("departed").alias("departed")))
    later = Window.partitionBy("cohort").orderBy(F.desc("last_offset"))
    everyone = ends.where("group_name is null").select(
        "cohort", F.col("last_offset").alias("term_offset"), F.sum("students").over(later).alias("n"),
        F.col("departed").alias("d")).where("d > 0")
    sessions = ends.where("group_name is not null")
    risk = sessions.join(everyone, "cohort").where("last_offset >= term_offset").groupBy(
        "group_name", "cohort", "term_offset", "n", "d").agg(F.sum("students").alias("g"))
    share = F.col("g") / F.col("n")
    spread = F.when(F.col("n") > 1, F.col("d") * share * (1 - share) * (F.col("n") - F.col("d")) / (F.col("n") - 1))
    expected = risk.groupBy("group_name").agg(
        F.sum(F.col("d") * share).alias("expected"), F.coalesce(F.sum(spread), F.lit(0.0)).alias("variance"))
    totals = sessions.groupBy("group_name").agg(F.sum("students").alias("students"), F.sum("departed").alias("departed"))
    found = totals.join(expected, "group_name", "left").fillna(0.0, ["expected", "variance"])
    statistic = F.when(F.col("variance") > 0, F.pow(F.col("departed") - F.col("expected"), 2) / F.col("variance"))
    return found.withColumn("chi_square", statistic).select(
        "group_name", "students", "departed", "expected", "chi_square", chi2_upper_tail("chi_square", 1).alias("p_value"))


#: All columns but the p-value, which SQL has no function for.
SESSION_LOG_RANK = f"""WITH people AS ({SESSION_STUDENTS}),
known AS (SELECT * FROM people WHERE group_name IS NOT NULL),
everyone AS (SELECT DISTINCT cohort, student_id, last_offset, departed FROM known),
offsets AS (SELECT DISTINCT cohort, last_offset AS term_offset FROM everyone),
risk AS (
  SELECT o.cohort, o.term_offset, count(*) AS n,
         count(*) FILTER (e.last_offset = o.term_offset AND e.departed) AS d
  FROM offsets o JOIN everyone e ON e.cohort = o.cohort AND e.last_offset >= o.term_offset GROUP BY ALL
),
session_risk AS (
  SELECT k.group_name, r.n, r.d, count(*) AS g
  FROM risk r JOIN known k ON k.cohort = r.cohort AND k.last_offset >= r.term_offset
  GROUP BY k.group_name, r.cohort, r.term_offset, r.n, r.d
),
sums AS (
  SELECT group_name, sum(d * g / n) AS expected,
         sum(CASE WHEN n > 1 THEN d * (g / n) * (1 - g / n) * (n - d) / (n - 1) ELSE 0 END) AS variance
  FROM session_risk GROUP BY group_name
)
SELECT k.group_name, count(*) AS students, count(*) FILTER (k.departed) AS departed, s.expected,
       CASE WHEN s.variance > 0 THEN (count(*) FILTER (k.departed) - s.expected) ** 2 / s.variance END AS chi_square
FROM known k JOIN sums s ON s.group_name = k.group_name GROUP BY k.group_name, s.expected, s.variance"""


def _main_terms(term: Column, including: bool) -> Column:
    """How many Fall, Winter and Spring terms there are up to a term, or before it."""
    digit = term % 10
    reached = [(digit >= d if including else digit > d).cast("int") for d in (1, 3, 9)]
    return F.floor(term / 10).cast("int") * 3 + reached[0] + reached[1] + reached[2]


def enrollment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's unbroken spells of enrollment; a missed Summer breaks none."""
    inputs = load_inputs(spark, data_dir)
    terms = C.eligible_records(inputs.history, inputs.spec).where((F.col("term") % 10).isin(*SEASON_DIGITS)).select(
        *C.KEYS, "term").distinct()
    by_term = Window.partitionBy(*C.KEYS).orderBy("term")
    missed = _main_terms(F.col("term"), False) - _main_terms(F.lag("term").over(by_term), True)
    terms = terms.withColumn("missed", missed).withColumn(
        "spell", (1 + F.sum(F.when(F.col("missed") > 0, 1).otherwise(0)).over(by_term)).cast("int"))
    spells = terms.groupBy(*C.KEYS, "spell").agg(
        F.min("term").alias("first_term"), F.max("term").alias("last_term"), F.count("*").cast("int").alias("terms"),
        F.max("missed").alias("missed"))
    ends = inputs.spec.side("cohort", "extract_end_term")
    still_open = _main_terms(F.col("extract_end_term"), True) <= _main_terms(F.col("last_term"), True)
    return spells.join(ends, "cohort").select(
        *C.KEYS, "spell", "first_term", "last_term", "terms", F.when(F.col("spell") > 1, F.col("missed")).alias("missed_before"),
        still_open.alias("still_open"))


ENROLLMENT_SPELLS = f"""WITH eligible_rows AS ({S.ELIGIBLE_RECORDS}),
main_terms AS (SELECT unnest(range(0, 3000)) AS code),
terms AS (SELECT DISTINCT cohort, student_id, term FROM eligible_rows WHERE term % 10 IN (1, 3, 6, 9)),
gaps AS (
  SELECT *, lag(term) OVER (PARTITION BY cohort, student_id ORDER BY term) AS before FROM terms
),
kinds AS (
  SELECT g.before, g.term, count(m.code) AS missed FROM (SELECT DISTINCT before, term FROM gaps) g
  LEFT JOIN main_terms m ON m.code % 10 IN (1, 3, 9) AND m.code > g.before AND m.code < g.term GROUP BY ALL
),
numbered AS (
  SELECT g.*, k.missed, 1 + sum(CASE WHEN k.missed > 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY g.cohort, g.student_id ORDER BY g.term) AS spell
  FROM gaps g JOIN kinds k ON k.term = g.term AND k.before IS NOT DISTINCT FROM g.before
),
spells AS (
  SELECT cohort, student_id, CAST(spell AS INTEGER) AS spell, min(term) AS first_term, max(term) AS last_term,
         CAST(count(*) AS INTEGER) AS terms, CASE WHEN spell > 1 THEN CAST(max(missed) AS INTEGER) END AS missed_before
  FROM numbered GROUP BY cohort, student_id, spell
)
SELECT p.*, NOT EXISTS (SELECT 1 FROM main_terms m WHERE m.code % 10 IN (1, 3, 9) AND m.code > p.last_term
                        AND m.code <= s.extract_end_term) AS still_open
FROM spells p JOIN cohort_spec s ON s.cohort = p.cohort"""


def nearest_earlier_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """For admissions that no roster row has, the sessions of the student's latest roster admission up to then."""
    inputs = load_inputs(spark, data_dir)
    plan = C.build(inputs.history, inputs.spec)
    entered = plan.snapshot_w.select(*C.JOIN_KEYS).distinct()
    missed = left_join_null_safe(entered, inputs.roster.select(*C.JOIN_KEYS).distinct(), C.JOIN_KEYS, "left_anti")
    # A student has few admission terms and sessions, however many rows repeat them.
    sessions = inputs.roster.where("admit_term is not null").groupBy(
        *C.KEYS, F.col("admit_term").alias("roster_admit_term")).agg(F.collect_set(F.struct("group_name")).alias("sessions"))
    earlier = missed.join(sessions, C.KEYS).where("roster_admit_term <= admit_term").groupBy(*C.JOIN_KEYS).agg(
        F.max(F.struct("roster_admit_term", "sessions")).alias("nearest"))
    return left_join_null_safe(missed, earlier, C.JOIN_KEYS).select(
        *C.JOIN_KEYS, "nearest.roster_admit_term", F.explode_outer("nearest.sessions").alias("session")).select(
        *C.JOIN_KEYS, "roster_admit_term", "session.group_name")


NEAREST_EARLIER_SESSION = f"""WITH snapshot AS ({S.ENTRY_SNAPSHOT}),
missed AS (
  SELECT DISTINCT cohort, student_id, admit_term, admit_type FROM snapshot s WHERE NOT EXISTS (
    SELECT 1 FROM orientation_roster r WHERE r.cohort = s.cohort AND r.student_id = s.student_id
      AND r.admit_term IS NOT DISTINCT FROM s.admit_term AND r.admit_type IS NOT DISTINCT FROM s.admit_type)
),
ranked AS (
  SELECT m.*, r.admit_term AS roster_admit_term, r.group_name,
         rank() OVER (PARTITION BY m.cohort, m.student_id, m.admit_term, m.admit_type ORDER BY r.admit_term DESC) AS place
  FROM missed m LEFT JOIN orientation_roster r ON r.cohort = m.cohort AND r.student_id = m.student_id
    AND r.admit_term <= m.admit_term
)
SELECT DISTINCT cohort, student_id, admit_term, admit_type, roster_admit_term, group_name FROM ranked WHERE place = 1"""
