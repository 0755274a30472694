"""How far the study's differences in retention can be relied on.

Each query takes a SparkSession and the folder holding the Parquet input tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import runs
from cohortlens.findings import attended_students
from cohortlens.functions.stats import chi2_upper_tail
from cohortlens.operators import contingency as CT
from cohortlens.plans import cohorts as C
from cohortlens.plans import reference_sql as S
from cohortlens.plans import reports as RP
from cohortlens.sources.storage import cut_lineage
from cohortlens.sources.tables import load_inputs

#: Draws of a simulation, and how many of them a task makes at a time.
DRAWS, BLOCK = 10_000, 500


# ---------------------------------------------------------------- attendance within admit types

def attendance_effect_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, whether attending goes with retention among students of equal admit type.

    The Cochran-Mantel-Haenszel test with continuity correction, and the common odds ratio.
    """
    students = attended_students(spark, data_dir, "admit_type").where("attended is not null")
    retained = F.col("outcome") == C.RETAINED
    strata = students.groupBy("cohort", "admit_type").agg(
        F.count_if(F.col("attended") & retained).cast("double").alias("a"),
        F.count_if(F.col("attended") & ~retained).cast("double").alias("b"),
        F.count_if(~F.col("attended") & retained).cast("double").alias("c"),
        F.count_if(~F.col("attended") & ~retained).cast("double").alias("d")).withColumn("n", F.expr("a + b + c + d"))
    sums = strata.groupBy("cohort").agg(
        F.sum("n").cast("long").alias("students"),
        F.try_divide(F.sum(F.expr("a * d / n")), F.sum(F.expr("b * c / n"))).alias("odds_ratio"),
        F.abs(F.sum(F.expr("a - (a + b) * (a + c) / n"))).alias("distance"),
        F.sum(F.expr("if(n > 1, (a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1)), 0)")).alias("variance"))
    statistic = F.expr("if(variance > 0, power(distance - least(0.5, distance), 2) / variance, null)")
    return sums.withColumn("chi_square", statistic).select(
        "cohort", "students", "odds_ratio", "chi_square", chi2_upper_tail("chi_square", 1).alias("p_value"))


#: All columns but the p-value, which SQL has no function for.
ATTENDANCE_EFFECT_STRATIFIED = f"""WITH joined_rows AS ({S.LEFT_JOIN_COMPOSITE}),
students AS (
  SELECT j.cohort, j.student_id, j.admit_type, j.outcome = 'Retained' AS retained,
         bool_or(lower(regexp_replace(j.group_name, '[\\s\\p{{Z}}]+', '', 'g')) <> 'nosession') AS attended
  FROM joined_rows j JOIN cohort_spec s ON s.cohort = j.cohort AND s.report_year = j.academic_year
  WHERE j.outcome IS NOT NULL AND regexp_replace(j.group_name, '[\\s\\p{{Z}}]+', '', 'g') <> '' GROUP BY ALL
),
strata AS (
  SELECT cohort, admit_type, CAST(count(*) AS DOUBLE) AS n, count(*) FILTER (attended AND retained) AS a,
         count(*) FILTER (attended AND NOT retained) AS b, count(*) FILTER (NOT attended AND retained) AS c,
         count(*) FILTER (NOT attended AND NOT retained) AS d
  FROM students GROUP BY ALL
),
sums AS (
  SELECT cohort, CAST(sum(n) AS BIGINT) AS students, sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
         abs(sum(a - (a + b) * (a + c) / n)) AS distance,
         sum(CASE WHEN n > 1 THEN (a + b) / n * (c + d) / n * (a + c) * (b + d) / (n - 1) ELSE 0 END) AS variance
  FROM strata GROUP BY cohort
)
SELECT cohort, students, odds_ratio,
       CASE WHEN variance > 0 THEN (distance - least(0.5, distance)) ** 2 / variance END AS chi_square
FROM sums"""


# ---------------------------------------------------------------- tests of thin tables

def permuted_p_values(tables: DataFrame, by: list[str], draws: int = DRAWS) -> DataFrame:
    """Add ``p_value`` to contingency tables: the chance of a chi-square as large with the same margins.

    ``tables`` has ``by``, chi_square, and the margins ``rows`` and ``columns`` as
    arrays.  Tables are drawn at random in blocks that Spark deals to tasks;
    seeds depend on the margins and the block only, so reruns agree.  A table
    with a single row or column has no p-value.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for rows, columns, statistic, block in zip(batch["rows"], batch["columns"], batch["chi_square"], batch["block"]):
                rows, columns = np.sort(rows)[::-1].astype(np.int64), np.sort(columns)[::-1].astype(np.int64)
                random = np.random.default_rng([block, *rows, *columns])
                total, left = 0.0, np.repeat(columns[None], BLOCK, 0)
                for k, size in enumerate(rows):
                    # What a row takes of what earlier rows left, column by column.
                    expected, wanted = size * columns / rows.sum(), np.full(BLOCK, size)
                    rest = left.sum(1)
                    for j in range(len(columns)):
                        rest = rest - left[:, j]
                        taken = wanted if j + 1 == len(columns) else random.hypergeometric(left[:, j], rest, wanted)
                        total = total + (taken - expected[j]) ** 2 / expected[j]
                        left[:, j] -= taken
                        wanted = wanted - taken
                found.append(int((total >= statistic * (1 - 1e-9)).sum()))
            yield batch[by].assign(hits=found)

    thin = tables.where((F.size("rows") > 1) & (F.size("columns") > 1))
    blocks = thin.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(draws // BLOCK - 1)))).repartition("block", *by)
    kinds = ", ".join(f"{c} {tables.schema[c].dataType.simpleString()}" for c in by)
    hits = blocks.mapInPandas(run, f"{kinds}, hits long").groupBy(*by).agg((F.sum("hits") / draws).alias("p_value"))
    return tables.join(hits, by, "left")


def thin_table_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's tests of independence with p-values that hold for thin tables too."""
    inputs = load_inputs(spark, data_dir)
    exposed = C.build(inputs.history, inputs.spec).exposure_w(inputs.roster, inputs.spec)
    yearly = cut_lineage(exposed.join(inputs.spec.side("cohort", "report_year"), "cohort").where(
        "academic_year = report_year").groupBy("cohort", "group_name", "dta_flag", "outcome").agg(
        F.sum("weight").alias("weight")))
    tables = {
        "independence_test": CT.cells(inputs.roster, "dta_flag", "group_code", ["cohort"]),
        "session_outcome_independence": CT.cells(yearly, "outcome", "group_name", ["cohort"], "weight"),
        "flag_by_outcome_independence": CT.cells(yearly, "dta_flag", "outcome", ["cohort"], "weight"),
    }
    by = ["test", "cohort"]
    cells = None
    for name, table in tables.items():
        table = table.select(F.lit(name).alias("test"), "cohort", CT.ROW, CT.COL, CT.OBS)
        cells = table if cells is None else cells.unionByName(table)
    cells = cut_lineage(cells)
    tests = CT.independence_test(cells, by, correct=False).select(*by, "n", "chi_square", "low_expected")
    for name, level in (("rows", CT.ROW), ("columns", CT.COL)):
        totals = cells.groupBy(*by, level).agg(F.sum(CT.OBS).alias("total"))
        tests = tests.join(totals.groupBy(*by).agg(F.collect_list("total").alias(name)), by)
    return permuted_p_values(cut_lineage(tests), by).select(*by, "n", "chi_square", "p_value", "low_expected")


# ---------------------------------------------------------------- intervals

def session_retention_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and session, how far retention lies from the baseline, with a 95% bootstrap interval over students.

    Students whose rows count alike are drawn together: how often a kind of
    student is drawn follows a multinomial distribution, so a draw costs as much
    for many students as for few.
    """
    inputs = load_inputs(spark, data_dir)
    exposed = C.build(inputs.history, inputs.spec).exposure_w(inputs.roster, inputs.spec).join(
        inputs.spec.side("cohort", "report_year", F.col("levels").alias("declared")), "cohort", "left")
    listed = F.col("declared").isNull() | F.array_contains("declared", F.col("group_name"))
    reported = F.coalesce((F.col("academic_year") == F.col("report_year")) & listed & F.col("outcome").isNotNull(), F.lit(False))

    def rows(condition):
        return F.sum(F.when(condition, F.col("weight")).otherwise(0))

    retained = F.coalesce(F.col("outcome") == C.RETAINED, F.lit(False))
    sessions = exposed.groupBy(*C.KEYS, "group_name").agg(
        rows(reported & retained).alias("retained"), rows(reported).alias("total"),
        rows(retained).alias("all_retained"), F.sum("weight").alias("all_rows"))
    counted = F.when(F.col("total") > 0, F.struct("group_name", "retained", "total"))
    kinds = cut_lineage(sessions.groupBy(*C.KEYS).agg(
        F.array_sort(F.collect_list(counted)).alias("sessions"), F.sum("all_retained").alias("all_retained"),
        F.sum("all_rows").alias("all_rows")).groupBy("cohort", "sessions", "all_retained", "all_rows").agg(
        F.count("*").alias("students")))

    def draw(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        cohort, block = key
        group = group.sort_values(["all_rows", "all_retained", "students", "text"], kind="stable")
        students = group["students"].to_numpy()
        random = np.random.default_rng([int(cohort), int(block)])
        times = random.multinomial(students.sum(), students / students.sum(), BLOCK)
        base = times @ group["all_retained"].to_numpy() / (times @ group["all_rows"].to_numpy())
        parts = {}
        for k, held in enumerate(group["sessions"]):
            for s in held:
                parts.setdefault(s["group_name"], []).append((k, s["retained"], s["total"]))
        found = []
        for name, entries in parts.items():
            at, kept, total = np.array(entries).T
            total = times[:, at] @ total
            drawn = total > 0
            found.append(pd.DataFrame({"cohort": cohort, "group_name": name, "drawn": (
                times[:, at] @ kept)[drawn] / total[drawn] - base[drawn]}))
        return pd.concat(found) if found else pd.DataFrame({"cohort": [], "group_name": [], "drawn": []})

    blocks = kinds.withColumn("text", F.to_json("sessions")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(DRAWS // BLOCK - 1))))
    limits = blocks.groupBy("cohort", "block").applyInPandas(draw, "cohort int, group_name string, drawn double").groupBy(
        "cohort", "group_name").agg(F.percentile("drawn", F.array(F.lit(0.025), F.lit(0.975))).alias("limits"))
    base = kinds.groupBy("cohort").agg(
        (F.sum(F.col("all_retained") * F.col("students")) / F.sum(F.col("all_rows") * F.col("students"))).alias("base"))
    each = kinds.select("cohort", "students", F.explode("sessions").alias("s")).groupBy(
        "cohort", F.col("s.group_name").alias("group_name")).agg(
        F.sum("students").alias("students"), F.sum(F.col("s.retained") * F.col("students")).alias("retained"),
        F.sum(F.col("s.total") * F.col("students")).alias("total"))
    return C.left_join_null_safe(each, limits, ["cohort", "group_name"]).join(base, "cohort").select(
        "cohort", "group_name", "students", (F.col("retained") / F.col("total") - F.col("base")).alias("difference"),
        F.col("limits")[0].alias("low"), F.col("limits")[1].alias("high"))


# ---------------------------------------------------------------- power

#: Critical value of the test at 5%, and the distance in standard errors that it finds in four of five cases.
CRITICAL, FOUND_OFTEN = 3.841459, 2.8015818


def session_test_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and session, how likely the test finds a difference of 0.1, and which one it finds in 80% of cases."""
    inputs, cells = runs._cells(spark, data_dir)
    counts = RP.retention_by_group(RP.with_cohort_baseline(cells), inputs.spec, ("p_retained", "p_not_retained"))
    p = F.try_divide("p_retained", F.col("p_retained") + F.col("p_not_retained"))
    rows = counts.where("total > 0").select("cohort", "group_name", "total", F.when((p > 0) & (p < 1), p).alias("p"))
    error = F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("total"))
    distance, critical = 0.1 / error, math.sqrt(CRITICAL)

    def above(z):
        """Chance that a standard normal value exceeds z."""
        tail = chi2_upper_tail(z * z, 1) / 2
        return F.when(z >= 0, tail).otherwise(1 - tail)

    found = FOUND_OFTEN * error
    return rows.select("cohort", "group_name", "total", (above(critical - distance) + above(critical + distance)).alias("power"),
                       F.when(found <= F.greatest(F.col("p"), 1 - F.col("p")), found).alias("detectable_difference"))
