"""End-to-end jobs: the whole retention study, exports, the join audit and the roster test.

Jobs write their tables under a folder they are given and replace earlier
output there.  Spark commits a write only when all its tasks succeed, so a
run stopped midway and rerun leaves one complete copy of each table, never a
partial or doubled one.  Intermediate weighted frames are checkpointed in the
session's shared checkpoint folder, so later writes read them instead of
recomputing the profile, and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import contingency as CT
from cohortlens.operators.relational import left_join_null_safe
from cohortlens.plans import cohorts as C
from cohortlens.plans import reports as RP
from cohortlens.sources import extracts as X
from cohortlens.sources.csv_io import round_trip
from cohortlens.sources.storage import cut_lineage
from cohortlens.sources.tables import CohortSpec, StudyInputs


@dataclass
class StudyOutputs:
    snapshot: str
    joined: str
    report: str


def run_study(spark: SparkSession, inputs: StudyInputs, out_dir: str,
              baseline_cohort: int | None = None) -> tuple[StudyOutputs, DataFrame]:
    """Label every cohort, attach sessions, write the tables and report the tests.

    Writes, partitioned by cohort: the labelled entry snapshot, the snapshot
    joined to sessions, and the per-session report.  Returns the paths and the
    report read back from its table.
    """
    plan = C.build(inputs.history, inputs.spec)
    snapshot_w = cut_lineage(plan.snapshot_w)
    paths = StudyOutputs(f"{out_dir}/snapshot", f"{out_dir}/joined", f"{out_dir}/report")

    C.expand(snapshot_w, C.SNAPSHOT_COLUMNS, reread=True).write.mode("overwrite")\
        .partitionBy("cohort")\
        .parquet(paths.snapshot)

    exposure_w = cut_lineage(C.weighted_exposure(snapshot_w, inputs.roster, inputs.spec))
    C.expand(exposure_w, C.EXPOSED_COLUMNS, reread=True).write.mode("overwrite")\
        .partitionBy("cohort")\
        .parquet(paths.joined)

    report = RP.session_report(RP.outcome_cells(exposure_w), inputs.spec, baseline_cohort)
    report.write.mode("overwrite").partitionBy("cohort").parquet(paths.report)
    back = spark.read.schema(report.schema).parquet(paths.report).select(*RP.REPORT_COLUMNS)
    return paths, back


def study_files(spark: SparkSession, path: str, spec: CohortSpec, out_dir: str) -> DataFrame:
    """The per-session report of every cohort, straight from the folder of delivered CSV files.

    Files are told apart by their names, ``history_<cohort>_<n>.csv`` and
    ``orientation_<cohort>_<n>.csv``; the order of their columns doesn't matter.
    Writes the good rows and the bad lines of both kinds under ``out_dir``.
    """
    tables = []
    for layout in (X.HISTORY_LAYOUT, X.ORIENTATION_LAYOUT):
        rows, out = X.file_rows(X.read_files(spark, path), layout), f"{out_dir}/{layout.prefix.rstrip('_')}"
        rows.where("reason is not null").select("file_name", "line", "reason").write.mode("overwrite").parquet(
            f"{out}_quarantine")
        good = rows.where("reason is null").select("cohort", *layout.columns)
        good.write.mode("overwrite").parquet(f"{out}_rows")
        tables.append(spark.read.schema(good.schema).parquet(f"{out}_rows"))
    history, roster = tables
    exposure_w = C.build(history, spec).exposure_w(roster, spec)
    return RP.session_report(cut_lineage(RP.outcome_cells(exposure_w)), spec)


def export_snapshot_csv(inputs: StudyInputs, path: str) -> DataFrame:
    """Write the labelled entry snapshot as header CSV per cohort; return it read back."""
    plan = C.build(inputs.history, inputs.spec)
    return round_trip(C.expand(plan.snapshot_w, C.SNAPSHOT_COLUMNS), path)


def export_joined_csv(inputs: StudyInputs, path: str) -> DataFrame:
    """Write the session-joined snapshot as header CSV per cohort; return it read back."""
    plan = C.build(inputs.history, inputs.spec)
    exposure_w = plan.exposure_w(inputs.roster, inputs.spec)
    return round_trip(C.expand(exposure_w, C.EXPOSED_COLUMNS), path)


def join_audit(snapshot_w: DataFrame, roster: DataFrame, spec: CohortSpec) -> DataFrame:
    """Per cohort: rows into and out of the snapshot-to-roster join, misses and key repeats.

    * rows_in: snapshot rows; rows_out: joined rows (levels not applied);
    * unmatched: snapshot rows with no roster row;
    * duplicate_keys: roster keys on more than one roster row;
    * orphan_keys: roster keys with no snapshot row.

    Keys compare NULL equal to NULL.  Roster keys are counted once by an
    aggregation; the snapshot side is joined to those counts, never to raw
    roster rows, so no row is multiplied.
    """
    keys = C.JOIN_KEYS
    right = roster.groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies"))
    # Both sides of the audit read these keys; stored, they cost one pass over the history.
    left_keys = cut_lineage(snapshot_w.groupBy(*keys).agg(F.sum("weight").alias("__rows")))
    matched = left_join_null_safe(left_keys, right, keys)
    left_side = matched.groupBy("cohort").agg(
        F.sum("__rows").cast("long").alias("rows_in"),
        F.sum(F.col("__rows") * F.coalesce(F.col("__copies"), F.lit(1))).cast("long")
        .alias("rows_out"),
        F.sum(F.when(F.col("__copies").isNull(), F.col("__rows")).otherwise(0)).cast("long")
        .alias("unmatched"),
    )
    orphans = left_join_null_safe(right, left_keys, keys, how="left_anti")
    right_side = right.groupBy("cohort").agg(
        F.count(F.when(F.col("__copies") > 1, 1)).cast("long").alias("duplicate_keys")
    )
    orphan_side = orphans.groupBy("cohort").agg(F.count(F.lit(1)).cast("long").alias("orphan_keys"))
    cohorts = spec.side("cohort")
    out = (
        cohorts.join(left_side, "cohort", "left")
        .join(right_side, "cohort", "left")
        .join(orphan_side, "cohort", "left")
    )
    counts = ["rows_in", "rows_out", "unmatched", "duplicate_keys", "orphan_keys"]
    return out.fillna(0, subset=counts).select("cohort", *counts)


def roster_independence_study(roster: DataFrame, out_dir: str, a: str = "dta_flag",
                              b: str = "group_code") -> tuple[str, DataFrame]:
    """Test independence of two roster columns per cohort and write the completed cells.

    Writes one row per cohort and cell (zeros included) with observed,
    expected and residual, partitioned by cohort; returns the path and the
    per-cohort test rows.
    """
    table = cut_lineage(CT.cells(roster, a, b, ["cohort"]))
    path = f"{out_dir}/cells"
    cells = CT.with_residuals(CT.complete(table, ["cohort"]), ["cohort"]).select(
        "cohort", CT.ROW, CT.COL, CT.OBS, "expected", "residual")
    cells.write.mode("overwrite").partitionBy("cohort").parquet(path)
    return path, CT.independence_test(table, ["cohort"])
