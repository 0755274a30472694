"""Inputs at the edges of what the study reads and writes; all rows are made up for these tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import terms
from cohortlens.operators import contingency as CT
from cohortlens.operators.groups import rows_at_group_max
from cohortlens.plans import cohorts as C
from cohortlens.plans import reports as RP
from cohortlens.plans import study
from cohortlens.sources import extracts as X
from cohortlens.sources import storage
from cohortlens.sources.csv_io import round_trip
from cohortlens.streaming import retention as S
from tests.test_fixtures import HISTORY_DDL, build_fixture_a, history_rows


def test_fields_are_split_from_left_to_right(spark):
    lines = {'1,"a, b",c': ["1", '"a, b"', "c"], '7,TR,5" pipe': ["7", "TR", '5" pipe'], "": [""], ",": ["", ""],
             'a,"b ""x"", y",': ["a", '"b ""x"", y"', ""]}
    table = spark.createDataFrame([(k,) for k in lines], "line string")
    found = {r.line: r.fields for r in table.withColumn("fields", X.raw_fields(F.col("line"))).collect()}
    assert found == lines


def test_line_breaks_survive_csv(spark):
    rows = [(1149, "one\ntwo"), (1149, "a\rb"), (1149, "c\r\nd, \"e\" "), (1159, None), (1159, "")]
    rows = [(*row, i) for i, row in enumerate(rows)]
    table = spark.createDataFrame(rows, "cohort int, note string, id int")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    assert sorted(map(repr, map(tuple, round_trip(table, path).collect()))) == sorted(map(repr, rows))


def test_independence_of_very_large_counts(spark):
    n = 4_000_000_000
    rows = [(1, a, b, n + (a == b) * 100_000) for a in "xyz" for b in "xyz"]
    table = spark.createDataFrame(rows, f"cohort int, {CT.ROW} string, {CT.COL} string, {CT.OBS} long")
    assert CT.independence_test(table, ["cohort"]).first().chi_square > 0
    assert CT.with_residuals(table, ["cohort"]).where("residual is null").count() == 0


def test_only_decimal_text_is_a_number(spark):
    texts = {"2014": 2014.0, " 2014 ": 2014.0, "1e3": 1000.0, "2014f": None, "2014d": None, "0x1p3": None, "NaN": None,
             "": None, "-.5": -0.5}
    table = spark.createDataFrame([(k,) for k in texts], "t string")
    assert {r.t: r.n for r in table.withColumn("n", terms.lenient_number("t")).collect()} == texts


def test_adjusted_p_values_follow_holm(spark):
    statistics = {"a": 9.0, "b": 6.5, "c": 6.5, "d": 0.2, None: 4.5, "e": None}
    table = spark.createDataFrame([(1, k, v) for k, v in statistics.items()] + [(2, "a", 4.5)],
                                  "cohort int, group_name string, chi_square double")
    p = {(r.cohort, r.group_name): r.p for r in table.withColumn("p", RP.chi2_upper_tail("chi_square", 1)).collect()}
    found = {(r.cohort, r.group_name): (r.p_adjusted, r.significance) for r in RP.with_adjusted_p(table).collect()}
    for cohort in (1, 2):
        family, highest = sorted((v, str(k[1]), k) for k, v in p.items() if k[0] == cohort and v is not None), 0
        for i, (value, _, key) in enumerate(family):
            highest = max(highest, min(1, (len(family) - i) * value))
            assert found[key][0] == pytest.approx(highest, abs=0.00051)
    assert found[(1, "e")] == (None, None) and found[(1, "a")][1] == "*" and found[(1, "d")][1] == ""


def test_stream_keeps_rows_without_time_and_passes_empty_batches(spark):
    _, _, spec, _ = build_fixture_a(spark)
    history = spark.createDataFrame(history_rows(), HISTORY_DDL)
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, *folders = (os.path.join(root, d) for d in ("landing", "ckpt", "state", "table"))
    history = history.withColumn("extracted_at", F.lit(None).cast("timestamp"))
    ineligible = history.withColumn("admit_type", F.lit("."))
    for part in (ineligible, history):
        part.select(*[f.name for f in S.HISTORY_SCHEMA.fields]).coalesce(1).write.mode("append").parquet(landing)
        S.start(spark, landing, spec, *folders).awaitTermination()
    expected = C.build(history, spec).status.select("cohort", "student_id", "status", "outcome")
    assert sorted(map(tuple, S.current_labels(spark, folders[-1]).collect())) == sorted(map(tuple, expected.collect()))


def test_jobs_without_rows_give_empty_tables(spark):
    history, roster, spec, inputs = build_fixture_a(spark)
    lines = spark.createDataFrame([], "file_name string, line_no int, line string")
    out = tempfile.mkdtemp(prefix="empty-test-")
    good, _ = X.write_ingest(spark, lines, X.HISTORY_LAYOUT, f"{out}/ingest")
    assert X.read_ingested(spark, good, X.HISTORY_LAYOUT).count() == 0
    nothing = study.StudyInputs(history.limit(0), roster, spec)
    assert study.run_study(spark, nothing, f"{out}/study")[1].count() == 0


def test_each_input_has_its_own_job_folder(spark):
    assert storage.job_dir(spark, "job", "/a") == storage.job_dir(spark, "job", "/a") != storage.job_dir(spark, "job", "/b")


def test_rows_without_a_student_id_are_one_student(spark):
    rows = spark.createDataFrame([(1149, None, 1), (1149, None, 3), (1149, 5, 2)], "cohort int, student_id long, quarters int")
    found = rows_at_group_max(rows, ["cohort", "student_id"], "quarters").collect()
    assert {(r.student_id, r.quarters) for r in found} == {(None, 3), (5, 2)}
