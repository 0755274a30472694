"""Extract parsing against a plain Python reading of the same rules, and CSV round trips.

The odd lines below are made up for the tests.
"""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.sources import extracts as X
from cohortlens.sources.csv_io import round_trip
from cohortlens.sources.tables import read_table

WHOLE = re.compile(r"^[+-]?[0-9]+(\.0*)?$")


def split_fields(text: str):
    """Fields split at commas outside quotes, as (raw text) pieces."""
    out, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def value(raw: str):
    if len(raw) >= 2 and raw.startswith('"') and raw.endswith('"'):
        return raw[1:-1].replace('""', '"')
    if raw == "NA":
        return None
    return raw


def number(v, bits):
    if v is None or v == "":
        return None, False
    if not WHOLE.match(v):
        return None, True
    n = int(v.split(".")[0])
    limit = 2 ** (bits - 1)
    if not -limit <= n < limit:
        return None, True
    return n, False


def brute_force(rows, layout):
    good, bad = [], []
    for file_name, line_no, line in rows:
        if not file_name.startswith(layout.prefix):
            continue
        text = line
        if line_no == 1 and text.startswith("\ufeff"):
            text = text[1:]
        if text.endswith("\r"):
            text = text[:-1]
        if line_no == 1 or text == "":
            continue
        fields = [value(f) for f in split_fields(text)]
        if len(fields) != len(layout.fields):
            bad.append((file_name, line_no, line, "field_count"))
            continue
        parsed, is_bad = [], False
        for v, (_, _, t) in zip(fields, layout.fields):
            if t == "string":
                parsed.append(v)
            else:
                n, b = number(v, 64 if t == "bigint" else 32)
                parsed.append(n)
                is_bad = is_bad or b
        if is_bad:
            bad.append((file_name, line_no, line, "bad_number"))
        else:
            good.append((file_name, line_no, int(file_name.split("_")[1]), *parsed))
    return good, bad


ODD_LINES = [
    ("history_1149_000.csv", 1, "﻿STUDENT_ID,CURRENT_ADMIT_TYPE_CODE,CURRENT_ADMIT_TERM_CODE,"
     "ACADEMIC_TERM_CODE,ACADEMIC_TERM_YEAR_NAME,TOTAL_QUARTERS_ENROLLED,MAJOR_DESCRIPTION\r"),
    ("history_1149_000.csv", 2, '1,TR,1149,1149,"Fall 2014",1,"Art, ""Studio"""\r'),
    ("history_1149_000.csv", 3, "2,,1149.0,1151,Winter 2015,NA,\r"),
    ("history_1149_000.csv", 4, "3,TR,11S9,1151,Winter 2015,2,Music"),
    ("history_1149_000.csv", 5, '4,TR,"1,149",1151,Winter 2015,2,Music'),
    ("history_1149_000.csv", 6, "5,TR,1149,1151"),
    ("history_1149_000.csv", 7, ""),
    ("history_1149_000.csv", 8, "\r"),
    ("history_1149_000.csv", 9, '6,"NA",1149,1151,Winter 2015,2,Music,extra'),
    ("history_1149_000.csv", 10, "7,TR ,NaN,1151, Winter 2015 ,2,-"),
    ("history_1149_000.csv", 11, "8,TR,1149,1151,Winter 2015,99999999999,Music"),
    ("history_1149_000.csv", 12, "9,TR,1149\r,1151,Winter 2015,2,Music"),
    ("orientation_1159_001.csv", 1, "STUDENT_ID,CURRENT_ADMIT_TERM_CODE,CURRENT_ADMIT_TYPE_CODE,"
     "ORIENTATION_GROUP_DESCRIPTION,ORIENTATION_GROUP_CODE,DTA_FLAG"),
    ("orientation_1159_001.csv", 2, '9,1159,TR,"No Session ",NS,N'),
    ("orientation_1159_001.csv", 3, "10,1159,TR,,,"),
    ("orientation_1159_001.csv", 4, "-,1159,TR,Fall Welcome,W05,Y"),
]


def _check(spark, rows):
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    for layout in (X.HISTORY_LAYOUT, X.ORIENTATION_LAYOUT):
        good, bad = brute_force(rows, layout)
        cols = ["file_name", "line_no", "cohort", *layout.columns]
        got = [tuple(r) for r in X.good_rows(lines, layout).select(*cols).collect()]
        assert sorted(got, key=repr) == sorted(good, key=repr)
        got_bad = [tuple(r) for r in X.bad_lines(lines, layout).collect()]
        assert sorted(got_bad, key=repr) == sorted(bad, key=repr)


def test_odd_lines(spark):
    _check(spark, ODD_LINES)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_extract_table(spark, data_root, tables):
    data_dir = os.path.join(data_root, tables)
    rows = [tuple(r) for r in read_table(spark, data_dir, "extract_lines").collect()]
    _check(spark, rows)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_data_line_lands_once(spark, data_root, tables):
    lines = read_table(spark, os.path.join(data_root, tables), "extract_lines")
    data = lines.withColumn("__t", X.clean_text(F.col("line_no"), F.col("line"))).where(
        (F.col("line_no") != 1) & (F.col("__t") != ""))
    good = sum(X.good_rows(lines, lay).count() for lay in (X.HISTORY_LAYOUT, X.ORIENTATION_LAYOUT))
    assert good + X.quarantine(lines).count() == data.count()


def test_lenient_scan_keeps_everything(spark):
    lines = spark.createDataFrame(ODD_LINES, "file_name string, line_no int, line string")
    got = {r.line_no: r for r in X.lenient_scan(lines, X.HISTORY_LAYOUT).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6, 9, 10, 11, 12]
    assert got[2].major_desc == 'Art, "Studio"'
    assert got[3].admit_type == "" and got[3].admit_term == 1149 and got[3].quarters is None
    assert got[4].admit_term is None and got[12].admit_term is None and got[6].term_name is None
    assert got[9].admit_type == "NA" and got[10].term_name == " Winter 2015 "


def test_csv_round_trip_keeps_text_and_nulls(spark):
    df = spark.createDataFrame(
        [(1149, "No Session ", None, ""), (1149, " lead", "a,b", 'q"uote'), (1159, "", "NA", None)],
        "cohort int, group_name string, group_code string, dta_flag string")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "t")
    back = round_trip(df, out)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    again = round_trip(df.limit(1), out)
    assert again.count() == 1


@pytest.mark.parametrize("name", ["history_1149_000.csv", "orientation_1179_003.csv"])
def test_cohort_of_file(spark, name):
    df = spark.createDataFrame([(name,)], "f string")
    assert df.select(X.cohort_of_file(F.col("f"))).first()[0] == int(name.split("_")[1])


def test_lenient_scan_maps_fields_by_header(spark):
    rows = [
        ("history_1169_002.csv", 1, "MAJOR_DESCRIPTION,STUDENT_ID,ACADEMIC_TERM_CODE,"
         "TOTAL_QUARTERS_ENROLLED,CURRENT_ADMIT_TERM_CODE,ACADEMIC_TERM_YEAR_NAME,"
         "CURRENT_ADMIT_TYPE_CODE"),
        ("history_1169_002.csv", 2, 'Music,42,1169,1,1166,"Fall 2016",TR'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    r = X.lenient_scan(lines, X.HISTORY_LAYOUT).first()
    assert (r.student_id, r.admit_type, r.admit_term, r.term, r.term_name, r.quarters,
            r.major_desc) == (42, "TR", 1166, 1169, "Fall 2016", 1, "Music")


def test_delivered_files_match_columns_by_header(spark, tmp_path):
    names = [name for name, _, _ in X.HISTORY_LAYOUT.fields]
    header = ",".join(names)
    files = {
        "history_1149_1.csv": ["\ufeff" + header, '7,TR,1149,1149,"Fall 2014",1,"Art, Music"', header, "",
                               "7,TR,1149,11S9,Fall 2014,1,Art", "7,TR"],
        "history_1159_1.csv": [",".join(reversed(names)) + "\r", "Art,NA,Fall 2015,1159,1159,TR,8\r"],
        "history_1169_1.csv": ["9,TR,1169,1169,Fall 2016,1,Art"],
        "orientation_1149_1.csv": ["not,read,here"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    rows = X.file_rows(X.read_files(spark, str(tmp_path)), X.HISTORY_LAYOUT).drop("file_name").collect()
    good = {tuple(r)[1:-1] for r in rows if r.reason is None}
    assert good == {(1149, 7, "TR", 1149, 1149, "Fall 2014", 1, "Art, Music"),
                    (1159, 8, "TR", 1159, 1159, "Fall 2015", None, "Art")}
    assert sorted((r.line, r.reason) for r in rows if r.reason) == [
        ("7,TR", "field_count"), ("7,TR,1149,11S9,Fall 2014,1,Art", "bad_number"),
        ("9,TR,1169,1169,Fall 2016,1,Art", "no_header")]
