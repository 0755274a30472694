"""A hot student holding a third of all rows: bounded reduced cells and exact labels.

All rows are made up for the test; the hot id stands for a placeholder id.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortlens.plans import cohorts as C
from tests.test_fixtures import HISTORY_DDL, ROSTER_DDL, T0, build_fixture_a, term_name

TERMS = [1146, 1149, 1151, 1153, 1156, 1159, 1161, 1163, 1166, 1169]
HOT = 999999999


def make_rows(seed=7):
    rng = random.Random(seed)
    rows = []
    for sid in range(1, 401):
        start = rng.choice([1149, 1149, 1149, 1151])
        terms = [t for t in TERMS if t >= start][: rng.randint(1, 8)]
        for q, t in enumerate(terms, 1):
            rows.append((sid, 1149, "TR", 1149, t, term_name(t), q, "Biology", T0))
            if rng.random() < 0.05:
                rows.append(rows[-1])
    normal = len(rows)
    for _ in range(normal // 2):
        t = rng.choice(TERMS)
        q = rng.choice([1, 2, 3, 4, 5, 6, 7, 8])
        name = term_name(t) if rng.random() < 0.9 else term_name(t).lower()
        rows.append((HOT, 1149, "TR", 1149, t, name, q, "Undeclared", T0))
    return rows


def brute_force(rows):
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    out = {}
    for sid, rs in by.items():
        qs = [r[6] for r in rs]
        if any(q is None for q in qs):
            continue
        mq = max(qs)
        tie = sum(1 for q in qs if q == mq)
        parsed = []
        for r in rs:
            parts = r[5].split(" ")
            season = parts[0]
            year = int(parts[1]) if len(parts) > 1 and parts[1].isdigit() else None
            off = any(w in r[5] for w in ("Spring", "Winter", "Summer"))
            ay = None if year is None else (year - 1 if off else year)
            parsed.append((r[4], season, ay))
        years = [ay for _, _, ay in parsed if ay is not None]
        fy = min(years) if years else None
        fyt = sum(1 for _, s, ay in parsed if s != "Summer" and fy is not None and ay == fy)
        fyt = fyt or None
        falls = [t for t, s, _ in parsed if s == "Fall"]
        ret = sum(1 for t, _, _ in parsed if falls and t == min(falls) + 10)
        returned = ret > 0
        if not returned:
            status = "Drop" if mq <= 3 else "Stop-Out"
            outcome = "Drop/Trans/Stop"
        elif fyt is None:
            status = outcome = None
        else:
            status = "Stop-Out" if fyt < 3 else "Retained"
            outcome = "Retained"
        out[sid] = (mq, fyt, returned, status, outcome, tie * max(1, ret))
    return out


def test_hot_student_is_reduced_and_exact(spark):
    _, _, spec, _ = build_fixture_a(spark)
    rows = make_rows()
    history = spark.createDataFrame(rows, HISTORY_DDL).repartition(6)
    hot_share = sum(1 for r in rows if r[0] == HOT) / len(rows)
    assert hot_share > 0.3
    plan = C.build(history, spec)
    cells = C.cell_counts(C.marked_rows(plan.rows, spec))
    hot_cells = cells.where(F.col("student_id") == HOT).count()
    # Bounded by terms x counters x name variants (x entry attributes), not by rows.
    assert hot_cells <= len(TERMS) * 8 * 2 * 2
    got = {
        r.student_id: (r.max_quarters, r.first_year_terms, r.returned, r.status, r.outcome,
                       r.multiplicity)
        for r in plan.status.collect()
    }
    assert got == brute_force(rows)


def test_heavy_rows_expand_exactly_across_tasks(spark):
    # Made-up weighted rows: one far heavier than a piece, one on a piece boundary,
    # and rows whose weight is zero or missing (they give no copies).
    weighted = spark.createDataFrame(
        [(1, "a", 0), (2, "b", 1), (3, "c", 5), (4, None, 1000), (5, "e", 64), (6, "f", 65),
         (7, "g", None)],
        "k int, v string, weight long",
    )
    for reread in (False, True):
        out = C.expand(weighted, ["k", "v"], piece_rows=64, reread=reread)
        counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
        assert counts == {2: 1, 3: 5, 4: 1000, 5: 64, 6: 65}
        # The heavy row's copies are written by several tasks, none holding more than a few
        # pieces.
        per_task = out.where(F.col("k") == 4).groupBy(F.spark_partition_id().alias("p")).count()
        sizes = [r["count"] for r in per_task.collect()]
        assert len(sizes) > 1 and max(sizes) < 1000


def test_hot_roster_key_joins_as_counted_copies(spark):
    _, _, spec, _ = build_fixture_a(spark)
    rows = make_rows()
    history = spark.createDataFrame(rows, HISTORY_DDL)
    plan = C.build(history, spec)
    entry = [r for r in plan.snapshot_w.collect()]
    key = next(r for r in entry if r.student_id != HOT)
    # Made-up roster: one key repeated on a third of all roster rows, plus one row per student.
    others = [(r.student_id, 1149, r.admit_term, r.admit_type, "Session A", "W01", "Y", None)
              for r in entry]
    hot = [(key.student_id, 1149, key.admit_term, key.admit_type, "Session B", "W02", "N",
            None)] * (len(others) // 2)
    roster = spark.createDataFrame(others + hot, ROSTER_DDL)
    sessions = C.roster_sessions(roster)
    assert sessions.where(F.col("student_id") == key.student_id).count() == 2
    joined = C.weighted_exposure(plan.snapshot_w, roster, None)
    rows_out = joined.agg(F.sum("weight")).first()[0]
    # Brute force: each snapshot cell once per roster row with its key (NULL equal to NULL).
    copies = {}
    for r in others + hot:
        copies[(r[0], r[2], r[3])] = copies.get((r[0], r[2], r[3]), 0) + 1
    expected = sum(r.weight * max(1, copies.get((r.student_id, r.admit_term, r.admit_type), 0))
                   for r in entry)
    assert expected > len(hot)
    assert rows_out == expected
    assert C.expand(joined, ["student_id"]).count() == expected
