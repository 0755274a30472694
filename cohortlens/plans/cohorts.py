"""From enrollment history to a retention status per student, and the entry snapshot.

Students are keyed by ``(cohort, student_id)``: ids are unique only within a
cohort's extract.

Plan shape
----------
The per-student profile needs a few extremes per student (highest quarter
counter, earliest academic year, earliest Fall term) and counts of rows *at*
those extremes.  A window over each student's raw rows would put a hot
student (one placeholder id may hold a large share of all rows) into a single
task.  Instead the history is scanned once and:

1. rows are reduced to counts per student and distinct cell (term, counter,
   academic year, season class, and for entry-term rows the admit term, admit
   type and term name) with an aggregation Spark combines map-side, so
   repeats and hot students shrink before the shuffle; a student's cells are
   bounded by the domain of terms and counters;
2. one shuffle on ``(cohort, student_id)`` feeds two window passes over the
   reduced cells, which put every label on every cell of the student;
3. the profile (one row per student) and the entry snapshot (the entry-term
   cells) both come out of that partitioned stage, so the snapshot needs no
   second scan and no join.

Rows are never multiplied inside the plan.  The study's joins multiply a
student's entry row by ties and repeated return rows; that multiplicity is
carried as a ``weight`` column and expanded only where rows are the output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import terms as T
from cohortlens.functions.logic import not_marker
from cohortlens.operators.relational import left_join_null_safe, level_of
from cohortlens.sources.tables import CohortSpec

KEYS = ["cohort", "student_id"]
JOIN_KEYS = ["cohort", "student_id", "admit_term", "admit_type"]

# Status and outcome labels.
DROP, STOP_OUT, RETAINED = "Drop", "Stop-Out", "Retained"
NOT_RETAINED = "Drop/Trans/Stop"


@dataclass(frozen=True)
class RetentionRules:
    """Thresholds of the status rules.

    A student who did not return is a Drop with at most ``max_short``
    quarters, else a Stop-Out.  A returning student is Retained with at least
    ``full_year`` counted terms in the first academic year, else a Stop-Out.
    """

    max_short: int = 3
    full_year: int = 3
    return_offset: int = T.ONE_YEAR
    skipped_season: str = T.SKIPPED_SEASON
    anchor_season: str = T.ANCHOR_SEASON


DEFAULT_RULES = RetentionRules()


def eligible_records(history: DataFrame, spec: CohortSpec, admit_type: str = "admit_type",
                     marker: str = ".") -> DataFrame:
    """History rows with a real admit type and an admit term on the cohort's list.

    The admit list is a broadcast semi-join when the specification is small,
    so the history is filtered in its scan stage without a shuffle.
    """
    return history.where(not_marker(admit_type, marker)).join(
        spec.admit_terms(), ["cohort", "admit_term"], "left_semi"
    )


def with_academic_year(rows: DataFrame, term_name: str = "term_name") -> DataFrame:
    """Add season, calendar_year and academic_year parsed from the term name."""
    return rows.withColumns(
        {
            "season": T.season(term_name),
            "calendar_year": T.calendar_year(term_name),
            "academic_year": T.academic_year(term_name),
        }
    )


CELL_KEYS = KEYS + ["term", "quarters", "academic_year", "counted", "anchor", "entry",
                    "entry_admit_type", "entry_admit_term", "entry_term_name"]


def marked_rows(rows: DataFrame, spec: CohortSpec, rules: RetentionRules = DEFAULT_RULES
                ) -> DataFrame:
    """Eligible rows with academic years, reduced to the attributes the rules read.

    ``counted``: a non-Summer season (first-year terms); ``anchor``: a Fall
    term (the return target); ``entry``: the row is at the cohort's entry term
    with a counter of one, in which case its admit term, admit type and term
    name are kept for the snapshot (they are NULL on other rows, so they add
    no distinct values there).
    """
    entry_term = spec.side("cohort", F.col("entry_term").alias("__entry_term"))
    is_entry = F.coalesce((F.col("quarters") == 1) & (F.col("term") == F.col("__entry_term")),
                          F.lit(False))
    season = F.col("season")
    return rows.join(entry_term, "cohort", "left").select(
        *KEYS, "term", "quarters", "academic_year",
        F.coalesce(season.isNotNull() & (season != rules.skipped_season), F.lit(False))
        .alias("counted"),
        F.coalesce(season == rules.anchor_season, F.lit(False)).alias("anchor"),
        is_entry.alias("entry"),
        F.when(is_entry, F.col("admit_type")).alias("entry_admit_type"),
        F.when(is_entry, F.col("admit_term")).alias("entry_admit_term"),
        F.when(is_entry, F.col("term_name")).alias("entry_term_name"),
    )


def cell_counts(marked: DataFrame) -> DataFrame:
    """Count of rows per student and distinct cell; the only pass over raw rows.

    Spark combines this aggregation map-side, so repeated rows and hot
    students shrink before the shuffle.  A student's cells are bounded by the
    domain of terms and counters, whatever the number of raw rows.
    """
    return marked.groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("n"))


def labelled_cells(cells: DataFrame, rules: RetentionRules = DEFAULT_RULES) -> DataFrame:
    """Add each student's profile and labels to every one of their cells.

    One shuffle on ``(cohort, student_id)`` feeds two window passes over the
    reduced cells: extremes first (highest counter, earliest academic year,
    earliest Fall), then the counts at those extremes.  Columns added:

    * ``complete``: no NULL quarter counter (only such students are profiled);
    * ``max_quarters``, ``tie_rows``: highest counter and rows holding it;
    * ``first_year``: earliest academic year, Summer rows included;
    * ``first_year_terms``: non-Summer rows in that year, NULL when none;
    * ``first_fall``, ``target_term``: earliest Fall term and the term one year on;
    * ``return_rows``: rows in exactly the target term, NULL without a target;
    * ``returned``, ``multiplicity``, ``status``, ``outcome`` for profiled
      students (NULL otherwise).
    """
    w = Window.partitionBy(*KEYS)
    n = F.col("n")
    first = cells.select(
        "*",
        F.sum(F.when(F.col("quarters").isNull(), n).otherwise(0)).over(w).alias("__nulls"),
        F.max("quarters").over(w).alias("max_quarters"),
        F.min("academic_year").over(w).alias("first_year"),
        F.min(F.when(F.col("anchor"), F.col("term"))).over(w).alias("first_fall"),
    )
    target = F.col("first_fall") + rules.return_offset
    second = first.select(
        "*",
        F.sum(F.when(F.col("quarters") == F.col("max_quarters"), n).otherwise(0)).over(w)
        .alias("__ties"),
        F.sum(F.when(F.col("counted") & (F.col("academic_year") == F.col("first_year")), n)
              .otherwise(0)).over(w).alias("__fyt"),
        F.sum(F.when(F.col("term") == target, n).otherwise(0)).over(w).alias("__ret"),
    )
    keep = [c for c in first.columns if not c.startswith("__")]
    # The pieces are named in one projection and the labels refer to them by
    # name, so no label expression repeats the counts it is built from.
    pieces = second.select(
        *keep,
        (F.col("__nulls") == 0).alias("complete"),
        F.col("__ties").cast("long").alias("tie_rows"),
        F.when(F.col("__fyt") > 0, F.col("__fyt")).cast("long").alias("first_year_terms"),
        target.alias("target_term"),
        F.when(F.col("first_fall").isNotNull(), F.col("__ret")).cast("long").alias("return_rows"),
        (F.col("first_fall").isNotNull() & (F.col("__ret") > 0)).alias("__returned"),
    )
    complete, returned = F.col("complete"), F.col("__returned")
    status = status_expr(returned, "max_quarters", "first_year_terms", rules)
    outcome = outcome_expr(returned, "first_year_terms")
    multiplicity = F.col("tie_rows") * F.greatest(F.lit(1), F.coalesce("return_rows", F.lit(0)))
    return pieces.select(
        *keep, "complete", "tie_rows", "first_year_terms", "target_term", "return_rows",
        F.when(complete, returned).alias("returned"),
        F.when(complete, multiplicity).cast("long").alias("multiplicity"),
        F.when(complete, status).alias("status"),
        F.when(complete, outcome).alias("outcome"),
    )


PROFILE_COLUMNS = ["complete", "max_quarters", "tie_rows", "first_year", "first_year_terms",
                   "first_fall", "target_term", "return_rows", "returned", "multiplicity",
                   "status", "outcome"]


def student_profile(labelled: DataFrame) -> DataFrame:
    """One row per student from labelled cells (constant per student, so any row will do).

    The input is already partitioned by student, so this aggregation adds no shuffle.
    """
    return labelled.groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in PROFILE_COLUMNS])


def _as_col(c):
    return F.col(c) if isinstance(c, str) else c


def status_expr(returned, max_quarters, first_year_terms, rules: RetentionRules = DEFAULT_RULES):
    """Drop, Stop-Out or Retained; NULL when a returning student's first-year count is NULL.

    There is no ``otherwise``: a NULL test leaves the status NULL.
    """
    r, mq, fyt = _as_col(returned), _as_col(max_quarters), _as_col(first_year_terms)
    return (
        F.when(~r & (mq <= rules.max_short), DROP)
        .when(~r & (mq > rules.max_short), STOP_OUT)
        .when(r & (fyt < rules.full_year), STOP_OUT)
        .when(r & (fyt >= rules.full_year), RETAINED)
    )


def outcome_expr(returned, first_year_terms):
    """Two-way outcome: a returning student with any first-year terms counts as Retained."""
    r, fyt = _as_col(returned), _as_col(first_year_terms)
    return F.when(~r, NOT_RETAINED).when(r & fyt.isNotNull(), RETAINED)


def retention_status(profile: DataFrame) -> DataFrame:
    """Profiled students: tenure, first-year terms, return, multiplicity, status, outcome.

    ``multiplicity`` = tie_rows * max(1, return_rows) is how many times the
    study's chained joins repeat the student.
    """
    return profile.where("complete")


def entry_rows(rows: DataFrame, spec: CohortSpec) -> DataFrame:
    """Rows at the cohort's entry term with a quarter counter of one."""
    entry = spec.side("cohort", F.col("entry_term").alias("term"))
    return rows.where(F.col("quarters") == 1).join(entry, ["cohort", "term"], "left_semi")


def weighted_snapshot(labelled: DataFrame) -> DataFrame:
    """Entry-row cells with labels and a ``weight``.

    The weight is the number of identical entry rows times the student's
    multiplicity (1 when the student is not profiled).  The cells come from
    the same partitioned window stage as the profile, so no join is needed.
    """
    return labelled.where("entry").select(
        *KEYS,
        F.col("entry_admit_type").alias("admit_type"),
        F.col("entry_admit_term").alias("admit_term"),
        "term",
        F.col("entry_term_name").alias("term_name"),
        "quarters",
        "academic_year",
        "status",
        "outcome",
        (F.col("n") * F.coalesce(F.col("multiplicity"), F.lit(1))).cast("long").alias("weight"),
    )


SNAPSHOT_COLUMNS = ["cohort", "student_id", "admit_type", "admit_term", "term", "term_name",
                    "quarters", "academic_year", "status", "outcome"]
EXPOSED_COLUMNS = ["cohort", "student_id", "admit_term", "admit_type", "academic_year",
                   "status", "outcome", "group_name", "group_code", "dta_flag"]


def roster_sessions(roster: DataFrame) -> DataFrame:
    """Roster rows counted per join key and session attributes, as ``copies``.

    Identical roster rows collapse into one row with a count, and Spark
    combines the count map-side, so a key repeated on many roster rows (a
    placeholder id) reaches the join as a handful of rows, not all of them.
    """
    return roster.groupBy(*JOIN_KEYS, "group_name", "group_code", "dta_flag").agg(
        F.count(F.lit(1)).alias("copies")
    )


def weighted_exposure(snapshot_w: DataFrame, roster: DataFrame, spec: CohortSpec | None,
                      apply_levels: bool = True) -> DataFrame:
    """Attach the session to each weighted snapshot row.

    Left join on (cohort, student_id, admit_term, admit_type) with NULL equal
    to NULL; each matching roster row counts as one joined row (identical
    roster rows are carried as ``copies`` in the weight) and an unmatched
    snapshot row keeps NULL session columns.  Both sides arrive reduced (snapshot cells
    with a weight, roster rows with a count of copies), and the joined weight
    is their product, so a hot key on either side stays a few rows.  With
    ``apply_levels``, a cohort that declares levels maps other session names
    to NULL.
    """
    joined = left_join_null_safe(snapshot_w, roster_sessions(roster), JOIN_KEYS)
    joined = joined.withColumn(
        "weight", (F.col("weight") * F.coalesce(F.col("copies"), F.lit(1))).cast("long")
    ).drop("copies")
    if apply_levels and spec is not None:
        levels = spec.side("cohort", F.col("levels").alias("__levels"))
        joined = (
            joined.join(levels, "cohort", "left")
            .withColumn("group_name", level_of("group_name", F.col("__levels")))
            .drop("__levels")
        )
    return joined


# Copies of one row that a single task writes at most when rows are expanded.
PIECE_ROWS = 1 << 16


def _expand_in_pieces(weighted: DataFrame, columns: list[str], w, piece_rows: int
                      ) -> DataFrame:
    """Cut rows into pieces, spread the pieces over the shuffle partitions, expand them."""
    last_piece = F.expr(f"(__w - 1) div {piece_rows}")
    first = F.col("__piece") * piece_rows
    partitions = int(weighted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        weighted.select(*columns, w.alias("__w"))
        .withColumn("__piece", F.explode(F.sequence(F.lit(0).cast("long"), last_piece)))
        .repartition(partitions, "__piece", *columns)
        .select(*columns,
                F.explode(F.sequence(first + 1, F.least(F.col("__w"), first + piece_rows)))
                .alias("__copy"))
        .select(*columns)
    )


def expand(weighted: DataFrame, columns: list[str], weight: str = "weight",
           piece_rows: int = PIECE_ROWS, reread: bool = False) -> DataFrame:
    """Repeat each row ``weight`` times and keep ``columns``.

    Each row is cut into pieces of at most ``piece_rows`` copies and the
    pieces are hash-distributed over a fixed number of partitions before they
    are expanded, so a heavy row (a hot student repeated by ties) has its
    copies written by many tasks, never by one.  The exchange moves the
    weighted rows before expansion, which are never more than the rows
    written after it.  Rows with a weight below one give nothing.

    With ``reread`` (the input is materialized, such as a checkpoint, so
    reading it twice is cheap), rows of a single piece are expanded where they
    are and only heavier rows go through the exchange.
    """
    w = F.col(weight).cast("long")
    if not reread:
        return _expand_in_pieces(weighted.where(w >= 1), columns, w, piece_rows)
    light = weighted.where((w >= 1) & (w <= piece_rows)).select(
        *columns, F.explode(F.sequence(F.lit(1).cast("long"), w)).alias("__copy")
    ).select(*columns)
    heavy = _expand_in_pieces(weighted.where(w > piece_rows), columns, w, piece_rows)
    return light.unionByName(heavy)


@dataclass
class RetentionPlan:
    """The lazily built frames of one run, shared by the reports."""

    eligible: DataFrame
    rows: DataFrame
    labelled: DataFrame
    profile: DataFrame
    status: DataFrame
    snapshot_w: DataFrame

    def exposure_w(self, roster: DataFrame, spec: CohortSpec, apply_levels: bool = True):
        return weighted_exposure(self.snapshot_w, roster, spec, apply_levels)


def build(history: DataFrame, spec: CohortSpec, rules: RetentionRules = DEFAULT_RULES
          ) -> RetentionPlan:
    """Eligible rows, academic years, labelled cells, profile, status and weighted snapshot."""
    eligible = eligible_records(history, spec)
    rows = with_academic_year(eligible)
    labelled = labelled_cells(cell_counts(marked_rows(rows, spec, rules)), rules)
    profile = student_profile(labelled)
    status = retention_status(profile)
    snapshot_w = weighted_snapshot(labelled)
    return RetentionPlan(eligible, rows, labelled, profile, status, snapshot_w)
