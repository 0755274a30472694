"""Loading the study's input tables.

Inputs are Parquet tables in one folder, one file or folder per table:

* ``enrollment_history``: one row per student and enrolled term;
* ``orientation_roster``: the session each student attended;
* ``extract_lines``: the raw CSV extracts, one row per text line;
* ``cohort_spec``: one row per cohort (entry term, admit terms, report year,
  declared session levels).

Reads select only the columns a plan uses, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY = "enrollment_history"
ROSTER = "orientation_roster"
EXTRACT_LINES = "extract_lines"
COHORT_SPEC = "cohort_spec"

# A specification with more rows than this is joined by shuffle instead of broadcast.
SPEC_BROADCAST_MAX_ROWS = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Declared schemas of the study's tables, so reads need no schema inference over the files.
SCHEMAS = {
    HISTORY: "student_id BIGINT, cohort INT, admit_type STRING, admit_term INT, term INT, "
             "term_name STRING, quarters INT, major_desc STRING, extracted_at TIMESTAMP",
    ROSTER: "student_id BIGINT, cohort INT, admit_term INT, admit_type STRING, "
            "group_name STRING, group_code STRING, dta_flag STRING, session_date DATE",
    EXTRACT_LINES: "file_name STRING, line_no INT, line STRING",
    COHORT_SPEC: "cohort INT, entry_term INT, admit_terms ARRAY<INT>, report_year INT, "
                 "levels ARRAY<STRING>, extract_end_term INT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, with its declared schema when it is one of the study's."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


@dataclass
class CohortSpec:
    """The cohort specification and the join side to use for it.

    The specification is configuration, one row per cohort.  Its row count is
    read once (from Parquet metadata) and the table is broadcast only when that
    count is below ``SPEC_BROADCAST_MAX_ROWS``; otherwise joins shuffle it.
    """

    df: DataFrame
    rows: int = field(default=-1)

    def __post_init__(self) -> None:
        if self.rows < 0:
            self.rows = self.df.count()

    @property
    def bounded(self) -> bool:
        return self.rows <= SPEC_BROADCAST_MAX_ROWS

    def side(self, *cols) -> DataFrame:
        """The specification projected to ``cols``, broadcast when bounded."""
        df = self.df.select(*cols) if cols else self.df
        return F.broadcast(df) if self.bounded else df

    def admit_terms(self) -> DataFrame:
        """(cohort, admit_term) pairs accepted by each cohort (for semi and anti joins)."""
        df = self.df.select("cohort", F.explode("admit_terms").alias("admit_term"))
        return F.broadcast(df) if self.bounded else df


@dataclass
class StudyInputs:
    history: DataFrame
    roster: DataFrame
    spec: CohortSpec


def load_spec(spark: SparkSession, data_dir: str) -> CohortSpec:
    return CohortSpec(read_table(spark, data_dir, COHORT_SPEC))


def load_inputs(spark: SparkSession, data_dir: str) -> StudyInputs:
    return StudyInputs(
        history=read_table(spark, data_dir, HISTORY),
        roster=read_table(spark, data_dir, ROSTER),
        spec=load_spec(spark, data_dir),
    )
