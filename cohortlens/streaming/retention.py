"""Retention labels and the session report kept current while history rows stream in.

The history arrives as Parquet files in a landing folder.  No row is dropped
for lateness: a late row can change a student's labels, so there is no
watermark and a student's counts are kept for the life of the stream.

Each micro-batch is handled by ``foreachBatch`` with ordinary Spark jobs:

1. the batch's eligible rows are reduced (combined map-side) to counts per
   student and (term, counter, year, season class, entry-row attributes) and
   appended to a counts log under ``cells/batch_id=<id>/bucket=<b>`` (``b`` a
   hash bucket of the student); this log is the stream's state, kept in the
   shared folder next to Spark's own checkpoint;
2. the log rows of the students the batch touched (read from their buckets
   only) are merged and profiled
   with the same plan as the batch job (``labelled_cells``), giving each
   touched student's current labels and weighted entry rows;
3. those rows are written under ``students/batch_id=<id>``, and with a report
   folder the per-session report is rewritten from the current rows.

A replayed batch (after a stop) overwrites its own ``batch_id`` folders, so
a restart from the checkpoint never loses or doubles rows.  Readers take, per
student, the rows of the latest batch that touched it (merge on read): that
is how the labels table is updated in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cohortlens.operators.relational import left_join_null_safe
from cohortlens.plans import cohorts as C
from cohortlens.plans import reports as RP
from cohortlens.sources.tables import CohortSpec

HISTORY_SCHEMA = StructType(
    [
        StructField("student_id", LongType()),
        StructField("cohort", IntegerType()),
        StructField("admit_type", StringType()),
        StructField("admit_term", IntegerType()),
        StructField("term", IntegerType()),
        StructField("term_name", StringType()),
        StructField("quarters", IntegerType()),
        StructField("major_desc", StringType()),
        StructField("extracted_at", TimestampType()),
    ]
)


def read_history_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1
                        ) -> DataFrame:
    """The landing folder's Parquet files as a stream, oldest files first."""
    return (
        spark.readStream.schema(HISTORY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def marked_rows(rows: DataFrame, spec: CohortSpec, rules: C.RetentionRules = C.DEFAULT_RULES
                ) -> DataFrame:
    """Eligible rows reduced to the attributes the rules read, as in the batch plan."""
    return C.marked_rows(C.with_academic_year(C.eligible_records(rows, spec)), spec, rules)


def student_rows(cells: DataFrame, rules: C.RetentionRules = C.DEFAULT_RULES) -> DataFrame:
    """Per student in ``cells``: one labels row (entry_rows 0) and one row per cell of entry rows."""
    # One cell of each student also gives the labels row, so the profile is computed only once.
    place = F.row_number().over(Window.partitionBy(*C.KEYS).orderBy("term"))
    labelled = C.labelled_cells(cells.withColumn("labels_row", place == 1), rules)
    n = F.col("n").cast("long")
    none = F.lit(0).cast("long")
    rows = F.when(~F.col("entry"), F.array(none)).when(F.col("labels_row"), F.array(none, n)).otherwise(F.array(n))
    each = labelled.where(F.col("labels_row") | F.col("entry")).withColumn("entry_rows", F.explode(rows))
    is_entry = F.col("entry_rows") > 0
    return each.select(
        *C.KEYS,
        F.col("complete").alias("profiled"),
        "status",
        "outcome",
        "multiplicity",
        F.when(is_entry, F.col("entry_admit_type")).alias("entry_admit_type"),
        F.when(is_entry, F.col("entry_admit_term")).alias("entry_admit_term"),
        F.when(is_entry, F.col("academic_year")).alias("entry_academic_year"),
        "entry_rows",
    )


STATUSES = [C.DROP, C.STOP_OUT, C.RETAINED]
OUTCOMES = [C.NOT_RETAINED, C.RETAINED]


def _place(column: str, values: list[str]) -> Column:
    """Place of the column's value in ``values``, from 1; 0 for NULL."""
    return F.coalesce(*[F.when(F.col(column) == v, k) for k, v in enumerate(values, 1)], F.lit(0))


def _at(place: Column, values: list[str]) -> Column:
    """The value at a place given by ``_place``."""
    return F.coalesce(*[F.when(place == k, v) for k, v in enumerate(values, 1)])


def current_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows of the latest batch that touched each student."""
    log = spark.read.parquet(table_dir)
    latest = log.groupBy(*C.KEYS).agg(F.max("batch_id").alias("batch_id"))
    return left_join_null_safe(log, latest, C.KEYS + ["batch_id"], "left_semi")


def current_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per profiled student with the current status and outcome.

    Each batch has one labels row per student it touched.  Batch and labels are
    packed into one number, so the latest is a plain maximum, without a join.
    """
    rows = spark.read.parquet(table_dir).where(F.col("entry_rows") == 0)
    labels = F.when(F.col("profiled"), 1 + _place("status", STATUSES) + 4 * _place("outcome", OUTCOMES)).otherwise(0)
    latest = rows.groupBy(*C.KEYS).agg(F.max(F.col("batch_id").cast("long") * 16 + labels).alias("latest"))
    code = F.col("latest") % 16 - 1
    return latest.where(code >= 0).select(
        *C.KEYS, _at(code % 4, STATUSES).alias("status"), _at(F.floor(code / 4), OUTCOMES).alias("outcome"))


def current_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weighted entry-snapshot rows as of the latest batch."""
    rows = current_rows(spark, table_dir).where(F.col("entry_rows") > 0)
    p = F.col("profiled")
    return rows.select(
        *C.KEYS,
        F.col("entry_admit_type").alias("admit_type"),
        F.col("entry_admit_term").alias("admit_term"),
        F.col("entry_academic_year").alias("academic_year"),
        F.when(p, F.col("status")).alias("status"),
        F.when(p, F.col("outcome")).alias("outcome"),
        (F.col("entry_rows") * F.when(p, F.col("multiplicity")).otherwise(1)).alias("weight"),
    )


def current_report(spark: SparkSession, table_dir: str, roster: DataFrame, spec: CohortSpec
                   ) -> DataFrame:
    """The per-session report over the current snapshot."""
    exposure_w = C.weighted_exposure(current_snapshot(spark, table_dir), roster, spec)
    return RP.session_report(RP.outcome_cells(exposure_w), spec)


# Student hash buckets of the counts log; a batch reads only the buckets it touched.
STATE_BUCKETS = 16


def student_bucket(buckets: int = STATE_BUCKETS):
    return F.pmod(F.xxhash64(*C.KEYS), F.lit(buckets)).cast("int")


def merged_cells(log: DataFrame, batch_cells: DataFrame) -> DataFrame:
    """Counts over the whole log for the students in ``batch_cells``.

    The log is dealt out by student once; its cells are then chosen, merged and
    profiled where they are.  Students without an id match nothing in the join;
    there is at most one in a cohort, which is always profiled anew.
    """
    touched = batch_cells.select(*C.KEYS).distinct().withColumn("touched", F.lit(True))
    return (
        log.repartition(*C.KEYS)
        .join(touched.hint("shuffle_hash"), C.KEYS, "left")
        .where(F.col("touched") | F.col("student_id").isNull() | F.col("cohort").isNull())
        .groupBy(*C.CELL_KEYS)
        .agg(F.sum("n").cast("long").alias("n"))
    )


def process_batch(batch: DataFrame, batch_id: int, state_dir: str, table_dir: str,
                  rules: C.RetentionRules = C.DEFAULT_RULES, buckets: int = STATE_BUCKETS
                  ) -> None:
    """Fold one micro-batch of marked rows into the counts log and the students table.

    The log is partitioned by batch id and student bucket.  The batch's own
    bucket ids (at most ``buckets`` integers) prune the read of earlier
    batches to the buckets that can hold the touched students.
    """
    spark = batch.sparkSession
    batch_cells = f"{state_dir}/cells/batch_id={batch_id}"
    cells = C.cell_counts(batch).withColumn("bucket", student_bucket(buckets))
    # Spark splits large buckets among tasks and joins small ones, by their measured size.
    cells.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(batch_cells)
    # A batch without eligible rows writes no file, so the schema is given.
    mine = spark.read.schema(cells.schema).parquet(batch_cells)
    touched_buckets = [r.bucket for r in mine.select("bucket").distinct().collect()]
    log_schema = StructType([*cells.schema.fields, StructField("batch_id", LongType())])
    log = spark.read.schema(log_schema).parquet(f"{state_dir}/cells").where(
        (F.col("batch_id") <= batch_id) & F.col("bucket").isin(touched_buckets))
    student_rows(merged_cells(log, mine), rules).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def start(spark: SparkSession, landing_dir: str, spec: CohortSpec, checkpoint_dir: str,
          state_dir: str, table_dir: str, report_dir: str | None = None,
          roster: DataFrame | None = None, files_per_batch: int = 1,
          available_now: bool = True) -> StreamingQuery:
    """Start the labels stream; with ``report_dir`` also rewrite the report after each batch.

    Rerunning with the same folders resumes where a stopped run left off.
    With ``available_now`` the query processes the files present and stops.
    """
    marked = marked_rows(read_history_stream(spark, landing_dir, files_per_batch), spec)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, state_dir, table_dir)
        if report_dir is not None and roster is not None:
            report = current_report(batch.sparkSession, table_dir, roster, spec)
            report.write.mode("overwrite").parquet(report_dir)

    writer = (
        marked.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
