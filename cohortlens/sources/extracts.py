"""Parsing the registrar's CSV extracts delivered as text lines.

Input is a table ``(file_name, line_no, line)`` with one row per line of
``history_<cohort>_<n>.csv`` and ``orientation_<cohort>_<n>.csv`` files.  The
rules:

* one byte-order mark is dropped from line 1 and one trailing carriage
  return from every line; line 1 is the header and empty lines are skipped;
* fields are split at commas outside double quotes; a quoted field loses its
  quotes and ``""`` inside it becomes one quote; an unquoted ``NA`` is NULL;
  text is kept exactly and an empty text field is empty text;
* a numeric field that is empty is NULL; one that is not a whole decimal
  number (``1149.0`` is whole) makes the line bad, as does a wrong field count.

Everything is Spark column functions (``split`` with a quote-aware pattern,
``transform`` over the field array), so parsing runs inside the scan stage
with no shuffle and no Python.  Bad lines go to a quarantine table with the
reason ``field_count`` or ``bad_number``; every non-empty data line lands in
exactly one of the two outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A comma and the field after it, read from left to right; a quote that is never closed
# reaches to the end of the line.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
_QUOTED = r'(?s)^".*"$'
_WHOLE = r"^[+-]?[0-9]+(\.0*)?\z"
_BOM = "\ufeff"  # byte-order mark
_NA = "NA"
# Headers of all files together, beyond which lines find theirs by a shuffle.
HEADER_BROADCAST_MAX_CHARS = 16_000_000


@dataclass(frozen=True)
class Layout:
    """Fields of one kind of extract, in file order: (header name, column, type)."""

    prefix: str
    fields: tuple[tuple[str, str, str], ...]

    @property
    def columns(self) -> list[str]:
        return [c for _, c, _ in self.fields]


# Fields of the two extracts, in the order the files carry them.
HISTORY_LAYOUT = Layout(
    "history_",
    (
        ("STUDENT_ID", "student_id", "bigint"),
        ("CURRENT_ADMIT_TYPE_CODE", "admit_type", "string"),
        ("CURRENT_ADMIT_TERM_CODE", "admit_term", "int"),
        ("ACADEMIC_TERM_CODE", "term", "int"),
        ("ACADEMIC_TERM_YEAR_NAME", "term_name", "string"),
        ("TOTAL_QUARTERS_ENROLLED", "quarters", "int"),
        ("MAJOR_DESCRIPTION", "major_desc", "string"),
    ),
)
ORIENTATION_LAYOUT = Layout(
    "orientation_",
    (
        ("STUDENT_ID", "student_id", "bigint"),
        ("CURRENT_ADMIT_TERM_CODE", "admit_term", "int"),
        ("CURRENT_ADMIT_TYPE_CODE", "admit_type", "string"),
        ("ORIENTATION_GROUP_DESCRIPTION", "group_name", "string"),
        ("ORIENTATION_GROUP_CODE", "group_code", "string"),
        ("DTA_FLAG", "dta_flag", "string"),
    ),
)

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def clean_text(line_no: Column, line: Column) -> Column:
    """The line without a leading byte-order mark (line 1 only) and one trailing CR."""
    no_bom = F.when((line_no == 1) & line.startswith(_BOM), F.substring(line, 2, 1 << 30))\
        .otherwise(line)
    return F.when(no_bom.endswith("\r"), F.regexp_replace(no_bom, "\r\\z", "")).otherwise(no_bom)


def raw_fields(text: Column) -> Column:
    """Fields of a line split at commas outside double quotes, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))


def field_value(raw: Column) -> Column:
    """A raw field's value: unquoted text, NULL for unquoted NA, else as written."""
    inner = F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(raw.rlike(_QUOTED), inner).when(raw == _NA, F.lit(None)).otherwise(raw)


def whole_number(value: Column, type_name: str) -> Column:
    """Whole decimal text as a number; NULL for NULL, empty or bad text."""
    digits = F.regexp_replace(value, r"\.0*$", "")
    return F.when(value.rlike(_WHOLE), digits.try_cast(type_name))


def bad_number(value: Column, type_name: str) -> Column:
    """True for a non-empty value that is not a whole number of the type."""
    return value.isNotNull() & (value != "") & whole_number(value, type_name).isNull()


def cohort_of_file(file_name: Column) -> Column:
    """The integer between the first and second underscore of the file name."""
    return F.get(F.split(file_name, "_"), 1).try_cast("int")


def _prepared(lines: DataFrame, layout: Layout) -> DataFrame:
    """Data lines of one extract kind with clean text and parsed field values."""
    text = clean_text(F.col("line_no"), F.col("line"))
    return (
        lines.where(F.col("file_name").startswith(layout.prefix))
        .withColumn("__text", text)
        .where((F.col("line_no") != 1) & (F.col("__text") != ""))
        .withColumn("__fields", F.transform(raw_fields(F.col("__text")), field_value))
    )


def _validated(lines: DataFrame, layout: Layout) -> DataFrame:
    values = {c: F.get(F.col("__fields"), i) for i, (_, c, _) in enumerate(layout.fields)}
    return _checked(_prepared(lines, layout), layout, values, F.lit(len(layout.fields)))


def _checked(df: DataFrame, layout: Layout, values: dict[str, Column], n: Column) -> DataFrame:
    """Add typed columns, the cohort and the reason why a line of ``__fields`` is bad, if it is."""
    bad_any = F.lit(False)
    for _, c, t in layout.fields:
        if t != "string":
            bad_any = bad_any | bad_number(values[c], t)
    reason = F.when(F.size("__fields") != n, F.lit("field_count")).when(bad_any, "bad_number")
    typed = {
        c: (values[c] if t == "string" else whole_number(values[c], t))
        for _, c, t in layout.fields
    }
    return df.withColumn("reason", reason).withColumns(typed).withColumn(
        "cohort", cohort_of_file(F.col("file_name"))
    )


def good_rows(lines: DataFrame, layout: Layout) -> DataFrame:
    """Typed rows of the good data lines of one extract kind."""
    return _validated(lines, layout).where(F.col("reason").isNull()).select(
        "file_name", "line_no", "cohort", *layout.columns
    )


def bad_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Bad data lines of one extract kind, stored text unchanged, with the reason."""
    return _validated(lines, layout).where(F.col("reason").isNotNull()).select(
        *QUARANTINE_COLUMNS
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Bad lines of both extract kinds."""
    return bad_lines(lines, HISTORY_LAYOUT).unionByName(bad_lines(lines, ORIENTATION_LAYOUT))


def _join_headers(data: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines with their file's header (file_name, __header); only headers of a small measured size are broadcast."""
    size = headers.agg(F.sum(F.length("file_name") + F.length(F.array_join("__header", ",")))).first()[0] or 0
    side = F.broadcast(headers) if size <= HEADER_BROADCAST_MAX_CHARS else headers
    return data.join(side, "file_name", "left")


def _at_name(name: str) -> Column:
    """The field below the header ``name``; NULL when the line or the header lacks it."""
    pos = F.array_position(F.col("__header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.get(F.col("__fields"), pos - 1))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line) for the lines of all files in a folder, or of one file."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def file_rows(lines: DataFrame, layout: Layout) -> DataFrame:
    """Rows of one kind of delivered file (file_name, line), fields matched by header name.

    Returns file_name, line, cohort, the layout's columns and ``reason``, which
    is NULL for good lines.  Large files are read in pieces, so a header is
    known by its content: the line whose fields name all columns.  It is no
    data, even when repeated.  All lines of a file without one are bad, with
    the reason ``no_header``.
    """
    names = F.array(*[F.lit(name) for name, _, _ in layout.fields])
    kind = lines.where(F.col("file_name").startswith(layout.prefix))

    def fields(line_no: int) -> Column:
        return F.transform(raw_fields(clean_text(F.lit(line_no), F.col("line"))), field_value)

    may_be_header = F.lit(True)
    for name, _, _ in layout.fields:
        may_be_header = may_be_header & F.col("line").contains(name)
    is_header = F.when(may_be_header, F.size(F.array_except(names, fields(1))) == 0).otherwise(False)
    headers = kind.where(may_be_header).where(is_header).groupBy("file_name").agg(F.min(fields(1)).alias("__header"))
    data = kind.where(~is_header & (clean_text(F.lit(2), F.col("line")) != "")).withColumn("__fields", fields(2))
    values = {c: _at_name(name) for name, c, _ in layout.fields}
    checked = _checked(_join_headers(data, headers), layout, values, F.size("__header"))
    return checked.select("file_name", "line", "cohort", *layout.columns, F.when(
        F.col("__header").isNull(), "no_header").otherwise(F.col("reason")).alias("reason"))


def lenient_scan(lines: DataFrame, layout: Layout) -> DataFrame:
    """Read the data lines by header name, as a plain CSV reader would.

    Nothing is rejected: a missing field is NULL, extra fields are ignored
    and a numeric field that is not a whole number is NULL.  Each file's
    header (one row per file) is parsed once and joined to its lines.
    """
    kind = lines.where(F.col("file_name").startswith(layout.prefix))
    text = clean_text(F.col("line_no"), F.col("line"))
    headers = kind.where(F.col("line_no") == 1).select(
        "file_name", F.transform(raw_fields(text), field_value).alias("__header")
    )
    data = _prepared(lines, layout)
    joined = _join_headers(data, headers)
    out = {}
    for name, c, t in layout.fields:
        v = _at_name(name)
        out[c] = v if t == "string" else whole_number(v, t)
    return joined.withColumns(out).select("file_name", "line_no", *layout.columns)


def write_ingest(spark: SparkSession, lines: DataFrame, layout: Layout, out_dir: str
                 ) -> tuple[str, str]:
    """Write good rows partitioned by cohort and the quarantine table; return their paths.

    Both writes replace earlier output, so a rerun after a stop leaves one
    complete copy of each table.
    """
    good_path, bad_path = f"{out_dir}/rows", f"{out_dir}/quarantine"
    good_rows(lines, layout).write.mode("overwrite").partitionBy("cohort").parquet(good_path)
    bad_lines(lines, layout).write.mode("overwrite").parquet(bad_path)
    return good_path, bad_path


def read_ingested(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """The good rows, none when no line was good."""
    fields = ", ".join(f"{c} {t}" for _, c, t in layout.fields)
    return spark.read.schema(f"file_name string, line_no int, {fields}, cohort int").parquet(path).select(
        "file_name", "line_no", "cohort", *layout.columns)
