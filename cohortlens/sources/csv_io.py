"""CSV output that reads back exactly: text untrimmed, NULL distinct from empty text.

Spark's CSV writer trims leading and trailing spaces by default, which would
turn the no-show label "No Session " into "No Session"; both trims are turned
off.  NULL is written as an unquoted empty field and empty text as ``""``;
on reading, the null marker is set to a control character so that only the
unquoted empty field becomes NULL.  Text may hold line breaks; files with such
text can't be split on reading, so their size is bounded on writing.  A row
whose only column in the file is NULL would be a blank line, which readers skip,
so a table needs a second column besides those it is partitioned by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
MAX_ROWS_PER_FILE = 1_000_000
# Read side only: the text an unquoted empty field is given before it becomes NULL.
_READ_NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ("cohort",)) -> None:
    """Write ``df`` as header CSV folders per partition value, replacing earlier output."""
    writer = df.write.mode("overwrite").options(**_OPTIONS).option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, columns: Sequence[str]
             ) -> DataFrame:
    """Read folders written by ``write_csv`` with an explicit schema, in ``columns`` order."""
    return (
        spark.read.schema(schema)
        .options(**_OPTIONS)
        .option("nullValue", _READ_NULL_MARKER)
        .option("multiLine", "true")
        .csv(path)
        .select(*columns)
    )


def round_trip(df: DataFrame, path: str, partition_by: Sequence[str] = ("cohort",)) -> DataFrame:
    """Write ``df`` and return the written files read back with the same schema."""
    write_csv(df, path, partition_by)
    fields = [f for f in df.schema.fields if f.name not in partition_by]
    fields += [f for f in df.schema.fields if f.name in partition_by]
    return read_csv(df.sparkSession, path, StructType(fields), df.columns)
