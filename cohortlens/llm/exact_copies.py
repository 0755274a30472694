"""Exact de-duplication by two passes over a Bloom filter.

The first pass counts, for every cell of a Bloom filter, how many text hashes
fall into it, and keeps the cells hit at least twice.  The second pass tests
each row against them: a row with a cell hit only once has no copy and passes
straight through; only the others are shuffled by their full SHA-256 and
grouped.  A false positive costs a shuffled row, never a wrong answer.

The filter has at most ``MAX_BITS`` bits whatever the corpus size, so
broadcasting it is safe.  In a corpus that fills it, more rows are shuffled and
the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import col, read, stored

BITS_PER_ROW = 16
MIN_BITS, MAX_BITS = 1 << 16, 1 << 28
PROBES = 2


def normalised(text: Column) -> Column:
    """Text with every run of space, tab and line-break characters as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _cell(probe: int, bits: int) -> Column:
    """Filter cell of a row's digest for one probe: 15 hex digits of the digest, modulo the size."""
    part = F.substring("text_sha256", 1 + 15 * probe, 15)
    return F.pmod(F.conv(part, 16, 10).cast("long"), F.lit(bits))


def repeated_cells(hashed: DataFrame, bits: int) -> DataFrame:
    """Filter words (word, mask): the bits that at least two rows set."""
    cells = hashed.select(F.explode(F.array(*[_cell(p, bits) for p in range(PROBES)])).alias("cell"))
    twice = cells.groupBy("cell").count().filter("count > 1")
    return twice.groupBy(F.shiftright("cell", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(cell & 63 as int)))").alias("mask"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their normalised forms are; the row with the smallest
    id of each group of equal texts is kept.  Null texts equal empty ones.  Rows
    that repeat an id count each and share its fate.  A null id is never the
    smallest; a group of null ids only keeps them all.  Other columns are
    ignored; an empty table gives an empty result.
    """
    hashed = stored(docs.select(col(id_col).alias("doc_id"),
                                F.sha2(normalised(col(text_col)), 256).alias("text_sha256")),
                    "exact-copies")
    rows = hashed.count()
    bits = min(MAX_BITS, max(MIN_BITS, 1 << (BITS_PER_ROW * rows).bit_length()))
    words = F.broadcast(repeated_cells(hashed, bits))
    tested, maybe = hashed, F.lit(True)
    for probe in range(PROBES):
        cell = _cell(probe, bits)
        tested = tested.join(words.toDF(f"word{probe}", f"mask{probe}"),
                             F.shiftright(cell, 6) == F.col(f"word{probe}"), "left")
        maybe = maybe & (F.coalesce(F.bit_get(f"mask{probe}", F.pmod(cell, F.lit(64)).cast("int")), F.lit(0)) == 1)
    tested = tested.select("doc_id", "text_sha256", maybe.alias("maybe"))

    unique = tested.filter(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    shuffled = tested.filter("maybe").drop("maybe")
    groups = shuffled.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"),
                                                 F.count("*").alias("group_size"))
    # Dealt anew by another key, the groups don't tie the join to one task per text.
    repeated = shuffled.join(groups.repartition("keep_id"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
    return unique.unionByName(repeated)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and how many there are."""
    return exact_copies(read(spark, data_dir, "documents"))
