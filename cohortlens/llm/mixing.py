"""Mix sources to target weights by capped water-filling.

Each source gets its weight's share of the mix, but at most ``max_epochs``
passes over its own words; what a capped source can't take is shared again among
the others by weight until no source is above its cap.  A source's target is
then met by whole passes over all its documents and one partial pass, which
takes whole documents in the order of a seeded hash.  What a long document leaves
missing, because it doesn't fit, is made up for by shorter ones.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import among_smallest, read, stored

SHARE_WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, mix_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources (of, source_size, weight).

    With sources in order of the level at which each is full, the common level
    computed as if all earlier ones were full is highest exactly where filling
    stops.  The table has one row per source, so its single ordered window is
    small.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy("full_at", "of")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(float(mix_share))
    left = total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (sources.withColumn("cap", cap)
            .withColumn("full_at", F.try_divide("cap", "weight"))
            .withColumn("level", F.try_divide(left, F.sum("weight").over(onward)))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("cap", F.col("weight") * F.col("level")))
            .drop("cap", "full_at", "level"))


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Take documents of one slice, in order, as long as each still fits into what is missing."""
    rows = rows.sort_values(["draw", "doc_id"])
    missing, extra = int(rows["missing"].iloc[0]), []
    for size in rows["size"]:
        extra.append(size <= missing)
        missing -= size * extra[-1]
    return rows.assign(extra=extra)


def _make_up(rows: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size to take, or to leave after all, so that a source isn't missing words.

    Shorter documents fill what is missing, the longest first.  If only longer ones are left, the shortest of them
    comes in for as many words of those taken.
    """
    rows = rows.sort_values("size", ascending=False).reset_index(drop=True)
    missing, wanted = int(rows["missing"].iloc[0]), [0] * len(rows)

    def fill(room: int, taken: bool) -> int:
        for k, (size, extra, n) in enumerate(zip(rows["size"], rows["extra"], rows["n"])):
            if extra == taken:
                wanted[k] += min(int(n), room // int(size))
                room -= wanted[k] * int(size)
        return room

    missing = fill(missing, False)
    longer = rows.index[~rows["extra"] & (rows["size"] > missing) & (rows["n"] > wanted)]
    if missing and len(longer):
        before, room = list(wanted), int(rows["size"][longer[-1]]) - missing
        for k, size in enumerate(rows["size"]):
            back = min(wanted[k], room // int(size))
            wanted[k] -= back
            room -= back * int(size)
        wanted[longer[-1]] += 1
        if fill(room, True) >= missing:
            wanted = before
    return rows.assign(wanted=wanted)


def _last_documents(first: DataFrame) -> DataFrame:
    """(chosen): rows to take although the partial pass left them out, or to leave although it took them."""
    size = F.when(F.col("extra"), F.col("size")).otherwise(0)
    short = first.groupBy(F.col("source").alias("of"), "need").agg(F.sum(size).alias("filled")).select(
        "of", (F.col("need") - F.col("filled")).alias("missing")).filter("missing > 0")
    counts = first.filter("size > 0").groupBy("source", "size", "extra").agg(F.count("*").alias("n")).join(
        short, F.col("source").eqNullSafe(F.col("of"))).drop("source")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counts.schema)
    wanted = counts.groupBy("of").applyInPandas(_make_up, f"{fields}, wanted long").filter("wanted > 0").select(
        "of", F.col("size").alias("length"), F.col("extra").alias("taken"), "n", "wanted")
    drawn = first.join(wanted, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length"))
                       & (F.col("extra") == F.col("taken"))).filter(
        among_smallest(F.col("draw"), (2 * F.col("wanted") + 50) / F.col("n")))
    order = Window.partitionBy("of", "length", "taken").orderBy("draw", "doc_id", "row")
    return drawn.withColumn("place", F.row_number().over(order)).filter("place <= wanted").select(F.col("row").alias("chosen"))


def mix_sources(docs: DataFrame, weights: DataFrame, mix_share: float, max_epochs: float = 2.0,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each document (doc_id, source, size), given weights (source, weight).

    Returns doc_id, source, size, source_size, target, copies, taken (words,
    repeats counted).  The mix has ``mix_share`` times the words of all sources
    where caps allow.  A null source is a source of its own; a source without a
    weight is left out of the mix (0 copies).  A document with null or no words
    has size 0 and follows its source's passes.  Repeated rows count each, and
    other columns are ignored.
    """
    docs = docs.select("doc_id", "source", "size")
    stats = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    stats = stats.withColumnRenamed("source", "of")
    plan = fill_targets(stats.join(weights, F.col("of").eqNullSafe(F.col("source"))).drop("source"),
                        mix_share, max_epochs)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    # Slices of a source, and documents in a slice, both grow with the square root of its documents.
    slices = F.pow(F.lit(2), F.greatest(F.floor(F.log2("n") / 2) - 2, F.lit(0)))
    plan = stored(plan.withColumn("whole", passes)
                  .withColumn("need", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
                  .select("of", "source_size", "target", "whole", "need", slices.cast("long").alias("slices")),
                  "mixing")

    drawn = docs.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").withColumn(
        "draw", F.xxhash64("doc_id", F.lit(seed)))
    drawn = drawn.withColumn("slice", F.pmod("draw", "slices"))
    words = drawn.groupBy("source", "slice", "need").agg(F.sum("size").alias("words"))
    through = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    cut = (words.withColumn("missing", F.col("need") - (through - F.col("words")))
           .filter("missing >= 0 and missing < words")
           .select(F.col("source").alias("of"), F.col("slice").alias("cut"), "missing"))
    drawn = drawn.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    out = ["doc_id", "source", "size", "source_size", "target", "whole", "need", "draw"]
    clear = drawn.filter("cut is null or slice != cut").select(
        *out, F.coalesce(F.col("slice") < F.col("cut"), F.col("need") > 0).alias("extra"))
    partial = drawn.filter("slice = cut").select(*out, "missing")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in partial.schema)
    partial = partial.groupBy("source").applyInPandas(_fill, f"{fields}, extra boolean")
    first = stored(clear.unionByName(partial.select(*out, "extra")).withColumn("row", F.monotonically_increasing_id()), "mixing")
    last = _last_documents(first)
    copies = F.coalesce(F.col("whole") + (F.col("extra") != F.col("chosen").isNotNull()).cast("int"), F.lit(0)).cast("int")
    return first.join(last, F.col("row") == F.col("chosen"), "left").select(
        *out[:-3], copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to half as many words again, no source more than twice.

    Sources in order of their names, null last, weigh 5, 2, 1, and so on again.
    """
    docs = stored(read(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    return mix_sources(docs, repeating_weights(docs), 1.5, 2.0).drop("source", "copies")


def repeating_weights(docs: DataFrame) -> DataFrame:
    """(source, weight): the weights ``SHARE_WEIGHTS``, dealt to the sources in order of their names."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in SHARE_WEIGHTS])
    return docs.select("source").distinct().select(
        "source", F.get(weights, F.pmod(place, F.lit(len(SHARE_WEIGHTS)))).alias("weight"))
