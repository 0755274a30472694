"""Prepare a text corpus for training: from raw documents to token files.

Every stage takes (spark, docs, data_dir) and returns a table; each but the last
keeps the columns of its input.  ``run`` writes each stage's result to the shared
folder and gives it to the next one, so a lost executor costs no finished stage.
Empty tables pass through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import benchmark_overlap, language, mixing, near_copies, token_files
from cohortlens.llm.tables import read, stored
from cohortlens.sources import storage


#: Names a row within a stage; ids may be null or shared.
KEY = "row key"
#: A document whose language is less likely than not is in none.
LEAST_SCORE = 0.5


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a number of their own.  Stages read written files, which give the same numbers every time."""
    return docs.withColumn(KEY, F.monotonically_increasing_id())


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents but for the rejected rows (doc_id, holding their keys)."""
    keys = rejected.select(F.col("doc_id").alias("rejected key")).distinct()
    return keyed.join(keys, F.col(KEY) == F.col("rejected key"), "left_anti").drop(KEY)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: null texts, those without a letter, and those that no language fits.

    All others are kept, whatever their language.  When no document has a
    ``lang`` to learn from, every text with a letter is kept.
    """
    keyed = _keyed(docs)
    texts = keyed.select(F.col(KEY).alias("doc_id"), "text", "lang")
    model = language.learn(texts)
    if not model.families:
        return docs.filter(language.has_letter(F.col("text")))
    found = language.predict(texts, model)
    return _without(keyed, found.filter((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < LEAST_SCORE)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, repeated rows included."""
    keyed = _keyed(docs)
    return _without(keyed, near_copies.near_copies(keyed, id_col=KEY).filter("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold at least half of a benchmark item."""
    keyed = _keyed(docs)
    return _without(keyed, benchmark_overlap.benchmark_overlap(keyed, read(spark, data_dir, "benchmark"), id_col=KEY))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their share of the mix."""
    keyed = _keyed(docs)
    sizes = stored(keyed.select(F.col(KEY).alias("doc_id"), "source", mixing.word_count(F.col("text")).alias("size")), "mixing")
    mix = mixing.mix_sources(sizes, mixing.repeating_weights(sizes), 1.5, 2.0)
    times = mix.filter("copies > 0").select(F.col("doc_id").alias("mixed key"), F.col("copies").alias("mixed copies"))
    repeated = keyed.join(times, F.col(KEY) == F.col("mixed key"))
    return repeated.withColumn("mixed copies", F.explode(F.sequence(F.lit(1), "mixed copies"))).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write all token ids and list where each document's are."""
    folder = storage.run_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.read_tokens(token_files.write_tokens(docs, tokenizer, folder), folder)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the folder's documents."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
