"""Group spelling variants: words that one typing error turns into each other.

Words are compared as letter multisets, seen as binary vectors with one
dimension for a word's first ``e``, one for its second and so on.  One inserted,
deleted or replaced letter changes at most two dimensions.  The letters are
partitioned into groups, so the vectors of two such words agree in all groups but
two; every choice of two groups to leave out gives a signature of the rest, and
near words share at least one.  An equi-join on signatures finds all candidates,
and their edit distance decides.

One error also leaves the first or the second half of a word as it was.  That
half is part of the signature, so words with the same letters in another order
rarely meet.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import col, stored
from cohortlens.llm.words import bytes_of, chunks, hash_spans, spans, strings

#: Groups that letters are dealt to; each signature leaves two of them out.
LETTER_GROUPS = 4
MIN_LENGTH, MIN_COUNT = 5, 3
#: A word is a variant of a near word that occurs at least this many times as often.
RATIO = 2
#: Text whose words are counted together before they leave a task.
COUNTED_BYTES = 1 << 21

_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_LATIN_LEAD = 0xC3  # first of the two bytes of U+00C0 to U+00FF, and of no other character


def letter_runs(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the longest runs of A-Z, a-z and U+00C0 to U+00FF begin and end in the bytes of texts."""
    lead = raw == _LATIN_LEAD
    inside = _ASCII_LETTER[raw] | lead
    inside[1:] |= lead[:-1]
    return spans(inside, offsets)


def characters_before(raw: np.ndarray) -> np.ndarray:
    """For each byte position, and the end, how many characters begin before it."""
    return np.append(0, np.cumsum((raw & 0xC0) != 0x80))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch.column("text"), COUNTED_BYTES):
            raw, offsets = bytes_of(part)
            first, last = letter_runs(raw, offsets)
            before = characters_before(raw)
            long = before[last] - before[first] >= MIN_LENGTH
            first, last = first[long], last[long]
            _, at, n = np.unique(hash_spans(raw, first, last)[0], return_index=True, return_counts=True)
            yield pa.record_batch([strings(raw, first[at], last[at]).cast(pa.string()), pa.array(n)], ["word", "n"])


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) of all words with at least ``MIN_LENGTH`` letters and ``MIN_COUNT`` occurrences.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z become lower case.
    Null texts have none, and repeated rows count each.
    """
    counted = docs.select(col(text_col).alias("text")).mapInArrow(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def _letter_groups(words: DataFrame) -> list[str]:
    """All letters of the words, dealt to groups that hold about as many occurrences each."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    groups, load = [""] * LETTER_GROUPS, [0] * LETTER_GROUPS
    for letter, n in sorted(letters.collect(), key=lambda r: (-r[1], r[0])):
        least = load.index(min(load))
        groups[least] += letter
        load[least] += n
    return groups


def signatures(words: DataFrame) -> DataFrame:
    """(signature, word, n): two words that one error turns into each other share a signature.

    Of words with l and l or l + 1 letters, the first or the last l // 2 letters
    are equal.  So a word of even length has signatures for two sizes of half.
    """
    groups = _letter_groups(words)
    everything = "".join(groups)
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    kept = [F.translate("letters", "".join(c for c in everything if c not in g), "").alias(f"group{k}")
            for k, g in enumerate(groups)]
    size = F.length("word")
    half = F.explode(F.when(size % 2 == 0, F.array(size / 2, size / 2 - 1)).otherwise(F.array((size - 1) / 2)))
    rows = words.select("word", "n", letters.alias("letters")).select("word", "n", *kept).withColumn(
        "half", half).withColumn("half", F.col("half").cast("int"))
    ends = [F.expr("left(word, half)"), F.expr("right(word, half)")]
    keys = [F.xxhash64(F.lit(side), F.lit(k), "half", end, *[f"group{g}" for g in rest])
            for side, end in enumerate(ends)
            for k, rest in enumerate(itertools.combinations(range(LETTER_GROUPS), LETTER_GROUPS - 2))]
    return rows.select(F.explode(F.array(*keys)).alias("signature"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of distinct words (word, n) one inserted, deleted or replaced letter apart."""
    signed = signatures(words)
    left, right = signed.toDF("signature", "word", "n"), signed.toDF("signature", "near", "near_n")
    pairs = left.join(right, "signature").filter(
        (F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1)
        & (F.levenshtein("word", "near", 1) == 1))
    both = F.explode(F.array(F.struct("word", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*").repartition("word").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words that have a form: the last word when forms are followed.

    Each round doubles the steps taken.  Counts at least double from word to form, so few rounds are needed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = roots.toDF("root", "further")
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling")
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of words (word, n).

    ``form`` is the near word with the largest n, the first in code-point order
    among equals, if that n is at least ``RATIO`` times the word's; else null.
    ``root`` follows forms to the last, and is the word itself if it has none.
    Words must be distinct and not null, as ``count_words`` returns them; other
    columns are ignored, and an empty table gives an empty result.
    """
    words = stored(words.select("word", "n"), "spelling")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form_n = -F.col("best.less")
    has_form = form_n >= RATIO * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, form_n).alias("form_n")), "spelling")
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
