"""Language identification in two steps: the family first, then the language.

Texts are the relative frequencies of hashed byte trigrams.  One linear support
vector machine per family tells it from all others; within a family, one for
each pair of languages votes, so closely related languages are separated by
what differs between just those two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import among_smallest, col, read
from cohortlens.llm.words import bytes_of, chunks

#: Related languages by their codes; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
FEATURE_BITS = 12
#: Most texts per language that the model learns from, drawn by a hash of their ids.
TRAINING_ROWS = 1_000

_CLASSES = np.arange(256, dtype=np.uint32)
_CLASSES[[b for b in range(128) if not chr(b).isalpha()]] = 32
_CLASSES[65:91] = _CLASSES[97:123]


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, first, last): text i has the trigram features ``features[first[i]:last[i]]``."""
    raw, offsets = bytes_of(texts)
    c = _CLASSES[raw]
    n = max(0, len(c) - 2)
    codes = (c[:n] * np.uint32(65536) + c[1:n + 1] * np.uint32(256) + c[2:n + 2]) * np.uint32(0x9E3779B1)
    first = np.minimum(offsets[:-1], n)
    return codes >> np.uint32(32 - FEATURE_BITS), first, np.maximum(first, offsets[1:] - 2)


@dataclass
class LanguageModel:
    """Columns of ``weights`` and ``bias``: the families' machines, then those of the language pairs."""

    families: list[list[str]]
    weights: np.ndarray
    bias: np.ndarray

    @property
    def pairs(self) -> list[tuple[str, str]]:
        return [p for family in self.families for p in combinations(family, 2)]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure it is, from 0 to 1."""
        features, first, last = trigrams(texts)
        margins = np.empty((len(texts), len(self.bias)))
        for k, bias in enumerate(self.bias):
            sums = np.append(0.0, np.cumsum(self.weights[features, k]))
            margins[:, k] = (sums[last] - sums[first]) / np.maximum(last - first, 1) + bias
        sure = 1 / (1 + np.exp(-3 * np.clip(margins, -10, 10)))
        family = margins[:, :len(self.families)].argmax(1)
        languages, scores = np.full(len(texts), UNKNOWN, object), sure[np.arange(len(texts)), family]
        for f, names in enumerate(self.families):
            mine = np.flatnonzero(family == f)
            votes, sums = np.zeros((2, len(mine), len(names)))
            for k, (a, b) in enumerate(self.pairs, len(self.families)):
                if a in names:
                    for name, p in ((a, sure[mine, k]), (b, 1 - sure[mine, k])):
                        votes[:, names.index(name)] += p >= 0.5
                        sums[:, names.index(name)] += p
            best = (votes + sums / (len(names) + 1)).argmax(1)
            languages[mine] = np.array(names, object)[best]
            if len(names) > 1:
                scores[mine] *= sums[np.arange(len(mine)), best] / (len(names) - 1)
        return list(languages), np.clip(scores, 0, 1)


def support_vector_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss; y is 1 or -1, both sides weigh alike."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(x.dtype)
    v = np.ones(x.shape[1], x.dtype)
    for _ in range(20):
        v = x.T @ (share * (x @ v))
        size = np.linalg.norm(v)
        v /= size
    step, w, ahead = 1 / (2.2 * size + penalty), np.zeros_like(v), np.zeros_like(v)
    for k in range(300):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (-2 * (x.T @ (share * y * slack)) + penalty * ahead)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for part in chunks(batch.column("text")):
            features, first, last = trigrams(part)
            rows += [np.bincount(features[a:b], minlength=1 << FEATURE_BITS).astype(np.float32) / max(1, b - a)
                     for a, b in zip(first, last)]
        yield pa.record_batch([batch.column("lang"), pa.array(rows, pa.list_(pa.float32()))], ["lang", "x"])


def fit(texts: DataFrame) -> LanguageModel:
    """Learn from all texts (text, lang) given; see ``training_ids`` to draw a bounded number."""
    table = texts.select("lang", "text").mapInArrow(_frequencies, "lang string, x array<float>").toArrow()
    lang = np.array(table["lang"].to_pylist(), object)
    x = table["x"].combine_chunks().flatten().to_numpy().reshape(len(lang), 1 << FEATURE_BITS)
    family_of = {name: family for family, names in FAMILIES.items() for name in names}
    grouped: dict[str, list[str]] = {}
    for name in sorted(set(lang)):
        grouped.setdefault(family_of.get(name, name), []).append(name)
    families = [grouped[f] for f in sorted(grouped)]
    scale = 1 / max(1e-9, float(np.sqrt((x ** 2).sum(1)).mean())) if len(x) else 1.0
    x, machines = x * np.float32(scale), []
    for names in families:
        mine = np.isin(lang, names)
        machines.append(support_vector_machine(x, np.where(mine, 1, -1).astype(np.float32))
                        if len(families) > 1 else (np.zeros(x.shape[1]), 10.0))
    for a, b in (p for names in families for p in combinations(names, 2)):
        mine = (lang == a) | (lang == b)
        machines.append(support_vector_machine(x[mine], np.where(lang[mine] == a, 1, -1).astype(np.float32)))
    weights = np.column_stack([w for w, _ in machines]) * scale if machines else np.zeros((x.shape[1], 0))
    return LanguageModel(families, weights, np.array([b for _, b in machines]))


def training_ids(docs: DataFrame) -> DataFrame:
    """(id, lang) of at most ``TRAINING_ROWS`` rows of docs (doc_id, lang) for each language that isn't null."""
    known = docs.filter("lang is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
    # One row per language: no more than the model has machines for.
    shares = F.broadcast(known.groupBy("lang").agg((F.lit(2.0 * TRAINING_ROWS) / F.count("*")).alias("share")))
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    return known.join(shares, "lang").filter(among_smallest(F.col("draw"), F.col("share"))).select(
        F.col("doc_id").alias("id"), "lang", F.row_number().over(order).alias("n")).filter(
        F.col("n") <= TRAINING_ROWS).drop("n")


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(texts: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row.

    Texts that are null or have no letter are ``und`` with score 0, as are all
    texts when the model has learned from none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], [np.zeros(0)]
            for part in chunks(batch.column("text")):
                found = model.predict(part) if model.families else ([UNKNOWN] * len(part), np.zeros(len(part)))
                names += found[0]
                scores.append(found[1])
            yield pa.record_batch([batch.column("doc_id"), batch.column("has_letter"), pa.array(names, pa.string()),
                                   pa.array(np.concatenate(scores))], ["doc_id", "has_letter", "lang_pred", "score"])

    rows = texts.select(col(id_col).alias("doc_id"), col(text_col).alias("text"),
                        has_letter(col(text_col)).alias("has_letter"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"doc_id {kind}, has_letter boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"))


def learn(docs: DataFrame, usable=None) -> LanguageModel:
    """A model from a bounded draw of docs (doc_id, text, lang) where ``usable`` holds, if given."""
    usable = F.lit(True) if usable is None else usable
    drawn = F.broadcast(training_ids(docs.filter(usable).select("doc_id", "lang")))
    return fit(docs.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("id")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    return predict(docs, learn(docs, ~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
