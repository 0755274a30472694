"""Toxicity scores by a factorization machine over hashed terms.

A text is the set of its hashed words, punctuation left out.  Besides a weight per term, every term
has a short vector, and the product of two terms' vectors adds to the score when
both occur.  So a word that is harmless alone can count next to another one,
which a sum of weights can't express.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import among_smallest, col, read
from cohortlens.llm.words import LETTERS, chunks, hash_words

BUCKET_BITS = 20
FACTORS = 4
#: Penalty of a term's weight, divided by the cube of how many standard errors its texts' labels are off the average.
PENALTY = 10.0
#: Penalty of factors; terms in fewer than ``COMMON`` texts get more.
FACTOR_PENALTY, COMMON = 1.0, 10
#: Most labelled texts that the model learns from, drawn by a hash of their ids.
TRAINING_ROWS = 20_000
THRESHOLD = 0.3


@dataclass
class FactorizationMachine:
    """``weights`` and ``factors`` of each bucket; texts are given as sorted distinct buckets."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability for each text, given all texts' word hashes and bounds."""
        n = len(bounds) - 1
        text = np.repeat(np.arange(n), np.diff(bounds))
        pairs = np.unique(text << BUCKET_BITS | (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        text, term = pairs >> BUCKET_BITS, pairs & (1 << BUCKET_BITS) - 1
        total = self.bias + np.bincount(text, self.weights[term], n)
        for factor in self.factors:
            v = factor[term]
            total += 0.5 * (np.bincount(text, v, n) ** 2 - np.bincount(text, v * v, n))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for part in chunks(batch.column("text")):
            hashes, bounds = hash_words(part, LETTERS)
            buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            found += [np.unique(buckets[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.record_batch([batch.column("label"), pa.array(found, pa.list_(pa.int32()))], ["label", "terms"])


def training_labels(labels: DataFrame, seed: int = 0) -> DataFrame:
    """(id, label) of at most ``TRAINING_ROWS`` rows of labels (doc_id, label) that aren't null."""
    known = labels.filter("label is not null").select(
        F.col("doc_id").alias("id"), "label", F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    share = F.lit(2.0 * TRAINING_ROWS / max(1, known.count()))
    return known.filter(among_smallest(F.col("draw"), share)).orderBy("draw", "id").limit(TRAINING_ROWS).drop("draw")


def _minimise(slope_of: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, steps: int,
              memory: int = 5) -> np.ndarray:
    """Descend by limited-memory quasi-Newton steps; ``slope_of`` gives the value and its slope."""
    value, slope = slope_of(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        step, shares = -slope, []
        for moved, turned in reversed(past):
            shares.append(moved @ step / (moved @ turned))
            step = step - shares[-1] * turned
        if past:
            step *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1])
        else:
            step /= max(1e-9, np.sqrt(slope @ slope))
        for (moved, turned), share in zip(past, reversed(shares)):
            step = step + (share - turned @ step / (moved @ turned)) * moved
        expected = slope @ step
        for _ in range(12):
            new_value, new_slope = slope_of(x + step)
            if new_value <= value + 1e-4 * expected:
                break
            step, expected = step / 4, expected / 4
        else:
            return x
        if step @ (new_slope - slope) > 1e-12:
            past = [*past[1 - memory:], (step, new_slope - slope)]
        done = value - new_value < 1e-5 * value
        x, value, slope = x + step, new_value, new_slope
        if done:
            break
    return x


def fit(texts: DataFrame, seed: int = 0) -> FactorizationMachine:
    """Learn from all texts (text, label 0 or 1) given; ``training_labels`` draws a bounded number.

    Every term of these texts gets a weight and factors.  Weights are learned
    first, so factors explain only what single terms don't.  Terms that say little
    alone have small weights, but factors like any other.  Without texts of both labels every
    score is the share of ones (0.5 without any).
    """
    table = texts.select(F.col("label").cast("double"), "text").mapInArrow(
        _terms, "label double, terms array<int>").toArrow()
    y = table["label"].to_numpy()
    terms = table["terms"].combine_chunks()
    sizes = np.diff(terms.offsets.to_numpy()) if len(y) else np.zeros(0, int)
    share = np.clip(y.mean(), 0.001, 0.999) if len(y) else 0.5
    bias = float(np.log(share / (1 - share)))
    weights, factors = np.zeros(1 << BUCKET_BITS, np.float32), np.zeros((FACTORS, 1 << BUCKET_BITS), np.float32)
    if not 0 < y.sum() < len(y):
        return FactorizationMachine(bias, weights, factors)

    flat = terms.flatten().to_numpy()
    del table, terms
    # Numbers of terms through a table of all buckets, which takes less memory than sorting their occurrences.
    have = np.bincount(flat, minlength=1 << BUCKET_BITS)
    buckets = np.flatnonzero(have)
    number = np.zeros(1 << BUCKET_BITS, np.int32)
    number[buckets] = np.arange(len(buckets))
    term, have = number[flat], have[buckets]
    del flat
    row, n, count = np.repeat(np.arange(len(y), dtype=np.int32), sizes), len(y), len(buckets)
    expected = have * y.mean()
    telling = np.abs(np.bincount(term, y[row], count) - expected) / np.sqrt(expected + 1)
    penalty, factor_penalty = PENALTY / np.maximum(telling ** 3, 0.01), FACTOR_PENALTY * (1 + COMMON / have)

    def loss(total: np.ndarray) -> tuple[float, np.ndarray]:
        return np.logaddexp(0, np.where(y > 0, -total, total)).sum(), 1 / (1 + np.exp(-np.clip(total, -30, 30))) - y

    def linear(x: np.ndarray) -> tuple[float, np.ndarray]:
        value, error = loss(x[0] + np.bincount(row, x[1:][term], n))
        pull = penalty * x[1:]
        return value + 0.5 * pull @ x[1:], np.append(error.sum(), np.bincount(term, error[row], count) + pull)

    x = _minimise(linear, np.append(bias, np.zeros(count)), 60)
    alone = x[0] + np.bincount(row, x[1:][term], n)

    def pairs(flat: np.ndarray) -> tuple[float, np.ndarray]:
        v = flat.reshape(FACTORS, count)
        sums = [np.bincount(row, f[term], n) for f in v]
        value, error = loss(alone + 0.5 * sum(s * s - np.bincount(row, (f * f)[term], n) for s, f in zip(sums, v)))
        own = np.bincount(term, error.astype(np.float32)[row], count)
        slope = factor_penalty * v
        value += 0.5 * float((slope * v).sum())
        for k, s in enumerate(sums):
            slope[k] += np.bincount(term, (error * s).astype(np.float32)[row], count) - own * v[k]
        return value, slope.ravel()

    factor_penalty = factor_penalty.astype(np.float32)
    random = np.random.default_rng(seed).normal(0, 0.05, FACTORS * count).astype(np.float32)
    weights[buckets] = x[1:]
    factors[:, buckets] = _minimise(pairs, random, 60).reshape(FACTORS, count)
    return FactorizationMachine(float(x[0]), weights, factors)


def score(texts: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row; null and empty texts get the model's base rate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(*hash_words(part, LETTERS)) for part in chunks(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *scores]))],
                                  ["doc_id", "score"])

    rows = texts.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the labels of three quarters of them."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    # Only ids are drawn and broadcast, so no text is shuffled for training.
    drawn = F.broadcast(training_labels(labels.filter(~held_out).select("doc_id", F.col("toxic").alias("label"))))
    learned = docs.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("id"))
    return score(docs, fit(learned)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
