"""Language-model scores from class-based n-grams.

Words are grouped into classes by exchange clustering: word after word moves to
the class that most raises the likelihood of class bigrams.  A text's probability
is the product of class transitions and of each word's probability in its class.

The most frequent words are exchanged one by one; meanwhile all others stand
together by their endings.  Then every other word of the training texts moves to
the class that its own neighbours make likeliest.  Classes are kept by a hash of
the word, so the table that tasks get has a fixed size; the few words that share a
place in it share a class.  Word counts cover every training text and stay in
Spark.  Only words that no training text has take the class of their ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import col, read, stored
from cohortlens.llm.words import chunks, hash_words_and_endings

FREQUENT, ENDINGS = 1536, 512
ENDING_BYTES = 3
CLASSES = 64
SWEEPS = 8
#: Places in the table of word classes: the first bits of a word's hash.
PLACE_BITS = 24
_NO_CLASS = 255

#: Units of the clustering: frequent words, ending groups, and the border between texts.
_BORDER = FREQUENT + ENDINGS
_UNITS = _BORDER + 1


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, bounds, endings = hash_words_and_endings(texts, ending_bytes=ENDING_BYTES)
    return hashes.view(np.int64), bounds, (endings % np.uint64(ENDINGS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_words(part) for part in chunks(batch.column("text"))]
        hashes, at, n = np.unique(np.concatenate([np.zeros(0, np.int64), *[p[0] for p in parts]]),
                                  return_index=True, return_counts=True)
        endings = np.concatenate([np.zeros(0, np.int64), *[p[2] for p in parts]])[at]
        yield pa.record_batch([pa.array(hashes), pa.array(endings), pa.array(n)], ["word", "ending", "n"])


class Units:
    """Maps words to the units of the clustering."""

    def __init__(self, frequent: np.ndarray):
        self.order = np.argsort(frequent)
        self.sorted = frequent[self.order]

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.sorted):
            return FREQUENT + endings
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at], FREQUENT + endings)


def _with_borders(units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All texts' units in a row, with one border before each text and one at the end."""
    return np.append(np.insert(units, bounds[:-1], _BORDER), _BORDER)


def _pairs(units: Units):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.zeros(0, np.int64)]
            for part in chunks(batch.column("text")):
                hashes, bounds, endings = _words(part)
                row = _with_borders(units.of(hashes, endings), bounds)
                codes.append(row[:-1] * _UNITS + row[1:])
            pair, n = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.record_batch([pa.array(pair), pa.array(n)], ["pair", "n"])

    return run


def _plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, sweeps: int = SWEEPS, classes: int = CLASSES) -> np.ndarray:
    """The class of each unit, given how often unit i comes before unit j.

    The last unit, the border, keeps the last class for itself.
    """
    weight = pairs.sum(1) + pairs.sum(0)
    order = np.argsort(-weight[:-1], kind="stable")
    of = np.full(len(pairs), classes - 1)
    of[order] = np.arange(len(order)) % (classes - 1)
    member = np.zeros((len(pairs), classes))
    member[np.arange(len(pairs)), of] = 1
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for u in order[weight[order] > 0]:
            row, column, self_pairs = pairs[u].astype(float), pairs[:, u].astype(float), float(pairs[u, u])
            row[u] = column[u] = 0
            after, before = np.bincount(of, row, classes), np.bincount(of, column, classes)
            old = of[u]
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_pairs
            # What follows and precedes the unit counts in its neighbours' classes wherever it goes.
            rows, columns, diagonal = table.sum(1) + before, table.sum(0) + after, np.diag(table)
            gain = (_plogp(table + after).sum(1) - _plogp(table).sum(1)
                    + _plogp(table + before[:, None]).sum(0) - _plogp(table).sum(0)
                    + _plogp(diagonal + after + before + self_pairs) + _plogp(diagonal)
                    - _plogp(diagonal + after) - _plogp(diagonal + before)
                    - _plogp(rows + after.sum() + self_pairs) + _plogp(rows)
                    - _plogp(columns + before.sum() + self_pairs) + _plogp(columns))
            new = int(gain[:-1].argmax())
            new = old if gain[new] <= gain[old] + 1e-9 else new
            table[new] += after
            table[:, new] += before
            table[new, new] += self_pairs
            of[u] = new
            moved += new != old
        if not moved:
            break
    return of


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


@dataclass
class Classes:
    """The class of every word: of frequent words and endings by unit, of all others by place."""

    units: Units
    of: np.ndarray
    places: np.ndarray

    def find(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Units and classes of words."""
        unit = self.units.of(hashes, endings)
        own = self.places[_place(hashes)]
        return unit, np.where((unit < FREQUENT) | (own == _NO_CLASS), self.of[unit], own)


def _neighbours(classes: Classes):
    """(place, beside, n): how often a class comes after words of a place, or before them (plus ``CLASSES``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.zeros(0, np.int64)]
            for part in chunks(batch.column("text")):
                hashes, bounds, endings = _words(part)
                unit, of = classes.find(hashes, endings)
                around = np.append(np.insert(of, bounds[:-1], CLASSES - 1), CLASSES - 1)
                at = np.flatnonzero(unit >= FREQUENT)
                inner = at + np.searchsorted(bounds[:-1], at, "right")
                place = _place(hashes[at]) * 2 * CLASSES
                codes += [place + around[inner + 1], place + CLASSES + around[inner - 1]]
            code, n = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.record_batch([pa.array((code // (2 * CLASSES)).astype(np.int32)),
                                   pa.array((code % (2 * CLASSES)).astype(np.int32)), pa.array(n)], ["place", "beside", "n"])

    return run


def _choose(gains: np.ndarray):
    """The class that a place's neighbours make likeliest; ``gains`` has a row for each neighbour, on either side."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            beside, n = batch.column("beside"), batch.column("n")
            row = np.repeat(np.arange(batch.num_rows), np.diff(beside.offsets.to_numpy()))
            table = np.zeros((batch.num_rows, 2 * CLASSES))
            np.add.at(table, (row, beside.flatten().to_numpy()), n.flatten().to_numpy())
            yield pa.record_batch([batch.column("place"), pa.array((table @ gains).argmax(1).astype(np.int32))], ["place", "of"])

    return run


def _class_pairs(classes: Classes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for part in chunks(batch.column("text")):
                hashes, bounds, endings = _words(part)
                around = np.append(np.insert(classes.find(hashes, endings)[1], bounds[:-1], CLASSES - 1), CLASSES - 1)
                total += np.bincount(around[:-1] * CLASSES + around[1:], minlength=len(total))
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])

    return run


def _class_sizes(classes: Classes):
    """(of, mass): one more than its count for every word of a class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES)
        for batch in batches:
            word, ending, n = (batch.column(c).to_numpy() for c in ("word", "ending", "n"))
            total += np.bincount(classes.find(word, ending)[1], n + 1.0, CLASSES)
        yield pa.record_batch([pa.array(np.arange(CLASSES)), pa.array(total)], ["of", "mass"])

    return run


def _table(counts: DataFrame, size: int) -> np.ndarray:
    """Sums of the second column by the first, as an array."""
    key, value = counts.columns
    found = counts.groupBy(key).agg(F.sum(value).alias(value)).toArrow()
    table = np.zeros(size)
    table[found[key].to_numpy()] = found[value].to_numpy()
    return table


@dataclass
class ClassModel:
    """Log10 probabilities; ``counts`` (word, ending, n) has every training word."""

    counts: DataFrame
    classes: Classes
    frequent_counts: np.ndarray
    transitions: np.ndarray
    masses: np.ndarray
    tokens: int
    distinct: int
    texts: int


def train(texts: DataFrame) -> ClassModel:
    """Learn from all texts (text); null texts are empty."""
    texts = texts.select("text")
    counts = stored(texts.mapInArrow(_count, "word long, ending long, n long").groupBy(
        "word").agg(F.any_value("ending").alias("ending"), F.sum("n").alias("n")), "class-model")
    n_texts = texts.count()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    units = Units(top["word"].to_numpy())
    pairs = _table(texts.mapInArrow(_pairs(units), "pair long, n long"), _UNITS * _UNITS).astype(np.float32).reshape(_UNITS, _UNITS)
    pairs[_BORDER, _BORDER] = 0
    of = exchange(pairs)

    # What each neighbour adds to the likelihood of a word's class, on either side.
    member = np.zeros((_UNITS, CLASSES), np.float32)
    member[np.arange(_UNITS), of] = 1
    table = (member.T @ pairs @ member).astype(float) + 0.1
    gains = np.vstack([np.log(table / table.sum(1, keepdims=True)).T, np.log(table / table.sum(0))])[:, :-1]
    classes = Classes(units, of, np.full(1 << PLACE_BITS, _NO_CLASS, np.uint8))
    beside = texts.mapInArrow(_neighbours(classes), "place int, beside int, n long").groupBy("place", "beside").agg(
        F.sum("n").alias("n")).groupBy("place").agg(F.collect_list(F.struct("beside", "n")).alias("around"))
    chosen = beside.select("place", "around.beside", "around.n").mapInArrow(_choose(gains), "place int, of int").toArrow()
    classes.places[chosen["place"].to_numpy()] = chosen["of"].to_numpy()

    table = _table(texts.mapInArrow(_class_pairs(classes), "pair long, n long"), CLASSES * CLASSES).reshape(CLASSES, CLASSES) + 0.1
    # One unknown word of each class counts as one; the border is alone in its class.
    masses = np.log10(1 + _table(counts.mapInArrow(_class_sizes(classes), "of long, mass double"), CLASSES))
    masses[-1] = 0
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return ClassModel(counts, classes, top["n"].to_numpy(), np.log10(table / table.sum(1, keepdims=True)), masses,
                      total[0] + n_texts, total[1] + (n_texts > 0), n_texts)


def _score(model: ClassModel):
    """Everything about a text but the counts of its rarer words, which are listed."""
    classes, transitions, masses = model.classes, model.transitions, model.masses
    known = np.append(np.log10(model.frequent_counts + 1.0), 0.0)
    texts = model.texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            columns: list[list] = [[np.zeros(0)] for _ in range(4)]
            rare = []
            for part in chunks(batch.column("text")):
                hashes, bounds, endings = _words(part)
                unit, of = classes.find(hashes, endings)
                row = np.append(np.insert(of, bounds[:-1], CLASSES - 1), CLASSES - 1)
                steps = np.append(0.0, np.cumsum(transitions[row[:-1], row[1:]] - masses[row[1:]]))
                edges = bounds + np.arange(len(bounds))
                frequent = unit < FREQUENT
                counted = np.append(0.0, np.cumsum(known[np.where(frequent, unit, -1)]))
                n_frequent = np.append(0, np.cumsum(frequent))
                logs = np.diff(counted[bounds])
                for k, x in enumerate((np.diff(bounds) + 1, steps[edges[1:]] - steps[edges[:-1]] + logs,
                                       logs + np.log10(texts + 1), np.diff(n_frequent[bounds]) + (texts > 0))):
                    columns[k].append(x)
                rare.append(pa.ListArray.from_arrays(pa.array((bounds - n_frequent[bounds]).astype(np.int32)),
                                                     pa.array(hashes[~frequent])))
            n, score, base, n_known = (np.concatenate(c) for c in columns)
            rare = pa.concat_arrays(rare) if rare else pa.array([], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(key + np.arange(len(n))), pa.array(n.astype(np.int64)),
                                   pa.array(score), pa.array(base), pa.array(n_known.astype(np.int64)), rare],
                                  ["doc_id", "row", "n_tokens", "score", "base", "n_known", "rare"])
            key += len(n)

    return run


def score(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity) for every row.

    A text's tokens are its words and one end; ``n_known`` of them occur in the
    training texts.  Scores are log10 probabilities of the whole text:
    ``base_score`` by single words with one added to each count, ``score`` by the
    model.  Null and empty texts have the end only.  Repeated rows count each.
    """
    rows = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    parts = stored(rows.mapInArrow(_score(model), f"doc_id {kind}, row long, n_tokens long, score double, base double, "
                                                  "n_known long, rare array<long>"), "class-model")
    # A word's logarithm plus one in the same sum: known words add exactly one more.
    logs = F.log10(F.coalesce("n", F.lit(0)) + 1)
    rare = parts.select("row", F.explode("rare").alias("word")).join(
        model.counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(logs).alias("logs"), F.count("n").alias("found"))
    logs, found = F.coalesce("logs", F.lit(0.0)), F.coalesce("found", F.lit(0))
    mass = float(np.log10(model.tokens + model.distinct + 1))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + found).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * mass).alias("base_score"), (F.col("score") + logs).alias("score")
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def held_out(id_col: Column) -> Column:
    return F.pmod(F.crc32(id_col.cast("string")), F.lit(7)) == 2


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learned from six sevenths of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                                     "train_tokens", "base_score", "score", "perplexity")
