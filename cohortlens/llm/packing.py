"""Pack tokenised documents into sequences by vector best-fit.

A sequence has room for a number of tokens, of documents and of attention cost,
the sum of squared lengths.  Pieces are placed from long to short, each in the
open sequence that it leaves with the smallest residual norm, or in a new one.

Pieces of equal length are alike, so the plan is made from how many there are of
each length, a table of fixed size, and sequences in the same state are one entry
of the plan.  Spark then numbers the pieces of each length and looks up their
places, so neither documents nor sequences pass through one task.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import col, read, stored
from cohortlens.llm.token_files import END_ID, encoder


@dataclass(frozen=True)
class Room:
    """What a sequence holds at most, and how much each kind of room counts in the norm."""

    tokens: int = 2048
    documents: int = 2048
    cost: int = 2048 ** 2
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)


def plan(counts: dict[int, int], room: Room = Room()) -> np.ndarray:
    """Where pieces go, given how many there are of each length.

    Rows (length, first, pieces, each, sequence, offset): the ``pieces`` from
    number ``first`` on of this length fill sequences from ``sequence`` on with
    ``each`` pieces per sequence, beginning at ``offset``.
    """
    limits = np.array([room.tokens, room.documents, room.cost], float)
    weights = np.array(room.weights) / limits
    # Open sequences in the same state: what is left of each kind of room, the first one's number, how many there are.
    left, begin, size = np.zeros((0, 3)), np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, used = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], float)
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        first, todo = 0, counts[length]
        while todo:
            fits = np.flatnonzero((left >= need).all(1))
            if len(fits):
                k = fits[(((left[fits] - need) * weights) ** 2).sum(1).argmin()]
            else:
                k, new = len(size), -(-todo // int((limits // need).min()))
                left, begin, size = np.vstack([left, limits]), np.append(begin, used), np.append(size, new)
                used += new
            # A sequence just used is the fullest that fits, so it takes equal pieces until none fits.
            each = min(todo, int((left[k] // need).min()))
            taken = min(int(size[k]), todo // each)
            rows.append((length, first, each * taken, each, begin[k], room.tokens - int(left[k, 0])))
            left, begin, size = (np.vstack([left, left[k] - each * need]), np.append(begin, begin[k]),
                                 np.append(size, taken))
            begin[k] += taken
            size[k] -= taken
            first, todo = first + each * taken, todo - each * taken
            open_ = (size > 0) & (left[:, 0] >= 1) & (left[:, 1] >= 1)
            left, begin, size = left[open_], begin[open_], size[open_]
    return np.array(rows, np.int64).reshape(-1, 6)


def pieces(docs: DataFrame, tokenizer: str, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, part, number) of all texts' ids, each text with an end id.

    Texts of more than ``length`` ids are cut into pieces of that length, but for
    the first, which takes what is left over.  ``number`` counts the pieces of a
    length within a ``part``.  Null texts are empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(length + 1, np.int64)
        for batch in batches:
            row, piece, start, size, number, sums = [], [], [], [], [], []
            for k, text in enumerate(batch.column("text")):
                ids = np.append(np.frombuffer(encode.encode(text.as_py() or ""), encode.code), END_ID).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)] if len(ids) > length else [0, len(ids)]
                for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    row.append(k)
                    piece.append(p)
                    start.append(a)
                    size.append(b - a)
                    number.append(seen[b - a])
                    seen[b - a] += 1
                    sums.append(zlib.crc32(ids[a:b]))
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(sums, pa.int64()),
                 pa.array([part] * len(row), pa.int32()), pa.array(number, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"])

    rows = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, number long")


def _place(table: np.ndarray):
    """Look up each piece's sequence and offset by its length and its number among all pieces of that length."""
    # One sorted key for both: no length has 2^48 pieces.
    order = np.lexsort((table[:, 1], table[:, 0]))
    table = table[order]
    keys = (table[:, 0] << 48) + table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            _, first, _, each, sequence, offset = table[np.searchsorted(keys, (length << 48) + number, "right") - 1].T
            at = number - first
            yield pa.record_batch(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(sequence + at // each), pa.array(offset + at % each * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return run


def pack(found: DataFrame, room: Room = Room()) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for each of the ``pieces`` found.

    ``found`` must be stored, as it is read twice.  An empty table gives an empty result.
    """
    counts = found.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "packing")
    totals = counts.groupBy("length").agg(F.sum("n")).collect()
    table = plan({r[0]: r[1] for r in totals}, room)
    numbered = found.join(counts.drop("n"), ["part", "length"]).withColumn("number", F.col("number") + F.col("before"))
    kind = found.schema["doc_id"].dataType.simpleString()
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        _place(table), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    room = Room()
    return pack(stored(pieces(read(spark, data_dir, "documents"), tokenizer, room.tokens), "packing"), room)
