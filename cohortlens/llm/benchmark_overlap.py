"""Find benchmark passages in documents by greedy string tiling.

Runs of ``MATCH_WORDS`` words that a document shares with a test item are seeds,
found by comparing rolling Karp-Rabin codes.  Seeds on one diagonal grow into
matches; the longest match that overlaps no earlier one is marked, again and
again.  The share of the item that ends up marked catches a passage whose
sentences were reordered, cut apart or spread over the document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import col, read
from cohortlens.llm.words import chunks, hash_words, mix

MATCH_WORDS = 5
COVERAGE = 0.5
#: Items are compared in blocks of so many, which bounds what a task holds of them.
BLOCK_ITEMS = 20_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def run_codes(hashes: np.ndarray) -> np.ndarray:
    """A code for the ``MATCH_WORDS`` words from each position on."""
    n = max(0, len(hashes) - MATCH_WORDS + 1)
    codes = np.zeros(n, np.uint64)
    for j in range(MATCH_WORDS):
        codes = codes * _STEP + hashes[j:j + n]
    return mix(codes)


def tiles(item: np.ndarray, text: np.ndarray, item_length: int) -> list[tuple[int, int, int]]:
    """Greedy tiling (item position, text position, words), given the run codes of both."""
    order = np.argsort(item, kind="stable")
    first, last = np.searchsorted(item[order], text, "left"), np.searchsorted(item[order], text, "right")
    hits = np.flatnonzero(last > first)
    n = (last - first)[hits]
    at = np.repeat(hits, n)
    of = order[np.repeat(first[hits] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
    by_diagonal = np.lexsort((at, at - of))
    at, of = at[by_diagonal], of[by_diagonal]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(of) != 1)
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(at))) + MATCH_WORDS - 1
    heap = [(-int(m), int(of[s]), int(at[s])) for s, m in zip(starts, lengths)]
    heapq.heapify(heap)
    in_item, in_text, found = np.zeros(item_length, bool), set(), []
    while heap and not in_item.all():
        length, i, j = heapq.heappop(heap)
        free = [not in_item[i + k] and j + k not in in_text for k in range(-length)]
        if all(free):
            found.append((i, j, -length))
            in_item[i:i - length] = True
            in_text.update(range(j, j - length))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[0], free, [0]])))
        for a, b in zip(edges[::2], edges[1::2]):
            if b - a >= MATCH_WORDS:
                heapq.heappush(heap, (int(a - b), i + int(a), j + int(a)))
    return found


def _search(items: list[tuple], coverage: float, kind: pa.DataType):
    """Match a block of items (id, word hashes) against batches of documents."""
    codes = [run_codes(words) for _, words in items]
    every = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
    order = np.argsort(every)
    seeds, owners = every[order], np.repeat(np.arange(len(items)), [len(c) for c in codes])[order]
    known = np.zeros(1 << 20, bool)
    known[(seeds >> np.uint64(44)).astype(np.int64)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            doc = 0
            for part in chunks(batch.column("text")):
                hashes, bounds = hash_words(part)
                runs = run_codes(hashes)
                maybe = np.flatnonzero(known[(runs >> np.uint64(44)).astype(np.int64)])
                first, last = (np.searchsorted(seeds, runs[maybe], side) for side in ("left", "right"))
                hit, first, last = maybe[last > first], first[last > first], last[last > first]
                docs = np.searchsorted(bounds, hit, "right") - 1
                inside = hit + MATCH_WORDS <= bounds[docs + 1]
                for d in np.unique(docs[inside]):
                    mine = inside & (docs == d)
                    text = runs[bounds[d]:bounds[d + 1] - MATCH_WORDS + 1]
                    for k in np.unique(np.concatenate([owners[a:b] for a, b in set(zip(first[mine], last[mine]))])):
                        item, words = items[k]
                        marked = tiles(codes[k], text, len(words))
                        share = sum(t[2] for t in marked) / len(words)
                        if share >= coverage:
                            found.append((doc + int(d), item, share, marked))
                doc += len(part)
            yield pa.record_batch([
                batch.column("doc_id").take(pa.array([x[0] for x in found], pa.int64())),
                pa.array([x[1] for x in found], kind), pa.array([x[2] for x in found], pa.float64()),
                pa.array([[dict(zip(("item_word", "text_word", "words"), t)) for t in x[3]] for x in found],
                         pa.list_(pa.struct([(n, pa.int32()) for n in ("item_word", "text_word", "words")])))],
                ["doc_id", "item_id", "coverage", "tiles"])

    return run


def benchmark_overlap(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, coverage, tiles) for each document that holds enough of an item (item_id, text).

    ``coverage`` is the least share of an item's words that tiles must mark.
    Null or empty texts match nothing, nor do items of fewer than
    ``MATCH_WORDS`` words.  Repeated documents and items give repeated rows.
    Other columns are ignored; without documents or items the result is empty.
    """
    rows = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    kinds = [rows.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = (f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, "
              "tiles array<struct<item_word: int, text_word: int, words: int>>")
    items = items.select("item_id", "text").filter("text is not null")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        table = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        hashes, bounds = hash_words(table["text"].combine_chunks())
        words = [(i, hashes[a:b]) for i, a, b in zip(table["item_id"].to_pylist(), bounds[:-1], bounds[1:])
                 if b - a >= MATCH_WORDS]
        part = rows.mapInArrow(_search(words, coverage, table.schema.field("item_id").type), schema)
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds at least half of a benchmark item, with the item and the matching passages."""
    return benchmark_overlap(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
