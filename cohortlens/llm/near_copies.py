"""Near-duplicate documents by circulant MinHash.

A document is the set of its five-word shingles.  One fixed permutation places
the shingles on a circle; a second one, shifted by k places, gives the k-th
signature coordinate as the smallest value under it.  So two permutations make
all coordinates, and the coordinates of one shingle are one contiguous slice of
a table.  Documents that agree on a whole band of coordinates become candidates,
and links are confirmed on their full shingle sets.

Documents with equal shingle sets are reduced to one first.  Candidates are
compared within their band's bucket, where a document that already hangs
together with the bucket's main component is compared with nothing more: only
links that join components leave a task, never all pairs.

A bucket too large for one task is dealt to several, which share an eighth of
its documents so that its main component comes together.  Documents that stay
outside it are then compared with all others of the bucket, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cohortlens.llm.components import components
from cohortlens.llm.tables import col, read, stored
from cohortlens.llm.words import chunks, hash_words, mix

WORDS = 5
BANDS, ROWS = 21, 6
CIRCLE_BITS = 20
#: A comparison holds about this many documents without shingles, or shingles, in memory.
GROUP_DOCS, GROUP_SHINGLES = 4096, 1 << 21

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS: list[np.ndarray] = []


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle codes of each text; a shorter text is one shingle."""
    for part in chunks(texts):
        hashes, bounds = hash_words(part)
        codes = np.zeros(len(hashes), np.uint64)
        whole = max(0, len(hashes) - WORDS + 1)
        for j in range(WORDS):
            codes[:whole] = codes[:whole] * _STEP + hashes[j:j + whole]
        codes = mix(codes)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= WORDS:
                yield np.unique(codes[a:b - WORDS + 1])
            else:
                powers = np.multiply.accumulate(np.full(b - a, _STEP))
                yield mix(np.sum(hashes[a:b] * powers, keepdims=True) + _STEP) if b > a else codes[:0]


def _circle() -> np.ndarray:
    """Row p: the values of all shifted second permutations at place p of the circle."""
    if not _WINDOWS:
        values = np.random.Generator(np.random.PCG64(2)).permutation(1 << CIRCLE_BITS).astype(np.uint32)
        around = np.concatenate([values, values[:BANDS * ROWS - 1]])
        _WINDOWS.append(np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS))
    return _WINDOWS[0]


def signature(codes: np.ndarray) -> np.ndarray:
    """The ``BANDS * ROWS`` circulant MinHash coordinates of a non-empty shingle set."""
    places, windows = (codes >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64), _circle()
    least = windows[places[:1024]].min(0)
    for at in range(1024, len(places), 1024):
        np.minimum(least, windows[places[at:at + 1024]].min(0), out=least)
    return least


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = np.multiply.accumulate(np.full(ROWS, _STEP))
    for batch in batches:
        sizes, keys, bands = [], [], []
        for codes in shingle_sets(batch.column("text")):
            sizes.append(len(codes))
            keys.append(hashlib.blake2b(codes.tobytes(), digest_size=16).digest() if len(codes) else None)
            if len(codes):
                rows = signature(codes).reshape(BANDS, ROWS).astype(np.uint64)
                bands.append(mix((rows * powers).sum(1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            else:
                bands.append(np.zeros(0, np.int64))
        yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                               pa.array(bands, pa.list_(pa.int64()))],
                              ["doc_id", "n_shingles", "set_key", "bands"])


def linking_pairs(ids: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links among the sets that join them as all links do, without repeating a connection.

    Two sets link when ``100 * |a & b| >= percent * |a | b|``.  The set nearest to
    the others comes first and starts the main component; only sets outside it
    are compared with all others.
    """
    sizes = np.array([len(s) for s in sets])
    members = np.repeat(np.arange(len(sets)), sizes)
    _, code, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(code, kind="stable")
    holders, starts = members[order], np.cumsum(copies) - copies
    bounds = np.append(0, np.cumsum(sizes))
    shared = np.add.reduceat(copies[code], bounds[:-1]) / sizes
    turns = np.argsort(-shared, kind="stable")
    part, links = np.arange(len(sets)), []
    main = turns[0]
    for i in turns:
        if part[i] == part[main] and i != main:
            continue
        mine = code[bounds[i]:bounds[i + 1]]
        mine = mine[copies[mine] > 1]
        n = copies[mine]
        at = np.repeat(starts[mine] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        both = np.bincount(holders[at], minlength=len(sets))
        linked = np.flatnonzero(100 * both >= percent * (sizes[i] + sizes - both))
        for p in np.unique(part[linked]):
            if p != part[i]:
                links.append((ids[i], ids[linked[part[linked] == p][0]]))
                part[part == p] = part[i]
    return links


def _compare(percent: int, kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = linking_pairs(ids, sets, percent) if len(ids) > 1 else []
            return pa.record_batch([pa.array([p[k] for p in found], kind) for k in (0, 1)], ["u", "v"])

        for batch in batches:
            keys = zip(batch.column("bucket").to_pylist(), batch.column("part").to_pylist())
            for key, doc, codes in zip(keys, batch.column("doc").to_pylist(), shingle_sets(batch.column("text"))):
                if key != group:
                    yield links()
                    group, ids, sets = key, [], []
                ids.append(doc)
                sets.append(codes)
        yield links()

    return run


def _outsiders(members: DataFrame, found: DataFrame) -> DataFrame:
    """(bucket, part, doc) that bring documents outside their bucket's main component together with all others.

    The bucket's documents (bucket, doc, load, parts) are cut into ``parts`` and
    those outside into blocks; each part meets each block once.  Buckets that
    hang together already are left out.
    """
    members = stored(members.join(found, F.col("doc") == F.col("node"), "left").select(
        "bucket", "doc", "load", "parts", F.coalesce("component", "doc").alias("component")), "near-copies")
    sizes = members.groupBy("bucket", "component").agg(F.sum("load").alias("load"))
    main = sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("load", "component")).alias("main"), F.count("*").alias("components"),
        F.ceil(F.sum("load") - F.max("load")).alias("blocks")).filter("components > 1")
    main = main.select("bucket", "main", F.greatest("blocks", F.lit(1)).alias("blocks"))
    part, block = (F.expr(f"pmod(xxhash64(doc, bucket), {n})") for n in ("parts", "blocks"))
    with_all_blocks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                                  lambda b: part * F.col("blocks") + b)
    with_all_parts = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                                 lambda p: p * F.col("blocks") + block)
    meetings = F.when(F.col("component") == F.col("main"), with_all_blocks).otherwise(
        F.array_union(with_all_blocks, with_all_parts))
    return members.join(main, "bucket").select("bucket", F.explode(meetings).alias("part"), "doc")


def near_copies(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept.

    Documents link when the Jaccard similarity of their shingle sets is at least
    ``percent`` / 100; component_id is the smallest id reachable over links, and
    that document is kept.  Null and wordless texts link with nothing.  Rows that
    repeat an id count as one document.  A row without an id can't be named in a
    link, so it only belongs to documents with the same shingles.  Other columns
    are ignored; an empty table gives an empty result.

    Two documents at the threshold miss all bands with a probability of 5 in
    100,000.  Those that meet in a band are compared, however large its bucket.
    """
    rows = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    signed = stored(rows.mapInArrow(
        _sign, f"doc_id {kind}, n_shingles long, set_key binary, bands array<long>"), "near-copies")
    firsts = signed.filter("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc"), F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands"))
    firsts = stored(firsts, "near-copies")

    load = F.lit(1 / GROUP_DOCS) + F.col("n") / GROUP_SHINGLES
    slots = firsts.select("doc", load.alias("load"), F.explode("bands").alias("bucket"))
    buckets = slots.groupBy("bucket").agg(
        F.count("*").alias("docs"), F.ceil(F.sum("load")).alias("parts"), F.bit_xor(F.xxhash64("doc")).alias("members"),
        F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("members2")).filter("docs > 1")
    # Bands often gather the same documents; one of such buckets is enough.
    buckets = stored(buckets.groupBy("docs", "members", "members2").agg(
        F.min("bucket").alias("bucket"), F.max("parts").alias("parts")).select("bucket", "parts"), "near-copies")
    members = slots.join(buckets, "bucket")

    def links(dealt: DataFrame) -> DataFrame:
        """Links (u, v) within each part of a bucket, given (bucket, part, doc)."""
        grouped = (dealt.join(rows, F.col("doc") == F.col("doc_id")).select("bucket", "part", "doc", "text")
                   .repartition("bucket", "part").sortWithinPartitions("bucket", "part"))
        return grouped.mapInArrow(_compare(percent, to_arrow_type(rows.schema["doc_id"].dataType)),
                                  f"u {kind}, v {kind}")

    place = F.xxhash64("doc", "bucket")
    shared = (F.col("parts") > 1) & (F.pmod(F.xxhash64("bucket", "doc"), 8 * F.col("parts")) == 0)
    found = components(links(members.select("bucket", "doc", F.explode(
        F.when(shared, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(
            F.array(F.pmod(place, "parts")))).alias("part"))))
    outside = _outsiders(members.filter("parts > 1"), found)
    if not outside.isEmpty():
        found = components(found.toDF("u", "v").union(links(outside)))

    joined = firsts.select("set_key", "doc").join(
        found, F.col("doc") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "doc").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "set_key").join(joined, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of near copies it belongs to and whether it stays."""
    return near_copies(read(spark, data_dir, "documents"))
