"""Mine phrases whose words occur together more often than chance would have it.

No phrase is more frequent than its parts.  So words are counted first, then
pairs of frequent words, then longer phrases all of whose pairs are frequent.
Each text adds at most one row for each of its words and each length to what is
shuffled, however many phrases are frequent and however many tasks there are.

The frequent words are numbered, and pairs and longer phrases are counted by
these numbers, which are spelled out in the end.  The frequent pairs are passed on
as a bit filter of fixed size.  Phrases that slip through it are counted too and
fall short of the support, so a full filter costs work and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import col, read, stored
from cohortlens.llm.words import bytes_of, chunks, hash_spans, mix, spans, strings

SUPPORT = 100
MAX_WORDS = 5
TOP = 2000
#: A phrase goes if a longer one around it has at least this percentage of its occurrences.
ABSORBED = 100
UNKNOWN = "und"
#: Text that a task counts at once, twice as much at most; larger shards take more memory and repeat fewer phrases.
SHARD_BYTES = 6 << 20
#: Shards of a task, whose counts Spark adds up before it shuffles them.
TASK_SHARDS = 4
#: Phrases that leave a task together.
BATCH_PHRASES = 1 << 16
FILTER_BITS = 27
#: Hashes that are worked on at once, so that what is needed in between stays small.
AT_ONCE = 1 << 18

#: A word's number is written in four characters of seven bits.
_SHIFTS = np.array([21, 14, 7, 0], np.int32)

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORD = ~_BREAK
_WORD[list(b" \t")] = False


@dataclass
class Shard:
    """Words of many texts: hash or number, language, piece (an unbroken part of a text) and place in ``raw``, single-spaced.

    ``sizes`` has the bytes of text in each language.
    """

    sizes: np.ndarray
    raw: np.ndarray
    words: np.ndarray
    language: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    last: np.ndarray


@dataclass
class Known:
    """Hashes of numbered words in ascending order, and each one's number."""

    hashes: np.ndarray
    numbers: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The words' numbers, -1 for unknown words."""
        if not len(self.hashes):
            return np.full(len(hashes), -1, np.int32)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], np.int32(-1))


NOTHING_KNOWN = Known(np.zeros(0, np.uint64), np.zeros(0, np.int32))


def _in_language(words: np.ndarray, language: np.ndarray) -> np.ndarray:
    """Hashes that differ for the same word in two languages."""
    return mix(words + (language.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _known(words: pa.Table, languages: list[str]) -> Known:
    """Numbers for the words (lang, phrase): their places in the table."""
    language = compute.index_in(words["lang"], pa.array(languages, pa.string())).to_numpy()
    hashes, done = [np.zeros(0, np.uint64)], 0
    for some in (x for chunk in words["phrase"].chunks for x in chunks(chunk)):
        raw, offsets = bytes_of(some)
        hashes.append(_in_language(hash_spans(raw, offsets[:-1], offsets[1:])[0], language[done:done + len(some)]))
        done += len(some)
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    return Known(hashes[order], order.astype(np.int32))


def _parse(texts: pa.Array, languages: np.ndarray, count: int) -> Shard:
    raw, offsets = bytes_of(texts)
    inside = _WORD[raw]
    first, last = spans(inside, offsets)
    text = np.searchsorted(offsets, first, "right") - 1
    breaks = np.append(0, np.cumsum(_BREAK[raw]))
    # One space stays after each word.
    after = last[last < len(raw)]
    spaced = raw.copy()
    spaced[after[~inside[after]]] = 32
    stays = inside.copy()
    stays[after] = True
    place = np.append(0, np.cumsum(stays))
    words = _in_language(hash_spans(raw, first, last)[0], languages[text])
    return Shard(np.bincount(languages, np.diff(offsets), count), spaced[stays], words, languages[text],
                 (breaks[first] + text).astype(np.int32), place[first].astype(np.int32), place[last].astype(np.int32))


def _joined(parts: list[Shard]) -> Shard:
    """One shard of all parts, which are emptied field by field to save memory."""
    moved = np.cumsum([0] + [len(p.raw) for p in parts], dtype=np.int32)
    pieces = np.cumsum([0] + [int(p.piece[-1]) + 1 if len(p.piece) else 0 for p in parts], dtype=np.int32)
    shifts = {"piece": pieces, "first": moved, "last": moved}
    found = {"sizes": sum(p.sizes for p in parts)}
    for name in ("raw", "words", "language", "piece", "first", "last"):
        found[name] = np.concatenate([getattr(p, name) + k if name in shifts else getattr(p, name)
                                      for p, k in zip(parts, shifts.get(name, moved))])
        for p in parts:
            setattr(p, name, None)
    return Shard(**found)


def _shards(batches: Iterator[pa.RecordBatch], languages: list[str], shard_bytes: int, known: Known | None = None) -> Iterator[Shard]:
    """The texts of a task in shards of at most about twice ``shard_bytes``; if words are known, numbers replace places."""
    number = {name: k for k, name in enumerate(languages)}
    parts, size = [], 0
    for batch in batches:
        codes = np.array([number[name] for name in batch.column("lang").to_pylist()], np.int16)
        done = 0
        for texts in chunks(batch.column("text")):
            part = _parse(texts, codes[done:done + len(texts)], len(languages))
            if known is not None:
                part.words = known.find(part.words)
                part.raw, part.first, part.last = part.raw[:0].copy(), part.first[:0].copy(), part.last[:0].copy()
            parts.append(part)
            done += len(texts)
            size += part.sizes.sum()
            if size >= 2 * shard_bytes:
                # What stays is no smaller, so only a task with little text has a small shard.
                half = np.searchsorted(np.cumsum([p.sizes.sum() for p in parts]), shard_bytes) + 1
                ready, parts = parts[:half], parts[half:]
                size = sum(p.sizes.sum() for p in parts)
                yield _joined(ready)
    if parts:
        yield _joined(parts)


def _slices(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Where hashes are that begin with the same bits, so that few are sorted at once."""
    first = (hashes >> np.uint64(61)).astype(np.uint8)
    for k in range(8):
        yield np.flatnonzero(first == k).astype(np.int32)


def _counted(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, n) of different hashes, some at a time: where each is for the first time and how often it occurs."""
    for same in _slices(hashes):
        _, at, n = np.unique(hashes[same], return_index=True, return_counts=True)
        for k in range(0, len(at), BATCH_PHRASES):
            yield same[at[k:k + BATCH_PHRASES]], n[k:k + BATCH_PHRASES]


def _count_words(languages: list[str], shard_bytes: int):
    """How often each word occurs in a shard."""
    names = pa.array(languages, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, languages, shard_bytes):
            for some, n in _counted(shard.words):
                words = strings(shard.raw, shard.first[some], shard.last[some])
                yield pa.record_batch([names.take(pa.array(shard.language[some])), words.cast(pa.string()), pa.array(n)],
                                      ["lang", "phrase", "n"])
            # The next shard is built before this name is given anew.
            del shard

    return run


def _written(numbers: np.ndarray) -> pa.Array:
    """Phrases, one in each row of word numbers, in four characters a word."""
    data = (numbers[:, :, None] >> _SHIFTS & 127).astype(np.uint8)
    ends = np.arange(len(numbers) + 1, dtype=np.int32) * np.int32(4 * numbers.shape[1])
    return pa.StringArray.from_buffers(len(numbers), pa.py_buffer(ends), pa.py_buffer(data))


def _numbers(phrases: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of written phrases and where each phrase begins and ends among them."""
    raw, offsets = bytes_of(phrases)
    return (raw.reshape(-1, 4).astype(np.int32) << _SHIFTS).sum(1, dtype=np.int32), offsets // 4


def _pair(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One-to-one hashes of the pairs of words that begin at ``places``."""
    return mix(words[places].astype(np.uint64) << np.uint64(32) | words[places + 1].astype(np.uint64))


def _phrases(shard: Shard, bits: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words, places, hashes) of all pairs of known words or, given a filter of pairs, of the longer phrases made of these."""
    words = shard.words
    pairs = np.zeros(len(words), bool)
    pairs[:-1] = (words[:-1] >= 0) & (words[1:] >= 0) & (shard.piece[:-1] == shard.piece[1:])
    places = np.flatnonzero(pairs).astype(np.int32)
    hashes = np.empty(len(places), np.uint64)
    for k in range(0, len(places), AT_ONCE):
        hashes[k:k + AT_ONCE] = _pair(words, places[k:k + AT_ONCE])
    if bits is None:
        yield 2, places, hashes
        return
    cell = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int32)
    good = bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1 == 1
    places, hashes = places[good], hashes[good]
    pairs[:] = False
    pairs[places] = True
    for n in range(3, MAX_WORDS + 1):
        # The last word of a text's last pair is followed by no pair, so no place is beyond the end.
        longer = pairs[places + n - 2]
        places, hashes = places[longer], hashes[longer]
        hashes = mix(hashes * np.uint64(0xD1342543DE82EF95) + words[places + n - 1].astype(np.uint64))
        yield n, places, hashes


def _count(languages: list[str], bits: np.ndarray | None, shard_bytes: int, known: Known = NOTHING_KNOWN):
    """How often each pair of known words occurs or, given a filter of pairs, each longer phrase made of these.

    Phrases are written in numbers and have no language but that of their words.
    With a filter, the empty phrase counts all words of a language.
    """
    names = pa.array(languages, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, languages, shard_bytes, known):
            if bits is not None:
                totals = np.bincount(shard.language, minlength=len(languages))
                yield pa.record_batch([names, pa.array([""] * len(names)), pa.array(totals)], ["lang", "phrase", "n"])
            for words, places, hashes in _phrases(shard, bits):
                for some, n in _counted(hashes):
                    phrases = _written(shard.words[places[some][:, None] + np.arange(words)])
                    yield pa.record_batch([pa.nulls(len(n), pa.string()), phrases, pa.array(n)], ["lang", "phrase", "n"])
                # The next ones are built before these names are given anew.
                del places, hashes
            del shard

    return run


def _filter_of(pairs: DataFrame) -> np.ndarray:
    """A bit for the first ``FILTER_BITS`` bits of each pair's hash."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _numbers(batch.column("phrase"))[0]
            hashes = _pair(words, np.arange(0, len(words), 2))
            yield pa.record_batch([pa.array((hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64))], ["cell"])

    found = pairs.select("phrase").mapInArrow(cells, "cell long").groupBy(F.shiftright("cell", 3).alias("byte")).agg(
        F.expr("bit_or(shiftleft(1, cast(cell % 8 as int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    bits[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return bits


def _spell(words: pa.Table):
    """Phrases in letters, with the language of their words; the empty phrase keeps its own."""
    word = words["phrase"].combine_chunks().cast(pa.string())
    lang = pa.concat_arrays([words["lang"].combine_chunks().cast(pa.string()), pa.nulls(1, pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, offsets = _numbers(batch.column("phrase"))
            spelled = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), word.take(pa.array(numbers)))
            first = pa.array(np.append(numbers, np.int32(len(word)))[offsets[:-1]])
            yield pa.record_batch([compute.coalesce(batch.column("lang"), lang.take(first)), compute.binary_join(spelled, " "),
                                   batch.column("n")], ["lang", "phrase", "n"])

    return run


def frequent_phrases(docs: DataFrame, support: int = SUPPORT, shard_bytes: int = SHARD_BYTES,
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, n) of all phrases of one to ``MAX_WORDS`` words that occur ``support`` times in a language.

    The empty phrase has the number of all words.  Phrases don't cross
    ``.,;:!?`` or line breaks.  A null language is ``und``; a null text is empty;
    repeated rows count each.  The number of languages must be moderate.  The
    frequent words, of which a text has at most one for ``support`` of its words,
    pass through the driver to every task.
    """
    rows = docs.select(F.coalesce(col(lang_col), F.lit(UNKNOWN)).alias("lang"), col(text_col).alias("text"))
    found = rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()
    languages, sizes = [r["lang"] for r in found], np.array([r["size"] or 0 for r in found], float)
    if not languages:
        return docs.sparkSession.createDataFrame([], "lang string, phrase string, n long")
    # Small files are read together, so that tasks don't repeat more phrases than they need.
    rows = rows.coalesce(max(1, round(sizes.sum() / (TASK_SHARDS * shard_bytes))))
    schema = "lang string, phrase string, n long"

    def summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(
            (F.col("n") >= support) | (F.col("phrase") == ""))

    words = stored(summed(rows.mapInArrow(_count_words(languages, shard_bytes), schema)), "frequent_words")
    numbered = words.select("lang", "phrase").toArrow()
    known = _known(numbered, languages)
    pairs = stored(summed(rows.mapInArrow(_count(languages, None, shard_bytes, known), schema)), "frequent_pairs")
    longer = summed(rows.mapInArrow(_count(languages, _filter_of(pairs), shard_bytes, known), schema))
    return words.unionByName(pairs.unionByName(longer).mapInArrow(_spell(numbered), schema))


def collocations(frequent: DataFrame, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's first ``top`` of the frequent phrases (lang, phrase, n).

    A phrase of ``a`` occurrences, cut in two parts that occur ``l`` and ``r``
    times among ``n`` words, has the score 1000 * a * n / (l * r), rounded down;
    its weakest cut counts, the first among equals.  Phrases that occur only
    within longer ones are left out.  Equal scores are ranked by ``a``, then by phrase.
    """
    words = F.size(F.split("phrase", " "))
    phrases = frequent.filter("phrase != ''").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    longer = phrases.filter("words > 1")
    part = F.expr("substring_index(phrase, ' ', k)")
    cuts = longer.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).withColumn("first", part).withColumn(
        "rest", F.expr("substring(phrase, length(first) + 2)"))
    known = phrases.select("lang", "phrase", "a")
    cuts = cuts.join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(
        known.toDF("lang", "rest", "r"), ["lang", "rest"])
    totals = frequent.filter("phrase = ''").select("lang", F.col("n").alias("n"))

    def exact(name: str):
        return F.col(name).cast("decimal(16,0)")

    cuts = cuts.join(F.broadcast(totals), "lang").withColumn("above", F.lit(1000) * exact("a") * exact("n")).withColumn(
        "below", exact("l") * exact("r")).withColumn("score", F.expr("above div below"))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # What a phrase loses by one more word is the least that it loses by several.
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"),
                              F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)")))
    around = longer.filter("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("around"))
    own = weakest.join(around, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (100 * F.col("around") < ABSORBED * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return own.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(stored(frequent_phrases(read(spark, data_dir, "documents")), "collocations"))
