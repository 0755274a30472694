"""Token ids as Arrow files of equal-length sequences.

The ids of all documents, each followed by an end id, form one stream in
ascending document order.  It is cut into sequences of ``length`` ids, stored as
fixed-size lists in Arrow's file format with a mask that is true for real ids,
so a memory-mapped reader gets any sequence without copying or decoding.  Every
task writes one file; only a file's last sequence is padded.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.files import new_name, open_store
from cohortlens.llm.tables import col, read, stored
from cohortlens.sources import storage

LENGTH = 2048
BATCH_SEQUENCES = 64
END_ID = 0

#: How byte-level vocabularies split text before they join bytes to tokens: English endings, then letters, numbers
#: and other characters, each with a space before them, then white space.
_SPLIT = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]+|_+)+|\s+(?!\S)|\s+")
#: Characters below U+10000 that Python's regular expressions class otherwise: separators it counts as white space,
#: and numbers that are no decimal digits, such as fractions.
_ODD = re.compile("[" + "".join(c for c in map(chr, range(1 << 16)) if "\x1c" <= c <= "\x1f"
                                or unicodedata.category(c) in ("No", "Nl")) + "]")


def _split_is_exact(text: str) -> bool:
    return len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text) and not _ODD.search(text)


#: The characters that stand for bytes in such vocabularies: printable ones for themselves, the rest from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class _Words(dict):
    """Ids of words met lately; a new word is encoded when it is looked up."""

    MEMORY = 64 << 20

    def __init__(self, tokenizer, code: str):
        super().__init__()
        self.model, self.code, self.older, self.room = tokenizer.model, code, {}, self.MEMORY

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            chars = word.encode().decode("latin-1").translate(_BYTE_CHARS)
            ids = array(self.code, [t.id for t in self.model.tokenize(chars)]).tobytes()
        self[word] = ids
        self.room -= len(word) + 160
        return ids

    def forget(self) -> None:
        """Once there are too many words, keep only those met since this last happened."""
        if self.room < 0:
            self.older, self.room = dict(self), self.MEMORY
            self.clear()


class Encoder:
    """Encodes texts with a tokenizer file and remembers the ids of recent words.

    A byte-level vocabulary splits text into words before it joins bytes to
    tokens, so text is encoded word by word and most words are looked up.  Other
    kinds of tokenizers encode texts whole, as do texts that contain an added
    token such as an end mark, which has an id of its own.  Ids are the same
    either way.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        kind = spec.get("pre_tokenizer") or {}
        self.by_word = (spec.get("normalizer") is None and kind.get("type") == "ByteLevel"
                        and kind.get("use_regex", True) and not kind.get("add_prefix_space"))
        self.added = [t["content"] for t in spec.get("added_tokens") or []]
        self.words = _Words(self.tokenizer, self.code)

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned integers of the encoder's width."""
        if not self.by_word or any(t in text for t in self.added) or not _split_is_exact(text):
            return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        ids = b"".join(map(self.words.__getitem__, _SPLIT.findall(text)))
        self.words.forget()
        return ids


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


class SequenceWriter:
    """One Arrow file of fixed-size lists ``ids`` and ``mask``, written batch by batch."""

    def __init__(self, uri: str, code: str, length: int):
        store, path = open_store(uri)
        self.length, self.dtype = length, np.dtype(code)
        values = pa.from_numpy_dtype(self.dtype)
        self.schema = pa.schema([("ids", pa.list_(values, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = store.open_output_stream(path, compression=None)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.waiting, self.bytes, self.total = [], 0, 0

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.bytes += len(ids)
        self.total += len(ids) // self.dtype.itemsize
        if self.bytes >= BATCH_SEQUENCES * self.length * self.dtype.itemsize:
            self._write(BATCH_SEQUENCES * self.length)

    def _write(self, multiple: int) -> None:
        """Write all whole batches of ``multiple`` ids, or at the end (1) everything, padded."""
        ids = np.frombuffer(b"".join(self.waiting), self.dtype)
        whole = len(ids) - len(ids) % multiple
        rest = ids[whole:]
        for at in range(0, whole, BATCH_SEQUENCES * self.length):
            part = ids[at:min(at + BATCH_SEQUENCES * self.length, whole)]
            mask = np.ones(-(-len(part) // self.length) * self.length, bool)
            mask[len(part):] = False
            padded = np.zeros(len(mask), self.dtype)
            padded[:len(part)] = part
            self.file.write(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)],
                schema=self.schema))
        self.waiting, self.bytes = [rest.tobytes()], rest.nbytes

    def close(self) -> None:
        self._write(1)
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to the ids of a file; a local file is mapped, not read."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        local = store.type_name == "local"
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        batch = self.file.get_batch(number // BATCH_SEQUENCES)
        ids, mask = (c.slice(number % BATCH_SEQUENCES, 1).flatten() for c in batch.columns)
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def ids(self, offset: int, count: int) -> np.ndarray:
        """``count`` ids from ``offset`` on, counted from the start of the file."""
        size, parts = BATCH_SEQUENCES * self.length, []
        for k in range(offset // size, -(-(offset + count) // size)):
            ids = self.file.get_batch(k).column("ids").flatten().to_numpy()
            parts.append(ids[max(0, offset - k * size):max(0, offset + count - k * size)])
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, id_col: str = "doc_id",
                 text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Write all texts' ids under ``folder``; returns where each document's ids are.

    Columns: doc_id, part, file, offset (ids before it in its file), n_tokens
    (with the end id).  Parts are in ascending id order, null ids first, and rows
    that repeat an id stay next to each other.  Null and empty texts have the end
    id only.  The tokenizer file must be on every machine.
    """
    store, path = open_store(folder)
    store.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode = TaskContext.get().partitionId(), encoder(tokenizer)
        end = array(encode.code, [END_ID]).tobytes()
        name = new_name("tokens", part, "arrow")
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or SequenceWriter(f"{folder}/{name}", encode.code, length)
            offsets, counts = [], []
            for text in batch.column("text"):
                offsets.append(out.total)
                out.add(encode.encode(text.as_py() or "") + end)
                counts.append(out.total - offsets[-1])
            n = batch.num_rows
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([part] * n, pa.int32()), pa.array([name] * n),
                 pa.array(offsets, pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "part", "file", "offset", "n_tokens"])
        if out:
            out.close()

    rows = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return stored(rows.mapInArrow(
        write, f"doc_id {kind}, part int, file string, offset long, n_tokens long"), "token-index")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """Read documents' ids back: the index's doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            sums, counts = [], []
            for file, offset, n in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "n_tokens"))):
                if file != name:
                    name, reader = file, SequenceReader(f"{folder}/{file}")
                ids = reader.ids(offset, n)
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                counts.append(len(ids))
            yield pa.record_batch([batch.column("doc_id"), batch.column("part"), batch.column("offset"),
                                   pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                                  ["doc_id", "part", "offset", "n_tokens", "ids_crc32"])

    kind = index.schema["doc_id"].dataType.simpleString()
    found = index.mapInArrow(check, f"doc_id {kind}, part int, offset long, n_tokens long, ids_crc32 long")
    return found.join(parts, "part").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document and read them back from the files."""
    folder = storage.run_dir(spark, "tokens")
    index = write_tokens(read(spark, data_dir, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read_tokens(index, folder)
