"""Token ids in binary files of patched frame-of-reference blocks.

A file holds the ids of a run of documents, one after another, and then three
tables: where each block starts, the documents' ids and their token counts. A
block is up to 1024 unsigned numbers: their minimum, and what each has above it
in ``width`` bits, as one bit plane after another. The width fits nine in ten of
them; the others are exceptions, stored whole in a list at the block's end. The
file's last 40 bytes give the counts of ids, blocks and documents, the place of
the tables, and ``MAGIC``.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

BLOCK = 1024
MAGIC = b"PFORIDS1"
#: Minimum, width, and numbers of exceptions and of values, of a block.
HEAD = struct.Struct("<IBHH")
TAIL = struct.Struct("<QQQQ8s")
#: Distinct words whose ids a worker remembers before it starts anew.
REMEMBERED = 600_000
#: Code points whose UTF-8 has every byte that can occur.
SAMPLE = [*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000)]
#: Ids that a reader holds at once, but for documents that are longer.
AT_ONCE = 1 << 20


def pack_blocks(values: np.ndarray, covered: float = 0.9) -> list[bytes]:
    """``values``, unsigned 32-bit numbers, as blocks whose width fits the share ``covered`` of each."""
    full = np.pad(values.astype(np.uint32), (0, -len(values) % BLOCK), mode="edge") if len(values) else np.empty(0, np.uint32)
    rows = full.reshape(-1, BLOCK)
    low = rows.min(axis=1, initial=2**32 - 1)
    above = rows - low[:, None]
    # frexp gives the number of bits of a whole number.
    bits = np.frexp(above)[1].astype(np.uint8)
    widths = np.quantile(bits, covered, axis=1, method="higher").astype(np.uint8) if len(rows) else low
    odd = bits > widths[:, None]
    planes = [np.packbits((above >> np.uint32(k)) & 1, axis=1) for k in range(int(widths.max(initial=0)))]
    out = []
    for i, (least, width) in enumerate(zip(low.tolist(), widths.tolist())):
        places = np.flatnonzero(odd[i])
        count = min(BLOCK, len(values) - i * BLOCK)
        parts = [HEAD.pack(least, width, len(places), count), *[planes[k][i].tobytes() for k in range(width)]]
        out.append(b"".join([*parts, places.astype("<u2").tobytes(), rows[i, places].astype("<u4").tobytes()]))
    return out


def unpack_block(data: memoryview) -> tuple[np.ndarray, int]:
    """The numbers of the block at the start of ``data``, and the block's length in bytes."""
    least, width, exceptions, count = HEAD.unpack_from(data)
    end = HEAD.size + width * BLOCK // 8
    planes = np.unpackbits(np.frombuffer(data[HEAD.size : end], np.uint8).reshape(width, BLOCK // 8), axis=1)
    values = np.full(BLOCK, least, np.uint32)
    for k in range(width):
        values += planes[k].astype(np.uint32) << np.uint32(k)
    places = np.frombuffer(data[end : end + 2 * exceptions], "<u2")
    values[places] = np.frombuffer(data[end + 2 * exceptions : end + 6 * exceptions], "<u4")
    return values[:count], end + 6 * exceptions


def latin_pieces() -> re.Pattern:
    """What the usual split pattern of byte-level tokenizers finds in texts of Latin-1."""
    letter, number, blank = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
    signs = f" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{blank}{letter}{number}]+"
    return re.compile(f"{signs}|[{blank}]+(?![^{blank}])|[{blank}]+")


def is_latin(text: str) -> bool:
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class WordEncoder(dict):
    """Encodes texts with a byte-level tokenizer and remembers the ids of words seen before.

    Such a tokenizer starts a new piece at a blank between two other signs, so
    the ids of the parts of a text cut there are those of the whole text. With
    the usual split pattern, texts in Latin-1 are cut into pieces at once, and
    the tokenizer's model merges each new piece.
    """

    CUT = re.compile(r"(?<=\S)(?= \S)")
    PIECE = latin_pieces()

    def __init__(self, model: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        # The strings of special tokens in a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        given = json.loads(model)
        split = given.get("pre_tokenizer") or {}
        self.usual = (
            (split.get("type"), split.get("use_regex", True), split.get("add_prefix_space")) == ("ByteLevel", True, False)
            and not any(given.get(k) for k in ("normalizer", "truncation", "padding"))
            and all(t["special"] for t in given.get("added_tokens", []))
        )
        # Both are made anew at each access.
        self.model, self.split = self.tokenizer.model, self.tokenizer.pre_tokenizer
        alone = ByteLevel(add_prefix_space=False, use_regex=False)
        #: The sign that stands for each byte in the model.
        self.signs = {b: sign for c in map(chr, SAMPLE) for b, sign in zip(c.encode(), alone.pre_tokenize_str(c)[0][0])}

    def __missing__(self, word: str) -> bytes:
        found = self._new(word)
        if len(word) < 64:
            self[word] = found
        return found

    def _new(self, word: str) -> bytes:
        if not self.usual:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if is_latin(word):
            pieces = self.PIECE.findall(word)
        else:
            pieces = [word[start:end] for _, (start, end) in self.split.pre_tokenize_str(word)]
        if len(pieces) > 1:
            return b"".join(map(self.__getitem__, pieces))
        signs = word.encode().decode("latin-1").translate(self.signs)
        return array("I", [t.id for t in self.model.tokenize(signs)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if len(self) >= REMEMBERED:
            self.clear()
        words = self.PIECE.findall(text) if self.usual and is_latin(text) else self.CUT.split(text)
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def encoder(model: str) -> WordEncoder:
    """The worker's encoder, which later tasks use again with the words it knows."""
    # The tasks of an executor share its cores already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(model)


class TokenFile:
    """Writes one file of documents' ids; used as a context, it is closed at the end."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(place), recursive=True)
        self.out = store.open_output_stream(place)
        self.starts, self.doc_ids, self.counts = array("Q"), array("q"), array("Q")
        self.waiting: list[bytes] = []
        self.held = self.ids = self.at = 0

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *error) -> None:
        self.out.close()

    def _write(self, blocks: list[bytes]) -> None:
        for b in blocks:
            self.starts.append(self.at)
            self.at += len(b)
        self.out.write(b"".join(blocks))

    def add(self, doc_id: int, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids) // 4)
        self.waiting.append(ids)
        self.held += len(ids) // 4
        if self.held >= AT_ONCE:
            self.flush(self.held - self.held % BLOCK)

    def flush(self, count: int) -> None:
        """Write the first ``count`` of the waiting ids."""
        values = np.frombuffer(b"".join(self.waiting), "<u4")
        self._write(pack_blocks(values[:count]))
        self.waiting, self.held, self.ids = [values[count:].tobytes()], len(values) - count, self.ids + count

    def finish(self) -> int:
        """Write what waits and the tables; returns the number of ids."""
        self.flush(self.held)
        tables = self.starts.tobytes() + self.doc_ids.tobytes() + self.counts.tobytes()
        self.out.write(tables + TAIL.pack(self.ids, len(self.starts), len(self.doc_ids), self.at, MAGIC))
        return self.ids


def read_file(path: str) -> Iterator[tuple[int, int, bytes]]:
    """The documents of a file in order: id, number of ids before it in the file, and its ids."""
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_file(place) as f:
        size = f.size()
        ids, blocks, docs, at, magic = TAIL.unpack(f.read_at(TAIL.size, size - TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a finished file of token ids")
        tables = f.read_at(size - TAIL.size - at, at)
        starts = np.append(np.frombuffer(tables, "<u8", blocks), at).tolist()
        doc_ids = np.frombuffer(tables, "<i8", docs, 8 * blocks)
        ends = np.cumsum(np.frombuffer(tables, "<u8", docs, 8 * (blocks + docs))).tolist()
        held, first, block, begin = b"", 0, 0, 0
        for doc_id, end in zip(doc_ids.tolist(), ends):
            if end > first + len(held) // 4:
                # Read on: at least to the end of this document.
                last = min(blocks, max(-(-end // BLOCK), block + AT_ONCE // BLOCK))
                data, parts = memoryview(f.read_at(starts[last] - starts[block], starts[block])), [held[4 * (begin - first) :]]
                while data:
                    values, length = unpack_block(data)
                    parts.append(values.tobytes())
                    data = data[length:]
                held, first, block = b"".join(parts), begin, last
            yield doc_id, begin, held[4 * (begin - first) : 4 * (end - first)]
            begin = end


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Encode ``docs(doc_id, text)`` and write the ids to the new ``folder``, by ascending ``doc_id``.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Rows without an id come first and are written with the smallest 64-bit
    number; rows of equal id are put in order by a hash of their text. Other
    columns are ignored. An empty table gives a folder without documents.

    ``folder`` is a path or URI that Spark and pyarrow both reach from every
    executor, and ``tokenizer`` a file of a byte-level tokenizer, read on the
    driver. Every attempt of a task writes a file of its own name; the table
    ``files`` in ``folder`` lists, once Spark has committed it, the attempt that
    counts. Files of lost attempts stay unread.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        part, own, end = TaskContext.get().partitionId(), encoder(model.value), np.array(end_id, "<u4").tobytes()
        name = f"{part:06d}-{uuid.uuid4().hex}.ids"
        with TokenFile(f"{folder}/{name}") as out:
            for batch in [first], batches:
                for b in batch:
                    for doc_id, text in zip(b["doc_id"], b["text"]):
                        out.add(doc_id.as_py(), own.encode(text.as_py()) + end)
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "ids": out.finish()}])

    rows = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text").orderBy("doc_id", F.xxhash64("text"))
    rows.mapInArrow(write, "part long, name string, ids long").write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that :func:`write_token_files` wrote to ``folder``.

    ``doc_id``, ``start`` (the number of ids of all documents before it), and
    ``ids`` as little-endian unsigned 32-bit integers, the end id included.
    """
    files = spark.read.parquet(f"{folder}/files")
    # One row a file, so this running total is short.
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    files = files.select("part", "name", before.alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f in batch.to_pylist():
                rows, size = [], 0
                for doc_id, start, ids in read_file(f"{folder}/{f['name']}"):
                    rows.append({"doc_id": doc_id, "start": f["before"] + start, "ids": ids})
                    size += len(ids)
                    if size > AT_ONCE or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    documents = files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")
    return documents.withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))
