"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: Classes of code points that the split rules tell apart; an edge lies before
#: the first code point and after the last.
EDGE, BLANK, SPACE, LETTER, NUMBER, OTHER = range(6)
#: What follows an apostrophe in a piece of its own.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
#: Distinct pieces that a worker remembers before it starts anew.
REMEMBERED = 200_000
#: Texts whose ids and decoded bytes a worker holds at once.
AT_ONCE = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point, as the tokenizer library's own patterns see it."""
    out = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        # Text that the pattern does not match yields no tokens.
        bytewise = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        for plane in range(0, len(out), 0x4000):
            text = "".join(chr(c) for c in range(plane, plane + 0x4000) if not 0xD800 <= c < 0xE000)
            found = bytes(bytewise.encode_ordinary(text)).decode()
            out[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    out[ord(" ")] = BLANK
    return out


@lru_cache(maxsize=1)
def _steps() -> np.ndarray:
    """Whether a piece starts at a code point, by the classes of the one before,
    its own and the next: entry ``36 * before + 6 * own + next``."""

    def starts(before: int, own: int, after: int) -> bool:
        white = (BLANK, SPACE)
        if own in white:
            # White space is one piece, but its last character stands with what follows.
            return before not in white or after not in (EDGE, *white)
        return before != BLANK and before != own

    return np.array([starts(b, o, a) for b in range(6) for o in range(6) for a in range(6)])


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Where the pieces of a text of code points ``points`` start.

    A piece is a run of letters, numbers or other signs, with one blank before
    it if there is one; an apostrophe with an English ending; or white space,
    which leaves its last character to what follows. Whatever the state before,
    the neighbours' classes settle whether a code point starts a piece. So the
    composed steps of the splitting automaton are those of single places, and
    one table gives them for the whole text at once.
    """
    n = len(points)
    kind = np.zeros(n + 2, np.uint8)
    kind[1:-1] = _classes()[points]
    opens = _steps()[kind[:-2] * np.uint8(36) + kind[1:-1] * np.uint8(6) + kind[2:]]
    marks = np.flatnonzero(points == 39)
    marks = marks[opens[marks]]
    for letters in ENDINGS:
        hit = marks[marks + len(letters) < n]
        for k, c in enumerate(letters, 1):
            hit = hit[points[hit + k] == ord(c)]
        opens[hit + 1] = False
        after = hit + len(letters) + 1
        opens[after[after < n]] = True
    return np.flatnonzero(opens)


class Encoder(dict):
    """Maps a piece to its ids as little-endian unsigned 32-bit integers, and
    remembers pieces seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        # Its own split pattern takes each piece whole: only pairs are merged.
        self.merger = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = array("I", self.merger.encode_ordinary(piece)).tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def pieces(self, text: str) -> list[str]:
        cuts = piece_starts(np.frombuffer(text.encode("utf-32-le"), np.uint32)).tolist()
        return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text)))


def default_ranks_path() -> str:
    """The vocabulary for many languages in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Adds ``ids`` to ``docs(..., text)``: the token ids of each whole text as
    little-endian unsigned 32-bit integers, four bytes each.

    ``ranks_path`` names a file of base64 tokens and ranks on the driver; the
    default is :func:`default_ranks_path`. No special tokens are used. A null or
    empty text has no ids; an ``ids`` column in ``docs`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(ranks.value)
        for texts in batches:
            yield pd.Series([encoder.encode(t) if t else b"" for t in texts], dtype=object)

    return docs.withColumn("ids", ids("text"))


def _token_table(ranks: dict[bytes, int]) -> np.ndarray:
    """The bytes of each token id, None for ids without a token."""
    out = np.full(max(ranks.values()) + 1, None, object)
    for token, rank in ranks.items():
        out[rank] = token
    return out


def _joined(table: np.ndarray, ids: bytes) -> bytes:
    return b"".join(table[np.frombuffer(ids, "<u4")].tolist())


def encode_and_decode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``ids`` as from :func:`encode` and ``decoded`` as from :func:`decode`, in place of ``text``.

    Both run in the same Python worker, a few texts at a time, so a task holds
    one vocabulary and never the results of a whole batch. A null text has no
    ids and decodes to no bytes; other columns of ``docs(..., text)`` stay.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))
    others = [c for c in docs.columns if c not in ("text", "ids", "decoded")]

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = Encoder(ranks.value), _token_table(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                ids = [encoder.encode(t) if t else b"" for t in part["text"].to_pylist()]
                decoded = [_joined(table, x) for x in ids]
                columns = [*[part[c] for c in others], pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*others, "ids", "decoded"])

    schema = StructType([*[docs.schema[c] for c in others], StructField("ids", BinaryType()), StructField("decoded", BinaryType())])
    return docs.select(*others, "text").mapInArrow(both, schema)


def decode(encoded: DataFrame, ranks_path: str | None = None, offsets: bool = False) -> DataFrame:
    """Adds ``decoded`` to ``encoded(..., ids)``: the bytes that the ids stand
    for, or null for null ids.

    With ``offsets``, also adds ``token_ends``: for each id, the position in
    ``decoded`` after its last byte. An id outside the vocabulary is an error.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))

    @F.pandas_udf("binary")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = _token_table(ranks.value)
        for ids in batches:
            yield pd.Series([None if x is None else _joined(table, x) for x in ids], dtype=object)

    @F.pandas_udf("array<long>")
    def ends(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = np.array([len(t or b"") for t in _token_table(ranks.value)], np.int64)
        for ids in batches:
            yield pd.Series([None if x is None else np.cumsum(sizes[np.frombuffer(x, "<u4")]) for x in ids], dtype=object)

    out = encoded.withColumn("decoded", text("ids"))
    return out.withColumn("token_ends", ends("ids")) if offsets else out
