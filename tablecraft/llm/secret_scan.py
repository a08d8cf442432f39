"""Secrets in text: known shapes, and strings that a tokenizer finds random."""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.byte_bpe import read_ranks

#: Known shapes, in the order in which spans that start together are listed.
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
BASE_KINDS = ("assign", "access", "hex")
NAMES = re.compile(r"(?i)passw|secret|token|api_?key")

#: Strings long enough to hold a key, and what is not one: digests (MD5, SHA-1,
#: SHA-2), UUIDs, plain numbers and dates.
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
HARMLESS = re.compile(
    r"(?i)[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+"
)

#: What a long run is divided at while it reads well as a whole: paths first, then
#: values, then words. A key that holds the later signs is seen whole before.
DIVIDERS = (re.compile(r"[^/]{20,}"), re.compile(r"[^/=]{20,}"), re.compile(r"[^/=_+-]{20,}"))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the known shapes, kind as a place in ``BASE_KINDS``."""
    found = []
    if NAMES.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    for word in LONG.finditer(text):
        # Lower-case hex strings of 24 and more lie inside longer runs.
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, word.start(), word.end()) if len(m[0]) >= 24]
    return sorted(found)


def random_spans(text: str, taken: list[tuple[int, int, int]], tokenizer: tiktoken.Encoding, ratio: float) -> Iterator[tuple[int, int, int]]:
    """Long strings of letters and digits that take many tokens for their length.

    Readable parts of a path or name can hide a key in the average of the whole,
    so the parts of a run that passes are tested too. ``taken`` is in order of start.
    """
    starts = [a for a, _, _ in taken]
    # How far the spans up to each one reach; they may overlap.
    reach = list(accumulate((b for _, _, b in taken), max))

    def search(start: int, end: int, level: int) -> Iterator[tuple[int, int, int]]:
        word = text[start:end]
        if HARMLESS.fullmatch(word):
            return
        before = bisect_left(starts, end)
        free = not before or reach[before - 1] <= start
        if free and any(map(str.isdigit, word)) and any(map(str.isalpha, word)) and len(word) < ratio * len(tokenizer.encode_ordinary(word)):
            yield start, len(BASE_KINDS), end
            return
        for deeper in range(level, len(DIVIDERS)):
            parts = [m.span() for m in DIVIDERS[deeper].finditer(text, start, end)]
            if parts != [(start, end)]:
                for a, b in parts:
                    yield from search(a, b, deeper + 1)
                return

    for m in LONG.finditer(text):
        yield from search(m.start(), m.end(), 0)


def find_secrets(docs: DataFrame, ranks_path: str | None = None, ratio: float = 2.0) -> DataFrame:
    """Adds ``secrets`` to ``docs(..., text)``: an array of ``kind``, ``start``
    and ``end`` in code points, end exclusive, by start and then kind.

    Kinds are ``assign`` (a named password, token or key with its value),
    ``access`` (an access key id), ``hex`` (24 and more lower-case hex digits)
    and ``random``: another string of 20 and more letters and digits that has
    fewer than ``ratio`` characters for each token of the vocabulary at
    ``ranks_path``. Prose and names have more; digests, UUIDs and numbers are
    left out. Of a path or name that has more as a whole, the parts between
    ``/ = _ + -`` are tested too. A null or empty text has none. A ``secrets`` column is replaced.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))
    kinds = (*BASE_KINDS, "random")

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = tiktoken.Encoding("words", pat_str=r"\p{L}+|\p{N}+|[^\p{L}\p{N}]+", mergeable_ranks=ranks.value, special_tokens={})
        for texts in batches:
            out = []
            for text in texts:
                spans = known_spans(text or "")
                spans = sorted([*spans, *random_spans(text or "", spans, tokenizer, ratio)])
                out.append([{"kind": kinds[k], "start": a, "end": b} for a, k, b in spans])
            yield pd.Series(out, dtype=object)

    return docs.withColumn("secrets", scan("text"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
