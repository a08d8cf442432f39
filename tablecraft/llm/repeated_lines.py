"""Substring duplicates: lines and sentences, short ones in runs, that other documents hold too."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.words import id_text
from tablecraft.session import checkpointed

#: Units end at a line break, or at the blank after a full stop, question or exclamation mark.
UNIT = re.compile(r"[^\n]+?(?:[.?!](?=\s)|(?=\n)|\Z)")


def _passages(text: str, least_words: int) -> Iterator[tuple[int, int, bytes, bool]]:
    """``start``, ``end``, ``digest`` and ``overlaps`` of each passage of ``text``."""
    found = []
    for m in UNIT.finditer(text):
        words = m[0].lower().split()
        if words:
            found.append((m.start() + len(m[0]) - len(m[0].lstrip()), m.start() + len(m[0].rstrip()), len(words), " ".join(words)))
    runs = set()
    for i, (_, _, size, _) in enumerate(found):
        # From a short unit on, and up to it: the second reaches those that end a repeated passage.
        for step in (1, -1):
            j, n = i, size
            while n < least_words and 0 <= j + step < len(found):
                j += step
                n += found[j][2]
            if n >= least_words:
                runs.add((min(i, j), max(i, j)))
    first: dict[bytes, int] = {}
    for i, j in sorted(runs):
        joined = found[i][3] if i == j else " ".join([x[3] for x in found[i : j + 1]])
        digest = hashlib.blake2b(joined.encode(), digest_size=16).digest()
        start, end = found[i][0], found[j][1]
        yield start, end, digest, start < first.setdefault(digest, end) and end != first[digest]


def units(docs: DataFrame, least_words: int = 8) -> DataFrame:
    """``doc_id``, ``start``, ``end``, ``digest`` and ``overlaps`` of the passages
    of ``docs(doc_id, text)`` that are compared.

    These are each line or sentence of ``least_words`` words or more, and for
    each shorter one the runs of neighbours, from it on and up to it, that
    reach ``least_words`` words. So of any repeated series of whole lines and
    sentences with that many words, every one lies in a repeated passage.

    Offsets are code points of the original text, end exclusive. The digest is
    that of the words in lower case with single blanks. ``overlaps`` marks a run
    that shares text with the first equal one of its document, as in "No. No. No."
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *p) for doc_id, text in zip(batch["doc_id"], batch["text"]) for p in _passages(text or "", least_words)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "end", "digest", "overlaps"])

    found = docs.select(id_text(), "text").mapInPandas(cut, "doc_id string, start int, end int, digest binary, overlaps boolean")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def repeated_units(docs: DataFrame, least_words: int = 8) -> DataFrame:
    """Passages to remove because an earlier document, or an earlier place, holds them.

    One row per such passage of :func:`units`: ``doc_id``, ``start``, ``end``,
    ``kept_doc_id`` and ``kept_start``, which name its first occurrence, the one
    with the smallest ``doc_id`` and then offset. Runs of short lines and
    sentences can overlap each other, but never their own first occurrence.
    Counting is combined before the shuffle, so a line of every document costs
    no more than one of a few. A null ``doc_id`` comes last; rows repeated whole
    have one occurrence. A null or empty text has no passages; other columns are
    ignored.
    """
    found = units(docs, least_words)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "start")
    # Read back from a checkpoint, the places meet the passages in a join that can split a common line over many tasks.
    first = found.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept != last").select("digest", "kept").transform(checkpointed)
    same = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("overlaps") | (F.col("start") == F.col("kept.start")))
    return found.join(first, "digest").where(~same).select(
        "doc_id", "start", "end", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start")
    )


def without_repeats(docs: DataFrame, least_words: int = 8) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``; ``removed`` has the
    ``start`` and ``end`` of each cut in the original text, in order, or is empty."""
    cuts = repeated_units(docs, least_words).distinct().groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("found"))
    # Passages never end before one that starts earlier, so neighbours tell where a series of overlapping ones starts and ends.
    starts = F.filter("found.start", lambda x, i: F.coalesce(x >= F.get("found.end", i - 1), F.lit(True)))
    ends = F.filter("found.end", lambda x, i: F.coalesce(x <= F.get("found.start", i + 1), F.lit(True)))
    cuts = cuts.select("_id", F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("removed"))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "removed"]).alias("_row"), "doc_id").join(cuts, F.col("doc_id") == F.col("_id"), "left").select("_row.*", F.coalesce("removed", F.array().cast("array<struct<start:int,end:int>>")).alias("removed"))
    # What stays lies between the end of one cut and the start of the next.
    ends = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    starts = F.concat(F.col("removed.start"), F.array(F.length("text")))
    kept = F.array_join(F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda x: F.substring(F.col("text"), x["a"] + 1, x["b"] - x["a"])), "")
    return rows.withColumn("text", F.when(F.size("removed") > 0, kept).otherwise(F.col("text")))
