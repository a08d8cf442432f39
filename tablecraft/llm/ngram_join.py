"""Near duplicates: a grouped prefix join over word shingles."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.words import id_text
from tablecraft.operators.graph import connected_components
from tablecraft.session import checkpointed

#: Odd multipliers of the word and shingle fingerprints.
BASE, MIX = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
TOKEN_BITS = 64


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes separate words, and a random 64-bit number for every byte."""
    blank = np.zeros(256, bool)
    blank[[32, *range(9, 14)]] = True
    seeds = b"".join(hashlib.blake2b(bytes([i]), digest_size=8).digest() for i in range(256))
    return blank, np.frombuffer(seeds, np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    steps = np.full((2, size), [[BASE], [pow(BASE, -1, 2**64)]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def _word_fingerprints(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit fingerprint of each word of ``text``, which ends in a blank, and its start."""
    blank, seeds = _byte_tables()
    data = np.frombuffer(text, np.uint8)
    powers, inverse = _powers(1 << (len(data) + 1).bit_length())
    inside = ~blank[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside])))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(seeds[data] * powers[: len(data)], dtype=np.uint64)])
    return (sums[ends] - sums[starts]) * inverse[starts], starts


def _mixed(parts: list[np.ndarray]) -> np.ndarray:
    out = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        out = (out ^ part) * np.uint64(MIX)
        out ^= out >> np.uint64(29)
    return out


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """The sorted distinct fingerprints of each text's runs of ``width`` words.

    A-Z count as lower case. A text with fewer words has one shingle, all of
    them; one without words has none.
    """
    lowered = [(t or "").encode().lower() + b" " for t in texts]
    words, starts = _word_fingerprints(b"".join(lowered))
    cuts = np.searchsorted(starts, np.cumsum([0, *map(len, lowered)]))
    runs = _mixed([words[k : len(words) - width + 1 + k] for k in range(width)]) if len(words) >= width else words[:0]
    out = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b - a >= width:
            found = np.sort(runs[a : b - width + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            out.append(_mixed([words[i : i + 1] for i in range(a, b)]) if b > a else words[:0])
    return out


def _chunk_sets(texts: pd.Series, width: int, at_once: int = 1_000_000) -> tuple[list[np.ndarray], list[bytes], dict[bytes, int]]:
    """Sets of a chunk's texts, their digests, and the first text of each digest.

    Texts are cut into shingles ``at_once`` characters at a time, which bounds
    the arrays of fingerprints beside them.
    """
    sets, part, chars = [], [], 0
    for t in texts:
        part.append(t)
        chars += len(t or "")
        if chars > at_once:
            sets += shingle_sets(part, width)
            part, chars = [], 0
    if part:
        sets += shingle_sets(part, width)
    digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
    first: dict[bytes, int] = {}
    for i, d in enumerate(digests):
        first.setdefault(d, i)
    return sets, digests, first


def _packed(values: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as their steps, all first bytes before all second ones
    and so on, which leaves runs of zeros for the shuffle's compression."""
    return np.diff(values, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.uint32)
    return np.cumsum(steps[:, 0], dtype=np.uint32)


def prefix_sets(docs: DataFrame, width: int, similarity: float, chunks: int, bucket_bits: int) -> DataFrame:
    """Each document's shingle set, with the rare shingles that a similar one must share.

    Shingles are ordered by how many sets hold them, rarest first. Counting them
    takes no row per shingle: each chunk of documents sends its distinct
    shingles to buckets as packed arrays, and each bucket answers every chunk
    with one byte per shingle, a step on a logarithmic scale of the count (0:
    in one set only). A chunk then orders its own sets. Any order gives the
    same links; this one leaves few shingles to compare.
    """
    shift = np.uint64(TOKEN_BITS - bucket_bits)
    tail = np.uint64(TOKEN_BITS - bucket_bits - 32)
    limit = np.arange(1, 1 << bucket_bits, dtype=np.uint64) << shift

    def tokens_of(sets: list[np.ndarray], first: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *[sets[i] for i in first.values()]]), return_counts=True)
        return tokens, counts, np.concatenate([[0], np.searchsorted(tokens, limit), [len(tokens)]])

    def tally(chunk: pd.DataFrame) -> pd.DataFrame:
        sets, _, first = _chunk_sets(chunk["text"], width)
        tokens, counts, cuts = tokens_of(sets, first)
        tails, few = (tokens >> tail).astype(np.uint32), np.minimum(counts, 255).astype(np.uint8)
        rows = [(int(chunk["chunk"].iloc[0]), k, _packed(tails[a:b]), few[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pd.DataFrame(rows, columns=["chunk", "bucket", "tails", "counts"])

    def answer(bucket: pd.DataFrame) -> pd.DataFrame:
        tails = [_unpacked(x) for x in bucket["tails"]]
        _, back = np.unique(np.concatenate(tails), return_inverse=True)
        held = np.bincount(back, np.concatenate([np.frombuffer(x, np.uint8) for x in bucket["counts"]]))
        steps = np.ceil(4 * np.log2(held)).clip(0, 255).astype(np.uint8)[back]
        cuts = np.cumsum([len(x) for x in tails])[:-1]
        return pd.DataFrame({"chunk": bucket["chunk"], "bucket": bucket["bucket"], "steps": [x.tobytes() for x in np.split(steps, cuts)]})

    def order(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        sets, digests, first = _chunk_sets(chunk["text"], width)
        tokens, _, _ = tokens_of(sets, first)
        steps = np.frombuffer(b"".join(answers.sort_values("bucket")["steps"]), np.uint8)
        rows = []
        for i, (doc_id, s, d) in enumerate(zip(chunk["doc_id"], sets, digests)):
            n, keys, skipped, group = len(s), None, 0, None
            if n and first[d] == i:
                step = steps[np.searchsorted(tokens, s)]
                prefix = n - int(np.ceil(similarity * n - 1e-9)) + 1
                shared = np.flatnonzero(step)
                skipped = n - len(shared)
                if skipped < prefix:
                    ordered = s[shared[np.argsort(step[shared], kind="stable")]]
                    keys = ordered[: prefix - skipped].view(np.int64)
                    alone = s[step == 0].tobytes() + keys.tobytes()
                    group = hashlib.blake2b(alone, digest_size=16).digest()
            rows.append((doc_id, n, d if n else None, group, skipped, keys, s.view(np.int64) if keys is not None else None))
        return pd.DataFrame(rows, columns=["doc_id", "n", "digest", "prefix", "skipped", "keys", "shingles"])

    dealt = docs.select(id_text(), "text", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"))
    sent = dealt.groupBy("chunk").applyInPandas(tally, "chunk long, bucket int, tails binary, counts binary")
    answers = sent.groupBy("bucket").applyInPandas(answer, "chunk long, bucket int, steps binary")
    ordered = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        order, "doc_id string, n long, digest binary, prefix binary, skipped int, keys array<long>, shingles array<long>"
    )
    return ordered.withColumn("doc_id", F.col("doc_id").cast("long"))


def _may_link(similarity: float) -> Column:
    """Whether sizes, and places of a shared shingle in the orders, leave room for
    a link between ``n, at`` and ``n2, at2``."""
    needed = F.lit(similarity / (1 + similarity)) * (F.col("n") + F.col("n2")) - 1e-6
    room = 1 + F.least(F.col("n") - F.col("at") - 1, F.col("n2") - F.col("at2") - 1)
    return (room >= needed) & (F.least("n", "n2") >= similarity * F.greatest("n", "n2") - 1e-6)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(src, dst)`` whose sets are similar enough, compared whole."""
    near = sets.select(F.col("node").alias("src"), F.col("shingles").alias("a"))
    far = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b"))
    both = pairs.distinct().join(near, "src").join(far, "dst").withColumn("both", F.size(F.array_intersect("a", "b")))
    return both.where(100 * F.col("both") >= percent * (F.size("a") + F.size("b") - F.col("both"))).select("src", "dst")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75, chunks: int | None = None) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Two rows of ``docs(doc_id, text)`` link when their sets of ``width``-word
    shingles share at least ``percent`` of their union. Returns one row per
    input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links reach. No link is lost, and no pairs are made within
    a group that is known to hang together:

    1. equal sets become one, and sets with the same rare prefix and size one group;
    2. a shingle in the prefixes of two groups brings them together; groups that
       nothing brings together are done;
    3. the groups are opened again, and each shingle's members are compared with
       the one that has fewest shingles of its own;
    4. members that this leaves outside that one's component are compared with
       all others of the shingle.

    A null or blank text has no shingles and is linked with nothing; rows that
    repeat a text link with each other; a null ``doc_id`` is never the smallest.
    Other columns are ignored; an empty table gives an empty result. ``chunks``
    sets how many parts of the documents are held in memory, one per task at a
    time; the default follows the shuffle partitions.
    """
    spark, similarity = docs.sparkSession, percent / 100
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # As many buckets as chunks: a packed array for each pair of them stays long.
    sets = prefix_sets(docs, width, similarity, chunks or parts, min(20, parts.bit_length())).transform(checkpointed)
    texts = sets.where("n > 0").groupBy(F.hex("digest").alias("node")).agg(F.min("doc_id").alias("doc_id"))
    nodes = sets.where("keys is not null").select(
        F.hex("digest").alias("node"), F.concat_ws(":", "n", F.hex("prefix")).alias("group"), "n", "skipped", "keys"
    ).dropDuplicates(["node"]).transform(checkpointed)

    groups = nodes.groupBy("group").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("members"))
    shown = nodes.join(groups.select("node", "members"), "node").select("group", "members", "skipped", F.posexplode("keys").alias("place", "key"))
    busy = shown.groupBy("key").agg(F.count(F.lit(1)).alias("groups")).where("groups > 1").select("key")
    between = shown.join(busy, "key").select(F.col("key").cast("string").alias("key"), "group", (F.col("skipped") + F.col("place")).alias("at"))
    within = groups.where("members > 1").select(F.col("group").alias("key"), "group", F.lit(0).alias("at"))
    lists = between.union(within).join(nodes.select("group", "node", "n"), "group").select("key", "node", "n", "at").transform(checkpointed)
    # From here on only sets that meet another matter.
    whole = sets.where("keys is not null").select(F.hex("digest").alias("node"), "shingles")
    whole = whole.join(lists.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]).transform(checkpointed)

    pivots = lists.groupBy("key").agg(F.min(F.struct("at", "node", "n")).alias("p")).select("key", F.col("p.node").alias("dst"), F.col("p.n").alias("n2"), F.col("p.at").alias("at2"))
    star = lists.join(pivots, "key").where((F.col("node") != F.col("dst")) & _may_link(similarity))
    first = _links(star.select(F.col("node").alias("src"), "dst"), whole, percent).transform(checkpointed)
    found = connected_components(nodes.select("node"), first, "node")

    placed = lists.join(found, "node").transform(checkpointed)
    home = placed.groupBy("key").agg(F.min_by("component", F.struct("at", "node", "n")).alias("home"), F.min("component").alias("a"), F.max("component").alias("b"))
    apart = placed.join(home.where("a != b").select("key", "home"), "key").where("component != home")
    others = placed.select("key", F.col("node").alias("dst"), F.col("n").alias("n2"), F.col("at").alias("at2"), F.col("component").alias("other"))
    rest = apart.join(others, "key").where((F.col("component") != F.col("other")) & _may_link(similarity))
    second = _links(rest.select(F.least("node", "dst").alias("src"), F.greatest("node", "dst").alias("dst")), whole, percent).transform(checkpointed)
    linked = found if second.isEmpty() else connected_components(nodes.select("node"), first.union(second), "node")

    named = texts.join(linked, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = named.join(smallest, "component").select("node", "component_id")
    return sets.select("doc_id", F.col("n").alias("n_shingles"), F.hex("digest").alias("node")).join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
