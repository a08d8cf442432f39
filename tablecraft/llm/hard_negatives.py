"""Hard negatives by inner product, found with a multiway hyperplane tree.

Vectors get one more component that brings them all to the same length. Then the
distance of an anchor to a row follows from their inner product alone, and a
window of scores is a ring of distances around the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.session import work_dir

#: Anchors that are scored against a block of rows at once.
ANCHORS_AT_ONCE = 64
NOTHING = -(2**63)


class SplitTree:
    """A tree over a sample of vectors whose nodes send each vector to the nearest of their pivots.

    For every pivot of a node and every child, :meth:`fit_ranges` keeps the
    smallest and largest distance of the child's rows to the pivot.
    """

    def __init__(self, sample: np.ndarray, leaf_size: int, fanout: int = 8):
        self.pivots: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self._split(sample, leaf_size, fanout)
        shape = [(len(p), len(p)) for p in self.pivots]
        self.low = [np.full(s, np.inf) for s in shape]
        self.high = [np.full(s, -np.inf) for s in shape]

    def _split(self, points: np.ndarray, leaf_size: int, fanout: int) -> int:
        """Add the subtree of ``points``; returns its node, or a leaf as ``-1 - leaf``."""
        chosen, nearest = [0], np.full(len(points), np.inf)
        while len(points) > leaf_size and len(chosen) < fanout:
            # The point farthest from all pivots so far is the next one.
            nearest = np.minimum(nearest, np.linalg.norm(points - points[chosen[-1]], axis=1))
            if not nearest.max() > 0:
                break
            chosen.append(int(nearest.argmax()))
        if len(chosen) < 2:
            self.leaves += 1
            return -self.leaves
        node, pivots = len(self.pivots), points[chosen]
        self.pivots.append(pivots)
        self.children.append([])
        home = distances(points, pivots).argmin(axis=1)
        self.children[node] = [self._split(points[home == k], leaf_size, fanout) for k in range(len(pivots))]
        return node

    def _walk(self, points: np.ndarray, choose) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves and which ``points`` reach them; ``choose`` tells, for a node, some
        points' numbers and their distances to its pivots, which children each enters."""
        waiting = [(0 if self.pivots else -1, np.arange(len(points)))]
        while waiting:
            node, some = waiting.pop()
            if node < 0:
                yield -1 - node, some
                continue
            enters = choose(node, some, distances(points[some], self.pivots[node]))
            waiting += [(child, some[enters[:, k]]) for k, child in enumerate(self.children[node]) if enters[:, k].any()]

    def place(self, points: np.ndarray, widen: bool = False) -> np.ndarray:
        """The leaf of each point; with ``widen``, the ranges grow to cover the points."""

        def nearest(node: int, some: np.ndarray, apart: np.ndarray) -> np.ndarray:
            home = apart.argmin(axis=1)
            if widen:
                np.minimum.at(self.low[node].T, home, apart)
                np.maximum.at(self.high[node].T, home, apart)
            return home[:, None] == np.arange(apart.shape[1])

        out = np.zeros(len(points), np.int32)
        for leaf, some in self._walk(points, nearest):
            out[some] = leaf
        return out

    def ranges(self) -> np.ndarray:
        """All ranges in one array: the low ends and the negated high ends, so that smaller is wider."""
        return np.concatenate([np.empty(0), *[a.ravel() for a in self.low], *[-a.ravel() for a in self.high]])

    def set_ranges(self, ends: np.ndarray) -> None:
        for own, sign in ((self.low, 1), (self.high, -1)):
            for k, a in enumerate(own):
                own[k] = sign * ends[: a.size].reshape(a.shape)
                ends = ends[a.size :]

    def reached(self, points: np.ndarray, near: np.ndarray, far: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves that can hold rows between the distances ``near`` and ``far``
        of a point, and which points those are."""

        def meets(node: int, some: np.ndarray, apart: np.ndarray) -> np.ndarray:
            apart, low, high = apart[:, :, None], self.low[node], self.high[node]
            least = np.maximum(np.maximum(low - apart, apart - high), 0)
            # A child is out if for any pivot its whole range lies inside or outside the ring.
            return ((least <= far[some, None, None]) & (apart + high >= near[some, None, None])).all(axis=1)

        return self._walk(points, meets)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distance of every row of ``a`` to every row of ``b``."""
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the ``k`` highest allowed scores in each row, the first column of equals, and
    whether there are so many."""
    n, k = scores.shape[1], min(k, scores.shape[1])
    if n * int(np.abs(scores).max(initial=0)) >= 2**62:
        top = np.argsort(np.where(allowed, -scores, 2**63 - 1), axis=1, kind="stable")[:, :k]
        return top, np.take_along_axis(allowed, top, axis=1)
    # Score and column in one number, so that no two are equal.
    keys = np.where(allowed, scores * n + (n - 1 - np.arange(n)), NOTHING)
    top = -np.sort(-np.partition(keys, n - k, axis=1)[:, n - k :], axis=1)
    return n - 1 - top % n, top != NOTHING


class Search:
    """What all tasks know: the tree, the vectors' length and a sample of the rows."""

    def __init__(self, sample: pd.DataFrame, size: int, square: int, leaf_size: int):
        self.size, self.square = size, square
        self.exact = np.float32 if square < 2**24 else np.float64 if square < 2**52 else np.int64
        self.sample = sample.sort_values("vec_id", ignore_index=True)
        self.tree = SplitTree(self.lifted(self.matrix(self.sample["vector"])), leaf_size)

    def matrix(self, packed: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(packed), "<i4").reshape(-1, self.size)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that brings each to the length of the longest."""
        vectors = vectors.astype(np.float64)
        return np.column_stack([vectors, np.sqrt(np.maximum(self.square - (vectors * vectors).sum(axis=1), 0))])

    def scores(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(self.exact) @ b.astype(self.exact).T).astype(np.int64)

    def leaves(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves that can hold rows with scores from ``low`` to ``high``."""
        flat = anchors.astype(np.float64)
        squares = (flat * flat).sum(axis=1) + self.square
        slack = 1e-6 * np.sqrt(squares) + 1e-3
        near, far = (np.sqrt(np.maximum(squares - 2.0 * s, 0)) for s in (high, low))
        return self.tree.reached(np.column_stack([flat, np.zeros(len(flat))]), near - slack, far + slack)


def _parts(anchors: pd.DataFrame) -> Iterator[pd.DataFrame]:
    for i in range(0, len(anchors), ANCHORS_AT_ONCE):
        yield anchors.iloc[i : i + ANCHORS_AT_ONCE].reset_index(drop=True)


def same_label(search: Search, anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best other rows of each anchor's own label."""
    out = []
    vectors, ids, labels = search.matrix(rows["vector"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for part in _parts(anchors):
        scores = search.scores(search.matrix(part["vector"]), vectors)
        allowed = (labels == part["label"].to_numpy()[:, None]) & (ids != part["vec_id"].to_numpy()[:, None])
        columns, found = best(scores, allowed, k)
        who, place = np.nonzero(found)
        at = columns[who, place]
        out.append(pd.DataFrame({"anchor_id": part["vec_id"].to_numpy()[who], "found_id": ids[at], "score": scores[who, at]}))
    return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "found_id": [], "score": []}, dtype="int64")


def other_label(search: Search, anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of other labels with scores from ``low`` to ``high``; one row of ``anchors`` a positive."""
    out = []
    vectors, ids, labels = search.matrix(rows["vector"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for part in _parts(anchors):
        scores = search.scores(search.matrix(part["vector"]), vectors)
        allowed = (labels != part["label"].to_numpy()[:, None]) & (scores >= part["low"].to_numpy()[:, None]) & (scores <= part["high"].to_numpy()[:, None])
        columns, found = best(scores, allowed, k)
        who, place = np.nonzero(found)
        at = columns[who, place]
        kept = part[["vec_id", "positive_id", "positive_score"]].iloc[who].reset_index(drop=True).rename(columns={"vec_id": "anchor_id"})
        out.append(kept.assign(found_id=ids[at], score=scores[who, at]))
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
    return pd.concat(out)[names] if out else pd.DataFrame({c: [] for c in names}, dtype="int64")


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` with vectors of ``size`` numbers as little-endian signed 32-bit integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            vectors = []
            for v in b["vector"]:
                vectors.append(np.pad(np.array(v.values, "<i4"), (0, size - len(v.values))).tobytes())
            yield pa.record_batch([b["vec_id"], b["label"], pa.array(vectors, pa.binary())], ["vec_id", "label", "vector"])

    return rows.select("vec_id", "label", "vector").mapInArrow(pack, "vec_id long, label long, vector binary")


def _visits(search, anchors: DataFrame, blocks: dict[int, int], per_group: int, total: int, columns: str) -> DataFrame:
    """Each anchor once for every block of rows that may hold results for it."""
    shares = max(1, -(-total // per_group))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for a in batches:
            if a.empty:
                continue
            for leaf, some in search.value.leaves(search.value.matrix(a["vector"]), a["low"].to_numpy(), a["high"].to_numpy()):
                for block in range(blocks.get(leaf, 0)):
                    yield a.iloc[some].assign(leaf=leaf, block=block)

    return anchors.mapInPandas(visit, f"{columns}, leaf int, block int").withColumn("share", F.pmod(F.xxhash64("vec_id"), F.lit(shares)))


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    sample: int = 8192, leaf_rows: int | None = None, per_group: int = 50_000,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that are not too similar.

    ``rows(vec_id, label, vector)`` have whole numbers as components; ``anchors``
    holds the ``vec_id`` of those to search for. A score is the inner product
    with the anchor, and higher scores come first, ties by smaller ``vec_id``.
    An anchor's positives are its first ``positives`` other rows of the same
    label. A negative's score is from ``low`` to ``high`` percent of the
    positive's. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    The tree is learned from ``sample`` rows, but every row is placed in it and
    each leaf is searched exactly, so results are those of comparing all pairs.
    The sample also gives each search a first bound. Leaves are cut into blocks
    of about ``leaf_rows`` rows (by default a 64th of all, from 1,024 to 65,536),
    and anchors meet a block ``per_group`` at a time. So both sides are copied
    only once for each such block of the other that they can't rule out.

    Rows with a null id, label, vector or component take no part, nor do those
    whose squared length is 2**56 or more, which products in 64 bits can't
    hold. Shorter vectors count as ended by zeros. An anchor without positives, or whose window is empty, has no rows;
    so has an empty table. Repeated ids are rows of their own, but never
    positives of each other. Other columns are ignored.
    """
    spark = rows.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    # The sum is null where the vector or a component is.
    whole = rows.where("vec_id is not null and label is not null").where(squares < 2.0**56)
    n, size, square = whole.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(squares)).first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not n or not size:
        return spark.createDataFrame([], result)
    leaf_rows = leaf_rows or min(65_536, max(1024, n // 64))
    # Ids with the lowest hashes; the first filter leaves few rows to sort.
    drawn = whole.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int(min(1.0, 2 * sample / n) * (1 << 30)))
    drawn = _packed(drawn.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample), size).toPandas()
    search = Search(drawn, size, int(square), max(8, len(drawn) * leaf_rows // n))
    placing = spark.sparkContext.broadcast(search)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(leaf=placing.value.tree.place(placing.value.lifted(placing.value.matrix(b["vector"]))))

    def widest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = placing.value
        sizes = np.zeros(own.tree.leaves, np.int64)
        own.tree.set_ranges(np.full(len(own.tree.ranges()), np.inf))
        for b in batches:
            sizes += np.bincount(own.tree.place(own.lifted(own.matrix(b["vector"])), widen=True), minlength=len(sizes))
        ends = own.tree.ranges()
        yield pd.DataFrame({"kind": "end", "at": np.arange(len(ends)), "value": ends})
        yield pd.DataFrame({"kind": "leaf", "at": np.arange(len(sizes)), "value": sizes.astype(float)})

    path = work_dir(spark, "placed-vectors")
    _packed(whole, size).mapInPandas(place, "vec_id long, label long, vector binary, leaf int").write.option("compression", "zstd").parquet(path)
    placed = spark.read.parquet(path)
    # As many numbers as the tree has ranges and leaves, whatever the input's size.
    known = placed.select("vector").mapInPandas(widest, "kind string, at long, value double").groupBy("kind", "at").agg(F.min("value").alias("least"), F.sum("value").alias("total")).toPandas().sort_values("at")
    search.tree.set_ranges(known.loc[known["kind"] == "end", "least"].to_numpy())
    rows_in = known.loc[known["kind"] == "leaf", "total"]
    blocks = {leaf: int(-(-count // leaf_rows)) for leaf, count in enumerate(rows_in) if count}
    shared = spark.sparkContext.broadcast(search)
    many = F.create_map(*[F.lit(int(x)) for pair in blocks.items() for x in pair])
    dealt = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), many[F.col("leaf")]).cast("int"))

    def searched(visits: DataFrame, total: int, compare, k: int, schema: str) -> DataFrame:
        shares = max(1, -(-total // per_group))
        key = ("leaf", "block", "share")
        spread = dealt.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))

        def look(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
            return compare(shared.value, a, b.sort_values("vec_id", ignore_index=True), k)

        return visits.groupBy(*key).cogroup(spread.groupBy(*key)).applyInPandas(look, schema)

    def first_bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for b in batches:
            found = same_label(own, b, own.sample, positives)
            full = found.groupby("anchor_id")["score"].agg(["size", "min"])
            least = full["min"].where(full["size"] >= positives)
            yield b.assign(low=b["vec_id"].map(least).fillna(-float(own.square)).astype("int64"), high=own.square)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for b in batches:
            b = b.assign(low=-(-low * b["positive_score"] // 100), high=high * b["positive_score"] // 100)
            b = b[b["low"] <= b["high"]]
            found = other_label(own, b, own.sample, negatives)
            full = found.groupby(["anchor_id", "positive_id"])["score"].agg(["size", "min"])
            least = full["min"].where(full["size"] >= negatives).rename("bound").reset_index()
            b = b.merge(least.rename(columns={"anchor_id": "vec_id"}), "left", on=["vec_id", "positive_id"])
            yield b.assign(low=b["bound"].fillna(b["low"]).astype("int64")).drop(columns="bound")

    asked = placed.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").drop("leaf")
    total = asked.count()
    columns = "vec_id long, label long, vector binary"
    bounded = asked.mapInPandas(first_bounds, f"{columns}, low long, high long")
    near = searched(_visits(shared, bounded, blocks, per_group, total, f"{columns}, low long, high long"), total, same_label, positives, "anchor_id long, found_id long, score long")
    order = lambda: F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "found_id")))
    near = near.groupBy("anchor_id").agg(F.slice(order(), 1, positives).alias("found")).select(F.col("anchor_id").alias("vec_id"), F.inline("found"))
    pairs = asked.join(near.select("vec_id", F.col("found_id").alias("positive_id"), (-F.col("minus")).alias("positive_score")), "vec_id")
    pair_columns = "vec_id long, label long, vector binary, positive_id long, positive_score long, low long, high long"
    windowed = pairs.mapInPandas(windows, pair_columns)
    far = searched(
        _visits(shared, windowed, blocks, per_group, total * positives, pair_columns), total * positives, other_label, negatives,
        "anchor_id long, positive_id long, positive_score long, found_id long, score long",
    )
    far = far.groupBy("anchor_id", "positive_id", "positive_score").agg(F.slice(order(), 1, negatives).alias("found"))
    return far.select("anchor_id", "positive_id", "positive_score", F.posexplode("found").alias("place", "negative")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.found_id").alias("negative_id"), "positive_score", (-F.col("negative.minus")).alias("negative_score")
    )
