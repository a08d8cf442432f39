"""Graph algorithms over an edge table ``(src, dst[, weight])`` and a vertex
table, written as DataFrame joins and aggregates.

Iterative algorithms (components, breadth-first hops, bounded shortest paths,
PageRank) checkpoint their state every round, or every few rounds, to the session's checkpoint
folder, so plans do not grow with the number of rounds and a lost executor
only recomputes the rounds since. Searches end when nothing new is reached;
components and PageRank raise if they fail to converge, rather than return a
partial answer.
High-degree vertices are handled by aggregating before every shuffle and by
Spark's adaptive skew-join splitting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.products import Block, block_products, largest, products, strangers
from tablecraft.session import checkpointed

MAX_ROUNDS = 200


class NotConverged(RuntimeError):
    """An iterative algorithm reached its round limit."""


def vertex_ids(edges: DataFrame, extra: DataFrame | None = None, id_col: str = "id") -> DataFrame:
    """Distinct ids appearing as ``src`` or ``dst`` (and in ``extra``)."""
    ids = edges.select(F.col("src").alias(id_col)).union(edges.select(F.col("dst").alias(id_col)))
    if extra is not None:
        ids = ids.union(extra.select(F.col(extra.columns[0]).alias(id_col)))
    return ids.distinct()


def simple_undirected(edges: DataFrame) -> DataFrame:
    """Edges as unordered pairs ``(a < b)``: direction dropped, repeats and
    reverse copies merged, self-loops removed."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )


def simple_directed(edges: DataFrame) -> DataFrame:
    """Distinct directed edges without self-loops."""
    return edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def _fingerprint(df: DataFrame, cols) -> tuple:
    h = F.xxhash64(*[F.col(c) for c in cols])
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h.cast("decimal(38,0)")).alias("s1"),
        F.sum(F.xxhash64(F.lit(17), *[F.col(c) for c in cols]).cast("decimal(38,0)")).alias("s2"),
    ).first()
    return (row["n"], row["s1"], row["s2"])


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """Weakly connected components labelled by their smallest vertex id.

    Alternates large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) until the edge set stops
    changing; each vertex then points at the smallest id of its component.
    Rounds are logarithmic in the number of vertices, unlike label
    propagation, which needs as many rounds as the diameter.
    """
    e = simple_undirected(edges).select(F.col("a").alias("u"), F.col("b").alias("v"))
    e = e.transform(checkpointed)
    prev = _fingerprint(e, ["u", "v"])
    for _ in range(MAX_ROUNDS):
        # Large star: connect every larger neighbour to the smallest id in the
        # closed neighbourhood.
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.join(m, "u")
            .filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        large = large.filter(F.col("u") != F.col("v")).select(
            F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
        ).distinct()
        # Small star: connect every smaller-or-equal neighbour to the smallest one.
        down = large.select(F.col("v").alias("u"), F.col("u").alias("v"))  # v < u
        m2 = down.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            down.join(m2, "u")
            .select(F.col("v").alias("x"), "m")
            .union(m2.select(F.col("u").alias("x"), "m"))
            .filter(F.col("x") != F.col("m"))
            .select(F.least("x", "m").alias("u"), F.greatest("x", "m").alias("v"))
            .distinct()
        )
        e = small.transform(checkpointed)
        cur = _fingerprint(e, ["u", "v"])
        if cur == prev:
            break
        prev = cur
    else:
        raise NotConverged("connected components did not converge")
    # At the fixed point every edge joins a vertex to its component's root.
    root = e.groupBy(F.col("v").alias(id_col)).agg(F.min("u").alias("component"))
    return vertices.select(id_col).join(root, id_col, "left").select(
        id_col, F.coalesce(F.col("component"), F.col(id_col)).alias("component")
    )


def triangle_counts(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """Triangles through each vertex of the simple undirected graph.

    Edges are oriented from lower to higher (degree, id) rank, which bounds
    every vertex's out-degree by about sqrt(2m); each triangle is then found
    exactly once as an oriented path u -> v -> w closed by u -> w, and its
    three corners are credited. Vertices with no triangle get 0.
    """
    und = simple_undirected(edges)
    deg = (
        und.select(F.col("a").alias("x"))
        .union(und.select(F.col("b").alias("x")))
        .groupBy("x")
        .agg(F.count(F.lit(1)).alias("d"))
    )
    ranked = (
        und.join(deg.select(F.col("x").alias("a"), F.col("d").alias("da")), "a")
        .join(deg.select(F.col("x").alias("b"), F.col("d").alias("db")), "b")
    )
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("s"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("t"),
    ).transform(checkpointed)
    paths = oriented.alias("e1").join(oriented.alias("e2"), F.col("e1.t") == F.col("e2.s")).select(
        F.col("e1.s").alias("u"), F.col("e1.t").alias("v"), F.col("e2.t").alias("w")
    )
    closed = paths.join(
        oriented.select(F.col("s").alias("u"), F.col("t").alias("w")), ["u", "w"], "left_semi"
    )
    corners = closed.select(F.explode(F.array("u", "v", "w")).alias(id_col))
    per_vertex = corners.groupBy(id_col).agg(F.count(F.lit(1)).alias("triangles"))
    return vertices.select(id_col).join(per_vertex, id_col, "left").select(
        id_col, F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def link_products(edges: DataFrame, use: Callable[[Block, Block], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """What ``use`` makes of the paths of two edges, by blocks of their first and last vertices."""
    one = F.lit(1.0).alias("value")
    return block_products(
        edges.select(F.col("src").alias("row"), F.col("dst").alias("mid"), one),
        edges.select(F.col("src").alias("mid"), F.col("dst").alias("col"), one), use, schema,
    )


def within_two_hops(edges: DataFrame) -> DataFrame:
    """Ordered pairs joined by a directed path of one or two edges, with the
    fewest hops. All paths between two vertices meet in one task, so a busy
    vertex makes no large join and no path is shuffled."""
    e = simple_directed(edges).transform(checkpointed)

    def second(left: Block, right: Block) -> Iterator[pd.DataFrame]:
        new = strangers(left, right)
        for row, col, _ in products(left, right):
            kept = new(row, col)
            yield pd.DataFrame({"src": left.ids[row[kept]], "dst": right.ids[col[kept]], "hops": np.int32(2)})

    return e.select("src", "dst", F.lit(1).alias("hops")).union(link_products(e, second, "src bigint, dst bigint, hops int"))


def common_links(edges: DataFrame, n: int) -> DataFrame:
    """For each vertex the ``n`` others it doesn't link to that most of those it links to do.

    ``edges(src, dst)`` are distinct and without loops. Returns ``src``,
    ``position`` from 1, ``dst`` and ``n_common``; ties go to the smaller id.
    Only the best ``n`` of each vertex and block are shuffled.
    """

    def candidates(left: Block, right: Block) -> Iterator[pd.DataFrame]:
        new = strangers(left, right)
        for row, col, common in products(left, right):
            kept = new(row, col)
            row, col = row[kept], col[kept]
            best, common = largest(row, common[kept], right.ids[col], n)
            yield pd.DataFrame({"src": left.ids[row[best]], "dst": right.ids[col[best]], "n_common": common.astype(np.int64)})

    found = link_products(edges.transform(checkpointed), candidates, "src bigint, dst bigint, n_common bigint")
    order = Window.partitionBy("src").orderBy(F.col("n_common").desc(), "dst")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)


def hops_to_targets(edges: DataFrame, targets: DataFrame, id_col: str = "id") -> DataFrame:
    """Fewest directed hops from every vertex to each target vertex.

    A breadth-first search runs backwards from all targets at once over
    reversed edges; each round extends only the newest frontier and removes
    pairs already reached. Unreachable pairs produce no row.
    """
    e = simple_directed(edges).transform(checkpointed)
    frontier = targets.select(F.col(targets.columns[0]).alias("v")).distinct().select(
        "v", F.col("v").alias("target"), F.lit(0).alias("hops")
    )
    reached = frontier.transform(checkpointed)
    frontier = reached
    for h in count(1):
        step = (
            frontier.join(e, frontier.v == e.dst)
            .select(F.col("src").alias("v"), "target")
            .distinct()
            .join(reached.select("v", "target"), ["v", "target"], "left_anti")
            .select("v", "target", F.lit(h).alias("hops"))
            .transform(checkpointed)
        )
        if step.isEmpty():
            break
        reached = reached.union(step).transform(checkpointed)
        frontier = step
    return reached.select(F.col("v").alias(id_col), "target", F.col("hops").cast("int"))


def bounded_shortest_paths(
    vertices: DataFrame, edges: DataFrame, source: DataFrame, max_edges: int, id_col: str = "id"
) -> DataFrame:
    """Cheapest weight from ``source`` to every vertex over paths of at most
    ``max_edges`` edges (Bellman-Ford rounds); +inf when unreachable.

    Parallel edges keep their lightest weight. Each round relaxes only the
    vertices whose cost improved in the previous round.
    """
    w = edges.groupBy("src", "dst").agg(F.min("weight").cast("double").alias("w")).transform(checkpointed)
    dist = source.select(F.col(source.columns[0]).alias("v"), F.lit(0.0).alias("cost"))
    dist = dist.transform(checkpointed)
    changed = dist
    for _ in range(max_edges):
        cand = (
            changed.join(w, changed.v == w.src)
            .select(F.col("dst").alias("v"), (F.col("cost") + F.col("w")).alias("cost"))
            .groupBy("v")
            .agg(F.min("cost").alias("cost"))
        )
        improved = (
            cand.join(dist.withColumnRenamed("cost", "old"), "v", "left")
            .filter(F.col("old").isNull() | (F.col("cost") < F.col("old")))
            .select("v", "cost")
            .transform(checkpointed)
        )
        if improved.isEmpty():
            break
        dist = (
            dist.join(improved.select("v"), "v", "left_anti").union(improved).transform(checkpointed)
        )
        changed = improved
    return vertices.select(id_col).join(dist, F.col(id_col) == F.col("v"), "left").select(
        id_col, F.coalesce(F.col("cost"), F.lit(float("inf"))).alias("cost")
    )


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    reset: float = 0.15,
    tol: float = 1e-4,
    id_col: str = "id",
    rounds_per_job: int = 6,
) -> DataFrame:
    """PageRank of a directed multigraph, ranks summing to the vertex count.

    rank(v) = reset + (1 - reset) * (sum over edges u->v of rank(u) / outdeg(u)
    + dangling mass / N), iterated until no rank moves by more than ``tol``.
    Parallel edges are counted once per row but shipped as one weighted edge.

    Dangling mass adds the same amount to every vertex. The equation is linear,
    so that amount only scales its solution: the rounds leave it out, and the
    ranks are scaled to their total when they are compared and returned.
    ``rounds_per_job`` rounds are one plan, in which the edges are shuffled by
    source once and each round shuffles only what the vertices receive.

    Once the last two moves of all ranks point the same way, one shrinking
    geometric series is left, and the ranks jump to its sum. The test for the end
    is always made on plain rounds, and the second half of the allowed rounds
    makes no jumps, so they can't keep the ranks from settling.
    """
    n = vertices.count()
    multi = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("m"))
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).cast("double").alias("od"))
    links = multi.join(outdeg, "src").select(
        "src", "dst", ((1 - reset) * F.col("m") / F.col("od")).alias("share")
    ).transform(checkpointed)
    ids = vertices.select(id_col).transform(checkpointed)
    start = ids.withColumn("rank", F.lit(1.0))
    rank, old, older = F.col("rank"), F.col("old"), F.col("older")
    for done in range(0, MAX_ROUNDS, rounds_per_job):
        rounds = [start]
        for _ in range(rounds_per_job):
            received = (
                links.join(rounds[-1].select(F.col(id_col).alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias(id_col))
                .agg(F.sum(F.col("rank") * F.col("share")).alias("received"))
            )
            rounds.append(ids.join(received, id_col, "left").select(id_col, (reset + F.coalesce("received", F.lit(0.0))).alias("rank")))
        last = rounds[-1].join(rounds[-2].withColumnRenamed("rank", "old"), id_col)
        last = last.join(rounds[-3].withColumnRenamed("rank", "older"), id_col).transform(checkpointed)
        s = last.agg(
            F.sum(rank).alias("total"), F.sum(old).alias("old_total"), F.max(old).alias("top"), F.max(F.abs(rank - old)).alias("moved"),
            F.sum((rank - old) * (old - older)).alias("both"), F.sum((rank - old) ** 2).alias("now"), F.sum((old - older) ** 2).alias("before"),
        ).first()
        if not n:
            return last.select(id_col, "rank")
        scale = n / s["total"]
        # |rank * scale - old * old_scale| <= |rank - old| * scale + old * |scale - old_scale|
        if s["moved"] * scale + s["top"] * abs(scale - n / s["old_total"]) <= tol:
            return last.select(id_col, (rank * scale).alias("rank"))
        jump = 0.0
        if done < MAX_ROUNDS / 2 and s["both"] > 0 and s["both"] ** 2 > 0.98 * s["now"] * s["before"]:
            shrinks = min(s["both"] / s["before"], 1 - reset)
            jump = shrinks / (1 - shrinks)
        start = last.select(id_col, (rank + jump * (rank - old)).alias("rank"))
    raise NotConverged("PageRank did not converge")


def aggregate_messages(edges: DataFrame, vertices: DataFrame, id_col: str, **merged: Column) -> DataFrame:
    """What every vertex receives along its incoming ``edges(src, dst, ...)``, merged.

    Each named aggregate may use the edge's columns and those of both ends,
    which have ``src_`` or ``dst_`` before their names in ``vertices``; they are
    null for an end without a row there. Messages are merged before they are
    shuffled, so a vertex with very many edges receives a few rows.
    """
    sides = edges
    for end in ("src", "dst"):
        own = vertices.select(F.col(id_col).alias(end), *[F.col(c).alias(f"{end}_{c}") for c in vertices.columns if c != id_col])
        sides = sides.join(own, end, "left")
    return sides.groupBy(F.col("dst").alias(id_col)).agg(*[value.alias(name) for name, value in merged.items()])
