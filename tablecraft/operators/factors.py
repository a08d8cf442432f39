"""The highest products of two tables of factors, such as users and the movies that suit them best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.relational import with_row_index
from tablecraft.session import work_dir

#: Items in a block that is read at a time, and users that a task searches for together.
ITEMS, USERS = 4096, 32_768
#: Users and items that are multiplied at a time; their products stay in a core's cache.
TILE = 512, 1024


def merged(scores: np.ndarray, found: np.ndarray, rows: np.ndarray, ids: np.ndarray, products: np.ndarray) -> None:
    """Put each of ``products``, of the user in ``rows`` with the item in ``ids``, among the user's best where it belongs.

    ``rows`` ascends. A row of ``scores`` descends, and ``found`` has its items.
    """
    n = scores.shape[1]
    changed, row = np.unique(rows, return_inverse=True)
    row = np.concatenate([np.repeat(np.arange(len(changed)), n), row])
    both, items = np.concatenate([scores[changed].ravel(), products]), np.concatenate([found[changed].ravel(), ids])
    order = np.lexsort((-both, row))
    starts = np.searchsorted(row[order], np.arange(len(changed)))
    best = order[starts[:, None] + np.arange(n)]
    scores[changed], found[changed] = both[best], items[best]


def best_items(users: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """The ``n`` items whose factors have the highest product with each user's: ``user``, ``place`` from 0, ``item``, ``score``.

    Both tables have ``id int`` and ``features array<float>``. A product is at
    most that of the two lengths. So items are written in blocks, the longest
    first, and a user is done when no later block can hold a better one.
    """
    folder = work_dir(users.sparkSession, "item-factors")
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    ranked = with_row_index(items.select("id", "features", (-length).alias("shortness")), ["shortness", "id"], "row")
    block = F.floor(F.col("row") / ITEMS).cast("int").alias("block")
    packed = ranked.groupBy(block).agg(F.sort_array(F.collect_list(F.struct("row", "id", "features"))).alias("items"))
    packed.select("block", "items.id", F.flatten("items.features").alias("features")).write.partitionBy("block").parquet(folder)
    blocks = -(-items.count() // ITEMS)

    def best(factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        store, place = fs.FileSystem.from_uri(folder)
        lengths = np.linalg.norm(factors, axis=1)
        space = np.empty(TILE[0] * max(ITEMS, TILE[1]), np.float32)
        found, scores = np.full((len(factors), n), -1, np.int32), np.full((len(factors), n), -np.inf, np.float32)
        for b in range(blocks):
            table = pq.read_table(f"{place}/block={b}", filesystem=store)
            ids = table["id"].combine_chunks().values.to_numpy()
            other = table["features"].combine_chunks().values.to_numpy().reshape(len(ids), -1)
            # Somewhat more than the bound, for rounding.
            open_ = np.flatnonzero(lengths * np.linalg.norm(other, axis=1).max() * 1.0001 + 1e-6 >= scores[:, -1])
            if not len(open_):
                break
            for i in range(0, len(open_), TILE[0]):
                rows = open_[i : i + TILE[0]]
                some = factors[rows]
                width = TILE[1] if b else len(ids)
                for j in range(0, len(ids), width):
                    part = other[j : j + width]
                    products = np.matmul(some, part.T, out=space[: len(rows) * len(part)].reshape(len(rows), -1))
                    if b:
                        row, column = np.divmod(np.flatnonzero(products > scores[rows, -1:]), len(part))
                    else:
                        column = np.argpartition(-products, min(n, len(ids)) - 1, axis=1)[:, :n].ravel()
                        row = np.repeat(np.arange(len(rows)), min(n, len(ids)))
                    if len(row):
                        merged(scores, found, rows[row], ids[j + column], products[row, column])
        return found, scores

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_groups(batches):
            found, scores = best(part["features"].combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1))
            row, place = np.nonzero(found >= 0)
            data = [part["id"].to_numpy()[row], place.astype(np.int32), found[row, place], scores[row, place]]
            yield from pa.table([pa.array(d) for d in data], names=["user", "place", "item", "score"]).to_batches(max_chunksize=100_000)

    spread = users.select("id", "features").repartition(3 * users.sparkSession.sparkContext.defaultParallelism, "id")
    return spread.mapInArrow(search, "user int, place int, item int, score float")


def in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of at least ``USERS`` rows, but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= USERS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)
