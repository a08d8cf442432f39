"""Similar items: cosine neighbours from a sparse table of users' values."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.products import PER_BLOCK, Block, block_products, largest, products
from tablecraft.session import checkpointed


def rounded(values: np.ndarray, digits: int) -> np.ndarray:
    """``values``, none negative, rounded half up in decimal, as SQL's ``round`` does."""
    scaled = values * 10.0**digits
    whole = np.floor(scaled)
    out = (whole + (scaled - whole >= 0.5)) / 10.0**digits
    # Close to a half the binary product can't tell; the decimal digits can.
    close = np.flatnonzero(np.abs(scaled - whole - 0.5) < 1e-6)
    if len(close):
        some, back = np.unique(values[close], return_inverse=True)
        unit = Decimal(1).scaleb(-digits)
        out[close] = np.array([float(Decimal(repr(float(v))).quantize(unit, ROUND_HALF_UP)) for v in some])[back]
    return out


def similar_items(cells: DataFrame, k: int = 10, digits: int = 9, per_block: int = PER_BLOCK) -> DataFrame:
    """The ``k`` items with the highest cosine similarity to each item, among those that share a user.

    ``cells(user, item, value)`` has one row for each user and item. Returns
    ``item``, ``position`` from 1, ``similar`` and ``similarity``, rounded
    to ``digits`` before ranking; ties go to the smaller id.

    A user with n items makes n * (n - 1) / 2 pairs. They are added up inside
    tasks, for a block of items with another block of about ``per_block``
    cells, and only the best ``k`` of each item and block are shuffled.
    """

    def neighbours(left: Block, right: Block) -> Iterator[pd.DataFrame]:
        length, other = left.lengths(), right.lengths()
        for row, col, total in products(left, right):
            apart = np.flatnonzero(left.ids[row] != right.ids[col])
            row, col = row[apart], col[apart]
            score = total[apart] / (length[row] * other[col])
            best, similarity = largest(row, score, right.ids[col], k, 10.0**-digits, lambda s: rounded(s, digits))
            yield pd.DataFrame({"item": left.ids[row[best]], "similar": right.ids[col[best]], "similarity": similarity})

    cells = cells.where("item is not null").select("user", "item", "value").transform(checkpointed)
    # A value without a user counts in its item's length, but meets no other.
    left = cells.select(F.coalesce("user", F.lit(-(2**63))).alias("mid"), F.col("item").alias("row"), "value")
    right = cells.select(F.coalesce("user", F.lit(2**63 - 1)).alias("mid"), F.col("item").alias("col"), "value")
    found = block_products(left, right, neighbours, "item bigint, similar bigint, similarity double", per_block)
    best = Window.partitionBy("item").orderBy(F.col("similarity").desc(), "similar")
    ranked = found.withColumn("position", F.row_number().over(best))
    return ranked.where(F.col("position") <= k).select("item", "position", "similar", "similarity")
