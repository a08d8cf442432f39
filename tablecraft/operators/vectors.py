"""Vector helpers on ``array<double>`` columns: distances, centroids and
nearest-centre assignment.

Centres are a bounded set (one per class or per cluster, fixed by the model),
gathered into a single one-row array and broadcast; every point then finds its
nearest centre with array functions inside generated code, with no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_array(cols: Sequence[str]) -> Column:
    """The listed numeric columns as one ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def sq_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance between two equal-length arrays."""
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def dot(a: Column, b: Column) -> Column:
    prods = F.zip_with(a, b, lambda x, y: x * y)
    return F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v)


def centroids(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Row count and mean vector of ``cols`` per ``key``, in one aggregate."""
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in cols]
    )
    return agg.select(key, "n", as_array(cols).alias("centroid"))


def nearest_centre(
    points: DataFrame,
    vector: Column,
    centres: DataFrame,
    centre_id: str,
    centre_vec: str,
    out_id: str = "nearest",
    out_sq: str = "sq_distance",
) -> DataFrame:
    """Assign every point to its nearest centre; ties go to the smaller id.

    ``centres`` is collapsed to one row holding an array of (id, vector)
    structs and broadcast; there is one centre for each class or cluster.
    """
    packed = centres.agg(
        F.collect_list(F.struct(F.col(centre_id).alias("id"), F.col(centre_vec).alias("v"))).alias(
            "_centres"
        )
    )
    j = points.withColumn("_vec", vector).crossJoin(F.broadcast(packed))
    best = F.array_min(
        F.transform("_centres", lambda c: F.struct(sq_distance(F.col("_vec"), c["v"]).alias("d"), c["id"].alias("id")))
    )
    out = j.withColumn("_best", best)
    return out.select(
        *points.columns,
        F.col("_best.id").alias(out_id),
        F.col("_best.d").alias(out_sq),
    )


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def similarity(a: Column, b: Column) -> tuple[Column, Column]:
    """Euclidean distance and cosine similarity of two arrays (cosine is null
    when either array has zero length)."""
    distance = F.sqrt(sq_distance(a, b))
    cosine = F.try_divide(dot(a, b), norm(a) * norm(b))
    return distance, cosine
