"""Relational operators: grouping, subtotals, pivots, ranking, co-grouping and
layout helpers.

All of them are compositions of DataFrame calls, so Catalyst prunes columns,
pushes filters to the scan and plans partial (map-side) aggregation before
every shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.session import checkpointed


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_groups(
    df: DataFrame,
    key: str,
    measure: Column,
    k: int,
    measure_name: str,
) -> DataFrame:
    """The ``k`` keys with the largest aggregate ``measure``, ties by key ascending.

    Nulls rank last. Spark plans the sort-plus-limit as a top-k
    (``TakeOrderedAndProject``), so only ``k`` rows per partition travel.
    """
    totals = df.groupBy(key).agg(measure.alias(measure_name))
    return totals.orderBy(F.col(measure_name).desc_nulls_last(), F.col(key).asc()).limit(k)


def value_counts(df: DataFrame, key: str, count_name: str = "n") -> DataFrame:
    """Frequency of each value of ``key``, most frequent first, ties by value."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(key).asc())
    )


def subtotals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    mode: str = "rollup",
    level_name: str = "level",
) -> DataFrame:
    """Rollup or cube totals with a ``level`` column from ``grouping_id``.

    The level is the bit mask of aggregated-away keys, first key most
    significant, so a null key value is never confused with a subtotal row.
    """
    grouped = df.rollup(*keys) if mode == "rollup" else df.cube(*keys)
    out = grouped.agg(*aggregates, F.grouping_id(*keys).cast("int").alias(level_name))
    return out.select(*keys, level_name, *[c for c in out.columns if c not in (*keys, level_name)])


def pivot_sums(
    df: DataFrame,
    key: str,
    pivot_col: str,
    values: Sequence,
    value_col: str,
    prefix: str = "",
) -> DataFrame:
    """One row per ``key`` with one summed column per listed pivot value.

    The values are given, so Spark needs no extra job to discover them and the
    output schema is fixed.
    """
    pivoted = df.groupBy(key).pivot(pivot_col, list(values)).agg(F.sum(value_col))
    return pivoted.select(key, *[F.col(str(v)).alias(f"{prefix}{v}") for v in values])


def rank_within(
    df: DataFrame,
    key: str,
    measure: str,
    tie_breaker: Sequence[str],
    tiles: int = 2,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rank, n-tile and running maximum of ``measure`` (descending) within
    each ``key``, without putting any key's rows into one task.

    A window partitioned by the key would send a key holding a third of all
    rows to a single task. Instead the rows are range-partitioned on
    (key, measure descending, tie breakers, row hash), so a hot key spans
    several partitions, and numbered by ``monotonically_increasing_id``. A
    small table of per-(partition, key) segments gives each segment's offset
    within its key, the key's row count and its maximum. Then:

    * ``rank`` is 1 plus the position of the first row with the same measure
      (ties share a rank and leave gaps);
    * the n-tile follows from the position and the key's row count, with the
      first ``n % tiles`` tiles one row larger;
    * the running maximum in descending order is the key's maximum.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    order = (
        [F.col(key).asc_nulls_first(), F.col(measure).desc_nulls_last()]
        + [F.col(c).asc_nulls_first() for c in tie_breaker]
        + [F.col("_tie").asc()]
    )
    numbered = (
        df.withColumn("_tie", F.xxhash64(*[F.col(c) for c in cols]))
        .repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .select(
            *cols,
            F.shiftright("_mid", 33).alias("_part"),
            F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_local"),
        )
        .transform(checkpointed)
    )
    seg = numbered.groupBy("_part", key).agg(
        F.min("_local").alias("_first"),
        F.count(F.lit(1)).alias("_cnt"),
        F.max(measure).alias("_smax"),
    )
    # At most one segment per partition per key, so these windows are small.
    by_key = Window.partitionBy(key)
    earlier = by_key.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select(
        F.col("_part").alias("_sp"),
        F.col(key).alias("_sk"),
        "_first",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(by_key).alias("_n"),
        F.max("_smax").over(by_key).alias("_kmax"),
    )
    placed = numbered.join(
        seg, (F.col("_part") == F.col("_sp")) & F.col(key).eqNullSafe(F.col("_sk"))
    ).select(
        *cols,
        (F.col("_before") + F.col("_local") - F.col("_first")).alias("_pos"),
        "_n",
        "_kmax",
    )
    firsts = placed.groupBy(key, measure).agg(F.min("_pos").alias("_rpos"))
    firsts = firsts.select(F.col(key).alias("_rk"), F.col(measure).alias("_rm"), "_rpos")
    ranked = placed.join(
        firsts, F.col(key).eqNullSafe(F.col("_rk")) & F.col(measure).eqNullSafe(F.col("_rm"))
    )
    q = F.floor(F.col("_n") / tiles)
    r = F.col("_n") - q * tiles
    big = r * (q + 1)
    tile = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (q + 1)) + 1).otherwise(
        r + F.floor((F.col("_pos") - big) / q) + 1
    )
    return ranked.select(
        *cols,
        (F.col("_rpos") + 1).cast("int").alias("rank"),
        tile.cast("int").alias("half" if tiles == 2 else f"tile{tiles}"),
        F.col("_kmax").alias("running_max"),
    )


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: Column,
    right_value: Column,
    left_sort: Column | None,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """For each key on either side, the list of values from each side.

    Each side is aggregated to one row per key before the join, so the join
    is one-to-one; a missing side becomes an empty array. Values are wrapped
    in a struct so that null values are kept by ``collect_list``.
    """
    lw = left.groupBy(key).agg(F.collect_list(F.struct(left_value.alias("v"))).alias("_l"))
    rw = right.groupBy(key).agg(F.collect_list(F.struct(right_value.alias("v"))).alias("_r"))
    joined = lw.join(rw, on=key, how="full")
    lvals = F.transform(F.coalesce("_l", F.array()), lambda s: s["v"])
    if left_sort is not None:
        lvals = F.array_sort(lvals)
    rvals = F.transform(F.coalesce("_r", F.array()), lambda s: s["v"])
    return joined.select(key, lvals.alias(left_name), rvals.alias(right_name))


def first_last_by(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Earliest and latest ``value_col`` per key, by ``time_col``, scan order free.

    At the earliest time the smallest value wins, at the latest time the
    largest: ``min``/``max`` of a (time, value) struct does both in one
    partial-aggregating pass.
    """
    first = F.min(F.struct(F.col(time_col).alias("t"), F.col(value_col).alias("v")))
    last = F.max(F.struct(F.col(time_col).alias("t"), F.col(value_col).alias("v")))
    agg = df.groupBy(key).agg(first.alias("_f"), last.alias("_l"))
    return agg.select(
        key,
        F.col("_f.v").alias(f"first_{value_col}"),
        F.col("_f.t").alias(f"first_{time_col}"),
        F.col("_l.v").alias(f"last_{value_col}"),
        F.col("_l.t").alias(f"last_{time_col}"),
    )


def long_profile(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    name_col: str = "attribute",
) -> DataFrame:
    """Count, mean, sample deviation, min and max of many columns per group.

    The columns are unpivoted with ``stack`` inside the scan stage, so the
    whole profile is one pass with partial aggregation before the shuffle,
    instead of one ``describe`` job per group.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in value_cols)
    long = df.select(
        *group_cols,
        F.expr(f"stack({len(value_cols)}, {pairs}) AS ({name_col}, _value)"),
    )
    return long.groupBy(*group_cols, name_col).agg(
        F.count("_value").alias("n"),
        F.avg("_value").alias("mean"),
        F.stddev_samp("_value").alias("stddev"),
        F.min("_value").alias("min"),
        F.max("_value").alias("max"),
    )


def hash_unit(cols: Sequence[str | Column], seed: int) -> Column:
    """A number in [0, 1) that depends only on the values of ``cols`` and ``seed``.

    Used for splits and samples that must not depend on partitioning or row
    order. ``xxhash64`` is computed in generated code, with no Python.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def hash_split(
    df: DataFrame,
    cols: Sequence[str],
    seed: int,
    test_fraction: float,
    fold_col: str = "fold",
) -> DataFrame:
    """Label each row 'train' or 'test' by a seeded hash of its values."""
    u = hash_unit(cols, seed)
    return df.withColumn(fold_col, F.when(u < test_fraction, "test").otherwise("train"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a file-backed DataFrame with probability ``fraction``.

    The decision hashes the seed with the row's file name and its position in
    that file (Spark's ``_metadata`` columns), so repeated rows are decided
    separately and the sample never depends on how Spark splits the files into
    partitions. No shuffle is involved.
    """
    ident = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    keep = hash_unit(ident, seed) < fraction
    return df.filter(keep)


def with_row_index(
    df: DataFrame,
    order_cols: Sequence[str],
    index_col: str = "row_index",
    num_partitions: int | None = None,
) -> DataFrame:
    """Consecutive 0-based row numbers in ``order_cols`` order, without a
    single-partition window.

    The rows are range-partitioned on the order (plus a row hash, so long runs
    of equal keys can still be split), sorted within each range, and numbered
    by ``monotonically_increasing_id``, whose upper bits are the partition and
    lower bits the position within it. The numbered rows are checkpointed, then
    shifted by the sizes of all earlier ranges. Only the per-partition sizes,
    one row per partition, are broadcast.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_tie", F.xxhash64(*[F.col(c) for c in df.columns]))
    order = [F.col(c).asc_nulls_first() for c in order_cols] + [F.col("_tie").asc()]
    numbered = (
        keyed.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .select(
            *df.columns,
            F.shiftright("_mid", 33).alias("_part"),
            F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_local"),
        )
        .transform(checkpointed)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.select(
        (F.col("_offset") + F.col("_local")).cast("bigint").alias(index_col),
        *df.columns,
    )


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sum_cols: Sequence[str],
    seq_col: str = "seq",
    num_partitions: int | None = None,
) -> DataFrame:
    """Cumulative sums of ``sum_cols`` and a 1-based ``seq`` in a total order.

    ``order`` must be a total order (unique keys). The rows are split into
    key ranges; each range computes local running sums in parallel, the
    ranges' totals (one row per range) give exclusive prefix offsets, and the
    offsets are broadcast back. No step holds all rows in one task.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    w = Window.partitionBy("_part").orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        F.row_number().over(w).cast("long").alias("_lseq"),
        *[F.sum(c).over(frame).alias(f"_run_{c}") for c in sum_cols],
    ).transform(checkpointed)
    part = local.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_pcnt"), *[F.sum(c).alias(f"_ptot_{c}") for c in sum_cols]
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part.select(
        "_part",
        F.coalesce(F.sum("_pcnt").over(before), F.lit(0)).alias("_oseq"),
        *[F.coalesce(F.sum(f"_ptot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
          for c in sum_cols],
    )
    j = local.join(F.broadcast(offsets), "_part")
    return j.select(
        *df.columns,
        (F.col("_lseq") + F.col("_oseq")).alias(seq_col),
        *[(F.col(f"_run_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols],
    )


def rebalance(df: DataFrame, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """Spread rows over ``n`` partitions, hashed on ``keys`` when given; with
    no keys and fewer target partitions, merge partitions without a shuffle."""
    if keys:
        return df.repartition(n, *keys)
    if n < df.rdd.getNumPartitions():
        return df.coalesce(n)
    return df.repartition(n)


def range_layout(df: DataFrame, n: int, key: str) -> DataFrame:
    """Lay rows out in ``n`` non-overlapping ranges of ``key`` (sampled bounds)."""
    return df.repartitionByRange(n, key)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition, as a skew report; empty partitions have no row."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def lookup(df: DataFrame, dim: DataFrame, key: str, missing: str = "null") -> DataFrame:
    """Enrich ``df`` from a lookup table keyed by ``key``.

    Spark broadcasts the lookup table if its size in bytes allows. ``missing='error'`` fails the job on a key
    with no entry, with the key in the message; ``'null'`` leaves nulls.
    """
    marked = dim.withColumn("_found", F.lit(True))
    out = df.join(marked, key, "left")
    if missing == "error":
        # A filter on the check keeps it in the plan even though the column is dropped.
        check = F.when(
            F.col("_found").isNull(),
            F.raise_error(F.concat(F.lit("no lookup entry for key "), F.col(key).cast("string"))),
        ).otherwise(F.lit(True))
        out = out.filter(check)
    return out.drop("_found")
