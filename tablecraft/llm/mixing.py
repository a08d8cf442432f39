"""Mix sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.words import word_list
from tablecraft.session import checkpointed, work_dir

#: Slices of the ranking that are summed before single rows are looked at.
SLICES = 4096


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``: the number of words, 0 for a null text."""
    return docs.select("doc_id", "source", F.size(word_list(F.col("text"))).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words for each source.

    ``budget`` times all words are shared by ``weights``, which the sources take
    in turn by code point, null last. No target exceeds ``most`` times its
    source; what is above goes to the others by weight until none is above.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))) + 1)
    per = per.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Fill the sources with the least room for their weight first: a source is full
    # if the level that the rest would share exceeds its own.
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("words", F.sum("source_size").over(everything) * F.lit(float(budget)))
    left = F.col("words") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    per = per.withColumn("full", F.col("cap") * sharing <= left * F.col("weight"))
    spent = F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    share = F.when(F.col("full"), F.col("cap")).otherwise(F.try_divide((F.col("words") - spent) * F.col("weight"), open_weight))
    return per.select("source", "source_size", F.least(share, F.col("cap")).alias("target"))


def _rank(odds: Column, seed: int) -> Column:
    """A document's place in its source's order, between 0 and 1: its random odds
    divided by its inclusion odds, q, in the form q / (1 + q)."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return u / (u + (1 - u) * odds)


def _with_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns that ``per_source`` has for their source, null included."""
    named = per_source.withColumnRenamed("source", "_of")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_of")), how).drop("_of")


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """For each source the copies that all its documents get and the place in
    the order up to which documents get one more.

    Returns ``source``, ``source_size``, ``target``, ``whole``, ``odds``,
    ``last`` and ``cut``. The extra copies have a fixed
    size: documents are taken in order until their words fill what the whole
    copies leave of the target. Words are summed by slices of the order, and
    only the slice in which the target is reached is sorted, so a source that
    holds most rows is still spread over many tasks.
    """
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    plan = source_targets(sizes, weights, budget, most).withColumn("whole", F.floor(rate + 1e-12))
    part = F.greatest(rate - F.col("whole"), F.lit(0.0))
    plan = plan.withColumn("odds", part / (1 - part)).withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = plan.transform(checkpointed)
    some = plan.where("odds > 0").select("source", "need", "odds")
    ranked = _with_source(sizes, some).select("source", "need", "size", _rank(F.col("odds"), seed).alias("place"))
    ranked = ranked.withColumn("slice", F.floor(F.col("place") * SLICES))
    run = Window.partitionBy("source").orderBy("slice")
    reached = (
        ranked.groupBy("source", "need", "slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(run))
        .where(F.col("upto") >= F.col("need"))
        .groupBy("source")
        .agg(F.min("slice").alias("last"), F.min_by(F.col("need") - F.col("upto") + F.col("words"), "slice").alias("rest"))
    )
    inside = _with_source(ranked, reached).where(F.col("slice") == F.col("last"))
    ahead = F.sum("size").over(Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    cuts = (
        inside.withColumn("ahead", F.coalesce(ahead, F.lit(0)))
        .where(F.col("ahead") + F.col("size") / 2 <= F.col("rest"))
        .groupBy("source")
        .agg(F.max("place").alias("cut"))
    )
    plan = _with_source(plan.drop("need"), reached.drop("rest"), "left")
    plan = _with_source(plan, cuts, "left")
    # Read back from files, the plan has a known size, by which Spark decides
    # whether to send it to the documents rather than deal those out by source.
    path = work_dir(sizes.sparkSession, "mixing-plan")
    plan.coalesce(1).write.parquet(path)
    return sizes.sparkSession.read.schema(plan.schema).parquet(path)


def _copies(seed: int) -> Column:
    place = _rank(F.col("odds"), seed)
    # Without a last slice the words of the whole source are needed.
    extra = (F.col("odds") > 0) & (F.col("last").isNull() | (F.floor(place * SLICES) < F.col("last")) | F.coalesce(place <= F.col("cut"), F.lit(False)))
    return F.col("whole") + F.when(extra, 1).otherwise(0)


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often a mix of ``docs(doc_id, text, source)`` takes each document.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (words wanted from its source), ``taken`` (words taken, repeats
    counted) and ``copies``. ``weights``, ``budget`` and ``most`` are those of
    :func:`source_targets`. The order comes from a hash of ``doc_id`` and
    ``seed``, so a rerun takes the same; rows with the same id go together. A
    null source is a source; a null or blank text has size 0 and adds nothing.
    """
    sizes = sized(docs).transform(checkpointed)
    return _with_source(sizes, mixing_plan(sizes, weights, budget, most, seed)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(seed)).cast("long").alias("taken"), _copies(seed).cast("int").alias("copies")
    )


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as :func:`mix` takes it."""
    plan = mixing_plan(sized(docs).transform(checkpointed), weights, budget, most, seed)
    plan = plan.select(F.col("source").alias("_of"), "whole", "odds", "last", "cut")
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source").join(plan, F.col("source").eqNullSafe(F.col("_of")))
    rows = rows.withColumn("_copies", _copies(seed).cast("int")).where("_copies > 0")
    return rows.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select("_row.*")
