"""Quality scores from preference pairs (Bradley-Terry)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.quality_rules import features, text_statistics
from tablecraft.operators.relational import with_row_index
from tablecraft.session import checkpointed


@dataclass(frozen=True)
class Ranking:
    """A linear score; documents below the threshold rank as low quality."""

    weights: dict[str, float]
    threshold: float
    cutoff: float

    def score(self) -> Column:
        """0 to 1, and ``cutoff`` for a text that ranks just at the threshold."""
        raw = sum((c * self.weights.get(n, 0.0) for n, c in inputs().items()), F.lit(0.0))
        shift = float(np.log(self.cutoff / (1 - self.cutoff))) - self.threshold
        return 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), raw + shift))))


def inputs() -> dict[str, Column]:
    """Text features, each with its square root to tell a little from nothing."""
    named = features()
    named["words"] = F.log1p(named["words"])
    return named | {f"root_{n}": F.sqrt(c) for n, c in named.items()}


def learn_ranking(docs: DataFrame, labels: DataFrame, cutoff: float = 0.3, partners: int = 20, ridge: float = 1e-3, rounds: int = 100) -> Ranking:
    """Learn to rank ``docs(doc_id, text)`` labelled ``quality`` 1 above those labelled 0.

    Every labelled text takes part: each low one meets ``partners`` high ones, or
    as many as it takes for all high ones to be met. The weights minimise the
    logistic loss of the features' differences. The threshold is the quantile of
    the scores that leaves as many texts below it as are labelled low. Without
    labels of both kinds every score lies at the middle.
    """
    names = list(inputs())
    marks = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    # Texts are counted before the join, so that it moves numbers only.
    rows = text_statistics(docs.select("doc_id", "text")).join(marks, "doc_id").select("doc_id", "good", *[c.alias(n) for n, c in inputs().items()]).transform(checkpointed)
    totals = rows.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("low"), *[F.stddev_pop(n).alias(n) for n in names]).first()
    if not totals["good"] or not totals["low"]:
        return Ranking({}, 0.0, 0.5)
    spread = np.array([totals[n] or 1.0 for n in names])

    scaled = rows.select("good", F.xxhash64("doc_id").alias("drawn"), F.array(*[F.col(n) / float(s) for n, s in zip(names, spread)]).alias("x"))
    low = with_row_index(scaled.where("not good"), ["drawn"], "place").select("place", F.col("x").alias("low"))
    high = with_row_index(scaled.where("good"), ["drawn"], "place").select(F.col("place").alias("partner"), F.col("x").alias("high"))
    each = max(partners, -(-totals["good"] // totals["low"]))
    # Meetings are numbered through; high texts take turns in that order.
    met = low.select("low", F.explode(F.transform(F.sequence(F.lit(0), F.lit(each - 1)), lambda i: F.col("place") + i * totals["low"])).alias("meeting"))
    pairs = met.withColumn("partner", F.col("meeting") % totals["good"]).join(high, "partner")
    # The solver wants two classes, so every other difference is turned round.
    turned = F.when(F.col("meeting") % 2 == 0, 1.0).otherwise(-1.0)
    apart = pairs.select((turned > 0).cast("double").alias("label"), array_to_vector(F.zip_with("high", "low", lambda h, l: (h - l) * turned)).alias("features"))
    solver = LogisticRegression(fitIntercept=False, standardization=False, regParam=ridge, maxIter=rounds)
    # Every round is a job of its own, which few large tasks keep short.
    apart = apart.transform(checkpointed).coalesce(max(1, round(each * totals["low"] / 250_000)))
    weights = dict(zip(names, (solver.fit(apart).coefficients.toArray() / spread).tolist()))

    # The quantile lies between two neighbours in the order of scores.
    scores = with_row_index(rows.select(sum((F.col(n) * w for n, w in weights.items()), F.lit(0.0)).alias("score")), ["score"], "place")
    n = totals["good"] + totals["low"]
    place, part = divmod(totals["low"] * (n - 1), n)
    near = [r["score"] for r in scores.where(F.col("place").between(place, place + 1)).orderBy("place").collect()]
    return Ranking(weights, near[0] + (near[-1] - near[0]) * part / n, cutoff)


def ranked(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from the ranking's cutoff on)
    for each row of ``docs(doc_id, text)``; a null text is scored as an empty one."""
    return text_statistics(docs).select("doc_id", ranking.score().alias("score")).withColumn("predicted", (F.col("score") >= ranking.cutoff).cast("int"))
