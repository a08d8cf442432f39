"""Which documents each text filter removes, and which it would remove alone, in every order of the filters."""

from __future__ import annotations

import json
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The filters: A too few words, B too few distinct ones, C too many capitals,
#: D markup signs, E repeats the text of a smaller id.
FILTERS = "ABCDE"
CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


def _bits(letters: str) -> int:
    """The bits that stand for the filters named in ``letters``."""
    return sum(1 << FILTERS.index(c) for c in letters)


def _steps() -> list[dict]:
    """Every step of every order, with the bits of its own filter and of those before it."""
    orders = map("".join, permutations(FILTERS))
    return [{"filter_order": o, "step": k + 1, "own": _bits(o[k]), "before": _bits(o[:k])} for o in orders for k in range(len(o))]


def text_failures(least_words: int = 200, least_distinct: int = 50, most_capitals: int = 3):
    """A function of a text column that gives the bits of the filters A to D that a text fails.

    ``least_distinct`` and ``most_capitals`` are percentages of words and of code points.
    """

    def failed(text: str | None) -> int:
        data = (text or "").encode()
        # bytes.split() cuts at exactly the blanks, tabs, line breaks and feeds of ASCII.
        words = data.split()
        capitals = len(data) - len(data.translate(None, CAPITALS))
        return (
            (len(words) < least_words)
            | (100 * len(set(words)) < least_distinct * len(words)) << 1
            | (100 * capitals > most_capitals * len(text or "")) << 2
            | (len(data.translate(None, SIGNS)) < len(data)) << 3
        )

    @F.arrow_udf("int")
    def failures(texts: pa.Array) -> pa.Array:
        return pa.array([failed(t.as_py()) for t in texts], pa.int32())

    return failures


def failed_filters(docs: DataFrame, **limits: int) -> DataFrame:
    """The filters that the rows of ``docs(doc_id, text, lang)`` fail, each judged by itself.

    Returns ``doc_id``, ``part`` (the language, empty for null), ``failed`` (bits,
    A the lowest) and ``n``, how many rows are equal in id, text and language; they
    share one row. A null text is empty. A row fails E if a smaller ``doc_id``
    has exactly its text; a null id is neither smaller nor larger than another.
    Other columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("digest"))
    # One row stands for all copies of a text, so a text that half the corpus repeats stays one row on this side.
    first = rows.groupBy("digest", "text").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    a, b = rows.alias("a"), first.alias("b")
    repeats = a.join(b, (F.col("a.digest") == F.col("b.digest")) & (F.col("a.text") == F.col("b.text")) & (F.col("b.first_id") < F.col("a.doc_id")), "left_semi")
    key = ("doc_id", "part", "digest")
    failures = rows.select(*key, text_failures(**limits)("text").alias("bits"), F.lit(1).alias("one")).union(
        repeats.select(*key, F.lit(_bits("E")), F.lit(0))
    )
    return failures.groupBy(*key).agg(F.bit_or("bits").alias("failed"), F.sum("one").alias("n")).select("doc_id", "part", "failed", "n")


def combinations(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """How many rows of each part fail each combination of filters, and how many of
    them ``labels(doc_id, quality, toxic)`` marks as good or toxic.

    A document without a label, or with null ones, is neither; of several labels of
    one document the highest count.
    """
    marked = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"), F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("bad")
    )
    total = lambda c: F.coalesce(F.sum(F.col(c) * F.col("n")), F.lit(0))
    return failures.join(marked, "doc_id", "left").groupBy("part", "failed").agg(F.sum("n").alias("n"), total("good").alias("good"), total("bad").alias("toxic"))


def filter_orders(found: DataFrame) -> DataFrame:
    """What every step of every order of the filters removes, from :func:`combinations`.

    One row for each ``part``, ``filter_order`` and ``step``, zeros included:
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter but gone before), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, what the
    filter removes summed over all orders. The input has at most 32 rows a part,
    so the 120 orders cost the same for any corpus.
    """
    steps = found.select("*", F.inline(F.from_json(F.lit(json.dumps(_steps())), "array<struct<filter_order string, step int, own int, before int>>")))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0
    count = lambda condition, what="n": F.sum(F.when(condition, F.col(what)).otherwise(0))
    report = steps.groupBy("part", "filter_order", "step", "own").agg(
        count(~fails & ~gone).alias("kept"),
        count(fails & ~gone).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(F.col("failed") == F.col("own")).alias("unique_fails"),
        count(fails & ~gone, "good").alias("good_lost"),
        count(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
