"""Exact duplicates by salted, content-checked combining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.words import ascii_lower


def _hashed(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", ascii_lower(F.col("text")).alias("body"))
    return rows.select("doc_id", "body", F.sha2("body", 256).alias("text_sha256"))


def copy_groups(docs: DataFrame, salts: int = 64) -> DataFrame:
    """One row for each distinct text: ``text_sha256``, ``keep_id`` (its largest
    ``doc_id``) and ``group_size`` (rows that hold it).

    Texts are combined inside each input partition first, then by digest and a
    salt that spreads a text's partitions over ``salts`` tasks, then over the
    salts. Every stage groups by the whole text beside its digest, so two texts
    are never merged for sharing a digest; should that happen, the job stops
    with an error.
    """
    rows = _hashed(docs).withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
    winners = rows.groupBy("text_sha256", "salt", "body").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    texts = winners.groupBy("text_sha256", "body").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    clash = F.raise_error(F.concat(F.lit("two texts share the digest "), F.col("text_sha256")))
    return (
        texts.groupBy("text_sha256")
        .agg(F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("text_sha256", "keep_id", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(clash.cast("long")).alias("group_size"))
    )


def exact_copies(docs: DataFrame, salts: int = 64) -> DataFrame:
    """Which rows of ``docs(doc_id, text)`` repeat the text of another.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Texts are equal when identical once A-Z are in
    lower case; a null text counts as empty. The row with the largest ``doc_id``
    stays. Rows that repeat that id as well as the text are one document and
    carry the same verdict; a null ``doc_id`` stays only if its whole group has
    none. Other columns are ignored, and an empty table gives an empty result.
    """
    rows = _hashed(docs).select("doc_id", "text_sha256")
    return rows.join(copy_groups(docs, salts), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, salts: int = 64) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept.

    Survivors are found by document id, so a text that half the corpus repeats
    meets in no single task.
    """
    key = lambda doc_id, digest: F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("-")), digest)
    winners = copy_groups(docs, salts).select(key(F.col("keep_id"), F.col("text_sha256")).alias("_key"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), key(F.col("doc_id"), F.sha2(ascii_lower(F.col("text")), 256)).alias("_key"))
    return rows.join(winners, "_key").dropDuplicates(["_key"]).select("_row.*")
