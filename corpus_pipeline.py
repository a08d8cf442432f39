"""From raw documents to a deduplicated, mixed and tokenised training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm import exact_dedup, mixing, ngram_join, quality_rules
from tablecraft.llm.queries import token_digests
from tablecraft.session import work_dir
from tablecraft.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rules or the learned ones reject.

    Each row is judged by its own text, also where rows share a ``doc_id`` or have none.
    """
    # The verdict follows from the text alone; the id beside it spreads a common text over many tasks.
    key = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.sha2(F.coalesce("text", F.lit("")), 256))
    keyed = docs.withColumn("_key", key)
    judged = quality_rules.judged(keyed, read_table(spark, sf_dir, "labels"), "_key")
    return keyed.join(judged.where(~F.col("kept")).select("_key"), "_key", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share a ``doc_id`` or have none are told apart; one without an id
    stays only if its whole group has none.
    """
    # Row numbers can change when they are computed again, so they are written once.
    path = work_dir(spark, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    groups = ngram_join.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), width=5, percent=75)
    named = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = named.groupBy("component_id").agg(first.alias("first")).select(F.col("first._row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source at its target weight; a document taken twice has two rows."""
    return mixing.mixed(docs, weights=(3, 1, 2), budget=1.5, most=2.0)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each row, with digests of them and of the text they decode to."""
    return token_digests(docs, "ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each one's result is written as Parquet
    to the session's shared checkpoint folder and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
