"""Topics of a document corpus: from raw texts to the main topic of every document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.text import ENGLISH_STOP_WORDS
from tablecraft.operators.topics import learn_topics
from tablecraft.session import checkpointed, work_dir
from tablecraft.sources.tables import read_table


def document_terms(documents: DataFrame, least_letters: int = 4) -> DataFrame:
    """``doc``, ``term`` and ``n``, how often each document holds each term.

    Terms are runs of letters in lower case, of ``least_letters`` or more, without English stop words.
    """
    # All words of a document meet in one task, so the texts are shuffled and not their words.
    texts = documents.select(F.col("doc_id").cast("string").alias("doc"), "text").repartition("doc")
    words = texts.select("doc", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("term"))
    kept = words.where((F.char_length("term") >= least_letters) & ~F.col("term").isin(ENGLISH_STOP_WORDS))
    return kept.groupBy("doc", "term").agg(F.count(F.lit(1)).alias("n"))


def topic_workflow(spark: SparkSession, base_dir: str, k: int = 5, rounds: int = 20, n_terms: int = 10, out_dir: str | None = None) -> DataFrame:
    """The main topic of every document, its share in the document and its ``n_terms`` weightiest terms.

    Documents without a term have no row. Two reports are written to
    ``out_dir``: ``topics``, the terms of each topic with their weights, and
    ``corpus``, the numbers of documents, terms and tokens and the mean log
    likelihood of a document.
    """
    target = out_dir or work_dir(spark, "topics")
    model = learn_topics(document_terms(read_table(spark, base_dir, "documents")), k, rounds)
    top = model.top_terms(n_terms).transform(checkpointed)
    top.write.parquet(os.path.join(target, "topics"))
    corpus = model.documents.agg(F.count(F.lit(1)).alias("n_documents"), F.lit(model.n_terms).alias("n_terms"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_tokens"))
    corpus.withColumn("mean_log_likelihood", F.try_divide(F.lit(model.likelihood), "n_documents")).write.parquet(os.path.join(target, "corpus"))

    shares = F.array(*[F.struct(s.alias("share"), F.lit(-i).alias("minus")) for i, s in enumerate(model.document_shares())])
    main = model.documents.select("doc", F.col("n").alias("n_tokens"), F.array_max(shares).alias("main")).select("doc", "n_tokens", (-F.col("main.minus")).alias("topic"), F.col("main.share").alias("share"))
    # One short row a topic.
    lists = top.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("position", "term")))["term"].alias("topic_terms"))
    return main.join(F.broadcast(lists), "topic").select(F.col("doc").cast("bigint").alias("doc_id"), "n_tokens", "topic", "share", "topic_terms")
