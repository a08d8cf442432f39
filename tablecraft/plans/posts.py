"""Batch jobs over the post feed: redelivery removal, arrival-order row
numbers, and a topic model of post texts.

The streaming jobs over the same feed live in :mod:`tablecraft.streaming.posts`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions import text as tx
from tablecraft.operators import relational as rel
from tablecraft.operators.products import Block, block_products, products
from tablecraft.operators.topics import learn_topics
from tablecraft.plans.messages import learn_vocabulary
from tablecraft.session import checkpointed
from tablecraft.sources.tables import read_table

TOPIC_SEED = 7


def _posts(spark, base_dir):
    return read_table(spark, base_dir, "posts")


def distinct_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts with redelivered exact copies collapsed to one."""
    return _posts(spark, base_dir).distinct()


DISTINCT_POSTS_SQL = "SELECT DISTINCT * FROM posts"


def post_row_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive 0-based row numbers in arrival order (received_at, post_id)."""
    p = _posts(spark, base_dir)
    out = rel.with_row_index(p, ["received_at", "post_id"])
    return out.select("row_index", "post_id", "received_at")


POST_ROW_NUMBERS_SQL = """
SELECT (ROW_NUMBER() OVER (ORDER BY received_at, post_id) - 1)::BIGINT AS row_index, post_id, received_at
FROM posts
"""


def _post_terms(spark: SparkSession, base_dir: str, vocab_size: int | None) -> DataFrame:
    """How often each distinct post holds each term, stop words removed; only the ``vocab_size`` commonest terms if given."""
    posts = _posts(spark, base_dir).select("post_id", "text").distinct()
    # Posts of one id may differ in their text.
    doc = F.concat_ws(":", "post_id", F.xxhash64("text")).alias("doc")
    toks = posts.select(doc, tx.remove_stop_words(tx.word_tokens(F.col("text"))).alias("tokens")).repartition("doc")
    cells = toks.select("doc", F.explode("tokens").alias("term")).groupBy("doc", "term").agg(F.count(F.lit(1)).alias("n"))
    if vocab_size is None:
        return cells
    return cells.join(learn_vocabulary(toks, vocab_size, id_col="doc").select("term"), "term")


def post_topics(spark: SparkSession, base_dir: str, k: int = 5, max_iter: int = 20,
                n_terms: int = 10, vocab_size: int | None = None, seed: int = TOPIC_SEED) -> DataFrame:
    """Fit a ``k``-topic LDA model over post texts (stop words removed) and list
    the ``n_terms`` weightiest terms of each topic."""
    return learn_topics(_post_terms(spark, base_dir, vocab_size), k, max_iter, seed).top_terms(n_terms, shares=True)


def topic_fit(spark: SparkSession, base_dir: str, k: int = 5, max_iter: int = 20,
              vocab_size: int | None = None, seed: int = TOPIC_SEED) -> DataFrame:
    """Log likelihood, mean per-document log likelihood and log perplexity of
    a fitted topic model on the post corpus."""
    model = learn_topics(_post_terms(spark, base_dir, vocab_size), k, max_iter, seed)
    n, tokens = model.documents.agg(F.count(F.lit(1)), F.sum("n")).first()
    ll = model.likelihood
    return spark.createDataFrame(
        [(n, ll, ll / n if n else None, -ll / tokens if tokens else None)],
        "n_documents BIGINT, log_likelihood DOUBLE, mean_doc_log_likelihood DOUBLE, log_perplexity DOUBLE",
    )


def hashtag_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, authors and distinct followers of those authors for each hashtag."""
    words = _posts(spark, base_dir).select("post_id", "user_id", F.explode(tx.blank_words(F.col("text"))).alias("tag"))
    uses = words.where(F.col("tag").startswith("#")).groupBy("tag", "user_id").agg(F.count_distinct("post_id").alias("n"))
    # Each post has one author, so an author's counts add up to the tag's.
    totals = uses.groupBy("tag").agg(F.sum("n").alias("n_posts"), F.count("user_id").alias("n_authors"))
    follows = read_table(spark, base_dir, "friendships").where("src <> dst").select(F.col("dst").alias("mid"), F.col("src").alias("col")).distinct()
    tags = rel.with_row_index(totals.select("tag"), ["tag"], "row").select("tag", "row").transform(checkpointed)
    authors = uses.where("user_id is not null").join(tags, "tag").select("row", F.col("user_id").alias("mid"))

    def reached(left: Block, right: Block) -> Iterator[pd.DataFrame]:
        for row, _, _ in products(left, right):
            tag, n = np.unique(row, return_counts=True)
            yield pd.DataFrame({"row": left.ids[tag], "n": n})

    # A popular author's followers are met once for each tag, inside a task; only counts leave it.
    one = F.lit(1.0).alias("value")
    met = block_products(authors.select("*", one).transform(checkpointed), follows.select("*", one).transform(checkpointed), reached, "row bigint, n bigint")
    audience = met.groupBy("row").agg(F.sum("n").alias("audience")).join(tags, "row").select("tag", "audience")
    return totals.join(audience, "tag", "left").fillna(0, "audience")


HASHTAG_AUDIENCE_SQL = r"""
WITH w AS (SELECT post_id, user_id, UNNEST(regexp_split_to_array(text, '[ \t\n\r]+')) AS tag FROM posts),
t AS (SELECT DISTINCT * FROM w WHERE tag LIKE '#%'),
r AS (SELECT tag, COUNT(DISTINCT src) AS audience FROM t JOIN friendships ON dst = user_id WHERE src <> dst GROUP BY tag)
SELECT t.tag, COUNT(DISTINCT post_id) AS n_posts, COUNT(DISTINCT user_id) AS n_authors, COALESCE(MAX(audience), 0) AS audience
FROM t LEFT JOIN r ON r.tag = t.tag GROUP BY t.tag
"""
