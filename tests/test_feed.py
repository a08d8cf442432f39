import os

from pyspark.sql import functions as F

from tablecraft.streaming import feed
from tablecraft.streaming import posts as st


def _batch_tags(spark, sf001):
    posts = spark.read.parquet(os.path.join(sf001, "posts.parquet"))
    return {r.tag: r.n for r in st.post_tags(posts).groupBy("tag").count().withColumnRenamed("count", "n").collect()}


def test_resume_equals_batch_count(spark, sf001):
    got = {r.tag: r.n for r in feed.stream_resume_tag_counts(spark, sf001).collect()}
    assert got == _batch_tags(spark, sf001)


def test_batches_follow_pieces(spark, sf001):
    counts = feed.stream_batch_counts(spark, sf001).collect()
    n = spark.read.parquet(os.path.join(sf001, "posts.parquet")).count()
    assert len(counts) == feed.PIECES and sum(r.n_rows for r in counts) == n
    tags = feed.stream_batch_hashtags(spark, sf001)
    assert tags.select("batch_id").distinct().count() == feed.PIECES
    assert tags.agg(F.sum("n")).first()[0] == sum(_batch_tags(spark, sf001).values())


def test_late_windows_never_exceed_complete_counts(spark, sf001):
    late = {(r.window_start, r.word): r.n for r in feed.stream_late_window_counts(spark, sf001).collect()}
    full = {(r.window_start, r.word): r.n for r in st.stream_windowed_word_count(spark, sf001).collect()}
    assert late and all(k in full and v <= full[k] for k, v in late.items())
