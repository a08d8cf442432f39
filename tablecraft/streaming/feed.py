"""Replays of the posts table as a feed that arrives in pieces.

A stream over the posts table as it lies is one micro-batch. These functions land it in arrival order as several pieces and run the library's
streaming jobs after each piece, the way a scheduled job meets new files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.relational import with_row_index
from tablecraft.session import checkpointed, work_dir
from tablecraft.sources.tables import read_table
from tablecraft.streaming import posts as st
from tablecraft.streaming import ratings as rating_stream
from tablecraft.streaming import sessions as session_stream

PIECES = 4


def arrival_pieces(spark: SparkSession, sf_dir: str, pieces: int = PIECES) -> DataFrame:
    """Posts with a ``piece`` number from 0 to ``pieces - 1`` in arrival order."""
    posts = read_table(spark, sf_dir, "posts")
    numbered = with_row_index(posts, ["received_at", "post_id"], "_arrival")
    n = numbered.agg(F.count(F.lit(1)).alias("_n"))
    return numbered.crossJoin(F.broadcast(n)).select(
        *posts.columns, F.floor(F.col("_arrival") * pieces / F.col("_n")).cast("int").alias("piece")
    ).transform(checkpointed)


def land(pieces_df: DataFrame, landing: str, i: int) -> None:
    pieces_df.filter(F.col("piece") == i).drop("piece").write.mode("errorifexists").parquet(
        os.path.join(landing, f"piece-{i:04d}")
    )


def _replay(spark, sf_dir, name, run_after_each, pieces=None):
    base = work_dir(spark, name)
    landing = os.path.join(base, "landing")
    pieces = arrival_pieces(spark, sf_dir) if pieces is None else pieces
    out = None
    for i in range(PIECES):
        land(pieces, landing, i)
        out = run_after_each(landing, base, i)
    return out


def stream_resume_tag_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running tag counts, stopped after each piece and restarted from the checkpoint."""
    def run(landing, base, i):
        return st.running_tag_counts(
            spark, landing, os.path.join(base, "sink"), os.path.join(base, "ckpt"), "piece-*"
        )

    return _replay(spark, sf_dir, "replay-resume", run)


def stream_late_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append-mode windowed word counts with a 10 s lateness bound, over pieces."""
    def run(landing, base, i):
        return st.stream_late_window_counts(
            spark, landing, "piece-*", os.path.join(base, "sink"), os.path.join(base, "ckpt")
        )

    return _replay(spark, sf_dir, "replay-late", run)


def stream_batch_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per micro-batch; one run, hence one batch, per arriving piece."""
    def run(landing, base, i):
        return st.stream_batch_counts(
            spark, landing, "piece-*", os.path.join(base, "sink"), os.path.join(base, "ckpt")
        )

    return _replay(spark, sf_dir, "replay-batch-counts", run)


def stream_batch_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-batch hashtag counts; one batch per arriving piece."""
    def run(landing, base, i):
        return st.stream_batch_hashtags(
            spark, landing, "piece-*", os.path.join(base, "sink"), os.path.join(base, "ckpt")
        )

    return _replay(spark, sf_dir, "replay-batch-tags", run)


def stream_current_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table of current ratings, updated after each of several pieces that arrive in no order of time."""
    ratings = read_table(spark, sf_dir, "ratings")
    pieces = ratings.withColumn("piece", F.pmod(F.xxhash64(*ratings.columns), F.lit(PIECES)).cast("int"))

    def run(landing, base, i):
        return rating_stream.update_current_ratings(spark, landing, os.path.join(base, "table"), os.path.join(base, "ckpt"), "piece-*")

    return _replay(spark, sf_dir, "replay-ratings", run, pieces)


def stream_posting_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every author's posting sessions, updated after each of several pieces that arrive in no order of time."""
    posts = read_table(spark, sf_dir, "posts")
    pieces = posts.withColumn("piece", F.pmod(F.xxhash64("post_id", "received_at"), F.lit(PIECES)).cast("int"))

    def run(landing, base, i):
        return session_stream.update_sessions(spark, landing, os.path.join(base, "table"), os.path.join(base, "ckpt"), "piece-*")

    return session_stream.with_names(_replay(spark, sf_dir, "replay-sessions", run, pieces), read_table(spark, sf_dir, "people"))
