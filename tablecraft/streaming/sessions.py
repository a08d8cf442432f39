"""A table of every author's posting sessions that follows the stream of posts.

The table is a folder. Each batch adds its posts' ids, authors and times to a log,
``posts=<id>``, and then the sessions of the authors it holds, worked out again from
the log, as ``sessions=<id>``. Readers take an author's sessions from the newest batch
that has them. So late posts may extend or join sessions, the order of batches and
repeated posts don't matter, and a batch that is run again changes nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.streaming.posts import committed, path_exists, post_stream, run_available

GAP = timedelta(minutes=30)
POST_TIMES = "post_id BIGINT, user_id BIGINT, created_at TIMESTAMP"
SESSIONS = "user_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, n_posts BIGINT"


def posting_sessions(posts: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """Sessions of every author: runs of posts with less than ``gap`` between neighbours.

    Posts within one slot of the clock as long as ``gap`` always share a session, so
    each slot is summed up before the shuffle. What is then put in order for an author
    depends on the time covered, not on the number of posts.
    """
    slot = F.floor(F.unix_micros("created_at") / F.lit(gap // timedelta(microseconds=1)))
    slots = posts.select("post_id", "user_id", "created_at").distinct().groupBy("user_id", slot.alias("slot")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    by_time = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(by_time) >= F.lit(gap), F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(by_time))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n_posts")
    ).drop("session")


def _folders(spark: SparkSession, table: str, kind: str, upto: int | None = None) -> list[str]:
    return [f"{table}/{kind}={i:010d}" for i in committed(spark, table, kind) if upto is None or i <= upto]


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """The sessions in the folder ``table``, as of its newest batch."""
    folders = _folders(spark, table, "sessions")
    if not folders:
        return spark.createDataFrame([], SESSIONS)
    rows = spark.read.schema(f"{SESSIONS}, sessions BIGINT").option("basePath", table).parquet(*folders)
    newest = rows.groupBy("user_id").agg(F.max("sessions").alias("sessions"))
    return rows.join(newest, ["user_id", "sessions"], "left_semi").drop("sessions")


def update_sessions(
    spark: SparkSession, source_dir: str, table: str, checkpoint_dir: str, table_glob: str = "posts.parquet", gap: timedelta = GAP, files_per_batch: int | None = None
) -> DataFrame:
    """Bring the folder ``table`` up to date with the posts that arrived since the last run."""

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        log, sessions = f"{table}/posts={batch_id:010d}", f"{table}/sessions={batch_id:010d}"
        if path_exists(session, f"{sessions}/_SUCCESS"):
            return
        batch.select("post_id", "user_id", "created_at").distinct().write.mode("overwrite").parquet(log)
        authors = session.read.schema(POST_TIMES).parquet(log).select("user_id").distinct()
        posts = session.read.schema(POST_TIMES).parquet(*_folders(session, table, "posts", batch_id))
        posting_sessions(posts.join(authors, "user_id", "left_semi"), gap).write.mode("overwrite").parquet(sessions)

    stream = post_stream(spark, source_dir, table_glob, files_per_batch)
    run_available(stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir))
    return read_sessions(spark, table)


def with_names(sessions: DataFrame, people: DataFrame) -> DataFrame:
    """Sessions with their author's name, null for an author who is not in ``people``."""
    return sessions.join(people.select(F.col("person_id").alias("user_id"), "name"), "user_id", "left")


POSTING_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT post_id, user_id, created_at FROM posts),
b AS (SELECT *, COALESCE(created_at - LAG(created_at) OVER (PARTITION BY user_id ORDER BY created_at, post_id)
                         >= INTERVAL 30 MINUTE, TRUE)::INTEGER AS starts FROM p),
s AS (SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY created_at, post_id) AS session FROM b),
t AS (SELECT user_id, MIN(created_at) AS session_start, MAX(created_at) AS session_end, COUNT(*) AS n_posts
      FROM s GROUP BY user_id, session)
SELECT t.*, name FROM t LEFT JOIN people ON person_id = user_id
"""
