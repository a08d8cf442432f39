"""Structured Streaming over a feed of posts.

The feed is a folder that receives Parquet files of posts. Every transform
here takes a DataFrame, so the same code serves a stream and a batch table.
Queries run with ``trigger(availableNow=True)``: each run processes whatever
has arrived since the last run and stops, resuming from its checkpoint, which
is how a scheduled streaming job survives restarts and lost executors.

Sinks are exactly-once. File sinks commit through the checkpoint's metadata
log; ``foreachBatch`` sinks write one folder per batch id and skip a batch
whose folder is already committed, so a replayed batch is never written twice.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.text import blank_words
from tablecraft.session import work_dir
from tablecraft.sources.tables import SCHEMAS

POSTS_SCHEMA = SCHEMAS["posts"]


# ---------------------------------------------------------------- sources ---

def post_stream(spark: SparkSession, source_dir: str, table_glob: str = "posts.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts arriving as Parquet under ``source_dir``, with the declared schema
    (a streaming file source never infers one).

    ``table_glob`` names the files, or the folders of files, to follow; others
    beside them are not listed. The braces make Spark treat a single name as a
    pattern, which may match a file as well as a folder.
    """
    reader = spark.readStream.schema(POSTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{table_glob}}}")


# ------------------------------------------------------------- transforms ---

def post_words(posts: DataFrame) -> DataFrame:
    """One row per word occurrence, keeping the post's id and event time."""
    return posts.select(
        "post_id", "created_at", F.explode(blank_words(F.col("text"))).alias("word")
    )


def post_tags(posts: DataFrame) -> DataFrame:
    """Words that start with '#', case kept, with the post's event time."""
    return post_words(posts).filter(F.col("word").startswith("#")).select(
        "post_id", "created_at", F.col("word").alias("tag")
    )


def windowed_counts(rows: DataFrame, key: str, size: str, slide: str | None = None) -> DataFrame:
    """Counts per (event-time window, key); windows start at multiples of the
    slide since the epoch."""
    w = F.window("created_at", size, slide) if slide else F.window("created_at", size)
    return rows.groupBy(w.alias("w"), key).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "n"
    )


def sliding_from_panes(panes: DataFrame, key: str, size: str, slide: str) -> DataFrame:
    """Counts per (sliding window, key) as sums of counts in shorter windows, the panes.

    ``size`` and ``slide`` must both be multiples of the panes' length, so that each
    pane lies in a window whole or not at all.
    """
    w = F.window("window_start", size, slide)
    return panes.groupBy(w.alias("w"), key).agg(F.sum("n").alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "n"
    )


def top_per_window(counts: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The ``k`` keys with the highest count per window (ties by key) and the
    number of distinct keys in the window. Windows are partitions here, each
    bounded by the keys seen in one window."""
    by_window = Window.partitionBy("window_start", "window_end")
    ranked = counts.select(
        "*",
        F.row_number().over(by_window.orderBy(F.col("n").desc(), F.col(key).asc())).alias("position"),
        F.count(F.lit(1)).over(by_window).alias("window_tags"),
    )
    return ranked.filter(F.col("position") <= k).select(
        "window_start", "window_end", F.col("position").cast("int"), key, "n", "window_tags"
    )


# -------------------------------------------------------------- execution ---

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def batch_writer(target: str):
    """A ``foreachBatch`` function writing batch ``b`` to ``target/batch=b``.

    A batch whose folder already holds a committed write (``_SUCCESS``) is
    skipped, and one that a failed write left half full is written anew, so
    replaying a batch after a restart cannot duplicate it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{target.rstrip('/')}/batch={batch_id:010d}"
        if path_exists(batch.sparkSession, f"{folder}/_SUCCESS"):
            return
        batch.write.mode("overwrite").parquet(folder)

    return write


def committed(spark: SparkSession, target: str, kind: str = "batch") -> list[int]:
    """The numbers of the folders ``kind=<number>`` in ``target`` whose write was committed."""
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return []
    folders = [s.getPath() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith(f"{kind}=")]
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(int(f.getName().split("=")[1]) for f in folders if fs.exists(done(f, "_SUCCESS")))


def latest_batch(spark: SparkSession, target: str, schema: str | None = None) -> DataFrame:
    """The newest committed batch folder written by :func:`batch_writer`."""
    folders = committed(spark, target)
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"no committed batch under {target}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{target.rstrip('/')}/batch={folders[-1]:010d}")


def all_batches(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Every committed batch folder, with its batch id."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", target)
        .parquet(f"{target.rstrip('/')}/batch=*")
    )


def run_available(query_builder) -> None:
    """Start a query with an available-now trigger and wait for it to finish."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_append(stream: DataFrame, sink_dir: str, checkpoint_dir: str, fmt: str = "parquet") -> None:
    """Append a stream's rows to a file sink (exactly once via the checkpoint)."""
    run_available(
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )


#: Keeps the state of a stream on local disks with a bounded cache; the default store holds every row in memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started inside keep their state on disk, except for settings that the session has made itself.

    A query that resumes from a checkpoint keeps the store that it began with."""
    chosen = {k: v for k, v in STATE_ON_DISK.items() if k not in spark.conf.getAll}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in chosen:
            spark.conf.unset(key)


def run_complete(stream: DataFrame, sink_dir: str, checkpoint_dir: str, transform=None) -> None:
    """Re-emit a stateful aggregate's complete table every trigger; each
    trigger's table lands in its own batch folder. No row of the table ever
    leaves the state, so that is kept on disk."""
    writer = batch_writer(sink_dir)
    if transform is not None:
        inner = writer

        def writer(batch, batch_id):
            inner(transform(batch), batch_id)

    with state_on_disk(stream.sparkSession):
        run_available(
            stream.writeStream.outputMode("complete")
            .foreachBatch(writer)
            .option("checkpointLocation", checkpoint_dir)
        )


# ------------------------------------------------------------------- jobs ---

def _dirs(spark, name, sink_dir, checkpoint_dir):
    base = work_dir(spark, name)
    return sink_dir or os.path.join(base, "sink"), checkpoint_dir or os.path.join(base, "checkpoint")


def stream_post_words(spark: SparkSession, source_dir: str, table_glob: str = "posts.parquet",
                      sink_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Split streamed posts into words keeping the event time; returns the sink."""
    sink, ckpt = _dirs(spark, "post-words", sink_dir, checkpoint_dir)
    run_append(post_words(post_stream(spark, source_dir, table_glob)), sink, ckpt)
    return spark.read.schema("post_id BIGINT, created_at TIMESTAMP, word STRING").parquet(sink)


def stream_word_count(spark: SparkSession, source_dir: str, table_glob: str = "posts.parquet",
                      sink_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Running count of every word, the complete table emitted each trigger."""
    sink, ckpt = _dirs(spark, "word-count", sink_dir, checkpoint_dir)
    words = post_words(post_stream(spark, source_dir, table_glob))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run_complete(counts, sink, ckpt)
    return latest_batch(spark, sink, "word STRING, n BIGINT")


def stream_windowed_word_count(spark: SparkSession, source_dir: str,
                               table_glob: str = "posts.parquet", sink_dir: str | None = None,
                               checkpoint_dir: str | None = None) -> DataFrame:
    """Word counts per 10-second tumbling event-time window; nothing is
    dropped for lateness, so every window stays in state."""
    sink, ckpt = _dirs(spark, "windowed-words", sink_dir, checkpoint_dir)
    words = post_words(post_stream(spark, source_dir, table_glob))
    run_complete(windowed_counts(words, "word", "10 seconds"), sink, ckpt)
    return latest_batch(
        spark, sink, "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, n BIGINT"
    )


def stream_late_window_counts(spark: SparkSession, source_dir: str, table_glob: str = "posts.parquet",
                              sink_dir: str | None = None, checkpoint_dir: str | None = None,
                              lateness: str = "10 seconds") -> DataFrame:
    """Windowed word counts in append mode with a lateness bound: a window is
    emitted once the watermark passes its end, and rows older than the
    watermark are dropped. State for closed windows is released."""
    sink, ckpt = _dirs(spark, "late-windows", sink_dir, checkpoint_dir)
    words = post_words(post_stream(spark, source_dir, table_glob)).withWatermark("created_at", lateness)
    run_append(windowed_counts(words, "word", "10 seconds"), sink, ckpt)
    return spark.read.schema(
        "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, n BIGINT"
    ).parquet(sink)


def stream_batch_counts(spark: SparkSession, source_dir: str, table_glob: str = "posts.parquet",
                        sink_dir: str | None = None, checkpoint_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Number of post rows in each micro-batch, written idempotently by batch id."""
    sink, ckpt = _dirs(spark, "batch-counts", sink_dir, checkpoint_dir)
    posts = post_stream(spark, source_dir, table_glob, max_files_per_trigger)
    inner = batch_writer(sink)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        inner(batch.agg(F.count(F.lit(1)).alias("n_rows")), batch_id)

    run_available(posts.writeStream.foreachBatch(count_batch).option("checkpointLocation", ckpt))
    out = all_batches(spark, sink, "n_rows BIGINT, batch BIGINT")
    return out.select(F.col("batch").cast("bigint").alias("batch_id"), "n_rows")


def stream_batch_hashtags(spark: SparkSession, source_dir: str, table_glob: str = "posts.parquet",
                          sink_dir: str | None = None, checkpoint_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Hashtag counts within each micro-batch; no state crosses batches."""
    sink, ckpt = _dirs(spark, "batch-tags", sink_dir, checkpoint_dir)
    posts = post_stream(spark, source_dir, table_glob, max_files_per_trigger)
    inner = batch_writer(sink)

    def tags_of_batch(batch: DataFrame, batch_id: int) -> None:
        inner(post_tags(batch).groupBy("tag").agg(F.count(F.lit(1)).alias("n")), batch_id)

    run_available(posts.writeStream.foreachBatch(tags_of_batch).option("checkpointLocation", ckpt))
    out = all_batches(spark, sink, "tag STRING, n BIGINT, batch BIGINT")
    return out.select(F.col("batch").cast("bigint").alias("batch_id"), "tag", "n")


def trending_hashtags(spark: SparkSession, source_dir: str, table_glob: str = "posts.parquet",
                      sink_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Top five tags of every 15-second window sliding by 10 seconds, with the
    number of distinct tags per window.

    The stream keeps counts of 5-second panes, so each post updates one of them
    and not every window that holds it; windows are summed up and ranked after
    each trigger."""
    sink, ckpt = _dirs(spark, "trending", sink_dir, checkpoint_dir)
    tags = post_tags(post_stream(spark, source_dir, table_glob))
    panes = windowed_counts(tags, "tag", "5 seconds")
    run_complete(panes, sink, ckpt, transform=lambda b: top_per_window(sliding_from_panes(b, "tag", "15 seconds", "10 seconds"), "tag", 5))
    return latest_batch(
        spark, sink,
        "window_start TIMESTAMP, window_end TIMESTAMP, position INT, tag STRING, n BIGINT, "
        "window_tags BIGINT",
    )


def running_tag_counts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                       table_glob: str = "*") -> DataFrame:
    """One run of a resumable running hashtag count: processes what arrived
    since the last run, from the checkpoint, and returns the current totals."""
    tags = post_tags(post_stream(spark, source_dir, table_glob))
    run_complete(tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n")), sink_dir, checkpoint_dir)
    return latest_batch(spark, sink_dir, "tag STRING, n BIGINT")


def stream_resume_tag_counts(spark: SparkSession, source_dir: str, table_glob: str = "posts.parquet",
                             sink_dir: str | None = None, checkpoint_dir: str | None = None,
                             runs: int = 2) -> DataFrame:
    """Running hashtag counts over ``runs`` consecutive starts from one
    checkpoint; later runs resume and add only rows not yet counted."""
    sink, ckpt = _dirs(spark, "resume-tags", sink_dir, checkpoint_dir)
    out = None
    for _ in range(runs):
        out = running_tag_counts(spark, source_dir, sink, ckpt, table_glob)
    return out


def stream_archive_posts(spark: SparkSession, source_dir: str, table_glob: str = "posts.parquet",
                         archive_dir: str | None = None, checkpoint_dir: str | None = None,
                         runs: int = 2) -> DataFrame:
    """Append every incoming post to an archive folder, batch by batch; a
    restarted query resumes from its checkpoint without rewriting a batch.
    Returns the archive read back."""
    sink, ckpt = _dirs(spark, "archive", archive_dir, checkpoint_dir)
    posts = post_stream(spark, source_dir, table_glob).select("post_id", "created_at", "text")
    for _ in range(runs):
        run_append(posts, sink, ckpt)
    return spark.read.schema("post_id BIGINT, created_at TIMESTAMP, text STRING").parquet(sink)


# Exact statements of the final results over the whole ``posts`` table (DuckDB).
_WORDS_SQL = r"""
WITH w AS (SELECT post_id, created_at, unnest(regexp_split_to_array(text, '[ \t\n\r]+')) AS word
           FROM posts WHERE text IS NOT NULL),
words AS (SELECT * FROM w WHERE word <> '')
"""
STREAM_POST_WORDS_SQL = _WORDS_SQL + "SELECT post_id, created_at, word FROM words"
STREAM_WORD_COUNT_SQL = _WORDS_SQL + "SELECT word, COUNT(*) AS n FROM words GROUP BY word"
STREAM_WINDOWED_WORD_COUNT_SQL = _WORDS_SQL + """
SELECT to_timestamp(floor(epoch(created_at) / 10) * 10) AS window_start,
       to_timestamp(floor(epoch(created_at) / 10) * 10 + 10) AS window_end, word, COUNT(*) AS n
FROM words GROUP BY 1, 2, word
"""
_TAG_WINDOWS_SQL = _WORDS_SQL + """,
tags AS (SELECT created_at, word AS tag, floor(epoch(created_at) / 10) * 10 AS s1 FROM words
         WHERE starts_with(word, '#')),
tw AS (SELECT s1 AS s, tag FROM tags
       UNION ALL SELECT s1 - 10, tag FROM tags WHERE epoch(created_at) - s1 < 5),
c AS (SELECT s, tag, COUNT(*) AS n FROM tw GROUP BY s, tag)
"""
TRENDING_HASHTAGS_SQL = _TAG_WINDOWS_SQL + """
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 15) AS window_end, position::INTEGER AS position,
       tag, n, window_tags
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY s ORDER BY n DESC, tag) AS position,
             COUNT(*) OVER (PARTITION BY s) AS window_tags FROM c)
WHERE position <= 5
"""
STREAM_RESUME_TAG_COUNTS_SQL = _WORDS_SQL + """
SELECT word AS tag, COUNT(*) AS n FROM words WHERE starts_with(word, '#') GROUP BY word
"""
STREAM_ARCHIVE_POSTS_SQL = "SELECT post_id, created_at, text FROM posts"
