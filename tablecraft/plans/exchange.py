"""Exports as text and their exact read-back: messages, priced orders and hourly files of posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import work_dir
from tablecraft.sources.files import read_delimited, read_text_table, read_whole_files, write_lines, write_text_table
from tablecraft.sources.tables import SCHEMAS, read_table

#: How a field writes characters that would end it or its line. The backslash
#: comes first when writing and last when reading.
MARKS = {"\\": r"\s", "\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}
NULL, EMPTY = r"\N", r"\E"


#: The same for fields that the two characters backslash and t separate, in lines that a reader for columns also takes.
COLUMN_MARKS = {"\\": r"\s", "\n": r"\n", "\r": r"\r", "\0": r"\0", "\1": r"\1"}


def field(text: Column, marks: dict[str, str] = MARKS) -> Column:
    """``text`` as one field of a delimited line; :func:`unfield` undoes it."""
    out = text
    for plain, mark in marks.items():
        out = F.replace(out, F.lit(plain), F.lit(mark))
    return F.when(text.isNull(), NULL).when(text == "", EMPTY).otherwise(out)


def unfield(value: Column, marks: dict[str, str] = MARKS) -> Column:
    out = value
    for plain, mark in reversed(marks.items()):
        out = F.replace(out, F.lit(mark), F.lit(plain))
    return F.when(value == EMPTY, "").when(value != NULL, out)


def messages_delimited_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write messages as tab-separated text, where quotes are plain characters,
    and read them back with the declared schema; the result equals the table."""
    target = out_dir or work_dir(spark, "messages-text")
    m = read_table(spark, base_dir, "messages")
    line = F.concat_ws("\t", F.coalesce(F.col("message_id").cast("string"), F.lit("")), field(F.col("raw_label")), field(F.col("body")))
    write_lines(m.select(line.alias("line")), "line", target)
    back = read_delimited(spark, target, SCHEMAS["messages"])
    return back.select("message_id", unfield(F.col("raw_label")).alias("raw_label"), unfield(F.col("body")).alias("body"))


MESSAGES_DELIMITED_ROUNDTRIP_SQL = "SELECT message_id, raw_label, body FROM messages"


def order_price_report(spark: SparkSession, base_dir: str, least: float = 500, out_dir: str | None = None) -> DataFrame:
    """Orders priced ``least`` or more, dearest first, by way of a text table with column names in its first line.

    Fields are separated by a backslash and a t; prices are compared as numbers,
    and one that is null or not a number gives no row.
    """
    target = out_dir or work_dir(spark, "orders-text")
    types = {"o_orderkey": "bigint", "o_custkey": "bigint", "o_orderpriority": "string", "o_totalprice": "double"}
    fields = [field(F.col(c).cast("string"), COLUMN_MARKS).alias(c) for c in types]
    write_text_table(read_table(spark, base_dir, "orders").select(*fields), target)
    back = read_text_table(spark, target).select(*[unfield(F.col(c), COLUMN_MARKS).cast(t).alias(c) for c, t in types.items()])
    price = F.col("o_totalprice")
    return back.where((price >= least) & ~F.isnan(price)).orderBy(price.desc(), "o_orderkey")


ORDER_PRICE_REPORT_SQL = """
SELECT o_orderkey, o_custkey, o_orderpriority, o_totalprice FROM orders
WHERE o_totalprice >= 500 AND NOT isnan(o_totalprice) ORDER BY o_totalprice DESC, o_orderkey
"""


def post_archive_manifest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive posts as one text file for each UTC hour, and list each file with its lines, bytes and SHA-256.

    A line is a post's id, a tab and its text, by ascending id; redelivered
    copies are written once. The posts of an hour are sorted in one task,
    because they share a file; the files are then read whole.
    """
    target = out_dir or work_dir(spark, "hourly-posts")
    text = F.col("text")
    for plain, mark in {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}.items():
        text = F.replace(text, F.lit(plain), F.lit(mark))
    posts = read_table(spark, base_dir, "posts").select("post_id", "created_at", "text").distinct()
    hour = F.floor(F.unix_micros("created_at") / 3_600_000_000).alias("hour")
    lines = posts.select(hour, "post_id", F.concat(F.col("post_id").cast("string"), F.lit("\t"), F.coalesce(text, F.lit(r"\N"))).alias("line"))
    ordered = lines.repartition("hour").sortWithinPartitions("hour", "post_id")
    ordered.select("hour", "line").write.option("maxRecordsPerFile", 0).partitionBy("hour").text(target)
    hours = F.regexp_extract("path", r"/hour=(-?\d+)/", 1).cast("long")
    return read_whole_files(spark, target).select(
        F.timestamp_seconds(hours * 3600).alias("hour_start"),
        (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit("")))).cast("long").alias("n_posts"),
        F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256"),
    )


POST_ARCHIVE_MANIFEST_SQL = r"""
WITH p AS (SELECT DISTINCT post_id, created_at, text FROM posts),
l AS (SELECT date_trunc('hour', created_at) AS hour_start, post_id,
             post_id || chr(9) || COALESCE(replace(replace(replace(replace(text, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') || chr(10) AS line FROM p),
f AS (SELECT hour_start, COUNT(*) AS n_posts, string_agg(line, '' ORDER BY post_id) AS content FROM l GROUP BY hour_start)
SELECT hour_start, n_posts, strlen(content)::BIGINT AS n_bytes, sha256(content) AS sha256 FROM f
"""
