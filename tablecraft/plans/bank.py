"""Ingestion of raw semicolon-separated marketing lines and a demographic report.

Lines arrive as text with quoted fields, repeated header lines, blank and
truncated lines, "NA" ages and decimal balances. Parsing is pure column
expressions; lines that cannot be parsed are routed to a quarantine table with
their line number instead of failing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import whole_number
from tablecraft.session import checkpointed, work_dir
from tablecraft.sources.tables import read_table

CLIENT_COLS = ["line_no", "age", "job", "marital", "education", "balance"]


def _field(fields: Column, i: int) -> Column:
    """Field ``i`` (1-based) with blanks trimmed and double quotes removed."""
    raw = F.get(fields, i - 1)
    return F.trim(F.regexp_replace(F.trim(raw), '"', ""))


def parse_bank_lines(lines: DataFrame) -> DataFrame:
    """Classify each (line_no, line) as header, client or malformed.

    Adds ``kind`` and the typed client columns; ``kind`` is 'header',
    'client' or 'malformed'.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = lines.select("line_no", "line", F.split(text, ";").alias("_f"), text.alias("_t"))
    age = whole_number(_field(F.col("_f"), 1), "int")
    balance = whole_number(_field(F.col("_f"), 6), "int").cast("bigint")
    typed = parts.select(
        "line_no",
        "line",
        _field(F.col("_f"), 1).alias("_first"),
        F.size("_f").alias("_n"),
        F.trim(F.col("_t")).alias("_tt"),
        age.alias("age"),
        _field(F.col("_f"), 2).alias("job"),
        _field(F.col("_f"), 3).alias("marital"),
        _field(F.col("_f"), 4).alias("education"),
        balance.alias("balance"),
    )
    kind = (
        F.when(F.col("_tt") == "", "malformed")
        .when(F.col("_first") == "age", "header")
        .when(F.col("_n") < 6, "malformed")
        .when(F.col("age").isNull() | F.col("balance").isNull(), "malformed")
        .otherwise("client")
    )
    return typed.withColumn("kind", kind).drop("_first", "_n", "_tt")


def ingest_bank_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse marketing lines into typed client records, quarantining bad lines.

    Headers are dropped. Malformed lines are written with their line number
    and text to ``quarantine``; client records to ``clients``. The parsed
    records are returned as read back from ``clients``.
    """
    target = out_dir or work_dir(spark, "bank-ingest")
    parsed = parse_bank_lines(read_table(spark, base_dir, "bank_lines"))
    parsed = parsed.filter(F.col("kind") != "header").transform(checkpointed)
    parsed.filter(F.col("kind") == "malformed").select("line_no", "line").write.mode(
        "errorifexists"
    ).parquet(os.path.join(target, "quarantine"))
    parsed.filter(F.col("kind") == "client").select(*CLIENT_COLS).write.mode(
        "errorifexists"
    ).parquet(os.path.join(target, "clients"))
    return spark.read.parquet(os.path.join(target, "clients"))


_PARSE_SQL = r"""
WITH s AS (
  SELECT line_no, string_split(regexp_replace(line, '\r$', ''), ';') AS f,
         trim(regexp_replace(line, '\r$', '')) AS t
  FROM bank_lines),
c AS (
  SELECT line_no, t, len(f) AS n,
    trim(replace(trim(f[1]), '"', '')) AS a, trim(replace(trim(f[2]), '"', '')) AS job,
    trim(replace(trim(f[3]), '"', '')) AS marital, trim(replace(trim(f[4]), '"', '')) AS education,
    trim(replace(trim(f[6]), '"', '')) AS b
  FROM s),
p AS (
  SELECT line_no, t, n, a, job, marital, education,
    CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS INTEGER) END AS age,
    CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS INTEGER)::BIGINT END AS balance
  FROM c),
clients AS (
  SELECT line_no, age, job, marital, education, balance FROM p
  WHERE t <> '' AND a <> 'age' AND n >= 6 AND age IS NOT NULL AND balance IS NOT NULL)
"""

INGEST_BANK_LINES_SQL = _PARSE_SQL + "SELECT * FROM clients"


def demographic_report(spark: SparkSession, base_dir: str, cutoff: int = 50) -> DataFrame:
    """Client head count and largest balance per age, for ages up to ``cutoff``."""
    parsed = parse_bank_lines(read_table(spark, base_dir, "bank_lines"))
    clients = parsed.filter((F.col("kind") == "client") & (F.col("age") <= cutoff))
    return (
        clients.groupBy("age")
        .agg(F.count(F.lit(1)).alias("n_clients"), F.max("balance").alias("max_balance"))
        .orderBy("age")
    )


DEMOGRAPHIC_REPORT_SQL = _PARSE_SQL + """
SELECT age, COUNT(*) AS n_clients, MAX(balance) AS max_balance FROM clients
WHERE age <= 50 GROUP BY age ORDER BY age
"""
