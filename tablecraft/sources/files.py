"""File-format round trips: CSV with a header, and plain text lines.

Writers and readers share one set of options, so anything written reads back
unchanged: quotes are doubled, blanks are kept, embedded newlines are quoted,
null and empty strings stay distinct, and timestamps keep microseconds and
their UTC offset.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: CSV options shared by writing and reading.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with one header line per file."""
    w = df.write.mode("errorifexists")
    for k, v in CSV_OPTIONS.items():
        w = w.option(k, v)
    w.option("emptyValue", '""').csv(path)


# Marker for a quoted empty field while parsing; it contains NUL characters,
# which text data does not, and is turned back into "" after the read.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema.

    An unquoted empty field is null; a quoted empty field is the empty string.
    """
    r = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        r = r.option(k, v)
    df = r.option("emptyValue", _EMPTY_MARK).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Save one text line per row from a string column."""
    df.select(column).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: (path, text) with the whole content."""
    df = spark.read.text(path, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "\t",
                   quote: str | None = None) -> DataFrame:
    """Headerless delimited text with a declared schema. Quoting is off by
    default so free text with stray quotes stays intact."""
    r = spark.read.schema(schema).option("sep", sep).option("header", "false")
    r = r.option("quote", quote if quote is not None else "\u0000")
    return r.csv(path)


def read_text_table(spark: SparkSession, path: str, delimiter: str = "\\t") -> DataFrame:
    """A text table whose first line names the columns; every line equal to
    that header is dropped and the rest are split on ``delimiter`` (a literal
    string, by default the two characters backslash and 't').

    The header is read as the column name of a one-column CSV view (the CSV
    reader knows the first line of a file); only that name reaches the driver.
    """
    first = spark.read.option("header", "true").option("sep", "\u0001").csv(path).columns[0]
    names = first.split(delimiter)
    lines = spark.read.text(path).filter(F.col("value") != first)
    parts = F.split(F.col("value"), re.escape(delimiter), -1)
    return lines.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def write_text_table(df: DataFrame, path: str, delimiter: str = "\\t") -> None:
    """Save string columns as lines of text under a first line with their names.

    Every file starts with that line, so :func:`read_text_table` finds it first
    in whatever order files are listed. Values must not hold ``delimiter``, line
    breaks, or the characters 0 and 1, which the line writer uses itself.
    """
    line = F.concat_ws(delimiter, *df.columns).alias(delimiter.join(df.columns))
    plain = {"header": True, "sep": "\1", "quote": "", "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.select(line).write.mode("errorifexists").options(**plain).csv(path)


def write_sequence_file(df: DataFrame, key_col: str, value_col: str, path: str) -> None:
    """Write string (key, value) pairs as a Hadoop SequenceFile.

    SequenceFiles are an RDD-only format in PySpark, so this is the one place
    rows cross into Python: each pair is converted to Hadoop ``Text``.
    """
    pairs = df.select(F.col(key_col).cast("string"), F.col(value_col).cast("string")).rdd.map(tuple)
    pairs.saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, key_col: str = "key",
                       value_col: str = "value") -> DataFrame:
    """Read a SequenceFile of ``Text`` pairs back as a two-column DataFrame."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, f"{key_col} STRING, {value_col} STRING")


def number_range(spark: SparkSession, n: int, num_partitions: int | None = None) -> DataFrame:
    """A distributed table of the numbers 0 .. n - 1 (column ``id``)."""
    return spark.range(0, n, 1, num_partitions)
