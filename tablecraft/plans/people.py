"""Export of the people table as CSV and its exact read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.session import work_dir
from tablecraft.sources.files import read_csv, write_csv
from tablecraft.sources.tables import SCHEMAS, read_table


def people_csv_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write people as a CSV folder with a header and read it back with the
    declared schema; the result equals the table."""
    target = out_dir or work_dir(spark, "people-csv")
    write_csv(read_table(spark, base_dir, "people"), target)
    return read_csv(spark, target, SCHEMAS["people"])


PEOPLE_CSV_ROUNDTRIP_SQL = "SELECT person_id, name, occupation, joined_at FROM people"
