"""Typed loading of the raw tables the jobs receive.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Schemas are declared rather than inferred, so a job fails fast when a column
changes type, and so that Spark can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Declared schemas of the raw tables, as Spark DDL.
SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "people": "person_id BIGINT, name STRING, occupation STRING, joined_at TIMESTAMP",
    "friendships": "src BIGINT, dst BIGINT, weight BIGINT",
    "posts": (
        "post_id BIGINT, created_at TIMESTAMP, received_at TIMESTAMP, user_id BIGINT, "
        "lang STRING, text STRING"
    ),
    "messages": "message_id BIGINT, raw_label STRING, body STRING",
    "flights": (
        "flight_id BIGINT, flight_date DATE, carrier STRING, flight INT, origin STRING, "
        "dest STRING, dep_delay BIGINT, arr_delay BIGINT, distance INT"
    ),
    "bank_lines": "line_no BIGINT, line STRING",
    "biopsies": (
        "sample_id BIGINT, clump_thickness INT, cell_size INT, cell_shape INT, adhesion INT, "
        "epithelial_size INT, bare_nuclei STRING, chromatin INT, nucleoli INT, mitoses INT, "
        "diagnosis_class INT"
    ),
    "credit_applications": (
        "application_id BIGINT, creditability INT, account_balance INT, duration_months INT, "
        "credit_history INT, purpose INT, amount INT, savings INT, employment INT, "
        "installment_pct INT, sex_marital INT, guarantors INT, residence_years INT, assets INT, "
        "age INT, concurrent_credits INT, housing INT, existing_credits INT, occupation INT, "
        "dependents INT, telephone INT, foreign_worker INT"
    ),
    "populations": "state STRING, year INT, population BIGINT",
    "tax_rates": "state STRING, tax_rate DOUBLE",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
