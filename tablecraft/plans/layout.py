"""Layout and SQL-surface jobs: each movie's share of
the ratings, a carrier lookup, the top-states report written in SQL, and a
grade function registered for SQL use."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import GRADE_BANDS, GRADE_OTHERWISE
from tablecraft.operators import relational as rel
from tablecraft.sources.tables import read_table


def rating_partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's number and share of all ratings, which shows the movies that
    would fill a partition of their own. Ratings without a movie are one group."""
    r = read_table(spark, base_dir, "ratings")
    total = r.agg(F.count(F.lit(1)).alias("_total"))
    counts = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return counts.crossJoin(F.broadcast(total)).select("movie_id", "n_ratings", (F.col("n_ratings") / F.col("_total")).alias("share"))


def top_states_by_population_sql(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The top-states report written as SQL over a named view."""
    pop = read_table(spark, base_dir, "populations")
    return spark.sql(
        "SELECT state, SUM(population) AS total_population FROM {pop} GROUP BY state "
        "ORDER BY total_population DESC NULLS LAST, state ASC LIMIT {k}",
        pop=pop,
        k=k,
    )


TOP_STATES_BY_POPULATION_SQL_SQL = """
SELECT state, SUM(population)::BIGINT AS total_population FROM populations GROUP BY state
ORDER BY total_population DESC NULLS LAST, state ASC LIMIT 5
"""


def _grade_series(score: pd.Series) -> pd.Series:
    out = pd.Series([GRADE_OTHERWISE] * len(score), index=score.index, dtype=object)
    for name, low in reversed(GRADE_BANDS):
        out[score >= low] = name
    out[score.isna()] = None
    return out


def register_grade_udf(spark: SparkSession, name: str = "grade_band") -> None:
    """Register the grade bands as a vectorised (Arrow) SQL function."""
    spark.udf.register(name, F.pandas_udf(_grade_series, "string"))


def rating_grade_bands_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating grades computed by a registered vectorised function called from SQL."""
    register_grade_udf(spark)
    r = read_table(spark, base_dir, "ratings")
    return spark.sql(
        "SELECT user_id, movie_id, rated_at, rating * 20 AS score, grade_band(rating * 20) AS grade "
        "FROM {r}",
        r=r,
    )


RATING_GRADE_BANDS_SQL_SQL = """
SELECT user_id, movie_id, rated_at, rating * 20 AS score,
  CASE WHEN rating IS NULL THEN NULL WHEN rating * 20 >= 90 THEN 'A' WHEN rating * 20 >= 80 THEN 'B'
       WHEN rating * 20 >= 60 THEN 'C' ELSE 'D' END AS grade
FROM ratings
"""


def flights_with_carrier_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each flight enriched with its carrier's frequency rank from a lookup
    table (one row per carrier, broadcast after a size check)."""
    f = read_table(spark, base_dir, "flights")
    counts = rel.value_counts(f, "carrier", "n_flights")
    # One row per carrier: the numbering window runs over the categories only.
    order = Window.orderBy(F.col("n_flights").desc(), F.col("carrier").asc())
    ranks = counts.select("carrier", F.row_number().over(order).alias("carrier_rank"))
    return rel.lookup(f.select("flight_id", "carrier", "dest"), ranks, "carrier", missing="error")


FLIGHTS_WITH_CARRIER_RANK_SQL = """
WITH r AS (SELECT carrier, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, carrier) AS carrier_rank
           FROM flights GROUP BY carrier)
SELECT f.carrier, f.flight_id, f.dest, r.carrier_rank FROM flights f JOIN r USING (carrier)
"""
