"""Flight delay reports and categorical encodings of the carrier.

One destination hub receives a large share of all flights and carriers are
skewed, so every per-key report is an aggregate with a map-side partial phase.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.operators import metrics
from tablecraft.operators import relational as rel
from tablecraft.sources.tables import read_table


def _flights(spark, base_dir):
    return read_table(spark, base_dir, "flights")


def daily_delay_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean departure and arrival delay per flight date."""
    f = _flights(spark, base_dir)
    return f.groupBy("flight_date").agg(
        F.avg("dep_delay").alias("avg_dep_delay"), F.avg("arr_delay").alias("avg_arr_delay")
    )


DAILY_DELAY_MEANS_SQL = """
SELECT flight_date, AVG(dep_delay) AS avg_dep_delay, AVG(arr_delay) AS avg_arr_delay
FROM flights GROUP BY flight_date
"""


def destination_delay_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per destination: flights, and mean, largest and smallest arrival delay."""
    f = _flights(spark, base_dir)
    return f.groupBy("dest").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("arr_delay").alias("avg_delay"),
        F.max("arr_delay").alias("max_delay"),
        F.min("arr_delay").alias("min_delay"),
    )


DESTINATION_DELAY_STATS_SQL = """
SELECT dest, COUNT(*) AS n_flights, AVG(arr_delay) AS avg_delay, MAX(arr_delay) AS max_delay,
       MIN(arr_delay) AS min_delay
FROM flights GROUP BY dest
"""


def worst_delays_to_hub(
    spark: SparkSession, base_dir: str, hub: str | None = None, k: int = 20, min_delay: int = 120
) -> DataFrame:
    """The ``k`` longest arrival delays of at least ``min_delay`` minutes into ``hub``.

    Without ``hub`` the busiest destination is used, found as a one-row
    DataFrame and broadcast into the filter join.
    """
    f = _flights(spark, base_dir)
    late = f.filter(F.col("arr_delay") >= min_delay)
    if hub is None:
        busiest = rel.top_groups(f, "dest", F.count(F.lit(1)), 1, "n").select("dest")
        late = late.join(F.broadcast(busiest), "dest")
    else:
        late = late.filter(F.col("dest") == hub)
    return (
        late.select("flight_id", "origin", "dest", "arr_delay")
        .orderBy(F.col("arr_delay").desc(), F.col("flight_id").asc())
        .limit(k)
    )


WORST_DELAYS_TO_HUB_SQL = """
WITH hub AS (SELECT dest FROM flights GROUP BY dest ORDER BY COUNT(*) DESC, dest LIMIT 1)
SELECT f.flight_id, f.origin, f.dest, f.arr_delay FROM flights f JOIN hub ON f.dest = hub.dest
WHERE f.arr_delay >= 120 ORDER BY f.arr_delay DESC, f.flight_id ASC LIMIT 20
"""


def carrier_flight_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights per carrier, most frequent first."""
    return rel.value_counts(_flights(spark, base_dir), "carrier", "n_flights")


CARRIER_FLIGHT_COUNTS_SQL = """
SELECT carrier, COUNT(*) AS n_flights FROM flights GROUP BY carrier
ORDER BY n_flights DESC, carrier ASC
"""


def _carrier_indexer(f: DataFrame):
    # frequencyDesc ranks by count; Spark breaks count ties alphabetically.
    return StringIndexer(
        inputCol="carrier", outputCol="carrier_idx", stringOrderType="frequencyDesc"
    ).fit(f)


def carrier_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each carrier code with its 0-based frequency rank as a double.

    The indexer's fit aggregates counts per carrier on the executors; only
    the label list, one entry per category, reaches the driver.
    """
    f = _flights(spark, base_dir).select("carrier")
    model = _carrier_indexer(f)
    labels = list(model.labels)
    return spark.createDataFrame(
        [(c, float(i)) for i, c in enumerate(labels)], "carrier STRING, carrier_index DOUBLE"
    )


CARRIER_INDEX_SQL = """
SELECT carrier, (ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, carrier ASC) - 1)::DOUBLE AS carrier_index
FROM flights GROUP BY carrier
"""


def carrier_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each flight's carrier as an indicator vector with the last category dropped."""
    f = _flights(spark, base_dir).select("flight_id", "carrier")
    indexed = _carrier_indexer(f).transform(f)
    enc = OneHotEncoder(inputCols=["carrier_idx"], outputCols=["carrier_vec"], dropLast=True)
    encoded = enc.fit(indexed).transform(indexed)
    return encoded.select(
        "flight_id", "carrier", vector_to_array("carrier_vec").alias("carrier_vector")
    )


CARRIER_ONE_HOT_SQL = """
WITH idx AS (
  SELECT carrier, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, carrier ASC) - 1 AS i,
         COUNT(*) OVER () AS k
  FROM flights GROUP BY carrier)
SELECT f.flight_id, f.carrier,
       list_transform(range(idx.k - 1), lambda j: CASE WHEN j = idx.i THEN 1.0 ELSE 0.0 END::DOUBLE)
         AS carrier_vector
FROM flights f JOIN idx ON f.carrier = idx.carrier
"""


def delay_regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of predicting arrival delay by departure delay."""
    f = _flights(spark, base_dir).filter(
        F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull()
    )
    pairs = f.select(
        F.col("dep_delay").cast("double").alias("prediction"),
        F.col("arr_delay").cast("double").alias("label"),
    )
    return metrics.regression_metrics(pairs, "label", "prediction")


DELAY_REGRESSION_METRICS_SQL = """
WITH d AS (SELECT dep_delay::DOUBLE AS p, arr_delay::DOUBLE AS y FROM flights
           WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL),
m AS (SELECT AVG(y) AS my FROM d)
SELECT COUNT(*) AS n, AVG((p - y) * (p - y)) AS mse, SQRT(AVG((p - y) * (p - y))) AS rmse,
       AVG(ABS(p - y)) AS mae,
       1 - SUM((y - p) * (y - p)) / SUM((y - my) * (y - my)) AS r2,
       AVG((p - my) * (p - my)) AS explained_variance
FROM d, m
"""


def carrier_delay_ranking(spark: SparkSession, base_dir: str, min_flights: int = 50) -> DataFrame:
    """Carriers with at least ``min_flights`` rows, ranked by mean arrival
    delay (worst first, ties by carrier), with their flight counts and the
    share of flights arriving 15 or more minutes late."""
    f = _flights(spark, base_dir)
    per = f.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("arr_delay").alias("avg_arr_delay"),
        F.try_divide(F.count_if(F.col("arr_delay") >= 15), F.count("arr_delay")).alias("late_share"),
    ).filter(F.col("n_flights") >= min_flights)
    # One row per carrier: the ranking window runs over the categories only.
    order = Window.orderBy(F.col("avg_arr_delay").desc_nulls_last(), F.col("carrier").asc())
    return per.select(
        F.row_number().over(order).cast("int").alias("position"),
        "carrier", "n_flights", "avg_arr_delay", "late_share",
    )


CARRIER_DELAY_RANKING_SQL = """
WITH per AS (SELECT carrier, COUNT(*) AS n_flights, AVG(arr_delay) AS avg_arr_delay,
                    (COUNT(*) FILTER (WHERE arr_delay >= 15))::DOUBLE / NULLIF(COUNT(arr_delay), 0) AS late_share
             FROM flights GROUP BY carrier HAVING COUNT(*) >= 50)
SELECT (ROW_NUMBER() OVER (ORDER BY avg_arr_delay DESC NULLS LAST, carrier))::INTEGER AS position,
       carrier, n_flights, avg_arr_delay, late_share
FROM per
"""


def route_delay_report(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per (origin, dest) route, excluding rows whose origin equals dest:
    flights, mean arrival delay and an approximate 90th-percentile arrival
    delay.

    The percentile comes from a mergeable quantile sketch (relative rank error
    about 1 / ``accuracy``), so a hub route holding a large share of flights
    never has to gather its delays in one task.
    """
    f = _flights(spark, base_dir).filter(F.col("origin") != F.col("dest"))
    return f.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("arr_delay").alias("avg_arr_delay"),
        F.percentile_approx("arr_delay", 0.9, accuracy).alias("p90_arr_delay"),
    )
