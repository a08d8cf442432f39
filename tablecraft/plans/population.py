"""State population and tax-rate analyses: grouping, joins of every kind,
subtotals, pivots, ranking windows, moments and observed totals.

``populations`` holds (state, year, population) rows and ``tax_rates`` one rate
per state. State names are compared exactly as stored: a name with a trailing
blank or in upper case is a different state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from tablecraft.operators import relational as rel
from tablecraft.session import work_dir
from tablecraft.sources.tables import read_table

YEARS = list(range(2010, 2017))


def _pop(spark, base_dir):
    return read_table(spark, base_dir, "populations")


def _tax(spark, base_dir):
    return read_table(spark, base_dir, "tax_rates")


def top_states_by_population(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` states with the largest population summed over all years."""
    pop = _pop(spark, base_dir)
    return rel.top_groups(pop, "state", F.sum("population"), k, "total_population")


TOP_STATES_BY_POPULATION_SQL = """
SELECT state, SUM(population)::BIGINT AS total_population
FROM populations GROUP BY state
ORDER BY total_population DESC NULLS LAST, state ASC LIMIT 5
"""


def population_with_tax_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every population row with its state's tax rate (left outer join)."""
    pop, tax = _pop(spark, base_dir), _tax(spark, base_dir)
    return pop.join(tax, "state", "left").select("state", "year", "population", "tax_rate")


POPULATION_WITH_TAX_RATE_SQL = """
SELECT p.state, p.year, p.population, t.tax_rate
FROM populations p LEFT JOIN tax_rates t ON p.state = t.state
"""


def tax_rate_with_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tax rate with each population row of its state (right outer join)."""
    pop, tax = _pop(spark, base_dir), _tax(spark, base_dir)
    joined = pop.alias("p").join(tax.alias("t"), F.col("p.state") == F.col("t.state"), "right")
    return joined.select(
        F.col("t.state").alias("state"), "t.tax_rate", "p.year", "p.population"
    )


TAX_RATE_WITH_POPULATION_SQL = """
SELECT t.state, t.tax_rate, p.year, p.population
FROM populations p RIGHT JOIN tax_rates t ON p.state = t.state
"""


def population_tax_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join on state, keeping both sides' state columns."""
    pop, tax = _pop(spark, base_dir), _tax(spark, base_dir)
    joined = pop.alias("p").join(tax.alias("t"), F.col("p.state") == F.col("t.state"), "full")
    return joined.select(
        F.col("p.state").alias("pop_state"),
        "p.year",
        "p.population",
        F.col("t.state").alias("tax_state"),
        "t.tax_rate",
    )


POPULATION_TAX_FULL_JOIN_SQL = """
SELECT p.state AS pop_state, p.year, p.population, t.state AS tax_state, t.tax_rate
FROM populations p FULL OUTER JOIN tax_rates t ON p.state = t.state
"""


def states_without_tax_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population rows whose state has no tax-rate row (left anti join)."""
    pop, tax = _pop(spark, base_dir), _tax(spark, base_dir)
    return pop.join(tax.select("state"), "state", "left_anti")


STATES_WITHOUT_TAX_RATE_SQL = """
SELECT p.state, p.year, p.population FROM populations p
WHERE NOT EXISTS (SELECT 1 FROM tax_rates t WHERE t.state = p.state)
"""


def taxed_states_with_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax-rate rows whose state has population rows, each once (left semi join)."""
    pop, tax = _pop(spark, base_dir), _tax(spark, base_dir)
    return tax.join(pop.select("state"), "state", "left_semi")


TAXED_STATES_WITH_POPULATION_SQL = """
SELECT t.state, t.tax_rate FROM tax_rates t
WHERE EXISTS (SELECT 1 FROM populations p WHERE p.state = t.state)
"""


def tax_rate_year_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tax rate paired with every year present in the population data."""
    pop, tax = _pop(spark, base_dir), _tax(spark, base_dir)
    years = pop.select("year").distinct()
    return tax.crossJoin(years).select("state", "tax_rate", "year")


TAX_RATE_YEAR_GRID_SQL = """
SELECT t.state, t.tax_rate, y.year
FROM tax_rates t CROSS JOIN (SELECT DISTINCT year FROM populations) y
"""


def state_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state in either table: its (year, population) records and its rates."""
    pop, tax = _pop(spark, base_dir), _tax(spark, base_dir)
    rec = F.struct(F.col("year"), F.col("population"))
    return rel.cogroup(
        pop, tax, "state", rec, F.col("tax_rate"), rec, "population_records", "tax_rates"
    )


STATE_COGROUP_SQL = """
WITH keys AS (SELECT state FROM populations UNION SELECT state FROM tax_rates)
SELECT k.state,
  COALESCE((SELECT list({'year': p.year, 'population': p.population}
                        ORDER BY p.year, p.population NULLS FIRST)
            FROM populations p WHERE p.state = k.state), []) AS population_records,
  COALESCE((SELECT list(t.tax_rate) FROM tax_rates t WHERE t.state = k.state), [])
    AS tax_rates
FROM keys k
"""


def population_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, sum, extremes and moments of population, and its covariance with year.

    Spark's ``skewness`` and ``kurtosis`` are the population forms
    m3 / m2^1.5 and m4 / m2^2 - 3.
    """
    pop = _pop(spark, base_dir)
    p = F.col("population")
    return pop.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(p).alias("n_values"),
        F.sum(p).alias("total"),
        F.min(p).alias("min_value"),
        F.max(p).alias("max_value"),
        F.avg(p).alias("mean"),
        F.var_pop(p).alias("var_pop"),
        F.stddev_samp(p).alias("stddev_samp"),
        F.stddev_pop(p).alias("stddev_pop"),
        F.skewness(p).alias("skewness"),
        F.kurtosis(p).alias("kurtosis"),
        F.covar_pop(F.when(p.isNotNull(), F.col("year")), p).alias("covar_pop"),
    )


POPULATION_MOMENTS_SQL = """
WITH s AS (
  SELECT COUNT(*) AS n_rows, COUNT(population) AS n_values, SUM(population)::BIGINT AS total,
         MIN(population) AS min_value, MAX(population) AS max_value,
         AVG(population::DOUBLE) AS mean,
         VAR_POP(population::DOUBLE) AS var_pop, STDDEV_SAMP(population::DOUBLE) AS stddev_samp,
         STDDEV_POP(population::DOUBLE) AS stddev_pop,
         COVAR_POP(CASE WHEN population IS NOT NULL THEN year END, population::DOUBLE) AS covar_pop
  FROM populations),
m AS (
  SELECT AVG(POWER(population - s.mean, 2)) AS m2, AVG(POWER(population - s.mean, 3)) AS m3,
         AVG(POWER(population - s.mean, 4)) AS m4
  FROM populations, s WHERE population IS NOT NULL)
SELECT n_rows, n_values, total, min_value, max_value, mean, var_pop, stddev_samp, stddev_pop,
       CASE WHEN m2 > 0 THEN m3 / POWER(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / POWER(m2, 2) - 3 END AS kurtosis,
       covar_pop
FROM s, m
"""


def _totals(mode: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        pop = _pop(spark, base_dir)
        out = rel.subtotals(
            pop,
            ["state", "year"],
            [F.sum("population").alias("total_population"), F.count(F.lit(1)).alias("n_rows")],
            mode=mode,
        )
        return out

    return job


def population_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per (state, year), per state and overall; ``level`` 0, 1 and 3."""
    return _totals("rollup")(spark, base_dir)


def population_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals for every subset of (state, year); ``level`` 0 to 3."""
    return _totals("cube")(spark, base_dir)


_TOTALS_SELECT = """
SELECT state, year, (GROUPING(state) * 2 + GROUPING(year))::INTEGER AS level,
       SUM(population)::BIGINT AS total_population, COUNT(*) AS n_rows
FROM populations
"""
POPULATION_ROLLUP_SQL = _TOTALS_SELECT + "GROUP BY ROLLUP (state, year)"
POPULATION_CUBE_SQL = _TOTALS_SELECT + "GROUP BY CUBE (state, year)"


def population_year_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per state, one summed column per year 2010-2016."""
    pop = _pop(spark, base_dir)
    return rel.pivot_sums(pop, "state", "year", YEARS, "population", prefix="y")


POPULATION_YEAR_PIVOT_SQL = (
    "SELECT state, "
    + ", ".join(f"SUM(population) FILTER (WHERE year = {y})::BIGINT AS y{y}" for y in YEARS)
    + " FROM populations GROUP BY state"
)


def population_rank_within_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank, halves and running maximum of each state's yearly populations."""
    pop = _pop(spark, base_dir).filter(F.col("population").isNotNull())
    out = rel.rank_within(pop, "state", "population", tie_breaker=["year"], tiles=2)
    return out.select("state", "year", "population", "rank", "half", "running_max")


POPULATION_RANK_WITHIN_STATE_SQL = """
SELECT state, year, population,
  RANK() OVER (PARTITION BY state ORDER BY population DESC)::INTEGER AS rank,
  NTILE(2) OVER (PARTITION BY state ORDER BY population DESC, year ASC)::INTEGER AS half,
  MAX(population) OVER (PARTITION BY state ORDER BY population DESC, year ASC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max
FROM populations WHERE population IS NOT NULL
"""


def population_observed_totals(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the populations and observe its totals in the same pass.

    The totals are gathered with ``DataFrame.observe``: Spark merges each
    task's metrics once, from the successful attempt, so a retried task does
    not count rows twice. The write runs in a child session because an
    observation registers a listener that model fitting in the same session
    cannot serialise.
    """
    child = spark.newSession()
    target = out_dir or work_dir(spark, "population-copy")
    obs = Observation("population_totals")
    pop = _pop(child, base_dir)
    observed = pop.observe(
        obs,
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("year").cast("bigint").alias("year_sum"),
        F.sum("population").cast("bigint").alias("population_sum"),
    )
    observed.write.mode("errorifexists").parquet(target)
    m = obs.get
    return spark.createDataFrame(
        [(m["n_rows"], m["year_sum"], m["population_sum"])],
        "n_rows BIGINT, year_sum BIGINT, population_sum BIGINT",
    )


POPULATION_OBSERVED_TOTALS_SQL = """
SELECT COUNT(*) AS n_rows, SUM(year)::BIGINT AS year_sum, SUM(population)::BIGINT AS population_sum
FROM populations
"""


def ingest_populations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean populations: one name for each state and one value for each year.

    Names lose outer white space and are upper-cased. Rows without a population
    (``null_population``) and those of a state and year with several different
    ones (``conflict``) go as stored to ``quarantine``; the rest goes to
    ``clean``, which is returned as read back.
    """
    target = out_dir or work_dir(spark, "populations-ingest")
    raw = _pop(spark, base_dir).withColumn("name", F.upper(F.btrim("state", F.lit(" \t\n\r"))))
    values = raw.where("population IS NOT NULL").groupBy("name", "year").agg(F.min("population").alias("low"), F.max("population").alias("high"))
    torn = values.where("low <> high").select(F.col("name").alias("_name"), F.col("year").alias("_year"))
    same = F.col("name").eqNullSafe(F.col("_name")) & F.col("year").eqNullSafe(F.col("_year"))
    conflicts = raw.where("population IS NOT NULL").join(torn, same, "left_semi").withColumn("reason", F.lit("conflict"))
    missing = raw.where("population IS NULL").withColumn("reason", F.lit("null_population"))
    missing.union(conflicts).drop("name").write.mode("errorifexists").parquet(f"{target}/quarantine")
    clean = values.where("low = high").select(F.col("name").alias("state"), "year", F.col("low").alias("population"))
    clean.write.mode("errorifexists").parquet(f"{target}/clean")
    return spark.read.schema(clean.schema).parquet(f"{target}/clean")


INGEST_POPULATIONS_SQL = r"""
SELECT UPPER(TRIM(state, E' \t\n\r')) AS state, year, MIN(population) AS population
FROM populations WHERE population IS NOT NULL GROUP BY 1, 2 HAVING COUNT(DISTINCT population) = 1
"""
