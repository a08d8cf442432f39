import pytest
from pyspark.sql import functions as F

from tablecraft.plans import population as pop
from tests.oracle import assert_same_rows

CASES = [
    (pop.top_states_by_population, pop.TOP_STATES_BY_POPULATION_SQL),
    (pop.population_with_tax_rate, pop.POPULATION_WITH_TAX_RATE_SQL),
    (pop.tax_rate_with_population, pop.TAX_RATE_WITH_POPULATION_SQL),
    (pop.population_tax_full_join, pop.POPULATION_TAX_FULL_JOIN_SQL),
    (pop.states_without_tax_rate, pop.STATES_WITHOUT_TAX_RATE_SQL),
    (pop.taxed_states_with_population, pop.TAXED_STATES_WITH_POPULATION_SQL),
    (pop.tax_rate_year_grid, pop.TAX_RATE_YEAR_GRID_SQL),
    (pop.state_cogroup, pop.STATE_COGROUP_SQL),
    (pop.population_moments, pop.POPULATION_MOMENTS_SQL),
    (pop.population_rollup, pop.POPULATION_ROLLUP_SQL),
    (pop.population_cube, pop.POPULATION_CUBE_SQL),
    (pop.population_year_pivot, pop.POPULATION_YEAR_PIVOT_SQL),
    (pop.population_rank_within_state, pop.POPULATION_RANK_WITHIN_STATE_SQL),
    (pop.population_observed_totals, pop.POPULATION_OBSERVED_TOTALS_SQL),
    (pop.ingest_populations, pop.INGEST_POPULATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_population_jobs_match_sql(spark, which, job, sql):
    import os
    from tests.conftest import data_root

    base = os.path.join(data_root(), which)
    assert_same_rows(job(spark, base), base, sql)


def test_top_states_order_is_by_total_then_name(spark, sf001):
    rows = pop.top_states_by_population(spark, sf001).collect()
    keys = [(-(r.total_population or -1), r.state) for r in rows]
    assert keys == sorted(keys) and len(rows) == 5


def test_rollup_levels_tell_null_keys_from_subtotals(spark):
    # Made-up rows: a null state must stay distinct from the subtotal rows.
    df = spark.createDataFrame(
        [("a", 2010, 1), (None, 2010, 2), ("a", 2011, None)], "state string, year int, population bigint"
    )
    from tablecraft.operators.relational import subtotals

    out = subtotals(df, ["state", "year"], [F.sum("population").alias("t")]).collect()
    levels = sorted((r.level, r.state or "", r.year or 0) for r in out)
    assert (0, "", 2010) in levels and (1, "", 0) in levels and (3, "", 0) in levels


def test_rank_within_matches_windows_on_a_hot_key(spark):
    from pyspark.sql import Window

    from tablecraft.operators.relational import rank_within

    # Made-up rows: one key holds most rows, with tied measures and repeats.
    rows = [("hot", 2000 + i % 7, (i * 37) % 11) for i in range(300)]
    rows += [("cold", 2010, 5), ("cold", 2011, 5), ("solo", 2012, 1)]
    df = spark.createDataFrame(rows, "state string, year int, population bigint")
    got = rank_within(df, "state", "population", ["year"], num_partitions=5)
    w = Window.partitionBy("state").orderBy(F.col("population").desc())
    wt = Window.partitionBy("state").orderBy(F.col("population").desc(), F.col("year"))
    exp = df.select(
        "*",
        F.rank().over(w).alias("rank"),
        F.ntile(2).over(wt).alias("half"),
        F.max("population").over(wt.rowsBetween(Window.unboundedPreceding, 0)).alias("running_max"),
    )
    assert sorted(got.collect()) == sorted(exp.collect())
    for t in (3, 4):
        a = rank_within(df, "state", "population", ["year"], tiles=t, num_partitions=4)
        b = df.select("*", F.ntile(t).over(wt).alias(f"tile{t}"))
        assert sorted((r.state, r.year, r.population, r[f"tile{t}"]) for r in a.collect()) == sorted(
            (r.state, r.year, r.population, r[f"tile{t}"]) for r in b.collect()
        )
