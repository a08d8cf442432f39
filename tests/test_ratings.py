import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tablecraft.plans import ratings as rt
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (rt.ingest_ratings, rt.INGEST_RATINGS_SQL, False),
    (rt.ratings_overview, rt.RATINGS_OVERVIEW_SQL, False),
    (rt.movie_rating_summary, rt.MOVIE_RATING_SUMMARY_SQL, True),
    (rt.most_active_raters, rt.MOST_ACTIVE_RATERS_SQL, True),
    (rt.user_favourite_movies, rt.USER_FAVOURITE_MOVIES_SQL, False),
    (rt.movie_first_last_rating, rt.MOVIE_FIRST_LAST_RATING_SQL, False),
    (rt.rating_grade_bands, rt.RATING_GRADE_BANDS_SQL, False),
    (rt.title_release_years, rt.TITLE_RELEASE_YEARS_SQL, False),
    (rt.genre_rating_summary, rt.GENRE_RATING_SUMMARY_SQL, False),
    (rt.similar_movies, rt.SIMILAR_MOVIES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_rating_jobs_match_sql(spark, which, job, sql, ordered):
    base = os.path.join(data_root(), which)
    assert_same_rows(job(spark, base), base, sql, ordered=ordered)


def _exact_raters(base):
    con = duckdb.connect()
    p = os.path.join(base, "ratings.parquet")
    return dict(con.execute(
        f"SELECT movie_id, COUNT(DISTINCT user_id) FROM '{p}' GROUP BY movie_id").fetchall())


def test_approx_raters_within_tolerance(spark, sf001):
    exact = _exact_raters(sf001)
    got = {r.movie_id: r.approx_raters for r in rt.approx_raters_per_movie(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, e in exact.items():
        assert abs(got[m] - e) <= (2 if e < 20 else 0.15 * e), (m, got[m], e)


def test_split_is_disjoint_repeatable_and_near_share(spark, sf001):
    a = rt.ratings_train_test_split(spark, sf001)
    b = rt.ratings_train_test_split(spark, sf001).repartition(3)
    n = a.count()
    assert n == a.select(*rt.RATING_COLS).distinct().count()
    share = a.filter(F.col("fold") == "test").count() / n
    assert abs(share - 0.2) <= 0.01
    assert a.exceptAll(b).count() == 0


def test_sample_is_repeatable_and_sized(spark, sf001):
    s1 = rt.ratings_sample(spark, sf001)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        s2 = rt.ratings_sample(spark, sf001)
        assert s1.exceptAll(s2).count() == 0 and s2.exceptAll(s1).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    n = spark.read.parquet(os.path.join(sf001, "ratings.parquet")).count()
    k = s1.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.09)
    full = spark.read.parquet(os.path.join(sf001, "ratings.parquet"))
    assert s1.exceptAll(full).count() == 0


def test_recommender_beats_mean_baseline(spark, sf001):
    row = rt.recommender_workflow(spark, sf001).collect()[0]
    valid = rt.valid_ratings(spark, sf001).count()
    assert row.n_train + row.n_test == valid
    assert 0 < row.n_scored <= row.n_test
    assert row.rmse < row.baseline_rmse


def test_recommendations_shape(spark, odd_dir):
    recs = rt.movie_recommendations(spark, odd_dir)
    users = rt.valid_ratings(spark, odd_dir).select("user_id").distinct().count()
    m = rt.valid_ratings(spark, odd_dir).select("movie_id").distinct().count()
    assert recs.count() == users * min(6, m)
    assert recs.select("user_id", "movie_id").distinct().count() == recs.count()


def test_recommendations_for_chosen_users(spark, sf001):
    users = rt.most_active_raters(spark, sf001, k=2)
    got = rt.recommend_for_users(spark, sf001, users.union(spark.createDataFrame([(-5, 0)], users.schema))).collect()
    asked = {r["user_id"] for r in users.collect()}
    assert {r["user_id"] for r in got} == asked and len(got) == 12
    for user in asked:
        mine = sorted((r for r in got if r["user_id"] == user), key=lambda r: r["position"])
        assert [r["position"] for r in mine] == [1, 2, 3, 4, 5, 6]
        assert len({r["movie_id"] for r in mine}) == 6
        assert all(a["score"] >= b["score"] for a, b in zip(mine, mine[1:]))


def test_recommendations_for_ids_of_more_than_32_bits(spark):
    far = 2**60
    rows = [(far + u, -far - m, float(1 + (u * m) % 5)) for u in range(12) for m in range(8) if (u + m) % 3]
    model = rt.Recommender(spark.createDataFrame(rows, "user_id long, movie_id long, rating double"), rank=2, max_iter=2)
    found = model.best(3).collect()
    assert {r.user_id for r in found} == {r[0] for r in rows} and len(found) == 36
    assert {r.movie_id for r in found} <= {r[1] for r in rows}
    asked = spark.createDataFrame([(far + 3,), (5,)], "user_id long")
    assert sorted(r.position for r in model.best(3, asked).collect()) == [1, 2, 3]
    assert model.predicted(spark.createDataFrame([(far, -far - 1, 3.0), (1, 1, 3.0)], "user_id long, movie_id long, rating double")).count() == 1


def test_workflow_writes_the_best_movies_without_scoring_all(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.delattr("pyspark.ml.recommendation.ALSModel.recommendForAllUsers")
    rt.recommender_workflow(spark, sf001, out_dir=str(tmp_path / "best"))
    written = spark.read.parquet(str(tmp_path / "best"))
    assert written.count() == 6 * written.select("user_id").distinct().count() > 0
