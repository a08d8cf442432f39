"""Movie-rating analyses: ingestion with quarantine, overviews, per-movie
summaries, repeatable splits and samples, and a factorisation recommender.

Ratings are (user_id, movie_id, rating, rated_at) events. A valid rating is
0.5 to 5.0 in half steps; anything else (null, 0, 5.5, 45, ...) is invalid.
One movie may hold a large share of all rows, so every per-movie result is an
aggregate with a partial (map-side) phase before its shuffle.
"""

from __future__ import annotations

import os

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import grade, valid_star_rating
from tablecraft.operators import relational as rel
from tablecraft.operators.factors import best_items
from tablecraft.operators.similarity import similar_items
from tablecraft.session import checkpointed, work_dir
from tablecraft.sources.tables import SCHEMAS, read_table

RATING_COLS = ["user_id", "movie_id", "rating", "rated_at"]
SPLIT_SEED = 20240101
SAMPLE_SEED = 7

_VALID_SQL = "rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = FLOOR(rating * 2)"


def _ratings(spark, base_dir):
    return read_table(spark, base_dir, "ratings")


def valid_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rating rows, exact repeats collapsed to one."""
    r = _ratings(spark, base_dir)
    return r.filter(valid_star_rating(F.col("rating"))).distinct()


def ingest_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw ratings, quarantine invalid rows and write the clean table.

    The raw rows are read with the declared schema. Invalid rows go to a
    ``quarantine`` folder with a reason (``null_rating`` or ``out_of_range``);
    valid rows are de-duplicated and written to ``clean``. The clean table is
    returned as read back from storage.
    """
    target = out_dir or work_dir(spark, "ratings-ingest")
    raw = spark.read.schema(SCHEMAS["ratings"]).parquet(os.path.join(base_dir, "ratings.parquet"))
    ok = valid_star_rating(F.col("rating"))
    reason = F.when(F.col("rating").isNull(), "null_rating").otherwise("out_of_range")
    quarantine = raw.filter(~ok).distinct().withColumn("reason", reason)
    quarantine.write.mode("errorifexists").parquet(os.path.join(target, "quarantine"))
    clean = raw.filter(ok).distinct()
    clean.write.mode("errorifexists").parquet(os.path.join(target, "clean"))
    return spark.read.schema(SCHEMAS["ratings"]).parquet(os.path.join(target, "clean"))


INGEST_RATINGS_SQL = f"SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE {_VALID_SQL}"


def ratings_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rating rows, distinct raters and distinct rated movies."""
    r = _ratings(spark, base_dir)
    return r.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
    )


RATINGS_OVERVIEW_SQL = """
SELECT COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_users, COUNT(DISTINCT movie_id) AS n_movies
FROM ratings
"""


def movie_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie: title, highest and lowest valid rating, distinct raters.

    Ratings are aggregated per movie before the join to ``movies``, so the
    join sees one row per movie however skewed the ratings are.
    """
    r = _ratings(spark, base_dir).filter(valid_star_rating(F.col("rating")))
    per_movie = r.groupBy("movie_id").agg(
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
        F.count_distinct("user_id").alias("raters"),
    )
    movies = read_table(spark, base_dir, "movies").select("movie_id", "title")
    return (
        per_movie.join(movies, "movie_id")
        .select("movie_id", "title", "max_rating", "min_rating", "raters")
        .orderBy(F.col("raters").desc(), F.col("movie_id").asc())
    )


MOVIE_RATING_SUMMARY_SQL = f"""
SELECT r.movie_id, m.title, MAX(r.rating) AS max_rating, MIN(r.rating) AS min_rating,
       COUNT(DISTINCT r.user_id) AS raters
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE {_VALID_SQL}
GROUP BY r.movie_id, m.title
ORDER BY raters DESC, r.movie_id ASC
"""


def most_active_raters(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most rating rows, ties by smaller id."""
    r = _ratings(spark, base_dir)
    out = rel.top_groups(r, "user_id", F.count(F.lit(1)), k, "n_ratings")
    return out


MOST_ACTIVE_RATERS_SQL = """
SELECT user_id, COUNT(*) AS n_ratings FROM ratings GROUP BY user_id
ORDER BY n_ratings DESC, user_id ASC LIMIT 10
"""


def user_favourite_movies(
    spark: SparkSession, base_dir: str, user_id: int | None = None
) -> DataFrame:
    """Movies one user rated above 4 (and at most 5), with their titles.

    Without ``user_id`` the most active rater is used; that user is found as
    a one-row DataFrame and joined, so nothing passes through the driver.
    """
    r = _ratings(spark, base_dir)
    if user_id is None:
        who = most_active_raters(spark, base_dir, k=1).select("user_id")
    else:
        who = spark.createDataFrame([(int(user_id),)], "user_id BIGINT")
    liked = (
        r.filter((F.col("rating") > 4) & (F.col("rating") <= 5))
        .join(F.broadcast(who), "user_id")
        .distinct()
    )
    movies = read_table(spark, base_dir, "movies").select("movie_id", "title")
    return liked.join(movies, "movie_id").select(*RATING_COLS, "title")


USER_FAVOURITE_MOVIES_SQL = """
WITH u AS (SELECT user_id FROM ratings GROUP BY user_id ORDER BY COUNT(*) DESC, user_id LIMIT 1),
liked AS (SELECT DISTINCT r.user_id, r.movie_id, r.rating, r.rated_at FROM ratings r
          JOIN u ON r.user_id = u.user_id WHERE r.rating > 4 AND r.rating <= 5)
SELECT l.user_id, l.movie_id, l.rating, l.rated_at, m.title
FROM liked l JOIN movies m ON l.movie_id = m.movie_id
"""


def movie_first_last_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's earliest and latest valid rating, with their times."""
    r = _ratings(spark, base_dir).filter(valid_star_rating(F.col("rating")))
    out = rel.first_last_by(r, "movie_id", "rated_at", "rating")
    return out.select(
        "movie_id",
        "first_rating",
        F.col("first_rated_at").alias("first_at"),
        "last_rating",
        F.col("last_rated_at").alias("last_at"),
    )


MOVIE_FIRST_LAST_RATING_SQL = f"""
WITH v AS (SELECT * FROM ratings WHERE {_VALID_SQL})
SELECT movie_id,
       arg_min(rating, (rated_at, rating)) AS first_rating, MIN(rated_at) AS first_at,
       arg_max(rating, (rated_at, rating)) AS last_rating, MAX(rated_at) AS last_at
FROM v GROUP BY movie_id
"""


def approx_raters_per_movie(spark: SparkSession, base_dir: str, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie.

    The sketch is built per partition and merged, so a movie with a third of
    all rows costs one small sketch per task rather than a distinct set.
    """
    r = _ratings(spark, base_dir)
    return r.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_raters")
    )


def ratings_train_test_split(
    spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED, test_fraction: float = 0.2
) -> DataFrame:
    """Valid distinct ratings, each labelled 'train' or 'test' by a seeded row hash."""
    return rel.hash_split(valid_ratings(spark, base_dir), RATING_COLS, seed, test_fraction)


def ratings_sample(
    spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Repeatable Bernoulli sample of rating rows, independent of partitioning."""
    r = _ratings(spark, base_dir)
    return rel.bernoulli_sample(r, fraction, seed).select(*RATING_COLS)


def rating_grade_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rating as a 0-100 score and a letter grade."""
    r = _ratings(spark, base_dir)
    score = (F.col("rating") * 20).alias("score")
    return r.select("user_id", "movie_id", "rated_at", score).withColumn("grade", grade(F.col("score")))


RATING_GRADE_BANDS_SQL = """
SELECT user_id, movie_id, rated_at, rating * 20 AS score,
  CASE WHEN rating IS NULL THEN NULL WHEN rating * 20 >= 90 THEN 'A' WHEN rating * 20 >= 80 THEN 'B'
       WHEN rating * 20 >= 60 THEN 'C' ELSE 'D' END AS grade
FROM ratings
"""


class Recommender:
    """A rank-20 factorisation of ``train(user_id, movie_id, rating)``.

    The solver takes ids of 32 bits only, so users and movies are numbered
    first; every result has their own ids again.
    """

    def __init__(self, train: DataFrame, rank: int = 20, max_iter: int = 15, reg: float = 0.1, seed: int = 42):
        numbered = lambda c, n: rel.with_row_index(train.select(c).where(F.col(c).isNotNull()).distinct(), [c], n).select(c, F.col(n).cast("int")).transform(checkpointed)
        self.users, self.movies = numbered("user_id", "user"), numbered("movie_id", "movie")
        solver = ALS(
            rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="movie", ratingCol="rating",
            coldStartStrategy="drop", seed=seed, checkpointInterval=5,
        )
        self.model = solver.fit(self._known(train).select("user", "movie", "rating"))

    def _known(self, ratings: DataFrame) -> DataFrame:
        return ratings.join(self.users, "user_id").join(self.movies, "movie_id")

    def predicted(self, ratings: DataFrame) -> DataFrame:
        """``ratings`` whose user and movie are known, with a ``prediction``."""
        return self.model.transform(self._known(ratings)).drop("user", "movie")

    def best(self, n: int, users: DataFrame | None = None) -> DataFrame:
        """The top ``n`` movies of every user, or of each ``user_id`` in ``users``."""
        factors = self.model.userFactors
        if users is not None:
            asked = self.users.join(users.select("user_id").distinct(), "user_id").select(F.col("user").alias("id"))
            factors = factors.join(asked, "id")
        rows = best_items(factors, self.model.itemFactors, n).withColumnRenamed("item", "movie")
        return rows.join(self.users, "user").join(self.movies, "movie").select(
            "user_id", (F.col("place") + 1).cast("int").alias("position"), "movie_id", F.col("score").cast("double").alias("score")
        )


def movie_recommendations(spark: SparkSession, base_dir: str, n: int = 6) -> DataFrame:
    """Top ``n`` movies per user from a rank-20 factorisation of all valid ratings.

    Rated movies are not excluded. Movies that cannot reach a user's top ``n``
    are not scored.
    """
    train = _ratings(spark, base_dir).filter(valid_star_rating(F.col("rating")))
    return Recommender(train.select("user_id", "movie_id", "rating")).best(n)


def recommendations_for(spark: SparkSession, base_dir: str, users: DataFrame, n: int = 6) -> DataFrame:
    """Top ``n`` movies for each ``user_id`` of ``users`` that has valid ratings."""
    train = _ratings(spark, base_dir).filter(valid_star_rating(F.col("rating")))
    return Recommender(train.select("user_id", "movie_id", "rating")).best(n, users)


def active_rater_recommendations(spark: SparkSession, base_dir: str, raters: int = 10, n: int = 6) -> DataFrame:
    """Top ``n`` movies for the ``raters`` users with the most valid ratings."""
    valid = _ratings(spark, base_dir).filter(valid_star_rating(F.col("rating")) & F.col("user_id").isNotNull())
    users = valid.groupBy("user_id").count().orderBy(F.col("count").desc(), "user_id").limit(raters)
    return recommendations_for(spark, base_dir, users, n)


def recommender_workflow(
    spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED, out_dir: str | None = None
) -> DataFrame:
    """Split, train, score held-out rows and write six recommendations per user.

    ``rmse`` covers test rows whose user and movie both occur in training
    (``n_scored``); ``baseline_rmse`` predicts the training mean for them.
    """
    split = ratings_train_test_split(spark, base_dir, seed=seed).transform(checkpointed)
    train = split.filter(F.col("fold") == "train").select("user_id", "movie_id", "rating")
    test = split.filter(F.col("fold") == "test").select("user_id", "movie_id", "rating")
    model = Recommender(train, seed=seed % 100000)
    target = out_dir or work_dir(spark, "recommendations")
    model.best(6).write.mode("errorifexists").parquet(target)

    scored = model.predicted(test)
    mean = train.agg(F.avg("rating").alias("mu"))
    err = scored.crossJoin(F.broadcast(mean)).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("mu") - F.col("rating")) ** 2)).alias("baseline_rmse"),
    )
    counts = split.agg(
        F.count_if(F.col("fold") == "train").alias("n_train"),
        F.count_if(F.col("fold") == "test").alias("n_test"),
    )
    return counts.crossJoin(err).select(
        "n_train", "n_test", "n_scored", "rmse", "baseline_rmse"
    )


def title_release_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release year parsed from movie titles ending in "(yyyy)", trailing blanks
    allowed; titles without a year keep a null year and ``has_year`` false."""
    movies = read_table(spark, base_dir, "movies")
    year = F.regexp_extract(F.col("title"), r"\((\d{4})\)\s*$", 1)
    return movies.select(
        "movie_id",
        "title",
        F.when(year != "", year.cast("int")).alias("release_year"),
        (year != "").alias("has_year"),
    )


TITLE_RELEASE_YEARS_SQL = r"""
SELECT movie_id, title,
       CASE WHEN regexp_extract(title, '\((\d{4})\)\s*$', 1) <> ''
            THEN regexp_extract(title, '\((\d{4})\)\s*$', 1)::INTEGER END AS release_year,
       regexp_extract(title, '\((\d{4})\)\s*$', 1) <> '' AS has_year
FROM movies
"""


def genre_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre: number of valid ratings, their mean and distinct raters.

    Genres are the '|'-separated parts of ``movies.genres`` (trimmed, empty
    parts, '(no genres listed)' and null dropped). Ratings are first reduced
    to one row per (movie, user), so the genre join multiplies aggregates, not
    raw events, however many ratings the hottest movie has.
    """
    r = _ratings(spark, base_dir).filter(valid_star_rating(F.col("rating")))
    per_pair = r.groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    movies = read_table(spark, base_dir, "movies")
    genres = movies.select(
        "movie_id", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre")
    ).select("movie_id", F.trim("genre").alias("genre"))
    genres = genres.filter((F.col("genre") != "") & (F.col("genre") != "(no genres listed)")).distinct()
    j = per_pair.join(genres, "movie_id")
    return j.groupBy("genre").agg(
        F.sum("_n").alias("n_ratings"),
        (F.sum("_s") / F.sum("_n")).alias("mean_rating"),
        F.count_distinct("user_id").alias("raters"),
    )


GENRE_RATING_SUMMARY_SQL = f"""
WITH g AS (SELECT DISTINCT movie_id, trim(x) AS genre
           FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS x FROM movies WHERE genres IS NOT NULL)
           WHERE trim(x) <> '' AND trim(x) <> '(no genres listed)'),
v AS (SELECT * FROM ratings WHERE {_VALID_SQL})
SELECT g.genre, COUNT(*) AS n_ratings, AVG(v.rating) AS mean_rating, COUNT(DISTINCT v.user_id) AS raters
FROM v JOIN g ON v.movie_id = g.movie_id GROUP BY g.genre
"""


def recommend_for_users(spark: SparkSession, base_dir: str, users: DataFrame | None = None, n: int = 6) -> DataFrame:
    """Top ``n`` movies, with titles, for each ``user_id`` of ``users``; by
    default the ten users with the most ratings. Nobody else is scored."""
    users = most_active_raters(spark, base_dir) if users is None else users
    titles = read_table(spark, base_dir, "movies").groupBy("movie_id").agg(F.min("title").alias("title"))
    found = recommendations_for(spark, base_dir, users, n)
    return found.join(titles, "movie_id", "left").select("user_id", "position", "movie_id", "title", "score")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest valid rating of each movie; of equally late ones the highest."""
    latest = F.max(F.struct("rated_at", "rating")).alias("latest")
    valid = ratings.where(valid_star_rating(F.col("rating")))
    return valid.groupBy("user_id", "movie_id").agg(latest).select("user_id", "movie_id", "latest.rating", "latest.rated_at")


def similar_movies(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` movies most alike to each movie in who rated them and how, by
    the cosine of their users' current ratings."""
    cells = current_ratings(_ratings(spark, base_dir)).select(F.col("user_id").alias("user"), F.col("movie_id").alias("item"), F.col("rating").alias("value"))
    return similar_items(cells, n).select(F.col("item").alias("movie_id"), "position", F.col("similar").alias("similar_movie_id"), "similarity")


CURRENT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE {_VALID_SQL}
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
"""
SIMILAR_MOVIES_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL}),
l AS (SELECT movie_id, SQRT(SUM(rating * rating)) AS length FROM c GROUP BY movie_id),
p AS (SELECT x.movie_id, y.movie_id AS similar_movie_id, SUM(x.rating * y.rating) AS product
      FROM c x JOIN c y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY ALL),
s AS (SELECT p.movie_id, similar_movie_id, ROUND(product / (a.length * b.length), 9) AS similarity
      FROM p JOIN l a ON a.movie_id = p.movie_id JOIN l b ON b.movie_id = similar_movie_id)
SELECT movie_id, (ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id))::INTEGER AS position,
       similar_movie_id, similarity
FROM s QUALIFY position <= 10
"""
