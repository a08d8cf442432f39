"""Social-network analyses over ``people`` (vertices) and ``friendships``
(directed, weighted edges): the vertex table, labelled edges, degrees, two-hop
reach, triangles, components, landmark hops, bounded cheapest paths and
PageRank.

Edges may repeat, loop, or point at ids with no ``people`` row; one celebrity
receives a large share of all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.operators import graph
from tablecraft.operators import relational as rel
from tablecraft.session import work_dir
from tablecraft.sources.tables import read_table


def _people(spark, base_dir):
    return read_table(spark, base_dir, "people")


def _edges(spark, base_dir):
    return read_table(spark, base_dir, "friendships")


def social_graph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person and every edge endpoint, with name and occupation."""
    people = _people(spark, base_dir)
    ids = graph.vertex_ids(_edges(spark, base_dir), people.select("person_id"), "person_id")
    return ids.join(people.select("person_id", "name", "occupation"), "person_id", "left")


SOCIAL_GRAPH_VERTICES_SQL = """
WITH ids AS (SELECT person_id AS id FROM people UNION SELECT src FROM friendships
             UNION SELECT dst FROM friendships)
SELECT ids.id AS person_id, p.name, p.occupation FROM ids LEFT JOIN people p ON p.person_id = ids.id
"""


def labelled_friendships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every edge with both endpoints' names (null for unknown ids)."""
    names = _people(spark, base_dir).select("person_id", "name")
    e = _edges(spark, base_dir)
    src = names.select(F.col("person_id").alias("src"), F.col("name").alias("src_name"))
    dst = names.select(F.col("person_id").alias("dst"), F.col("name").alias("dst_name"))
    return e.join(src, "src", "left").join(dst, "dst", "left").select(
        "src", "src_name", "dst", "dst_name", "weight"
    )


LABELLED_FRIENDSHIPS_SQL = """
SELECT f.src, a.name AS src_name, f.dst, b.name AS dst_name, f.weight FROM friendships f
LEFT JOIN people a ON a.person_id = f.src LEFT JOIN people b ON b.person_id = f.dst
"""


def follower_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-degree of every vertex receiving an edge (repeats and loops count)."""
    e = _edges(spark, base_dir)
    return e.groupBy(F.col("dst").alias("person_id")).agg(F.count(F.lit(1)).alias("in_degree"))


FOLLOWER_COUNTS_SQL = "SELECT dst AS person_id, COUNT(*) AS in_degree FROM friendships GROUP BY dst"


def friend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-degree of every vertex sending an edge."""
    e = _edges(spark, base_dir)
    return e.groupBy(F.col("src").alias("person_id")).agg(F.count(F.lit(1)).alias("n_friends"))


FRIEND_COUNTS_SQL = "SELECT src AS person_id, COUNT(*) AS n_friends FROM friendships GROUP BY src"


def two_hop_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered pairs joined by a directed path of one or two edges."""
    return graph.within_two_hops(_edges(spark, base_dir))


TWO_HOP_REACH_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM friendships WHERE src <> dst),
p AS (SELECT src, dst, 1 AS hops FROM e
      UNION ALL SELECT a.src, b.dst, 2 FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst)
SELECT src, dst, MIN(hops)::INTEGER AS hops FROM p GROUP BY src, dst
"""


def _vertices(spark, base_dir):
    return social_graph_vertices(spark, base_dir).select("person_id")


def triangle_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles through each vertex, ignoring direction, loops and repeats."""
    return graph.triangle_counts(_vertices(spark, base_dir), _edges(spark, base_dir), "person_id")


TRIANGLE_COUNTS_SQL = """
WITH ids AS (SELECT person_id AS id FROM people UNION SELECT src FROM friendships
             UNION SELECT dst FROM friendships),
e AS (SELECT DISTINCT LEAST(src, dst) AS a, GREATEST(src, dst) AS b FROM friendships WHERE src <> dst),
t AS (SELECT x.a AS u, x.b AS v, y.b AS w FROM e x JOIN e y ON x.a = y.a AND x.b < y.b
      JOIN e z ON z.a = x.b AND z.b = y.b),
c AS (SELECT u AS id FROM t UNION ALL SELECT v FROM t UNION ALL SELECT w FROM t)
SELECT ids.id AS person_id, (SELECT COUNT(*) FROM c WHERE c.id = ids.id) AS triangles FROM ids
"""


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weakly connected component of every vertex, labelled by its smallest id."""
    return graph.connected_components(_vertices(spark, base_dir), _edges(spark, base_dir), "person_id")


CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE ids AS (SELECT person_id AS id FROM people UNION SELECT src FROM friendships
                       UNION SELECT dst FROM friendships),
e AS (SELECT src AS a, dst AS b FROM friendships UNION SELECT dst, src FROM friendships),
r(id, c) AS (SELECT id, id FROM ids UNION SELECT r.id, e.b FROM r JOIN e ON r.c = e.a)
SELECT id AS person_id, MIN(c) AS component FROM r GROUP BY id
"""


def _top_dsts(e: DataFrame, k: int) -> DataFrame:
    return rel.top_groups(e, "dst", F.count(F.lit(1)), k, "n").select(F.col("dst").alias("landmark"))


def landmark_hops(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Fewest directed hops from every vertex to each of the ``k`` most
    followed vertices (ties to the smaller id)."""
    e = _edges(spark, base_dir)
    out = graph.hops_to_targets(e, _top_dsts(e, k), "person_id")
    return out.select("person_id", F.col("target").alias("landmark"), "hops")


LANDMARK_HOPS_SQL = """
WITH RECURSIVE l AS (SELECT dst AS landmark FROM friendships GROUP BY dst
                     ORDER BY COUNT(*) DESC, dst LIMIT 3),
e AS (SELECT DISTINCT src, dst FROM friendships WHERE src <> dst),
r(v, landmark, hops) AS (SELECT landmark, landmark, 0 FROM l
  UNION SELECT e.src, r.landmark, r.hops + 1 FROM r JOIN e ON e.dst = r.v WHERE r.hops < 60)
SELECT v AS person_id, landmark, MIN(hops)::INTEGER AS hops FROM r GROUP BY v, landmark
"""


def weighted_path_costs(spark: SparkSession, base_dir: str, max_edges: int = 5) -> DataFrame:
    """Cheapest total weight from the most active source over paths of at most
    ``max_edges`` edges; +inf when unreachable."""
    e = _edges(spark, base_dir)
    source = rel.top_groups(e, "src", F.count(F.lit(1)), 1, "n").select("src")
    vertices = graph.vertex_ids(e, id_col="person_id")
    return graph.bounded_shortest_paths(vertices, e, source, max_edges, "person_id")


WEIGHTED_PATH_COSTS_SQL = """
WITH RECURSIVE s AS (SELECT src FROM friendships GROUP BY src ORDER BY COUNT(*) DESC, src LIMIT 1),
w AS (SELECT src, dst, MIN(weight)::DOUBLE AS w FROM friendships GROUP BY src, dst),
ids AS (SELECT src AS id FROM friendships UNION SELECT dst FROM friendships),
r(v, cost, k) AS (SELECT src, 0.0::DOUBLE, 0 FROM s
  UNION SELECT w.dst, r.cost + w.w, r.k + 1 FROM r JOIN w ON w.src = r.v WHERE r.k < 5),
b AS (SELECT v, MIN(cost) AS cost FROM r GROUP BY v)
SELECT ids.id AS person_id, COALESCE(b.cost, 'inf'::DOUBLE) AS cost FROM ids LEFT JOIN b ON b.v = ids.id
"""


def pagerank_top_people(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """PageRank to tolerance 1e-4 with reset 0.15; the ``k`` highest-ranked
    people with their names."""
    e = _edges(spark, base_dir)
    vertices = graph.vertex_ids(e, id_col="person_id")
    ranks = graph.pagerank(vertices, e, id_col="person_id")
    top = ranks.orderBy(F.col("rank").desc(), F.col("person_id").asc()).limit(k)
    names = _people(spark, base_dir).select("person_id", "name")
    # ``top`` has k rows; the window that numbers them runs over those alone.
    pos = F.row_number().over(Window.orderBy(F.col("rank").desc(), F.col("person_id").asc()))
    return (
        top.join(names, "person_id", "left")
        .select(pos.cast("int").alias("position"), "person_id", "name", "rank")
    )


def friend_pair_check(spark: SparkSession, base_dir: str, pairs: DataFrame | None = None) -> DataFrame:
    """Whether the second person of each pair is a friend of the first, or a friend's friend.

    ``pairs(person_id, other_id)`` defaults to every friendship turned round,
    which asks whether it is returned. A pair looks through the friends of the
    one or the followers of the other, whichever are fewer, so a celebrity's
    followers are never listed for each pair it is in.
    """
    e = graph.simple_directed(_edges(spark, base_dir))
    if pairs is None:
        pairs = e.select(F.col("dst").alias("person_id"), F.col("src").alias("other_id"))
    pair = ["person_id", "other_id"]
    direct = e.select(F.col("src").alias("person_id"), F.col("dst").alias("other_id"), F.lit(True).alias("is_friend"))
    asked = pairs.select(*pair).distinct().join(direct, pair, "left").fillna(False, "is_friend")
    friends = e.groupBy(F.col("src").alias("person_id")).agg(F.count(F.lit(1)).alias("friends"))
    followers = e.groupBy(F.col("dst").alias("other_id")).agg(F.count(F.lit(1)).alias("followers"))
    unsure = asked.where("NOT is_friend").join(friends, "person_id").join(followers, "other_id")
    # Each row is the edge that would complete a path of two.
    onward = unsure.where("friends <= followers").join(e, F.col("person_id") == F.col("src")).select(*pair, F.col("dst").alias("src"), F.col("other_id").alias("dst"))
    back = unsure.where("friends > followers").join(e, F.col("other_id") == F.col("dst")).select(*pair, F.col("person_id").alias("src"), F.col("src").alias("dst"))
    near = onward.union(back).join(e, ["src", "dst"], "left_semi").select(*pair).distinct().withColumn("near", F.lit(True))
    return asked.join(near, pair, "left").select(*pair, "is_friend", (F.col("is_friend") | F.coalesce("near", F.lit(False))).alias("within_two_steps"))


FRIEND_PAIR_CHECK_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM friendships WHERE src <> dst),
two AS (SELECT DISTINCT a.src, b.dst FROM e a JOIN e b ON a.dst = b.src)
SELECT q.dst AS person_id, q.src AS other_id, e.src IS NOT NULL AS is_friend,
       e.src IS NOT NULL OR two.src IS NOT NULL AS within_two_steps
FROM e q LEFT JOIN e ON e.src = q.dst AND e.dst = q.src
LEFT JOIN two ON two.src = q.dst AND two.dst = q.src
"""


def friendship_tie_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every edge with its weight as a share of all weight its source gives out;
    null where that is 0."""
    e = _edges(spark, base_dir)
    total = e.groupBy("src").agg(F.sum("weight").alias("total"))
    return e.join(total, "src").select("src", "dst", F.try_divide("weight", "total").cast("double").alias("share"))


FRIENDSHIP_TIE_SHARES_SQL = """
SELECT src, dst, weight::DOUBLE / NULLIF(SUM(weight) OVER (PARTITION BY src), 0) AS share FROM friendships
"""


def colleague_circles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Circles of people linked by friendships within their occupation.

    The filtered graph is written to ``out_dir`` as ``people`` and
    ``friendships``; the circles are found in it as read back. A person without
    such a friend is a circle of one.
    """
    target = out_dir or work_dir(spark, "colleagues")
    people = _people(spark, base_dir).where("person_id IS NOT NULL AND occupation IS NOT NULL").distinct()
    jobs = people.select("person_id", "occupation")
    ends = [jobs.select(F.col("person_id").alias(end), F.col("occupation").alias(f"{end}_job")) for end in ("src", "dst")]
    ties = _edges(spark, base_dir).join(ends[0], "src").join(ends[1], "dst").where("src_job = dst_job").select("src", "dst", "weight")
    people.write.mode("errorifexists").parquet(f"{target}/people")
    ties.write.mode("errorifexists").parquet(f"{target}/friendships")
    kept = spark.read.schema(people.schema).parquet(f"{target}/people").select("person_id", "occupation").distinct()
    ties = spark.read.schema(ties.schema).parquet(f"{target}/friendships")
    circles = graph.connected_components(kept.select("person_id"), ties, "person_id")
    named = kept.join(circles, "person_id").withColumnRenamed("component", "circle_id")
    sizes = named.groupBy("circle_id").agg(F.count(F.lit(1)).alias("circle_size"))
    return named.join(sizes, "circle_id").select("person_id", "occupation", "circle_id", "circle_size")


COLLEAGUE_CIRCLES_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT person_id AS id, occupation FROM people WHERE occupation IS NOT NULL),
f AS (SELECT a.id AS a, b.id AS b FROM friendships JOIN p a ON a.id = src JOIN p b ON b.id = dst
      WHERE a.occupation = b.occupation),
e AS (SELECT a, b FROM f UNION SELECT b, a FROM f),
r(id, c) AS (SELECT id, id FROM p UNION SELECT r.id, e.b FROM r JOIN e ON r.c = e.a),
m AS (SELECT id, MIN(c) AS circle_id FROM r GROUP BY id)
SELECT p.id AS person_id, p.occupation, circle_id, COUNT(*) OVER (PARTITION BY circle_id) AS circle_size
FROM p JOIN m ON m.id = p.id
"""


def _follows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who follows whom, each once and nobody themselves."""
    return _edges(spark, base_dir).where("src <> dst").select("src", "dst").distinct()


def follower_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everybody's followers: how many, how many share the occupation or joined before, and who joined first."""
    people = read_table(spark, base_dir, "people").select("person_id", "occupation", "joined_at")
    same = F.col("src_occupation") == F.col("dst_occupation")
    joined = F.struct(F.col("src_joined_at").alias("at"), F.col("src").alias("id"))
    return graph.aggregate_messages(
        _follows(spark, base_dir), people, "person_id",
        n_followers=F.count(F.lit(1)), n_same_occupation=F.count_if(same), n_joined_before=F.count_if(F.col("src_joined_at") < F.col("dst_joined_at")),
        first=F.min(F.when(F.col("src_joined_at").isNotNull(), joined)),
    ).select("person_id", "n_followers", "n_same_occupation", "n_joined_before", F.col("first.id").alias("first_follower_id"))


FOLLOWER_PROFILE_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM friendships WHERE src <> dst)
SELECT e.dst AS person_id, COUNT(*) AS n_followers, COUNT(*) FILTER (a.occupation = b.occupation) AS n_same_occupation,
       COUNT(*) FILTER (a.joined_at < b.joined_at) AS n_joined_before,
       FIRST(a.person_id ORDER BY a.joined_at NULLS LAST, a.person_id) AS first_follower_id
FROM e LEFT JOIN people a ON a.person_id = e.src LEFT JOIN people b ON b.person_id = e.dst GROUP BY e.dst
"""


def friend_suggestions(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` people whom most of those followed by a person follow, and the person doesn't yet."""
    best = graph.common_links(_follows(spark, base_dir), n).withColumnRenamed("dst", "suggested_id")
    names = read_table(spark, base_dir, "people").select(F.col("person_id").alias("suggested_id"), F.col("name").alias("suggested_name"))
    return best.join(names, "suggested_id", "left").select(F.col("src").alias("person_id"), "position", "suggested_id", "suggested_name", "n_common")


FRIEND_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM friendships WHERE src <> dst),
c AS (SELECT a.src, b.dst, COUNT(*) AS n_common FROM e a JOIN e b ON b.src = a.dst WHERE a.src <> b.dst GROUP BY ALL),
r AS (SELECT *, (ROW_NUMBER() OVER (PARTITION BY src ORDER BY n_common DESC, dst))::INTEGER AS position
      FROM c ANTI JOIN e USING (src, dst))
SELECT src AS person_id, position, dst AS suggested_id, name AS suggested_name, n_common
FROM r LEFT JOIN people ON person_id = dst WHERE position <= 10
"""


def home_feed(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The newest ``n`` posts of the people whom a person follows.

    No feed holds more than ``n`` posts of one author, so each author's older
    posts are left out before the join: a busy author costs as much as any other.
    """
    newest = [F.col("created_at").desc(), F.col("post_id").desc()]
    posts = read_table(spark, base_dir, "posts").select("post_id", F.col("user_id").alias("author_id"), "created_at", "text").distinct()
    recent = posts.withColumn("place", F.row_number().over(Window.partitionBy("author_id").orderBy(*newest))).where(F.col("place") <= n)
    feed = _follows(spark, base_dir).withColumnRenamed("dst", "author_id").join(recent, "author_id")
    ranked = feed.withColumn("position", F.row_number().over(Window.partitionBy("src").orderBy(*newest))).where(F.col("position") <= n)
    return ranked.select(F.col("src").alias("person_id"), "position", "post_id", "author_id", "created_at", "text")


HOME_FEED_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM friendships WHERE src <> dst),
p AS (SELECT DISTINCT post_id, user_id, created_at, text FROM posts)
SELECT src AS person_id, (ROW_NUMBER() OVER (PARTITION BY src ORDER BY created_at DESC, post_id DESC))::INTEGER AS position,
       post_id, user_id AS author_id, created_at, text
FROM e JOIN p ON user_id = dst QUALIFY position <= 20
"""
