import os
from collections import defaultdict

import pytest

from tablecraft.plans import social as so
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (so.social_graph_vertices, so.SOCIAL_GRAPH_VERTICES_SQL),
    (so.labelled_friendships, so.LABELLED_FRIENDSHIPS_SQL),
    (so.follower_counts, so.FOLLOWER_COUNTS_SQL),
    (so.friend_counts, so.FRIEND_COUNTS_SQL),
    (so.two_hop_reach, so.TWO_HOP_REACH_SQL),
    (so.triangle_counts, so.TRIANGLE_COUNTS_SQL),
    (so.connected_components, so.CONNECTED_COMPONENTS_SQL),
    (so.landmark_hops, so.LANDMARK_HOPS_SQL),
    (so.weighted_path_costs, so.WEIGHTED_PATH_COSTS_SQL),
    (so.friend_pair_check, so.FRIEND_PAIR_CHECK_SQL),
    (so.friendship_tie_shares, so.FRIENDSHIP_TIE_SHARES_SQL),
    (so.colleague_circles, so.COLLEAGUE_CIRCLES_SQL),
    (so.follower_profile, so.FOLLOWER_PROFILE_SQL),
    (so.friend_suggestions, so.FRIEND_SUGGESTIONS_SQL),
    (so.home_feed, so.HOME_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_social_jobs_match_sql(spark, which, job, sql):
    base = os.path.join(data_root(), which)
    assert_same_rows(job(spark, base), base, sql)


def _pagerank_brute(edges, tol=1e-4):
    ids = sorted({x for e in edges for x in e})
    n = len(ids)
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    r = {v: 1.0 for v in ids}
    while True:
        c = defaultdict(float)
        for s, ds in out.items():
            for d in ds:
                c[d] += r[s] / len(ds)
        dm = sum(r[v] for v in ids if v not in out)
        new = {v: 0.15 + 0.85 * (c[v] + dm / n) for v in ids}
        tot = sum(new.values())
        new = {v: x * n / tot for v, x in new.items()}
        if max(abs(new[v] - r[v]) for v in ids) <= tol:
            return new
        r = new


def test_pagerank_matches_plain_python(spark, sf001):
    import duckdb

    p = os.path.join(sf001, "friendships.parquet")
    edges = duckdb.connect().execute(f"SELECT src, dst FROM '{p}'").fetchall()
    expected = _pagerank_brute(edges)
    top = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = so.pagerank_top_people(spark, sf001).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 11))
    for r, (v, rank) in zip(got, top):
        assert abs(r.rank - rank) <= 1e-3 * rank
        assert abs(expected[r.person_id] - r.rank) <= 1e-3 * rank


def test_graph_operators_on_small_made_up_graph(spark):
    from tablecraft.operators import graph

    # Made-up graph: a triangle with a tail and a lone pair, plus a loop and a repeat.
    rows = [(1, 2, 5), (2, 3, 1), (3, 1, 2), (3, 4, 9), (4, 4, 1), (1, 2, 7), (8, 9, 1)]
    e = spark.createDataFrame(rows, "src bigint, dst bigint, weight bigint")
    v = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 7, 8, 9]], "id bigint")
    comp = {r.id: r.component for r in graph.connected_components(v, e).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 1, 7: 7, 8: 8, 9: 8}
    tri = {r.id: r.triangles for r in graph.triangle_counts(v, e).collect()}
    assert tri == {1: 1, 2: 1, 3: 1, 4: 0, 7: 0, 8: 0, 9: 0}
    src = spark.createDataFrame([(1,)], "s bigint")
    cost = {r.id: r.cost for r in graph.bounded_shortest_paths(v, e, src, 5).collect()}
    assert cost[1] == 0 and cost[2] == 5 and cost[3] == 6 and cost[4] == 15
    assert cost[7] == float("inf")


def test_pagerank_settles_on_awkward_graphs(spark):
    from tablecraft.operators import graph

    # Made-up graphs: a ring with a tail, two vertices that swap their rank, and one without any link.
    for edges in ([(i, (i + 1) % 7) for i in range(7)] + [(0, 9)], [(1, 2), (2, 1), (3, 1)], [(1, 1), (2, 3)]):
        e = spark.createDataFrame(edges, "src bigint, dst bigint")
        got = {r.id: r["rank"] for r in graph.pagerank(graph.vertex_ids(e), e).collect()}
        expected = _pagerank_brute(edges, tol=1e-9)
        assert got.keys() == expected.keys() and all(abs(got[v] - expected[v]) <= 1e-3 * expected[v] for v in got)
    none = e.limit(0)
    assert graph.pagerank(graph.vertex_ids(none), none).collect() == []
