from collections import Counter

from tablecraft.operators import graph

#: A thousand people follow 0, who follows a thousand others.
EDGES = [(i, 0) for i in range(1, 1001)] + [(0, i) for i in range(1001, 2001)] + [(1, 1001), (5, 5), (1, 0)]


def test_two_hops_over_a_busy_vertex(spark):
    found = graph.within_two_hops(spark.createDataFrame(EDGES, "src long, dst long"))
    assert Counter(r.hops for r in found.collect()) == {1: 2001, 2: 999_999}


def test_suggestions_over_a_busy_vertex(spark):
    edges = graph.simple_directed(spark.createDataFrame(EDGES, "src long, dst long"))
    best = {(r.src, r.position): (r.dst, r.n_common) for r in graph.common_links(edges, 2).collect()}
    # Person 1 follows 1001 already.
    assert len(best) == 2000 and best[1, 1] == (1002, 1) and best[2, 1] == (1001, 1) and best[2, 2] == (1002, 1)
