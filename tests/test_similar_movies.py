import math
from collections import defaultdict

from tablecraft.operators.similarity import similar_items


def neighbours(cells, k):
    """Cosine neighbours from all pairs of items."""
    by_item = defaultdict(dict)
    for user, item, value in cells:
        by_item[item][user] = value
    length = {i: math.sqrt(sum(v * v for v in c.values())) for i, c in by_item.items()}
    out = []
    for a, x in by_item.items():
        found = [(-round(sum(x[u] * y[u] for u in x.keys() & y.keys()) / (length[a] * length[b]), 9), b) for b, y in by_item.items() if b != a and x.keys() & y.keys()]
        out += [(a, place, b, -s) for place, (s, b) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def test_neighbours_with_an_active_user_in_many_blocks(spark):
    cells = [(1, item, (item * 7 % 10 + 1) / 2) for item in range(60)]
    cells += [(user, item, (user * item % 10 + 1) / 2) for user in range(2, 12) for item in range(60) if (user + item) % 7 == 0]
    cells += [(99, 1000, 5.0)]
    table = spark.createDataFrame(cells, "user long, item long, value double")
    for per_block in (4, 1000):
        assert sorted(map(tuple, similar_items(table, 5, per_block=per_block).collect())) == neighbours(cells, 5)


def test_no_ratings(spark):
    assert similar_items(spark.createDataFrame([], "user long, item long, value double")).collect() == []
