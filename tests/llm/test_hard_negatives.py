import numpy as np
import pytest

from tablecraft.llm import hard_negatives as mining

ROWS = "vec_id long, label long, vector array<long>, leaf int, low string"


def compared_with_all(rows, anchors):
    rows = [(i, label, v) for i, label, v, *_ in rows if None not in (i, label, v) and None not in v]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, label, v in rows:
        if i not in anchors:
            continue
        ranked = sorted((-score(v, w), j, other) for j, other, w in rows)
        for near, p, _ in [r for r in ranked if r[2] == label and r[1] != i][:5]:
            window = [(s, j) for s, j, other in ranked if other != label and 30 * -near <= 100 * -s <= 90 * -near][:10]
            out += [(i, p, k, j, -near, -s) for k, (s, j) in enumerate(window, 1)]
    return sorted(out)


def mined(spark, rows, anchors, **options):
    table = spark.createDataFrame(rows, ROWS)
    wanted = spark.createDataFrame([(a,) for a in anchors], "vec_id long")
    return sorted(map(tuple, mining.hard_negatives(table, wanted, **options).collect()))


def clustered(count, scale=40):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6)) * scale
    return (centres[rng.integers(0, 12, count)] + rng.normal(size=(count, 6)) * scale / 10).round().astype(int).tolist()


@pytest.mark.parametrize("scale", [40, 2 * 10**7])
def test_equals_comparing_all_pairs(spark, scale):
    vectors = clustered(600, scale)
    # A third of the rows are equal, and some are null, short, empty or have a null component.
    vectors[200:400] = [vectors[0]] * 200
    rows = [(2**60 + i, i % 3, v, 1, "x") for i, v in enumerate(vectors)]
    rows += [(1, None, vectors[0], 1, None), (None, 1, vectors[1], 1, None), (2, 1, None, 1, None), (3, 1, [None] * 6, 1, None), (4, 1, [], 1, None), (5, 2, vectors[5][:2], 1, None)]
    anchors = [2**60 + i for i in range(0, 600, 50)] + [1, 2, 3, 4, 5, 77]
    assert mined(spark, rows, anchors, sample=100, leaf_rows=40, per_group=5) == compared_with_all(rows, anchors)


def test_tree_rules_out_leaves_but_no_result():
    vectors = np.array(clustered(2000))
    square = int((vectors**2).sum(axis=1).max())
    sample = mining.pd.DataFrame({"vec_id": range(300), "label": 0, "vector": [v.astype("<i4").tobytes() for v in vectors[:300]]})
    search = mining.Search(sample, 6, square, leaf_size=10)
    home = search.tree.place(search.lifted(vectors), widen=True)
    anchors = vectors[:50]
    scores = anchors @ vectors.T
    low = np.sort(scores, axis=1)[:, -20]
    entered = np.zeros((50, search.tree.leaves), bool)
    for leaf, some in search.leaves(anchors, low, np.full(50, square)):
        entered[some, leaf] = True
    who, row = np.nonzero(scores >= low[:, None])
    assert entered[who, home[row]].all()
    assert entered.mean() < 0.5


def test_nothing_to_search(spark):
    assert mined(spark, [], [1]) == []
    assert mined(spark, [(1, 1, [], 1, "")], [1]) == []
    assert mined(spark, [(1, 1, [3, 4], 1, ""), (2, 2, [3, 4], 1, "")], [1, 9]) == []
