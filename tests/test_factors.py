import uuid
from types import SimpleNamespace

import numpy as np

from tablecraft.operators import factors


def test_best_items_are_those_of_all_products(spark, monkeypatch):
    rng = np.random.default_rng(3)
    users, items = rng.normal(size=(40, 4)).astype("f4"), (rng.normal(size=(300, 4)) * rng.uniform(0.1, 3, (300, 1))).astype("f4")
    monkeypatch.setattr(factors, "ITEMS", 32)
    tables = [spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(t)], "id int, features array<float>") for t in (users, items)]
    found = {(r.user, r.place): r.item for r in factors.best_items(*tables, 5).collect()}
    best = np.argsort(-(users @ items.T), axis=1)[:, :5]
    assert found == {(u, p): best[u, p] for u in range(40) for p in range(5)}
    assert factors.best_items(*tables, 301).count() == 40 * 300


def test_work_skips_items_too_short_to_be_among_the_best(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(factors, "ITEMS", 10)
    monkeypatch.setattr(factors, "work_dir", lambda *_: str(tmp_path / "items"))
    users = spark.createDataFrame([(0, [1.0, 0.0])], "id int, features array<float>")
    items = spark.createDataFrame([(i, [100.0 / (i + 1), 0.0]) for i in range(40)], "id int, features array<float>")
    found = factors.best_items(users, items, 3)
    # Later blocks are not needed for the result: only the first two are left to read.
    for b in (2, 3):
        (tmp_path / "items" / f"block={b}").rename(tmp_path / f"away-{b}")
    assert [r.item for r in found.orderBy("place").collect()] == [0, 1, 2]


def test_a_task_reads_the_items_once_for_all_its_users(spark, monkeypatch, tmp_path):
    read, folder = factors.pq.read_table, str(tmp_path)

    def counted(*args, **kwargs):
        open(f"{folder}/{uuid.uuid4().hex}", "w").close()
        return read(*args, **kwargs)

    monkeypatch.setattr(factors, "pq", SimpleNamespace(read_table=counted))
    users = spark.range(2400).selectExpr("cast(id as int) id", "array(float(1), float(id % 7)) features")
    items = spark.range(50).selectExpr("cast(id as int) id", "array(float(id % 11), float(id)) features")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        assert len(factors.best_items(users, items, 2).collect()) == 4800
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(list(tmp_path.iterdir())) <= 3 * spark.sparkContext.defaultParallelism


def test_best_items_of_several_tiles(spark, monkeypatch):
    rng = np.random.default_rng(4)
    users, items = rng.normal(size=(50, 3)).astype("f4"), rng.normal(size=(200, 3)).astype("f4")
    monkeypatch.setattr(factors, "ITEMS", 90)
    monkeypatch.setattr(factors, "TILE", (2, 16))
    tables = [spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(t)], "id int, features array<float>") for t in (users, items)]
    found = {(r.user, r.place): r.item for r in factors.best_items(*tables, 20).collect()}
    best = np.argsort(-(users @ items.T), axis=1)[:, :20]
    assert found == {(u, p): best[u, p] for u in range(50) for p in range(20)}
