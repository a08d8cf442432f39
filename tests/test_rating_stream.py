from datetime import datetime, timedelta

from tablecraft.sources.tables import SCHEMAS
from tablecraft.streaming.posts import batch_writer
from tablecraft.streaming.ratings import read_current_ratings, update_current_ratings

START = datetime(2026, 1, 1)
ROWS = [(u, m, r, START + timedelta(days=d)) for u, m, r, d in [
    (1, 1, 3.0, 5), (1, 1, 4.0, 2), (1, 1, 9.0, 9), (1, 2, None, 1), (1, 3, 2.0, 1), (1, 3, 2.5, 1), (2, 1, 0.5, 1), (2, 1, 5.0, 7), (3, 1, 1.0, 0), (3, 1, 0.0, 8),
]]
CURRENT = {(1, 1, 3.0, 5), (1, 3, 2.5, 1), (2, 1, 5.0, 7), (3, 1, 1.0, 0)}


def current(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return {(u, m, r, (at - START).days) for u, m, r, at in rows}


def test_any_order_repeated_pieces_and_restarts_give_the_same_table(spark, tmp_path):
    for name, pieces in {"forward": [ROWS[:4], ROWS[4:7], ROWS[7:]], "backward": [ROWS[7:], ROWS[4:7], ROWS[:4], ROWS[7:], ROWS[:2]]}.items():
        base = str(tmp_path / name)
        for i, piece in enumerate(pieces):
            spark.createDataFrame(piece, SCHEMAS["ratings"]).coalesce(1).write.parquet(f"{base}/in/piece-{i}")
            # Every piece is a run of its own; the table is merged every second batch.
            got = update_current_ratings(spark, f"{base}/in", f"{base}/table", f"{base}/checkpoint", "piece-*", merge_every=2)
        assert current(got) == CURRENT
        again = update_current_ratings(spark, f"{base}/in", f"{base}/table", f"{base}/checkpoint", "piece-*", merge_every=2)
        assert current(again) == CURRENT


def test_a_retried_batch_leaves_the_table_unchanged(spark, tmp_path):
    batch = spark.createDataFrame([r for r in ROWS if r[2]], SCHEMAS["ratings"]).where("rating <= 5")
    write = batch_writer(str(tmp_path))
    write(batch, 0)
    before = current(read_current_ratings(spark, str(tmp_path)))
    write(batch, 0)
    write(batch, 1)
    assert current(read_current_ratings(spark, str(tmp_path))) == before == CURRENT


def test_nothing_arrived(spark, tmp_path):
    assert read_current_ratings(spark, str(tmp_path / "none")).collect() == []
