from datetime import datetime, timedelta

from tablecraft.sources.tables import SCHEMAS
from tablecraft.streaming.posts import POSTS_SCHEMA
from tablecraft.streaming.sessions import POSTING_SESSIONS_SQL, posting_sessions, read_sessions, update_sessions, with_names
from tablecraft.sources.tables import read_table
from tests.oracle import assert_same_rows

START = datetime(2026, 1, 1)
#: Author and minute of each post. The third post of author 1 joins two sessions; author 2 has a gap of exactly 30 minutes.
TIMES = [(1, 0.0), (1, 50.0), (1, 25.0), (1, 500.0), (2, 10.0), (2, 40.0), (2, 69.99), (3, 7.0), (3, 7.0)]
EXPECTED = [(1, 0.0, 50.0, 3), (1, 500.0, 500.0, 1), (2, 10.0, 10.0, 1), (2, 40.0, 69.99, 2), (3, 7.0, 7.0, 2)]


def posts(spark, numbers):
    rows = [(i, TIMES[i][0], START + timedelta(minutes=TIMES[i][1])) for i in numbers]
    table = spark.createDataFrame(rows, "post_id bigint, user_id bigint, created_at timestamp")
    return spark.createDataFrame([], POSTS_SCHEMA).unionByName(table, allowMissingColumns=True)


def found(sessions):
    minutes = lambda at: round((at - START).total_seconds() / 60, 2)
    return sorted((r.user_id, minutes(r.session_start), minutes(r.session_end), r.n_posts) for r in sessions.collect())


def test_pieces_their_order_and_repeats_do_not_matter(spark, tmp_path):
    everything = range(len(TIMES))
    assert found(posting_sessions(posts(spark, everything))) == EXPECTED
    for name, pieces in {"forward": [[0, 1, 4, 5], [2, 3, 6], [7, 8, 2]], "backward": [[8, 7, 3], [6, 5, 0], [4, 2, 1], [0, 1, 8]]}.items():
        base = str(tmp_path / name)
        for i, piece in enumerate(pieces):
            posts(spark, piece).coalesce(1).write.parquet(f"{base}/in/piece-{i}")
            update_sessions(spark, f"{base}/in", f"{base}/table", f"{base}/checkpoint", "piece-*")
        assert found(read_sessions(spark, f"{base}/table")) == EXPECTED


def test_equals_the_rule_applied_post_by_post(spark, sf001):
    got = with_names(posting_sessions(read_table(spark, sf001, "posts")), read_table(spark, sf001, "people"))
    assert_same_rows(got, sf001, POSTING_SESSIONS_SQL)


def test_nothing_arrived(spark, tmp_path):
    assert read_sessions(spark, str(tmp_path / "none")).collect() == []
    assert posting_sessions(spark.createDataFrame([], SCHEMAS["posts"])).collect() == []
