import math
import os

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import posts as ps
from tablecraft.streaming import posts as st
from tests.conftest import data_root
from tests.oracle import assert_same_rows

BATCH = [
    (ps.distinct_posts, ps.DISTINCT_POSTS_SQL),
    (ps.post_row_numbers, ps.POST_ROW_NUMBERS_SQL),
    (ps.hashtag_audience, ps.HASHTAG_AUDIENCE_SQL),
]
STREAM = [
    (st.stream_post_words, st.STREAM_POST_WORDS_SQL),
    (st.stream_word_count, st.STREAM_WORD_COUNT_SQL),
    (st.stream_windowed_word_count, st.STREAM_WINDOWED_WORD_COUNT_SQL),
    (st.trending_hashtags, st.TRENDING_HASHTAGS_SQL),
    (st.stream_resume_tag_counts, st.STREAM_RESUME_TAG_COUNTS_SQL),
    (st.stream_archive_posts, st.STREAM_ARCHIVE_POSTS_SQL),
]


@pytest.mark.parametrize("job,sql", BATCH + STREAM, ids=[c[0].__name__ for c in BATCH + STREAM])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_post_jobs_match_sql(spark, which, job, sql):
    base = os.path.join(data_root(), which)
    assert_same_rows(job(spark, base), base, sql)


def test_batch_counts_and_hashtags_cover_all_rows(spark, sf001):
    counts = st.stream_batch_counts(spark, sf001).collect()
    n = spark.read.parquet(os.path.join(sf001, "posts.parquet")).count()
    assert sum(r.n_rows for r in counts) == n
    tags = st.stream_batch_hashtags(spark, sf001)
    total = tags.agg(F.sum("n")).first()[0]
    expected = st.post_tags(spark.read.parquet(os.path.join(sf001, "posts.parquet"))).count()
    assert total == expected


def test_late_rows_are_dropped_only_in_append_mode(spark, tmp_path):
    # Made-up posts: the second file brings a row 60 s older than the watermark.
    src = str(tmp_path / "feed")
    schema = st.POSTS_SCHEMA
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    first = [(1, t0, t0, 1, "en", "a b"), (2, t0 + dt.timedelta(seconds=100), t0, 1, "en", "c")]
    late = [(3, t0 + dt.timedelta(seconds=5), t0, 1, "en", "late"),
            (4, t0 + dt.timedelta(seconds=200), t0, 1, "en", "d")]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(src + "/p1")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    st.stream_late_window_counts(spark, src, "p*", sink, ckpt)
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(src + "/p2")
    out = st.stream_late_window_counts(spark, src, "p*", sink, ckpt)
    words = {r.word for r in out.collect()}
    assert "late" not in words and {"a", "b", "c"} <= words


def test_running_counts_keep_their_state_on_disk(spark, sf001, tmp_path):
    before = dict(spark.conf.getAll)
    st.stream_windowed_word_count(spark, sf001, checkpoint_dir=str(tmp_path / "checkpoint"))
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert dict(spark.conf.getAll) == before


def test_topics_and_fit(spark, odd_dir):
    topics = ps.post_topics(spark, odd_dir, max_iter=5).collect()
    assert {r.topic for r in topics} == set(range(5))
    assert all(1 <= r.position <= 10 for r in topics)
    fit = ps.topic_fit(spark, odd_dir, max_iter=5).collect()[0]
    assert fit.n_documents > 0 and fit.log_likelihood < 0 and fit.log_perplexity > 0


def test_documents_are_inferred_once_for_likelihood_and_perplexity(spark, tmp_path, monkeypatch):
    # Made-up posts of five tokens in all.
    rows = spark.createDataFrame([(1, "apple pear apple"), (2, "iron zinc")], "post_id long, text string")
    rows.selectExpr("post_id", "current_timestamp() AS created_at", "current_timestamp() AS received_at", "1L AS user_id", "'en' AS lang", "text").write.parquet(str(tmp_path / "posts.parquet"))
    monkeypatch.delattr("pyspark.ml.clustering.LDAModel.logPerplexity")
    fit = ps.topic_fit(spark, str(tmp_path), k=2, max_iter=2).first()
    assert fit.n_documents == 2 and math.isclose(fit.log_perplexity, -fit.log_likelihood / 5)


def test_streams_read_a_folder_of_files_as_they_read_one_file(spark, sf001, tmp_path):
    posts = spark.read.parquet(os.path.join(sf001, "posts.parquet"))
    posts.repartition(3).write.parquet(str(tmp_path / "posts.parquet"))
    for job in (st.stream_post_words, st.stream_word_count, st.stream_windowed_word_count, st.trending_hashtags, st.stream_archive_posts):
        one, many = job(spark, sf001), job(spark, str(tmp_path))
        assert many.count() == one.count() > 0
        assert many.exceptAll(one).isEmpty()


def test_a_half_written_batch_is_written_anew(spark, tmp_path):
    # Made-up batch: a failed write has left rows without the mark of a finished one.
    batch = spark.range(5)
    batch.write.parquet(str(tmp_path / "batch=0000000003"))
    (tmp_path / "batch=0000000003" / "_SUCCESS").unlink()
    write = st.batch_writer(str(tmp_path))
    for _ in range(2):
        write(batch, 3)
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "batch=0000000003")).collect()) == [0, 1, 2, 3, 4]


def test_windows_are_sums_of_fewer_panes(spark, sf001):
    tags = st.post_tags(spark.read.parquet(os.path.join(sf001, "posts.parquet")))
    panes, windows = st.windowed_counts(tags, "tag", "5 seconds"), st.windowed_counts(tags, "tag", "15 seconds", "10 seconds")
    assert sorted(map(tuple, st.sliding_from_panes(panes, "tag", "15 seconds", "10 seconds").collect())) == sorted(map(tuple, windows.collect()))
    assert panes.count() < windows.count()


def test_audience_of_a_popular_author_with_many_tags(spark, tmp_path):
    posts = [(t, 1, f"#t{t} #all #all") for t in range(50)] + [(50, 2, "#all #lone"), (51, 3, "#none"), (52, 1, None)]
    spark.createDataFrame(posts, "post_id long, user_id long, text string").write.parquet(str(tmp_path / "posts.parquet"))
    follows = [(f, 1) for f in range(2, 1000)] + [(f, 2) for f in range(900, 1100)] + [(2, 2), (900, 2)]
    spark.createDataFrame(follows, "src long, dst long").write.parquet(str(tmp_path / "friendships.parquet"))
    found = {r.tag: (r.n_posts, r.n_authors, r.audience) for r in ps.hashtag_audience(spark, str(tmp_path)).collect()}
    assert found == {f"#t{t}": (1, 1, 998) for t in range(50)} | {"#all": (51, 2, 1098), "#lone": (1, 1, 200), "#none": (1, 1, 0)}
