import os
from collections import Counter

import pytest

from tablecraft.operators import relational as rel
from tablecraft.plans import layout
from tablecraft.sources import files
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (layout.top_states_by_population_sql, layout.TOP_STATES_BY_POPULATION_SQL_SQL),
    (layout.rating_grade_bands_sql, layout.RATING_GRADE_BANDS_SQL_SQL),
    (layout.flights_with_carrier_rank, layout.FLIGHTS_WITH_CARRIER_RANK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_layout_jobs_match_sql(spark, which, job, sql):
    base = os.path.join(data_root(), which)
    assert_same_rows(job(spark, base), base, sql)


def test_partition_profile_counts_every_row(spark, sf001):
    ratings = spark.read.parquet(os.path.join(sf001, "ratings.parquet"))
    prof = rel.partition_profile(rel.range_layout(ratings, 16, "movie_id")).collect()
    assert sum(r.n_rows for r in prof) == ratings.count() and len(prof) <= 16


def test_rating_profile_has_each_movie(spark, sf001):
    movies = [r.movie_id for r in spark.read.parquet(os.path.join(sf001, "ratings.parquet")).select("movie_id").collect()]
    got = {r.movie_id: (r.n_ratings, r.share) for r in layout.rating_partition_profile(spark, sf001).collect()}
    assert got == {m: (n, n / len(movies)) for m, n in Counter(movies).items()}


def test_lookup_error_policy(spark):
    # Made-up keys: one with a lookup entry and one without.
    df = spark.createDataFrame([(1,), (2,)], "k int")
    dim = spark.createDataFrame([(1, "a")], "k int, v string")
    assert sorted((r.k, r.v) for r in rel.lookup(df, dim, "k").collect()) == [(1, "a"), (2, None)]
    with pytest.raises(Exception, match="no lookup entry"):
        rel.lookup(df, dim, "k", missing="error").collect()


def test_rebalance_keeps_rows(spark):
    df = spark.range(100)
    assert rel.rebalance(df, 3).count() == 100
    assert rel.rebalance(df, 5, ["id"]).rdd.getNumPartitions() == 5


def test_file_readers_round_trip(spark, tmp_path):
    # Made-up text files: whole files, a tab-separated table, and a text table
    # whose header repeats and whose delimiter is backslash-t.
    d = tmp_path / "whole"
    d.mkdir()
    (d / "a.txt").write_text("line one\nline two\n")
    (d / "b.txt").write_text("only")
    whole = {os.path.basename(r.path): r.text for r in files.read_whole_files(spark, str(d)).collect()}
    assert whole == {"a.txt": "line one\nline two\n", "b.txt": "only"}

    tsv = tmp_path / "sms.tsv"
    tsv.write_text('ham\t"quoted start\nspam\tfree "prize"\n')
    rows = files.read_delimited(spark, str(tsv), "label string, text string").collect()
    assert [(r.label, r.text) for r in rows] == [("ham", '"quoted start'), ("spam", 'free "prize"')]

    tt = tmp_path / "table.txt"
    tt.write_text("n\\tname\n1\\tpen\nn\\tname\n2\\tink\n")
    got = sorted((r.n, r.name) for r in files.read_text_table(spark, str(tt)).collect())
    assert got == [("1", "pen"), ("2", "ink")]

    seq = str(tmp_path / "seq")
    pairs = spark.createDataFrame([("k1", "v1"), ("k2", "")], "k string, v string")
    files.write_sequence_file(pairs, "k", "v", seq)
    back = sorted((r.key, r.value) for r in files.read_sequence_file(spark, seq).collect())
    assert back == [("k1", "v1"), ("k2", "")]
    assert files.number_range(spark, 10, 3).count() == 10
