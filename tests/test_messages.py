import os
import struct

import pytest
from pyspark.sql import functions as F

from tablecraft.functions import text as tx
from tablecraft.plans import messages as ms
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (ms.word_count, ms.WORD_COUNT_SQL),
    (ms.vocabulary_size, ms.VOCABULARY_SIZE_SQL),
    (ms.tokenize_messages, ms.TOKENIZE_MESSAGES_SQL),
    (ms.regex_tokenize_messages, ms.REGEX_TOKENIZE_MESSAGES_SQL),
    (ms.remove_stop_words, ms.REMOVE_STOP_WORDS_SQL),
    (ms.message_bigrams, ms.MESSAGE_BIGRAMS_SQL),
    (ms.term_count_vectors, ms.TERM_COUNT_VECTORS_SQL),
    (ms.tf_idf_weights, ms.TF_IDF_WEIGHTS_SQL),
    (ms.class_term_frequency, ms.CLASS_TERM_FREQUENCY_SQL),
    (ms.lemmatize_messages, ms.LEMMATIZE_MESSAGES_SQL),
    (ms.corpus_summary, ms.CORPUS_SUMMARY_SQL),
    (ms.spam_naive_bayes, ms.SPAM_NAIVE_BAYES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_message_jobs_match_sql(spark, which, job, sql):
    base = os.path.join(data_root(), which)
    assert_same_rows(job(spark, base), base, sql)


def test_tokenizers_on_edge_rows(spark):
    # Made-up texts covering blanks, empty, null and non-ASCII letters.
    rows = [(1, " a  B\t"), (2, ""), (3, "X\nY\n\n"), (4, None), (5, "   "), (6, "Café-au_lait 42")]
    df = spark.createDataFrame(rows, "id int, t string")
    out = {r.id: r for r in df.select(
        "id", tx.whitespace_tokens(F.col("t")).alias("w"), tx.word_tokens(F.col("t")).alias("r"),
        tx.ngrams(tx.word_tokens(F.col("t"))).alias("g")).collect()}
    assert out[1].w == ["", "a", "", "b"]
    assert out[2].w == [""]
    assert out[3].w == ["x", "y"]
    assert out[4].w is None and out[4].r is None and out[4].g is None
    assert out[5].w == []
    assert out[6].r == ["caf", "au_lait", "42"]
    assert out[6].g == ["caf au_lait", "au_lait 42"]
    assert len(tx.ENGLISH_STOP_WORDS) == 181


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, i * 4)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_term_frequencies_match_plain_murmur3(spark, sf001):
    got = {(r.message_id, r.bucket): r.n for r in ms.hashed_term_frequencies(spark, sf001).collect()}
    expected = {}
    for r in ms.remove_stop_words(spark, sf001).collect():
        for t in r.tokens or []:
            b = _murmur3_32(t.encode("utf-8")) % 100
            expected[(r.message_id, b)] = expected.get((r.message_id, b), 0) + 1.0
    assert got == expected


def test_word_vectors_shape(spark, sf001):
    out = ms.word_vectors(spark, sf001)
    rows = out.collect()
    n = ms.message_tokens(spark, sf001).filter(F.col("tokens").isNotNull()).count()
    assert len(rows) == n and all(len(r.vector) == 3 for r in rows)


def test_spam_workflow_laws(spark, sf001):
    r = ms.spam_workflow(spark, sf001).collect()[0]
    assert r.tp + r.fp + r.tn + r.fn == r.n_test
    assert abs(r.accuracy - (r.tp + r.tn) / r.n_test) < 1e-12
    assert r.accuracy >= (r.tn + r.fp) / r.n_test


def test_count_classifier_laws(spark, sf001):
    r = ms.message_count_classifier(spark, sf001).collect()[0]
    assert r.tp + r.fp + r.tn + r.fn == r.n_test
    assert 0.5 < r.roc_auc <= 1 and 0 <= r.pr_auc <= 1


def test_smoothing_search_laws(spark, sf001):
    rows = ms.naive_bayes_smoothing_search(spark, sf001).collect()
    assert len(rows) == 2 and sum(r.chosen for r in rows) == 1
    assert all(0 <= r.mean_roc_auc <= 1 for r in rows)
