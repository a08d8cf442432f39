"""Stages of the corpus pipeline on rows that share an id or have none."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that pass the base rules and share no five words."""
    rng = random.Random(5)
    return [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(4)]


def test_each_row_is_judged_by_its_own_text(spark, texts, tmp_path):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    good = [(None, texts[0], "a"), (None, texts[1], "b"), (7, texts[2], "a"), (7, texts[2], "b")]
    bad = [(None, "too short", "a"), (7, "too short", "a"), (8, None, "a"), (None, None, "a")]
    got = corpus_pipeline.keep_good_texts(spark, spark.createDataFrame(good + bad, SCHEMA), str(tmp_path))
    assert got.columns == ["doc_id", "text", "source"] and sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, good))


def test_near_copies_are_told_apart_by_row(spark, texts):
    near = [t + " changed" for t in texts]
    kept = [(3, texts[0], "a"), (5, texts[1], "a"), (5, texts[2], "a"), (None, texts[3], "a"), (None, None, "a"), (None, " ", "a")]
    # A copy without an id, one whose id a unique text has too, and a row given twice.
    gone = [(None, near[0], "b"), (5, near[0], "b"), (9, near[1], "b"), (5, texts[2], "a")]
    got = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(gone + kept, SCHEMA), "")
    assert got.columns == ["doc_id", "text", "source"] and sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, kept))
