"""Ids that a float can't hold come back unchanged, also beside a row without one."""

from tablecraft.llm import language_id, ngram_join, quality_rules, repeated_lines

IDS = [2**60 + 1, 2**60 + 3, None, -(2**60) - 1]
PASSAGE = "eight words or more stand in this line here"


def documents(spark):
    return spark.createDataFrame([(i, f"{PASSAGE}\nand a line of its own number {k}") for k, i in enumerate(IDS)], "doc_id long, text string").coalesce(1)


def test_near_duplicates_keep_ids(spark):
    found = ngram_join.near_duplicates(documents(spark), chunks=1).collect()
    assert {r.doc_id for r in found} == set(IDS)


def test_repeated_passages_keep_ids(spark):
    found = repeated_lines.repeated_units(documents(spark)).where("start = 0").collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(i, IDS[3]) for i in IDS[:3]}


def test_languages_keep_ids_and_need_letters(spark):
    signs = spark.createDataFrame([(7, "½ ² ① 12"), (8, "one two")], "doc_id long, text string")
    found = language_id.identify(documents(spark).union(signs), {"en": b"one two three words line", "fr": b"une ligne de mots"}).collect()
    assert {r.doc_id for r in found} == {*IDS, 7, 8}
    assert [r.lang_pred for r in found if r.doc_id == 7] == ["und"]


def test_repeated_words_of_texts_with_more_windows_than_places(spark, monkeypatch):
    texts = ["a b c d e f " * 9, "x " * 40 + "y z", " ".join(map(str, range(60))), "p q r s t u v p q r s t w " * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    count = lambda: sorted((r.doc_id, r.n_repeat_words) for r in quality_rules.text_statistics(docs).collect())
    usual = count()
    monkeypatch.setattr(quality_rules, "PLACE_BITS", 3)
    assert count() == usual


def test_rules_go_on_after_one_that_fails_on_held_back_rows(spark):
    best = quality_rules._best({"a": [(9, 0), (0, 9)], "b": [(8, 1), (1, 8)]}, {"a": [0.5], "b": [0.5]}, 5, {("a", False)})
    assert (best[1].feature, best[1].above) == ("b", False)
