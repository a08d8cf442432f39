import math
import random
from collections import Counter

from tablecraft.operators import topics
from tablecraft.operators.topics import learn_topics
from tablecraft.plans.topics import document_terms, topic_workflow


def test_separate_vocabularies_become_topics_of_their_own(spark):
    rng = random.Random(1)
    words = {g: [f"{g}{c}{d}" for c in "bcdfg" for d in "lmnpr"] for g in ("north", "south")}
    cells = [(f"{g}-{i}", w, n) for g in words for i in range(30) for w, n in Counter(rng.choices(words[g], k=40)).items()]
    table = spark.createDataFrame(cells, "doc string, term string, n long")
    model = learn_topics(table, k=2, rounds=15)
    terms = [tuple(r) for r in model.top_terms(25).collect()]
    groups = {topic: {t[:5] for k, _, t, _ in terms if k == topic} for topic in (0, 1)}
    assert sorted(map(sorted, groups.values())) == [["north"], ["south"]]
    assert math.isclose(sum(model.totals), 2 * 30 * 40)
    # Two topics explain the tokens better than one.
    assert model.log_likelihood(table) > learn_topics(table, k=1, rounds=1).log_likelihood(table)


def test_terms_of_a_document(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ_été, between words2words x"), (2, None), (3, "the a"), (4, "")], "doc_id long, text string")
    assert sorted(map(tuple, document_terms(docs, 3).collect())) == [("1", "words", 2), ("1", "été", 3)]


def test_every_document_gets_a_topic_and_its_terms(spark, tmp_path):
    texts = ["apple pear plum apple", "pear plum cherry apple", "iron zinc lead iron", "zinc iron lead", None, "of the", "iron zinc lead iron"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = topic_workflow(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(0, 4), (1, 4), (2, 4), (3, 3), (6, 4)]
    assert all(0.2 <= r.share <= 1 and 0 <= r.topic < 5 and len(r.topic_terms) == 7 for r in rows)
    report = spark.read.parquet(str(tmp_path / "out" / "corpus")).first()
    assert (report.n_documents, report.n_terms, report.n_tokens) == (5, 7, 19) and report.mean_log_likelihood < 0


def test_blocks_and_slices_add_up_to_one_model(spark, monkeypatch, tmp_path):
    rng = random.Random(2)
    rows = [(str(i), w, n) for i in range(300) for w, n in Counter(f"{'ab'[i % 2]}{rng.randrange(30)}" for _ in range(20)).items()]
    cells = spark.createDataFrame(rows, "doc string, term string, n long").repartition(3).persist()
    one = learn_topics(cells, k=3, rounds=4)
    assert math.isclose(one.likelihood, one.log_likelihood(cells), rel_tol=1e-5)
    assert one.documents.selectExpr("sum(n)").first()[0] == 300 * 20
    monkeypatch.setattr(topics, "PER_BLOCK", 40)
    monkeypatch.setattr(topics, "work_dir", lambda *_: str(tmp_path / "model"))
    many = learn_topics(cells, k=3, rounds=4)
    assert len(list((tmp_path / "model" / "blocks").glob("block=*"))) > 1 < len(list((tmp_path / "model" / "terms").glob("slice=*")))
    # Only the latest weights stay on disk, and no table of all pairs of a document and a term.
    assert [p.name for p in (tmp_path / "model").glob("round-*")] == ["round-5"]
    pairs = [sorted(map(tuple, m.terms.collect())) for m in (one, many)]
    assert all(a[0] == b[0] and all(math.isclose(x, y, rel_tol=1e-3, abs_tol=1e-3) for x, y in zip(a[1:], b[1:])) for a, b in zip(*pairs, strict=True))
