from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF

from tablecraft.plans.messages import labelled_messages
from tablecraft.sources.tables import SCHEMAS
from tablecraft.streaming.messages import classify_arrivals

#: Made-up messages.
BODIES = [("spam", "win free cash prize now"), ("ham", "see you at lunch tomorrow"), (" SPAM", "free prize claim cash"), ("ham", "lunch with anna and tom")] * 12
ROWS = [(i, label, f"{body} {i % 5}") for i, (label, body) in enumerate(BODIES)] + [(100, None, "free cash prize"), (101, "spam", None), (102, "ham", ""), (103, "odd", "free cash prize")]


def test_results_do_not_depend_on_how_the_stream_is_cut(spark, tmp_path):
    table = spark.createDataFrame(ROWS, SCHEMAS["messages"])
    table.write.parquet(str(tmp_path / "messages.parquet"))
    model = str(tmp_path / "model")
    # Any saved pipeline from tokens to a probability will do; this one is quick to fit.
    stages = [HashingTF(inputCol="tokens", outputCol="features", numFeatures=1000), NaiveBayes()]
    Pipeline(stages=stages).fit(labelled_messages(spark, str(tmp_path))).write().save(model)
    results = []
    for name, pieces in {"whole": [ROWS], "cut": [ROWS[40:], ROWS[:7], ROWS[7:40]]}.items():
        base = str(tmp_path / name)
        for i, piece in enumerate(pieces):
            spark.createDataFrame(piece, SCHEMAS["messages"]).coalesce(1).write.parquet(f"{base}/in/piece-{i}")
            got = classify_arrivals(spark, f"{base}/in", model, f"{base}/out", f"{base}/checkpoint", "piece-*")
        results.append(sorted(map(tuple, got.collect())))
    assert results[0] == results[1]
    found = {i: (p, label) for i, p, label in results[0]}
    assert len(found) == len(ROWS) and found[101] == (None, None) and found[102][1] in ("spam", "ham")
    assert found[100] == found[103] and found[100][1] == "spam"
    known = [(found[i][1], label.strip().lower()) for i, label, body in ROWS if body and label in ("spam", "ham", " SPAM")]
    assert all(a == b for a, b in known)
