"""Cell-biopsy analyses: class centroids and nearest-centroid assignment,
evaluation of a fixed score rule (confusion counts, per-class and weighted
metrics, ROC and precision-recall curves, best threshold), clustering, and a
logistic-regression diagnosis workflow with a tuned threshold.

A biopsy is valid when ``bare_nuclei`` is not the missing-value sentinel '?';
it is then read as a number. Repeated sample ids are separate rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators import metrics, relational as rel, vectors as vec
from tablecraft.session import checkpointed
from tablecraft.sources.tables import read_table

SCORES = [
    "clump_thickness", "cell_size", "cell_shape", "adhesion", "epithelial_size",
    "bare_nuclei", "chromatin", "nucleoli", "mitoses",
]
MALIGNANT = 4
BENIGN = 2
SEED = 1234567


def valid_biopsies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Biopsies without the '?' sentinel, with ``bare_nuclei`` as a number."""
    b = read_table(spark, base_dir, "biopsies")
    b = b.filter(F.col("bare_nuclei") != "?")
    return b.withColumn("bare_nuclei", F.col("bare_nuclei").try_cast("double"))


def _rule_score():
    return (
        F.col("clump_thickness") + F.col("cell_size") + F.col("cell_shape") + F.col("bare_nuclei")
    ).cast("double") / 40.0


def scored_biopsies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid biopsies with the fixed rule's score, its prediction and a 0/1 label."""
    b = valid_biopsies(spark, base_dir)
    return b.select(
        "sample_id",
        "diagnosis_class",
        _rule_score().alias("score"),
        F.when(_rule_score() >= 0.5, MALIGNANT).otherwise(BENIGN).alias("predicted"),
        (F.col("diagnosis_class") == MALIGNANT).cast("int").alias("label"),
    )


_VALID_SQL = """
WITH v AS (SELECT * REPLACE (TRY_CAST(bare_nuclei AS DOUBLE) AS bare_nuclei) FROM biopsies
           WHERE bare_nuclei <> '?'),
s AS (SELECT *, (clump_thickness + cell_size + cell_shape + bare_nuclei) / 40.0 AS score,
             CASE WHEN (clump_thickness + cell_size + cell_shape + bare_nuclei) / 40.0 >= 0.5
                  THEN 4 ELSE 2 END AS predicted,
             CASE WHEN diagnosis_class = 4 THEN 1 ELSE 0 END AS label FROM v)
"""


def class_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and mean score vector per diagnosis class."""
    return vec.centroids(valid_biopsies(spark, base_dir), "diagnosis_class", SCORES)


CLASS_CENTROIDS_SQL = _VALID_SQL + (
    "SELECT diagnosis_class, COUNT(*) AS n, ["
    + ", ".join(f"AVG({c})::DOUBLE" for c in SCORES)
    + "] AS centroid FROM v GROUP BY diagnosis_class"
)


def nearest_class_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid biopsy's nearest class centroid and its Euclidean distance."""
    b = valid_biopsies(spark, base_dir)
    cents = class_centroids(spark, base_dir)
    out = vec.nearest_centre(
        b.select("sample_id", "diagnosis_class", *SCORES),
        vec.as_array(SCORES),
        cents,
        "diagnosis_class",
        "centroid",
        out_id="nearest_class",
    )
    return out.select(
        "sample_id", "diagnosis_class", "nearest_class", F.sqrt("sq_distance").alias("distance")
    )


_NEAREST_SQL = _VALID_SQL + """,
c AS (SELECT diagnosis_class AS cls, """ + ", ".join(f"AVG({x}) AS c_{x}" for x in SCORES) + """
      FROM v GROUP BY diagnosis_class),
d AS (SELECT v.sample_id, v.diagnosis_class, c.cls,
             """ + " + ".join(f"(v.{x} - c.c_{x}) * (v.{x} - c.c_{x})" for x in SCORES) + """ AS sq,
             v.rowid AS rid
      FROM (SELECT *, row_number() OVER () AS rowid FROM v) v CROSS JOIN c),
n AS (SELECT sample_id, diagnosis_class, arg_min(cls, (sq, cls)) AS nearest_class,
             MIN(sq) AS sq FROM d GROUP BY rid, sample_id, diagnosis_class)
"""

NEAREST_CLASS_CENTROID_SQL = _NEAREST_SQL + (
    "SELECT sample_id, diagnosis_class, nearest_class, SQRT(sq) AS distance FROM n"
)


def centroid_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total squared and unsquared distance to the nearest class centroid."""
    n = nearest_class_centroid(spark, base_dir)
    return n.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("distance") * F.col("distance")).alias("sq_cost"),
        F.sum("distance").alias("plain_cost"),
    )


CENTROID_COST_SQL = _NEAREST_SQL + "SELECT COUNT(*) AS n, SUM(sq) AS sq_cost, SUM(SQRT(sq)) AS plain_cost FROM n"


def cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and statistics of each score within every nearest-centroid cluster,
    in one pass."""
    b = valid_biopsies(spark, base_dir)
    cents = class_centroids(spark, base_dir)
    assigned = vec.nearest_centre(
        b, vec.as_array(SCORES), cents, "diagnosis_class", "centroid", out_id="cluster"
    )
    prof = rel.long_profile(assigned, ["cluster"], SCORES, name_col="score")
    return prof.select("cluster", "score", "n", "mean", "stddev", "min", "max")


CLUSTER_PROFILE_SQL = _VALID_SQL + """,
c AS (SELECT diagnosis_class AS cls, """ + ", ".join(f"AVG({x}) AS c_{x}" for x in SCORES) + """
      FROM v GROUP BY diagnosis_class),
r AS (SELECT *, row_number() OVER () AS rid FROM v),
d AS (SELECT r.rid, c.cls, """ + " + ".join(f"(r.{x} - c.c_{x}) * (r.{x} - c.c_{x})" for x in SCORES) + """ AS sq
      FROM r CROSS JOIN c),
a AS (SELECT rid, arg_min(cls, (sq, cls)) AS cluster FROM d GROUP BY rid),
l AS (SELECT a.cluster, u.score, u.value FROM r JOIN a USING (rid)
      CROSS JOIN LATERAL (VALUES """ + ", ".join(f"('{x}', r.{x}::DOUBLE)" for x in SCORES) + """) u(score, value))
SELECT cluster, score, COUNT(value) AS n, AVG(value) AS mean, STDDEV_SAMP(value) AS stddev,
       MIN(value) AS min, MAX(value) AS max FROM l GROUP BY cluster, score
"""


def _confusion(spark, base_dir):
    s = scored_biopsies(spark, base_dir)
    return metrics.confusion_matrix(s, F.col("diagnosis_class"), F.col("predicted"))


def biopsy_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of actual against predicted class under the fixed score rule."""
    return _confusion(spark, base_dir)


BIOPSY_CONFUSION_MATRIX_SQL = _VALID_SQL + (
    "SELECT diagnosis_class AS actual, predicted, COUNT(*) AS n FROM s GROUP BY 1, 2"
)


def biopsy_per_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, false-positive rate and F1 per class."""
    pc = metrics.per_class_metrics(_confusion(spark, base_dir))
    return pc.select(F.col("class").cast("int").alias("class"), "precision", "recall", "fpr", "f1")


_PER_CLASS_SQL = _VALID_SQL + """,
cm AS (SELECT diagnosis_class AS actual, predicted, COUNT(*) AS n FROM s GROUP BY 1, 2),
tot AS (SELECT SUM(n) AS total FROM cm),
cls AS (SELECT actual AS c FROM cm UNION SELECT predicted FROM cm),
m AS (SELECT c,
        COALESCE((SELECT SUM(n) FROM cm WHERE actual = c AND predicted = c), 0) AS tp,
        COALESCE((SELECT SUM(n) FROM cm WHERE predicted = c), 0) AS pred,
        COALESCE((SELECT SUM(n) FROM cm WHERE actual = c), 0) AS act, tot.total
      FROM cls, tot),
pc AS (SELECT c, act, total,
        CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS precision,
        CASE WHEN act > 0 THEN tp / act ELSE 0.0 END AS recall,
        CASE WHEN total - act > 0 THEN (pred - tp) / (total - act) ELSE 0.0 END AS fpr
      FROM m),
pcf AS (SELECT *, CASE WHEN precision + recall > 0
                  THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM pc)
"""

BIOPSY_PER_CLASS_METRICS_SQL = _PER_CLASS_SQL + (
    "SELECT c::INTEGER AS class, precision::DOUBLE AS precision, recall::DOUBLE AS recall, "
    "fpr::DOUBLE AS fpr, f1::DOUBLE AS f1 FROM pcf"
)


def biopsy_weighted_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, error and support-weighted metrics under the fixed rule."""
    return metrics.weighted_metrics(_confusion(spark, base_dir))


BIOPSY_WEIGHTED_METRICS_SQL = _PER_CLASS_SQL + """
SELECT (SELECT SUM(n) FILTER (WHERE actual = predicted) / SUM(n) FROM cm)::DOUBLE AS accuracy,
       (1 - (SELECT SUM(n) FILTER (WHERE actual = predicted) / SUM(n) FROM cm))::DOUBLE AS error,
       SUM(act / total * precision)::DOUBLE AS weighted_precision,
       SUM(act / total * recall)::DOUBLE AS weighted_recall,
       SUM(act / total * f1)::DOUBLE AS weighted_f1,
       SUM(act / total * fpr)::DOUBLE AS weighted_fpr
FROM pcf
"""


def biopsy_binary_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome counts and ratios with malignant as the positive class."""
    s = scored_biopsies(spark, base_dir)
    return metrics.binary_outcomes(s, F.col("label"), (F.col("predicted") == MALIGNANT).cast("int"))


BIOPSY_BINARY_OUTCOMES_SQL = _VALID_SQL + """
SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE diagnosis_class = predicted) AS correct,
  COUNT(*) FILTER (WHERE diagnosis_class <> predicted) AS wrong,
  COUNT(*) FILTER (WHERE label = 1 AND predicted = 4) AS tp,
  COUNT(*) FILTER (WHERE label = 0 AND predicted = 4) AS fp,
  COUNT(*) FILTER (WHERE label = 0 AND predicted <> 4) AS tn,
  COUNT(*) FILTER (WHERE label = 1 AND predicted <> 4) AS fn,
  CASE WHEN COUNT(*) > 0 THEN (COUNT(*) FILTER (WHERE diagnosis_class = predicted)) / COUNT(*) END
    ::DOUBLE AS ratio_correct,
  CASE WHEN COUNT(*) > 0 THEN (COUNT(*) FILTER (WHERE diagnosis_class <> predicted)) / COUNT(*) END
    ::DOUBLE AS ratio_wrong
FROM s
"""


def biopsy_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of the fixed score and the area under them."""
    s = scored_biopsies(spark, base_dir)
    return metrics.roc_curve(s, F.col("label"), F.col("score"))


_COUNTS_SQL = _VALID_SQL + """,
g AS (SELECT score AS t, SUM(label) AS pos, COUNT(*) AS cnt FROM s GROUP BY score),
tot AS (SELECT SUM(pos) AS P, SUM(cnt) - SUM(pos) AS N FROM g),
cum AS (SELECT t, ROW_NUMBER() OVER (ORDER BY t DESC) AS seq,
               SUM(pos) OVER (ORDER BY t DESC) AS tp, SUM(cnt - pos) OVER (ORDER BY t DESC) AS fp
        FROM g)
"""

BIOPSY_ROC_CURVE_SQL = _COUNTS_SQL + """,
pts AS (SELECT 0 AS seq, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
        UNION ALL SELECT seq, t, fp / N, tp / P FROM cum, tot
        UNION ALL SELECT (SELECT COUNT(*) FROM g) + 1, NULL, 1.0, 1.0),
a AS (SELECT SUM(seg) AS auc FROM (SELECT (fpr - LAG(fpr) OVER (ORDER BY seq))
        * (tpr + LAG(tpr) OVER (ORDER BY seq)) / 2 AS seg FROM pts))
SELECT seq::INTEGER AS seq, threshold, fpr::DOUBLE AS fpr, tpr::DOUBLE AS tpr, a.auc::DOUBLE AS auc
FROM pts, a
"""


def biopsy_pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision-recall points of the fixed score and their area."""
    s = scored_biopsies(spark, base_dir)
    return metrics.pr_curve(s, F.col("label"), F.col("score"))


BIOPSY_PR_CURVE_SQL = _COUNTS_SQL + """,
p1 AS (SELECT seq, t AS threshold, tp / P AS recall, tp / (tp + fp) AS precision FROM cum, tot),
pts AS (SELECT 0 AS seq, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS recall, precision FROM p1
        WHERE seq = 1 UNION ALL SELECT * FROM p1),
a AS (SELECT SUM(seg) AS auc FROM (SELECT (recall - LAG(recall) OVER (ORDER BY seq))
        * (precision + LAG(precision) OVER (ORDER BY seq)) / 2 AS seg FROM pts))
SELECT seq::INTEGER AS seq, threshold, recall::DOUBLE AS recall, precision::DOUBLE AS precision,
       a.auc::DOUBLE AS auc FROM pts, a
"""


def biopsy_best_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score threshold with the highest F1, ties to the larger threshold."""
    s = scored_biopsies(spark, base_dir)
    return metrics.best_f1_threshold(s, F.col("label"), F.col("score"))


BIOPSY_BEST_THRESHOLD_SQL = _COUNTS_SQL + """,
p AS (SELECT t AS threshold, tp / (tp + fp) AS precision, tp / P AS recall FROM cum, tot),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                ELSE 0.0 END AS f1 FROM p)
SELECT threshold, precision::DOUBLE AS precision, recall::DOUBLE AS recall, f1::DOUBLE AS f1
FROM f ORDER BY f1 DESC, threshold DESC LIMIT 1
"""


def _features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=SCORES, outputCol="features").transform(df)


def biopsy_bisecting_clusters(spark: SparkSession, base_dir: str, k: int = 5,
                              seed: int = SEED) -> DataFrame:
    """Bisecting k-means over valid score vectors; each row's cluster and squared
    distance to its centre."""
    b = _features(valid_biopsies(spark, base_dir)).cache()
    model = BisectingKMeans(k=k, maxIter=20, seed=seed, featuresCol="features").fit(b)
    assigned = model.transform(b)
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster INT, centre ARRAY<DOUBLE>",
    )
    j = assigned.join(F.broadcast(centres), F.col("prediction") == F.col("cluster"))
    out = j.select(
        "sample_id",
        F.col("cluster").cast("int").alias("cluster"),
        vec.sq_distance(vector_to_array("features"), F.col("centre")).alias("sq_distance"),
    )
    b.unpersist()
    return out


def biopsy_gaussian_mixture(spark: SparkSession, base_dir: str, k: int = 5,
                            seed: int = SEED) -> DataFrame:
    """Five-component Gaussian mixture: weights, means and row-major covariances."""
    b = _features(valid_biopsies(spark, base_dir)).select("features").cache()
    model = GaussianMixture(k=k, maxIter=20, tol=0.05, seed=seed).fit(b)
    rows = []
    for i, (w, g) in enumerate(zip(model.weights, model.gaussians)):
        cov = g.cov.toArray()
        rows.append((i, float(w), [float(x) for x in g.mean], [float(x) for x in cov.reshape(-1)]))
    b.unpersist()
    return spark.createDataFrame(
        rows, "component INT, weight DOUBLE, mean ARRAY<DOUBLE>, covariance ARRAY<DOUBLE>"
    )


def diagnosis_workflow(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Clean records, fit logistic regression for malignancy, pick the F1-best
    threshold on training scores and report held-out outcomes.

    Rows with the '?' sentinel are dropped, the class is recoded to 0/1, the
    rows are split 70/30 by a seeded row hash, and the test rows are scored
    with the tuned threshold (``probability >= threshold``).
    """
    b = valid_biopsies(spark, base_dir).withColumn(
        "label", (F.col("diagnosis_class") == MALIGNANT).cast("double")
    )
    b = rel.hash_split(b, ["sample_id", *SCORES, "diagnosis_class"], seed, 0.3)
    b = _features(b).transform(checkpointed)
    train = b.filter(F.col("fold") == "train")
    test = b.filter(F.col("fold") == "test")
    lr = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.01)
    model = lr.fit(train)
    p1 = vector_to_array("probability")[1]
    train_scored = model.transform(train).select("label", p1.alias("p"))
    best = metrics.best_f1_threshold(train_scored, F.col("label"), F.col("p")).select("threshold")
    test_scored = model.transform(test).select("label", p1.alias("p")).crossJoin(F.broadcast(best))
    pred = (F.col("p") >= F.col("threshold")).cast("int")
    lab = F.col("label").cast("int")
    outcomes = test_scored.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
    )
    auc = metrics.roc_curve(test_scored, F.col("label"), F.col("p")).agg(
        F.first("auc").alias("roc_auc")
    )
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    return (
        n_train.crossJoin(outcomes)
        .crossJoin(auc)
        .select("n_train", "n_test", "threshold", "tp", "fp", "tn", "fn", "roc_auc")
    )


def biopsy_centroid_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Euclidean distance and cosine similarity between every ordered pair of
    distinct class centroids: how far apart the diagnosis classes lie in
    score space. There is one centroid per class, so the pairs are bounded by
    the number of classes squared."""
    c = class_centroids(spark, base_dir)
    a = c.select(F.col("diagnosis_class").alias("class_a"), F.col("centroid").alias("va"))
    b = c.select(F.col("diagnosis_class").alias("class_b"), F.col("centroid").alias("vb"))
    pairs = a.join(F.broadcast(b), F.col("class_a") != F.col("class_b"))
    distance, cosine = vec.similarity(F.col("va"), F.col("vb"))
    return pairs.select("class_a", "class_b", distance.alias("distance"), cosine.alias("cosine"))


BIOPSY_CENTROID_SEPARATION_SQL = _VALID_SQL + (
    ", c AS (SELECT diagnosis_class, ["
    + ", ".join(f"AVG({x})::DOUBLE" for x in SCORES)
    + """] AS v FROM v GROUP BY diagnosis_class)
SELECT a.diagnosis_class AS class_a, b.diagnosis_class AS class_b,
       list_distance(a.v, b.v) AS distance, list_cosine_similarity(a.v, b.v) AS cosine
FROM c a JOIN c b ON a.diagnosis_class <> b.diagnosis_class
"""
)
