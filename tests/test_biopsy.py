import os

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import biopsy as bp
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (bp.class_centroids, bp.CLASS_CENTROIDS_SQL, False),
    (bp.nearest_class_centroid, bp.NEAREST_CLASS_CENTROID_SQL, False),
    (bp.centroid_cost, bp.CENTROID_COST_SQL, False),
    (bp.cluster_profile, bp.CLUSTER_PROFILE_SQL, False),
    (bp.biopsy_confusion_matrix, bp.BIOPSY_CONFUSION_MATRIX_SQL, False),
    (bp.biopsy_per_class_metrics, bp.BIOPSY_PER_CLASS_METRICS_SQL, False),
    (bp.biopsy_weighted_metrics, bp.BIOPSY_WEIGHTED_METRICS_SQL, False),
    (bp.biopsy_binary_outcomes, bp.BIOPSY_BINARY_OUTCOMES_SQL, False),
    (bp.biopsy_roc_curve, bp.BIOPSY_ROC_CURVE_SQL, False),
    (bp.biopsy_pr_curve, bp.BIOPSY_PR_CURVE_SQL, False),
    (bp.biopsy_best_threshold, bp.BIOPSY_BEST_THRESHOLD_SQL, False),
    (bp.biopsy_centroid_separation, bp.BIOPSY_CENTROID_SEPARATION_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_biopsy_jobs_match_sql(spark, which, job, sql, ordered):
    base = os.path.join(data_root(), which)
    assert_same_rows(job(spark, base), base, sql, ordered=ordered)


def test_bisecting_clusters_laws(spark, sf001):
    out = bp.biopsy_bisecting_clusters(spark, sf001)
    n = bp.valid_biopsies(spark, sf001).count()
    assert out.count() == n
    assert out.select("cluster").distinct().count() <= 5
    assert out.filter(F.col("sq_distance") < 0).count() == 0


def test_gaussian_mixture_laws(spark, sf001):
    rows = bp.biopsy_gaussian_mixture(spark, sf001).collect()
    assert len(rows) == 5
    assert abs(sum(r.weight for r in rows) - 1) < 1e-6
    for r in rows:
        cov = r.covariance
        assert len(r.mean) == 9 and len(cov) == 81
        for i in range(9):
            assert cov[i * 9 + i] >= 0
            for j in range(9):
                assert abs(cov[i * 9 + j] - cov[j * 9 + i]) < 1e-9


def test_diagnosis_workflow_laws(spark, sf001):
    r = bp.diagnosis_workflow(spark, sf001).collect()[0]
    kept = bp.valid_biopsies(spark, sf001).count()
    assert r.n_train + r.n_test == kept
    assert r.tp + r.fp + r.tn + r.fn == r.n_test
    majority = max(r.tp + r.fn, r.fp + r.tn) / r.n_test
    assert (r.tp + r.tn) / r.n_test >= majority
    assert 0.5 < r.roc_auc <= 1
