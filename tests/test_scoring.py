"""Evaluation jobs against reference SQL, hand-worked cases, and MLlib's evaluators."""

from __future__ import annotations

import pytest
from rowcheck import assert_same_rows
from threatlens.plans import scoring as S

CASES = [
    (S.classification_metrics_job, S.CLASSIFICATION_METRICS_SQL, False),
    (S.per_class_metrics_job, S.PER_CLASS_METRICS_SQL, False),
    (S.roc_auc_job, S.ROC_AUC_SQL, False),
    (S.confusion_matrix_job, S.CONFUSION_MATRIX_SQL, True),
    (S.prediction_distribution_job, S.PREDICTION_DISTRIBUTION_SQL, True),
    (S.compare_scored_models_job, S.COMPARE_SCORED_MODELS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql, ordered=ordered)


def _pred(spark, rows):
    return spark.createDataFrame(rows, "model_name string, actual string, predicted string, score double")
