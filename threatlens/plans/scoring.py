"""Evaluation jobs over previously scored test rows (one row per session and model)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatlens.operators import metrics
from threatlens.sources import tables


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scored_sessions(spark, tables_dir)


def classification_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and support-weighted F1 per scored model."""
    return metrics.classification_metrics(_scored(spark, tables_dir)).select("model_name", "n", "accuracy", "weighted_f1")


def per_class_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, precision, recall and F1 per scored model and class."""
    return metrics.per_class_metrics(_scored(spark, tables_dir)).select(
        "model_name", "class_name", "support", "precision", "recall", "f1"
    )


def roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of each binary scored model."""
    return metrics.roc_auc(_scored(spark, tables_dir))


def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled actual x predicted counts per scored model."""
    return metrics.confusion_matrix(_scored(spark, tables_dir))


def prediction_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed (actual, predicted) pair counts per scored model."""
    return metrics.prediction_distribution(_scored(spark, tables_dir))


def compare_scored_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored models by weighted F1 and accuracy beside their chance level."""
    return metrics.compare_models(_scored(spark, tables_dir))


# Reference SQL (DuckDB, over the source tables registered as views under their names).

_PER_CLASS = """
pairs AS (
  SELECT model_name, actual, predicted, count(*) AS rows FROM session_predictions GROUP BY ALL),
classes AS (
  SELECT model_name, class_name,
         CAST(sum(support) AS BIGINT) AS support, sum(predicted_n) AS predicted_n, sum(tp) AS tp
  FROM (SELECT model_name, actual AS class_name, rows AS support, 0 AS predicted_n,
               CASE WHEN actual = predicted THEN rows ELSE 0 END AS tp FROM pairs
        UNION ALL
        SELECT model_name, predicted, 0, rows, 0 FROM pairs)
  GROUP BY model_name, class_name),
per_class AS (
  SELECT model_name, class_name, support,
         coalesce(tp / nullif(predicted_n, 0), 0.0) AS precision,
         coalesce(tp / nullif(support, 0), 0.0) AS recall, tp
  FROM classes),
scored_classes AS (
  SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM per_class)"""

PER_CLASS_METRICS_SQL = f"""WITH {_PER_CLASS}
SELECT model_name, class_name, support, CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall,
       CAST(f1 AS DOUBLE) AS f1
FROM scored_classes"""

CLASSIFICATION_METRICS_SQL = f"""WITH {_PER_CLASS}
SELECT model_name, CAST(sum(support) AS BIGINT) AS n,
       CAST(sum(tp) / sum(support) AS DOUBLE) AS accuracy,
       CAST(sum(f1 * support) / sum(support) AS DOUBLE) AS weighted_f1
FROM scored_classes GROUP BY model_name"""

COMPARE_SCORED_MODELS_SQL = f"""WITH {_PER_CLASS},
m AS (
  SELECT model_name, CAST(sum(f1 * support) / sum(support) AS DOUBLE) AS weighted_f1,
         CAST(sum(tp) / sum(support) AS DOUBLE) AS accuracy,
         count(*) FILTER (WHERE support > 0) AS n_classes
  FROM scored_classes GROUP BY model_name)
SELECT model_name, weighted_f1, accuracy, n_classes, 1.0 / n_classes AS chance_level,
       accuracy > 1.0 / n_classes AS beats_chance
FROM m ORDER BY weighted_f1 DESC, model_name"""

CONFUSION_MATRIX_SQL = f"""WITH {_PER_CLASS}
SELECT a.model_name, a.class_name AS actual, p.class_name AS predicted, CAST(coalesce(pairs.rows, 0) AS BIGINT) AS rows
FROM classes a JOIN classes p ON a.model_name = p.model_name
LEFT JOIN pairs ON pairs.model_name = a.model_name AND pairs.actual = a.class_name AND pairs.predicted = p.class_name
ORDER BY 1, 2, 3"""

PREDICTION_DISTRIBUTION_SQL = """
SELECT model_name, actual, predicted, count(*) AS rows
FROM session_predictions GROUP BY ALL ORDER BY model_name, actual, predicted"""

ROC_AUC_SQL = """
WITH binary_models AS (
  SELECT model_name FROM session_predictions GROUP BY model_name
  HAVING count(*) FILTER (WHERE actual IS NULL OR actual NOT IN ('Success', 'Failure')) = 0),
per_score AS (
  SELECT model_name, score,
         count(*) FILTER (WHERE actual = 'Success') AS pos,
         count(*) FILTER (WHERE actual = 'Failure') AS neg
  FROM session_predictions JOIN binary_models USING (model_name)
  WHERE score IS NOT NULL GROUP BY model_name, score),
ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score)
SELECT model_name, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) * sum(neg) > 0
            THEN CAST(sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) AS DOUBLE) END AS auc
FROM ranked GROUP BY model_name"""
