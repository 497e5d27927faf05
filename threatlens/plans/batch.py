"""The nightly batch: consolidate and write, audit, report, and tune the numeric forest.

Everything downstream of the write reads the written, partitioned table back,
so the consolidation joins run once and the reports benefit from the columnar
layout. The run's results come back as one long table of (section, item,
payload JSON) rows, ready to be stored or printed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators import features as feat
from threatlens.operators import metrics, models, reports
from threatlens.plans.consolidation import stage_counts, write_consolidated
from threatlens.plans.models import numeric_forest_rows
from threatlens.session import new_output_dir
from threatlens.sources import tables


def _as_section(name: str, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        F.monotonically_increasing_id().alias("item"),
        F.to_json(F.struct(*df.columns)).alias("payload"),
    )


def nightly_batch(
    spark: SparkSession, tables_dir: str, out_path: str, tune: bool = True, mode: str = "errorifexists"
) -> DataFrame:
    """Run the whole batch into ``out_path`` and return its report sections.

    Pass ``mode="overwrite"`` to replace the table an earlier run wrote there.
    """
    written = write_consolidated(spark, tables_dir, out_path, mode=mode)
    table = written.table
    sources = (
        tables.incidents(spark, tables_dir),
        tables.security_events(spark, tables_dir),
        tables.attack_sessions(spark, tables_dir),
    )
    sections = [
        _as_section("stage_counts", stage_counts(*sources)),
        _as_section("join_coverage", spark.createDataFrame([written.coverage])),
        _as_section("profile", reports.dataset_profile(table, ("Attack_Type", "Year"))),
        _as_section("preview", reports.preview(table)),
        _as_section("impact_by_attack", reports.impact_by_attack(table)),
        _as_section("yearly_totals", reports.yearly_totals(table)),
        _as_section("severity_vs_data", reports.severity_vs_data(table)),
    ]
    if tune:
        prepared = models.prepare(numeric_forest_rows(spark, tables_dir), feat.NUMERIC_ONLY)
        search = models.tune_forest(prepared)
        scored = models.score(search.model, prepared).withColumn("model_name", F.lit("random_forest"))
        summary = metrics.classification_metrics(scored).select(
            "model_name",
            F.lit(search.num_trees).alias("numTrees"),
            F.lit(search.max_depth).alias("maxDepth"),
            "n",
            "accuracy",
            "weighted_f1",
        )
        sections += [
            _as_section("forest_search", models.search_table(spark, search)),
            _as_section("forest_test_scores", summary),
            _as_section("forest_predictions", metrics.prediction_distribution(scored)),
        ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def batch_consolidation_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole nightly batch into a fresh location and return its report sections."""
    return nightly_batch(spark, tables_dir, new_output_dir(spark, "consolidated"))
