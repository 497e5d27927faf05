"""Reports over consolidated incidents: the batch summaries and the dashboard charts.

Every report is one grouped aggregate (map-side partial aggregation, then a
shuffle of at most one row per group and task) or an ordered limit. Rankings
use Spark's top-n operator, so no report sorts the fact rows globally except the
detail table, whose whole point is the full ordered list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SELECTION_COLUMNS = ("Year", "Attack_Type", "Target_Industry")


def filter_incidents(
    inc: DataFrame,
    years: tuple[int, int] | None = None,
    types: Sequence[str] | None = None,
    industries: Sequence[str] | None = None,
) -> DataFrame:
    """The dashboard selection: inclusive year range AND type list AND industry list.

    Matching is exact text. A null in any of the three columns never matches, even
    with every argument omitted; an empty list matches nothing. On a table
    partitioned by type and year the predicates prune directories.
    """
    cond: Column = F.lit(True)
    for c in SELECTION_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    if years is not None:
        cond = cond & F.col("Year").between(int(years[0]), int(years[1]))
    for column, values in (("Attack_Type", types), ("Target_Industry", industries)):
        if values is not None:
            cond = cond & (F.col(column).isin(list(values)) if len(values) else F.lit(False))
    return inc.where(cond)


def impact_by_attack(inc: DataFrame) -> DataFrame:
    """Mean loss and total affected users per attack type, highest mean loss first."""
    return (
        inc.groupBy("Attack_Type")
        .agg(F.avg("Financial_Loss_M").alias("avg_loss_M"), F.sum("Affected_Users").alias("total_afectados"))
        .orderBy(F.desc_nulls_last("avg_loss_M"), F.asc_nulls_first("Attack_Type"))
    )


def yearly_totals(inc: DataFrame) -> DataFrame:
    """Total loss and incident count per year, in year order."""
    return (
        inc.groupBy("Year")
        .agg(F.sum("Financial_Loss_M").alias("total_loss_M"), F.count(F.lit(1)).alias("incidentes"))
        .orderBy(F.asc_nulls_first("Year"))
    )


def severity_vs_data(consolidated: DataFrame) -> DataFrame:
    """Per attack type, mean event severity and mean compromised data over incident rows.

    Averaging the joined per-(type, year) averages over incident rows weighs each
    year by its incident count; groups with no value keep a null.
    """
    return (
        consolidated.groupBy("Attack_Type")
        .agg(
            F.avg("t2_avg_severity").alias("severidad_eventos"),
            F.avg("t3_avg_data_GB").alias("datos_comprometidos_GB"),
        )
        .orderBy(F.asc_nulls_first("Attack_Type"))
    )


def _share(count_col: str) -> Column:
    # The grouped rows number one per category, so this total runs over few rows.
    return F.col(count_col) * 100.0 / F.sum(count_col).over(Window.partitionBy())


def attack_distribution(selected: DataFrame) -> DataFrame:
    """Incidents per attack type and each type's percentage share, largest first."""
    counts = selected.groupBy("Attack_Type").agg(F.count(F.lit(1)).alias("incidents"))
    return counts.withColumn("share_pct", _share("incidents")).orderBy(F.desc("incidents"), F.asc("Attack_Type"))


def loss_by_year_attack(selected: DataFrame) -> DataFrame:
    """Total loss per (year, attack type); 0 when every loss in the group is null."""
    return (
        selected.groupBy("Year", "Attack_Type")
        .agg(F.coalesce(F.sum("Financial_Loss_M"), F.lit(0.0)).alias("total_loss_M"))
        .orderBy("Year", "Attack_Type")
    )


def incidents_by_year_attack(selected: DataFrame) -> DataFrame:
    """Incident count per (year, attack type) present in the selection."""
    return selected.groupBy("Year", "Attack_Type").agg(F.count(F.lit(1)).alias("incidents")).orderBy("Year", "Attack_Type")


def avg_loss_by_attack(selected: DataFrame) -> DataFrame:
    """Mean loss per attack type, smallest first (nulls last)."""
    return (
        selected.groupBy("Attack_Type")
        .agg(F.avg("Financial_Loss_M").alias("avg_loss_M"))
        .orderBy(F.asc_nulls_last("avg_loss_M"), F.asc("Attack_Type"))
    )


def incidents_by_industry(selected: DataFrame) -> DataFrame:
    """Incident count per target industry, most first."""
    return (
        selected.groupBy("Target_Industry")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.desc("incidents"), F.asc("Target_Industry"))
    )


def avg_severity_by_attack(selected: DataFrame) -> DataFrame:
    """Mean joined event severity per attack type, highest first; types without any dropped."""
    return (
        selected.groupBy("Attack_Type")
        .agg(F.avg("t2_avg_severity").alias("avg_severity"))
        .where(F.col("avg_severity").isNotNull())
        .orderBy(F.desc("avg_severity"), F.asc("Attack_Type"))
    )


def avg_data_by_attack(selected: DataFrame) -> DataFrame:
    """Mean joined compromised data per attack type, highest first; types without any dropped."""
    return (
        selected.groupBy("Attack_Type")
        .agg(F.avg("t3_avg_data_GB").alias("avg_data_GB"))
        .where(F.col("avg_data_GB").isNotNull())
        .orderBy(F.desc("avg_data_GB"), F.asc("Attack_Type"))
    )


def filter_domains(inc: DataFrame) -> DataFrame:
    """Distinct non-null years, attack types and industries offered by the dashboard filters."""
    wide = inc.select(
        F.col("Year").cast("string").alias("year"),
        F.col("Attack_Type").alias("attack_type"),
        F.col("Target_Industry").alias("industry"),
    )
    long = wide.unpivot([], ["year", "attack_type", "industry"], "dimension", "value")
    return long.where(F.col("value").isNotNull()).distinct().orderBy("dimension", "value")


def top_countries_by_incidents(selected: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with most incidents (ties at the cut to the smaller name), listed ascending."""
    counts = selected.where(F.col("Country").isNotNull()).groupBy("Country").agg(F.count(F.lit(1)).alias("incidents"))
    top = counts.orderBy(F.desc("incidents"), F.asc("Country")).limit(k)
    return top.orderBy(F.asc("incidents"), F.asc("Country"))


def top_countries_by_loss(selected: DataFrame, k: int = 15) -> DataFrame:
    """The k countries with the largest total loss (ties at the cut to the smaller name)."""
    totals = (
        selected.where(F.col("Country").isNotNull())
        .groupBy("Country")
        .agg(F.coalesce(F.sum("Financial_Loss_M"), F.lit(0.0)).alias("total_loss_M"))
    )
    return totals.orderBy(F.desc("total_loss_M"), F.asc("Country")).limit(k)


INCIDENT_DETAIL_COLUMNS = (
    "incident_id",
    "Country",
    "Year",
    "Attack_Type",
    "Target_Industry",
    "Financial_Loss_M",
    "Affected_Users",
    "t2_total_eventos",
    "t2_avg_severity",
    "t3_avg_data_GB",
)


def incident_detail(selected: DataFrame) -> DataFrame:
    """Every selected incident with its key figures, largest loss first (nulls last)."""
    return selected.select(*INCIDENT_DETAIL_COLUMNS).orderBy(
        F.desc_nulls_last("Financial_Loss_M"), F.asc("incident_id")
    )


PREVIEW_COLUMNS = (
    "incident_id",
    "Country",
    "Year",
    "Attack_Type",
    "Financial_Loss_M",
    "t2_total_eventos",
    "t2_avg_severity",
    "t3_avg_data_GB",
)


def preview(consolidated: DataFrame, columns: Sequence[str] = PREVIEW_COLUMNS, n: int = 5, key: str = "incident_id") -> DataFrame:
    """The ``n`` rows with the smallest key, projected to ``columns`` (repeated keys ordered by the rest)."""
    return consolidated.select(*columns).orderBy(key, *[c for c in columns if c != key]).limit(n)


def headline_kpis(selected: DataFrame, feed: DataFrame) -> DataFrame:
    """Dashboard headline: incidents, loss in billions, users in billions, countries, feed rows.

    The feed count ignores the selection. Both inputs are reduced by one
    aggregation over their union instead of joining two aggregates.
    """
    inc = selected.select(
        F.lit(True).alias("_inc"), "Financial_Loss_M", "Affected_Users", "Country"
    )
    fd = feed.select(
        F.lit(False).alias("_inc"),
        F.lit(None).cast("double").alias("Financial_Loss_M"),
        F.lit(None).cast("long").alias("Affected_Users"),
        F.lit(None).cast("string").alias("Country"),
    )
    agg = inc.unionByName(fd).agg(
        F.count(F.when(F.col("_inc"), 1)).alias("incidents"),
        F.sum("Financial_Loss_M").alias("_loss"),
        F.sum("Affected_Users").alias("_users"),
        F.count_distinct("Country").alias("countries"),
        F.count(F.when(~F.col("_inc"), 1)).alias("feed_events"),
    )
    return agg.select(
        F.col("incidents").cast("long").alias("incidents"),
        (F.coalesce(F.col("_loss"), F.lit(0.0)) / 1000.0).alias("loss_billions"),
        (F.coalesce(F.col("_users"), F.lit(0)).cast("double") / 1e9).alias("users_billions"),
        F.col("countries").cast("long").alias("countries"),
        F.col("feed_events").cast("long").alias("feed_events"),
    )


def dataset_profile(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Rows, columns and distinct leaf partitions (a null counting as one value) of a table."""
    parts = F.count_distinct(F.struct(*[F.col(c) for c in partition_columns]))
    return df.agg(F.count(F.lit(1)).alias("row_count"), parts.alias("partition_count")).select(
        F.col("row_count").cast("long"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.col("partition_count").cast("long"),
    )


# Charts from a pre-aggregated cube. A dashboard refresh computes every chart over the same
# selection; aggregating that selection once into additive measures per
# (Year, Attack_Type, Target_Industry, Country) lets every chart run over the cube's few rows.
# All charts share one cube plan, so Spark reuses its exchange: the selection is scanned once.

CUBE_KEYS = ("Year", "Attack_Type", "Target_Industry", "Country")


def incident_cube(selected: DataFrame) -> DataFrame:
    """Additive measures of the selection per (Year, Attack_Type, Target_Industry, Country)."""
    return selected.groupBy(*CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("Financial_Loss_M").alias("loss_sum"),
        F.count("Financial_Loss_M").alias("loss_n"),
        F.sum("Affected_Users").alias("users_sum"),
        F.sum("t2_avg_severity").alias("sev_sum"),
        F.count("t2_avg_severity").alias("sev_n"),
        F.sum("t3_avg_data_GB").alias("data_sum"),
        F.count("t3_avg_data_GB").alias("data_n"),
    )


def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.sum(total), F.nullif(F.sum(count), F.lit(0)))


def cube_charts(cube: DataFrame, feed: DataFrame) -> dict[str, DataFrame]:
    """Every aggregate chart of the dashboard, computed from :func:`incident_cube`."""
    n = F.sum("n").cast("long")
    by_type = cube.groupBy("Attack_Type")
    fd = feed.select(F.lit(None).cast("string").alias("Country"), F.lit(0).cast("long").alias("n"),
                     F.lit(None).cast("double").alias("loss_sum"), F.lit(None).cast("long").alias("users_sum"),
                     F.lit(1).alias("_feed"))
    kpi_rows = cube.select("Country", "n", "loss_sum", "users_sum", F.lit(0).alias("_feed")).unionByName(fd)
    headline = kpi_rows.agg(
        n.alias("incidents"),
        (F.coalesce(F.sum("loss_sum"), F.lit(0.0)) / 1000.0).alias("loss_billions"),
        (F.coalesce(F.sum("users_sum"), F.lit(0)).cast("double") / 1e9).alias("users_billions"),
        F.count_distinct("Country").alias("countries"),
        F.sum("_feed").cast("long").alias("feed_events"),
    ).select(F.coalesce(F.col("incidents"), F.lit(0)).alias("incidents"), "loss_billions", "users_billions",
             "countries", "feed_events")
    counts = by_type.agg(n.alias("incidents"))
    countries = cube.where(F.col("Country").isNotNull()).groupBy("Country")
    return {
        "headline_kpis": headline,
        "attack_distribution": counts.withColumn("share_pct", _share("incidents")).orderBy(
            F.desc("incidents"), F.asc("Attack_Type")),
        "loss_by_year_attack": cube.groupBy("Year", "Attack_Type").agg(
            F.coalesce(F.sum("loss_sum"), F.lit(0.0)).alias("total_loss_M")).orderBy("Year", "Attack_Type"),
        "incidents_by_year_attack": cube.groupBy("Year", "Attack_Type").agg(n.alias("incidents")).orderBy(
            "Year", "Attack_Type"),
        "avg_loss_by_attack": by_type.agg(_mean("loss_sum", "loss_n").alias("avg_loss_M")).orderBy(
            F.asc_nulls_last("avg_loss_M"), F.asc("Attack_Type")),
        "incidents_by_industry": cube.groupBy("Target_Industry").agg(n.alias("incidents")).orderBy(
            F.desc("incidents"), F.asc("Target_Industry")),
        "avg_severity_by_attack": by_type.agg(_mean("sev_sum", "sev_n").alias("avg_severity"))
        .where(F.col("avg_severity").isNotNull()).orderBy(F.desc("avg_severity"), F.asc("Attack_Type")),
        "avg_data_by_attack": by_type.agg(_mean("data_sum", "data_n").alias("avg_data_GB"))
        .where(F.col("avg_data_GB").isNotNull()).orderBy(F.desc("avg_data_GB"), F.asc("Attack_Type")),
        "top_countries_by_incidents": countries.agg(n.alias("incidents"))
        .orderBy(F.desc("incidents"), F.asc("Country")).limit(10).orderBy(F.asc("incidents"), F.asc("Country")),
        "top_countries_by_loss": countries.agg(F.coalesce(F.sum("loss_sum"), F.lit(0.0)).alias("total_loss_M"))
        .orderBy(F.desc("total_loss_M"), F.asc("Country")).limit(15),
    }


def yearly_attack_report(selected: DataFrame) -> DataFrame:
    """Incidents, their share, losses, users, countries and mean measures of each year and attack type of a selection."""
    groups = selected.groupBy("Year", "Attack_Type").agg(
        F.count("*").alias("incidents"),
        F.coalesce(F.sum("Financial_Loss_M"), F.lit(0.0)).alias("total_loss_M"),
        F.avg("Financial_Loss_M").alias("avg_loss_M"),
        F.coalesce(F.sum("Affected_Users"), F.lit(0)).alias("affected_users"),
        F.count_distinct("Country").alias("countries"),
        F.avg("t2_avg_severity").alias("avg_severity"),
        F.avg("t3_avg_data_GB").alias("avg_data_GB"),
    )
    share = 100.0 * F.col("incidents") / F.sum("incidents").over(Window.partitionBy())  # over a few groups, not rows
    return groups.select(
        "Year", "Attack_Type", "incidents", share.alias("share_pct"), "total_loss_M", "avg_loss_M", "affected_users",
        "countries", "avg_severity", "avg_data_GB")
