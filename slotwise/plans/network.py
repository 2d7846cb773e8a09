"""Network-wide jobs: every site at once, and profiles of the whole pick archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import clustering, features, leaders, pareto, quality, scoped_counts
from slotwise.operators.master import ITEM_MASTER_BY_SITE_SQL
from slotwise.plans.jobs import SEGMENT_INPUT, item_master_by_site_frame
from slotwise.params import FULL_CASE
from slotwise.session import run_folder
from slotwise.sources.tables import Tables

YEAR = ("site_code", "fiscal_year")
CONTRACT = scoped_counts.ANYWHERE.with_(business_unit="CONTRACT")


def segment_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Six demand/space segments per site, each site scaled and fitted on its own items."""
    items = features.with_space(item_master_by_site_frame(spark, base)).select(
        "site_number", *SEGMENT_INPUT).checkpoint(eager=True)
    labelled = clustering.segment_groups(items, "site_number")
    return labelled.select("site_number", "sku", "carton_count", "total_space", "forecast_2wk",
                           "total_space_z", "forecast_2wk_z", "cluster")


def space_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Two-week space per site for all full-case items and for the demand head."""
    master = item_master_by_site_frame(spark, base).checkpoint(eager=True)
    spaced = features.with_space(master)
    everything = (spaced.groupBy("site_number")
                  .agg(F.count(F.lit(1)).alias("master_rows"),
                       F.coalesce(F.sum("total_space"), F.lit(0.0)).alias("master_space"),
                       F.count(F.when(F.col("total_space").isNull(), 1)).alias("rows_without_space")))
    head = (pareto.pareto_head_by_site(master).groupBy("site_number")
            .agg(F.count(F.lit(1)).alias("head_rows"),
                 F.coalesce(F.sum("total_space"), F.lit(0.0)).alias("head_space")))
    return (everything.join(head, "site_number", "left")
            .select("site_number", "master_rows", F.coalesce("head_rows", F.lit(0)).cast("long").alias("head_rows"),
                    "master_space", F.coalesce("head_space", F.lit(0.0)).alias("head_space"),
                    F.col("rows_without_space").cast("long")))


def approx_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct non-NULL values of every pick-line column, exact for small columns."""
    return quality.approx_distinct_profile(Tables(spark, base).carton_picks)


def stored_counts(spark: SparkSession, base: str, output: str | None = None) -> str:
    """Store the counts that answer for any sites and periods; their folder."""
    folder = output or run_folder(spark, "scoped_counts")
    scoped_counts.store_counts(Tables(spark, base).carton_picks, folder)
    return folder


def pick_type_mix_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cartons and items per site, year and pick type over all its periods and hubs, from stored counts."""
    return scoped_counts.pick_type_summary(spark, stored_counts(spark, base), CONTRACT, YEAR)


def sku_demand_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Distinct full-case cartons per site, year and item over all its periods and hubs, from stored counts."""
    return scoped_counts.sku_demand(spark, stored_counts(spark, base), CONTRACT.with_(pick_type=FULL_CASE), YEAR)


def network_demand_leaders(spark: SparkSession, base: str) -> DataFrame:
    """The 20 items in most full-case cartons over all sites and years."""
    return leaders.demand_leaders(Tables(spark, base).carton_picks)


SPACE_BY_SITE_SQL = f"""
WITH m AS (SELECT site_number, unit_volume * (forecast_4wk * 2 / 4) AS space FROM ({ITEM_MASTER_BY_SITE_SQL}) x),
h AS (SELECT site_number, COUNT(*) AS n, COALESCE(SUM(total_space), 0) AS space
      FROM ({pareto.PARETO_HEAD_BY_SITE_SQL}) x GROUP BY site_number)
SELECT m.site_number, COUNT(*) AS master_rows, COALESCE(MAX(h.n), 0) AS head_rows,
       COALESCE(SUM(m.space), 0) AS master_space, COALESCE(MAX(h.space), 0) AS head_space,
       COUNT(*) - COUNT(m.space) AS rows_without_space
FROM m LEFT JOIN h ON h.site_number = m.site_number
GROUP BY m.site_number
"""
