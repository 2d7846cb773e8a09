"""Site assortment: how many items each site lists, and how many are active.

The established report's active-item figure counts distinct values of
``sku if active else 0``: every site with any inactive row gains one.  Both
that sentinel figure and the exact count are kept.  Counting reduces the table to one
row per (site, name, item) first, so the second aggregation only sees items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.formatting import si_label
from slotwise.params import ACTIVE_STATUS, INACTIVE_SENTINEL

TOP_SITES = 20


def site_assortment_counts(assortment: DataFrame) -> DataFrame:
    """Per (site number, site name): distinct items, sentinel active count, exact active count."""
    active = F.coalesce(F.col("purchase_status") == ACTIVE_STATUS, F.lit(False))
    per_item = (assortment.groupBy("site_number", "site_name", "sku")
                .agg(F.max(active.cast("int")).alias("_active"),
                     F.max((~active).cast("int")).alias("_inactive")))
    counted = (per_item.groupBy("site_number", "site_name")
               .agg(F.count("sku").alias("sku_count"),
                    F.count(F.when((F.col("_active") == 1) & F.col("sku").isNotNull(), 1))
                    .alias("active_sku_count_exact"),
                    F.max("_inactive").alias("_has_inactive"),
                    F.max(((F.col("_active") == 1) & (F.col("sku") == INACTIVE_SENTINEL)).cast("int"))
                    .alias("_sentinel_taken")))
    adds_sentinel = (F.col("_has_inactive") == 1) & (F.col("_sentinel_taken") == 0)
    return counted.select(
        "site_number", "site_name", "sku_count",
        (F.col("active_sku_count_exact") + adds_sentinel.cast("long")).alias("active_sku_count"),
        "active_sku_count_exact")


def top_sites(assortment: DataFrame, n: int = TOP_SITES) -> DataFrame:
    """The ``n`` groups with the most active items (sentinel count), numbered from 1."""
    order = [F.col("active_sku_count").desc(), F.col("site_number").asc_nulls_first(),
             F.col("site_name").asc_nulls_first()]
    top = site_assortment_counts(assortment).orderBy(*order).limit(n)
    # The window below runs over at most n rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "site_number", "site_name", "sku_count", "active_sku_count", "active_sku_count_exact")


def site_chart_data(assortment: DataFrame, n: int = TOP_SITES) -> DataFrame:
    """Bar chart data of the top sites: value and a three-significant-digit SI label."""
    return top_sites(assortment, n).select(
        "position", "site_name", F.col("active_sku_count").alias("value"),
        si_label(F.col("active_sku_count")).alias("label"))


def assortment_status_breakdown(assortment: DataFrame) -> DataFrame:
    """Distinct items per site and raw purchase status; name variants of a site merge."""
    return (assortment.groupBy("site_number", "purchase_status")
            .agg(F.count_distinct("sku").alias("sku_count")))


SITE_ASSORTMENT_COUNTS_SQL = """
SELECT site_number, site_name,
       CAST(COUNT(DISTINCT sku) AS BIGINT) AS sku_count,
       CAST(COUNT(DISTINCT CASE WHEN purchase_status = 'A' THEN sku ELSE 0 END) AS BIGINT) AS active_sku_count,
       CAST(COUNT(DISTINCT CASE WHEN purchase_status = 'A' THEN sku END) AS BIGINT) AS active_sku_count_exact
FROM site_assortment
GROUP BY site_number, site_name
"""

TOP_SITES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY active_sku_count DESC, site_number, site_name) AS INTEGER)
         AS position, *
FROM ({SITE_ASSORTMENT_COUNTS_SQL}) c
ORDER BY active_sku_count DESC, site_number, site_name
LIMIT 20
"""

ASSORTMENT_STATUS_BREAKDOWN_SQL = """
SELECT site_number, purchase_status, CAST(COUNT(DISTINCT sku) AS BIGINT) AS sku_count
FROM site_assortment GROUP BY site_number, purchase_status
"""
