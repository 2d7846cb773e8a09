"""Demand from pick lines: valid lines, per-type and per-item distinct counts.

Distinct counts are exact ``count_distinct`` aggregates.  Spark plans a
single distinct count as a two-level aggregation: partial aggregation on
(group, carton), a shuffle on (group, carton), then a partial count per
group and a shuffle of those counts.  The big shuffle is hashed on the
carton as well as the group, so an item on a tenth of all lines, or a site
holding a third of them, is spread over every task instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from slotwise.functions.dates import utc_week
from slotwise.functions.predicates import VALID_LINE_SQL, valid_in_scope, valid_line
from slotwise.params import BREAKPACK, DEMAND_SCOPE, FULL_CASE, SUMMARY_SCOPE, PickScope

# Base-2 logarithm of a distinct-count sketch's buckets; errors stay near 1%.
SKETCH_LG_K = 14

PICK_TYPE_SUMMARY_SCHEMA = StructType([StructField("pick_type", StringType()),
                                       StructField("carton_count", LongType()),
                                       StructField("sku_count", LongType())])


def valid_pick_lines(picks: DataFrame, scope: PickScope = SUMMARY_SCOPE) -> DataFrame:
    """Lines passing the valid-line rule inside ``scope``, unchanged, repeats kept."""
    return picks.where(valid_in_scope(scope))


def pick_type_summary(picks: DataFrame, scope: PickScope = SUMMARY_SCOPE) -> DataFrame:
    """Distinct cartons and items per pick type over the scoped valid lines."""
    return (valid_pick_lines(picks, scope)
            .groupBy("pick_type")
            .agg(F.count_distinct("carton_id").alias("carton_count"),
                 F.count_distinct("sku").alias("sku_count")))


def sku_demand(picks: DataFrame, scope: PickScope = DEMAND_SCOPE) -> DataFrame:
    """Distinct cartons per item: the demand measure of the whole study."""
    return (valid_pick_lines(picks, scope)
            .groupBy("sku")
            .agg(F.count_distinct("carton_id").alias("carton_count")))


def cartons_by_type(picks: DataFrame, scope: PickScope = SUMMARY_SCOPE) -> DataFrame:
    """Per item: distinct cartons in total, of breakpack and of full-case picking.

    One pass: reduce to one row per (item, carton) with type flags, then
    count and sum per item.  Two shuffles and no triple expansion of the
    lines, which three separate distinct counts would need.
    """
    lines = valid_pick_lines(picks, scope)
    per_carton = (lines.groupBy("sku", "carton_id")
                  .agg(F.max((F.col("pick_type") == BREAKPACK).cast("int")).alias("bp"),
                       F.max((F.col("pick_type") == FULL_CASE).cast("int")).alias("fc")))
    return (per_carton.groupBy("sku")
            .agg(F.count(F.lit(1)).alias("carton_count"),
                 F.coalesce(F.sum("bp"), F.lit(0)).cast("long").alias("breakpack_cartons"),
                 F.coalesce(F.sum("fc"), F.lit(0)).cast("long").alias("full_case_cartons")))


def sku_demand_by_site_period(picks: DataFrame, business_unit: str = "CONTRACT") -> DataFrame:
    """Network-wide distinct cartons per site, year, period, pick type and item."""
    scope = PickScope(site=None, years=None, business_unit=business_unit, periods=None, hub=None,
                      pick_type=None)
    return (valid_pick_lines(picks, scope)
            .groupBy("site_code", "fiscal_year", "fiscal_period", "pick_type", "sku")
            .agg(F.count_distinct("carton_id").alias("carton_count")))


def pick_type_mix_by_site(picks: DataFrame, business_unit: str = "CONTRACT") -> DataFrame:
    """The pick-type summary for every site, hub, year and period at once."""
    scope = PickScope(site=None, years=None, business_unit=business_unit, periods=None, hub=None,
                      pick_type=None)
    return (valid_pick_lines(picks, scope)
            .groupBy("site_code", "hub", "fiscal_year", "fiscal_period", "pick_type")
            .agg(F.count_distinct("carton_id").alias("carton_count"),
                 F.count_distinct("sku").alias("sku_count")))


def pick_type_trend(picks: DataFrame, business_unit: str = "CONTRACT") -> DataFrame:
    """Distinct cartons and lines per site, pick type and week of picking (weeks start on Monday)."""
    scope = PickScope(site=None, years=None, business_unit=business_unit, periods=None, hub=None,
                      pick_type=None)
    week = utc_week("picked_at").alias("week_start")
    return (valid_pick_lines(picks, scope)
            .groupBy("site_code", "pick_type", week)
            .agg(F.count_distinct("carton_id").alias("carton_count"), F.count(F.lit(1)).alias("line_count")))


def approx_distinct(column: str, lg_k: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_sku_demand(picks: DataFrame, business_unit: str = "CONTRACT",
                      pick_type: str = FULL_CASE, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct cartons per item over all sites, years and periods.

    Sketches merge map-side, so no line-level shuffle happens, and stay as
    small as the few cartons of a rare item; repeated lines cannot inflate one.
    """
    scope = PickScope(site=None, years=None, business_unit=business_unit, periods=None, hub=None,
                      pick_type=pick_type)
    return (valid_pick_lines(picks, scope)
            .groupBy("sku")
            .agg(approx_distinct("carton_id", lg_k).alias("carton_count")))


def approx_pick_type_summary(picks: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct cartons and items per site and pick type, whole history."""
    return (picks.where(valid_line())
            .groupBy("site_code", "pick_type")
            .agg(approx_distinct("carton_id", lg_k).alias("carton_count"),
                 approx_distinct("sku", lg_k).alias("sku_count")))


PICK_TYPE_SUMMARY_SQL = f"""
SELECT pick_type,
       CAST(COUNT(DISTINCT carton_id) AS BIGINT) AS carton_count,
       CAST(COUNT(DISTINCT sku) AS BIGINT) AS sku_count
FROM carton_picks
WHERE {VALID_LINE_SQL}
  AND fiscal_year = '2023' AND business_unit = 'CONTRACT'
  AND fiscal_period IN ('1_CTS', '2_CTS', '3_CTS')
  AND site_code = '00864' AND hub = 'Holtor Hub'
GROUP BY pick_type
"""

SKU_DEMAND_SQL = f"""
SELECT sku, CAST(COUNT(DISTINCT carton_id) AS BIGINT) AS carton_count
FROM carton_picks
WHERE {VALID_LINE_SQL}
  AND fiscal_year = '2023' AND business_unit = 'CONTRACT' AND fiscal_period = '4_CTS'
  AND site_code = '00864' AND pick_type = 'FULL CASE'
GROUP BY sku
"""

VALID_PICK_LINES_SQL = f"""
SELECT * FROM carton_picks
WHERE {VALID_LINE_SQL}
  AND fiscal_year = '2023' AND business_unit = 'CONTRACT'
  AND fiscal_period IN ('1_CTS', '2_CTS', '3_CTS')
  AND site_code = '00864' AND hub = 'Holtor Hub'
"""

CARTONS_BY_TYPE_SQL = f"""
SELECT sku,
       CAST(COUNT(DISTINCT carton_id) AS BIGINT) AS carton_count,
       CAST(COUNT(DISTINCT CASE WHEN pick_type = 'CONVEY BREAKPACK' THEN carton_id END) AS BIGINT)
         AS breakpack_cartons,
       CAST(COUNT(DISTINCT CASE WHEN pick_type = 'FULL CASE' THEN carton_id END) AS BIGINT)
         AS full_case_cartons
FROM carton_picks
WHERE {VALID_LINE_SQL}
  AND fiscal_year = '2023' AND business_unit = 'CONTRACT'
  AND fiscal_period IN ('1_CTS', '2_CTS', '3_CTS')
  AND site_code = '00864' AND hub = 'Holtor Hub'
GROUP BY sku
"""

SKU_DEMAND_BY_SITE_PERIOD_SQL = f"""
SELECT site_code, fiscal_year, fiscal_period, pick_type, sku,
       CAST(COUNT(DISTINCT carton_id) AS BIGINT) AS carton_count
FROM carton_picks
WHERE {VALID_LINE_SQL} AND business_unit = 'CONTRACT'
GROUP BY site_code, fiscal_year, fiscal_period, pick_type, sku
"""

PICK_TYPE_MIX_BY_SITE_SQL = f"""
SELECT site_code, hub, fiscal_year, fiscal_period, pick_type,
       CAST(COUNT(DISTINCT carton_id) AS BIGINT) AS carton_count,
       CAST(COUNT(DISTINCT sku) AS BIGINT) AS sku_count
FROM carton_picks
WHERE {VALID_LINE_SQL} AND business_unit = 'CONTRACT'
GROUP BY site_code, hub, fiscal_year, fiscal_period, pick_type
"""

PICK_TYPE_TREND_SQL = f"""
SELECT site_code, pick_type, CAST(date_trunc('week', picked_at) AS DATE) AS week_start,
       CAST(COUNT(DISTINCT carton_id) AS BIGINT) AS carton_count, CAST(COUNT(*) AS BIGINT) AS line_count
FROM carton_picks
WHERE {VALID_LINE_SQL} AND business_unit = 'CONTRACT'
GROUP BY site_code, pick_type, CAST(date_trunc('week', picked_at) AS DATE)
"""
