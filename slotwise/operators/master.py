"""The item master: demand per item joined to its attributes and a forecast snapshot.

Demand comes out of its aggregation hash-partitioned by ``sku``; both left
joins are on ``sku`` and the whole-row DISTINCT groups by a superset of
``sku``, so Spark reuses that one partitioning for the joins and the
deduplication.  Small attribute or forecast sides are broadcast by the
adaptive planner from their measured size, large ones are sort-merge joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.predicates import VALID_LINE_SQL
from slotwise.operators.demand import sku_demand, valid_pick_lines
from slotwise.params import DEFAULT_MASTER, MasterScope
from slotwise.sources.tables import ATTRIBUTE_COLUMNS

FORECAST_COLUMNS = ("forecast_sku", "forecast_site", "forecast_4wk", "vendor_name", "vendor_id",
                    "lead_time_quoted", "lead_time_forecast", "order_cycle_weeks")
SNAPSHOT_COLUMNS = ("sku", "site_number", "units_on_hand", "forecast_4wk", "vendor_name", "vendor_id",
                    "lead_time_quoted", "lead_time_forecast", "order_cycle_weeks")
MASTER_COLUMNS = ("sku", "carton_count") + ATTRIBUTE_COLUMNS + FORECAST_COLUMNS


def distinct_item_details(attributes: DataFrame, site: str | None = "864") -> DataFrame:
    """Attribute rows of one site (every site when ``None``), distinct over all 11 columns.

    Hash-partitioned on ``sku`` before deduplicating: that one shuffle serves
    the DISTINCT (sku is among its columns) and the join on ``sku`` after it.
    """
    rows = attributes if site is None else attributes.where(F.col("site_number") == site)
    return rows.select("sku", *ATTRIBUTE_COLUMNS).repartition("sku").distinct()


def forecast_snapshot(forecasts: DataFrame, site: str = "864",
                      run_date: dt.date = dt.date(2023, 5, 2)) -> DataFrame:
    """Every forecast row of one site on one exact run date, repeats and conflicts kept."""
    return (forecasts.where((F.col("site_number") == site) & (F.col("run_date") == F.lit(run_date)))
            .select(*SNAPSHOT_COLUMNS))


def _as_forecast_side(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumnsRenamed({"sku": "forecast_sku", "site_number": "forecast_site"})


def join_item_details(demand: DataFrame, details: DataFrame) -> DataFrame:
    """Left join per-item demand to attribute rows; items without any keep NULLs."""
    return demand.join(details, "sku", "left").select("sku", "carton_count", *ATTRIBUTE_COLUMNS)


def join_forecast(demand: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Left join per-item demand to a snapshot, keeping its own key as ``forecast_sku``."""
    right = _as_forecast_side(snapshot)
    return (demand.join(right, F.col("sku") == F.col("forecast_sku"), "left")
            .select("sku", "carton_count", "forecast_sku", "forecast_site", "units_on_hand",
                    "forecast_4wk", "vendor_name", "vendor_id", "lead_time_quoted", "lead_time_forecast",
                    "order_cycle_weeks"))


def item_master_from(demand: DataFrame, details: DataFrame, snapshot: DataFrame,
                     distinct: bool = True) -> DataFrame:
    """Compose demand, attribute rows and a snapshot into the 20-column master."""
    right = _as_forecast_side(snapshot).drop("units_on_hand")
    joined = (demand.join(details, "sku", "left")
              .join(right, F.col("sku") == F.col("forecast_sku"), "left")
              .select(*MASTER_COLUMNS))
    return joined.distinct() if distinct else joined


def item_master(picks: DataFrame, attributes: DataFrame, forecasts: DataFrame,
                scope: MasterScope = DEFAULT_MASTER) -> DataFrame:
    """Item master of one site: demand, attributes, forecast and vendor terms."""
    demand = sku_demand(picks, scope.demand)
    details = distinct_item_details(attributes, scope.detail_site)
    snapshot = forecast_snapshot(forecasts, scope.forecast_site, scope.run_date)
    return item_master_from(demand, details, snapshot, scope.distinct)


def site_number_of(site_code_col: str = "site_code"):
    """Padded pick-archive code to the unpadded site number: '00864' -> '864', '00000' -> '0'."""
    stripped = F.regexp_replace(F.col(site_code_col), "^0+", "")
    return F.when(F.col(site_code_col).isNull(), F.lit(None).cast("string")).when(
        stripped == "", F.lit("0")).otherwise(stripped)


def item_master_by_site(picks: DataFrame, attributes: DataFrame, forecasts: DataFrame,
                        scope: MasterScope = DEFAULT_MASTER) -> DataFrame:
    """Item masters of every site in one pass, each with its own attributes and snapshot.

    Demand is counted per (site, item) with any hub; joins are on
    (site_number, sku), so the busiest site's rows spread over all tasks by
    item rather than landing in one task by site.
    """
    demand_scope = scope.demand.with_(site=None, hub=None)
    demand = (valid_pick_lines(picks, demand_scope)
              .withColumn("site_number", site_number_of())
              .groupBy("site_number", "sku")
              .agg(F.count_distinct("carton_id").alias("carton_count")))
    details = (attributes.select("site_number", "sku", *ATTRIBUTE_COLUMNS)
               .repartition("site_number", "sku").distinct())
    snapshot = (forecasts.where(F.col("run_date") == F.lit(scope.run_date))
                .select(F.col("sku").alias("forecast_sku"), F.col("site_number").alias("forecast_site"),
                        "forecast_4wk", "vendor_name", "vendor_id", "lead_time_quoted",
                        "lead_time_forecast", "order_cycle_weeks"))
    joined = (demand.join(details, ["site_number", "sku"], "left")
              .join(snapshot, (F.col("site_number") == F.col("forecast_site"))
                    & (F.col("sku") == F.col("forecast_sku")), "left")
              .select("site_number", *MASTER_COLUMNS))
    return joined.distinct()


_MASTER_VALID_SQL = f"""{VALID_LINE_SQL}
      AND fiscal_year = '2023' AND business_unit = 'CONTRACT'
      AND fiscal_period IN ('1_CTS', '2_CTS', '3_CTS') AND pick_type = 'FULL CASE'"""

MASTER_DEMAND_SQL = f"""
    SELECT sku, CAST(COUNT(DISTINCT carton_id) AS BIGINT) AS carton_count
    FROM carton_picks
    WHERE {_MASTER_VALID_SQL} AND site_code = '00864' AND hub = 'Holtor Hub'
    GROUP BY sku"""

_ATTRS = ", ".join(ATTRIBUTE_COLUMNS)
_A_ATTRS = ", ".join(f"a.{c}" for c in ATTRIBUTE_COLUMNS)
_F_COLS = """f.sku AS forecast_sku, f.site_number AS forecast_site, f.forecast_4wk, f.vendor_name,
       f.vendor_id, f.lead_time_quoted, f.lead_time_forecast, f.order_cycle_weeks"""


def _master_sql(detail_filter: str) -> str:
    return f"""
SELECT DISTINCT d.sku, d.carton_count, {_A_ATTRS},
       {_F_COLS}
FROM ({MASTER_DEMAND_SQL}) d
LEFT JOIN (SELECT DISTINCT sku, {_ATTRS} FROM item_attributes {detail_filter}) a ON d.sku = a.sku
LEFT JOIN (SELECT * FROM replenishment_forecasts
           WHERE site_number = '864' AND run_date = DATE '2023-05-02') f ON d.sku = f.sku
"""


ITEM_MASTER_SQL = _master_sql("WHERE site_number = '864'")
ITEM_MASTER_ALL_SITES_SQL = _master_sql("")

DISTINCT_ITEM_DETAILS_SQL = f"""
SELECT DISTINCT sku, {_ATTRS} FROM item_attributes WHERE site_number = '864'
"""

LOAD_FORECAST_SNAPSHOT_SQL = """
SELECT sku, site_number, units_on_hand, forecast_4wk, vendor_name, vendor_id, lead_time_quoted,
       lead_time_forecast, order_cycle_weeks
FROM replenishment_forecasts WHERE site_number = '864' AND run_date = DATE '2023-05-02'
"""

JOIN_ITEM_DETAILS_SQL = f"""
SELECT d.sku, d.carton_count, {_A_ATTRS}
FROM ({MASTER_DEMAND_SQL}) d
LEFT JOIN (SELECT DISTINCT sku, {_ATTRS} FROM item_attributes WHERE site_number = '864') a
  ON d.sku = a.sku
"""

JOIN_FORECAST_SQL = f"""
SELECT d.sku, d.carton_count, f.sku AS forecast_sku, f.site_number AS forecast_site, f.units_on_hand,
       f.forecast_4wk, f.vendor_name, f.vendor_id, f.lead_time_quoted, f.lead_time_forecast,
       f.order_cycle_weeks
FROM ({MASTER_DEMAND_SQL}) d
LEFT JOIN (SELECT * FROM replenishment_forecasts
           WHERE site_number = '864' AND run_date = DATE '2023-05-02') f ON d.sku = f.sku
"""

ITEM_MASTER_BY_SITE_SQL = f"""
WITH d AS (
  SELECT CASE WHEN ltrim(site_code, '0') = '' THEN '0' ELSE ltrim(site_code, '0') END AS site_number,
         sku, CAST(COUNT(DISTINCT carton_id) AS BIGINT) AS carton_count
  FROM carton_picks WHERE {_MASTER_VALID_SQL}
  GROUP BY 1, 2)
SELECT DISTINCT d.site_number, d.sku, d.carton_count, {_A_ATTRS}, {_F_COLS}
FROM d
LEFT JOIN (SELECT DISTINCT site_number, sku, {_ATTRS} FROM item_attributes) a
  ON d.site_number = a.site_number AND d.sku = a.sku
LEFT JOIN (SELECT * FROM replenishment_forecasts WHERE run_date = DATE '2023-05-02') f
  ON d.site_number = f.site_number AND d.sku = f.sku
"""

ITEM_MASTER_BY_RUN_SQL = f"""
SELECT DISTINCT f.run_date, d.sku, d.carton_count, {_A_ATTRS}, {_F_COLS}
FROM ({MASTER_DEMAND_SQL}) d
LEFT JOIN (SELECT DISTINCT sku, {_ATTRS} FROM item_attributes WHERE site_number = '864') a ON d.sku = a.sku
LEFT JOIN (SELECT * FROM replenishment_forecasts WHERE site_number = '864' AND year(run_date) = 2023) f ON d.sku = f.sku
"""
