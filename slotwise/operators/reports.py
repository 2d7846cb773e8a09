"""Reports over the item master, the demand head and the segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.formatting import percent_label, thousands
from slotwise.operators.clustering import DEFAULT_CENTRES, Z_FEATURES, assign_nearest
from slotwise.operators.features import standardize
from slotwise.operators.pareto import demand_order


def carton_control_total(master: DataFrame) -> DataFrame:
    """Rows, distinct items, summed and largest carton count of the item master."""
    return master.agg(F.count(F.lit(1)).alias("master_rows"),
                      F.count_distinct("sku").alias("distinct_skus"),
                      F.coalesce(F.sum("carton_count"), F.lit(0)).cast("long").alias("total_cartons"),
                      F.max("carton_count").cast("long").alias("max_cartons"))


def distinct_profile(df: DataFrame) -> DataFrame:
    """Distinct non-NULL values of every column, one row per column, in column order."""
    wide = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns])
    return wide.unpivot([], list(df.columns), "column_name", "distinct_count")


def item_master_gap_report(master: DataFrame) -> DataFrame:
    """Items without attributes or forecast, and rows repeated by join fan-out.

    The first aggregation is by item, on the partitioning the master already has.
    """
    per_item = (master.groupBy("sku")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.max(F.col("dept_id").isNull().cast("int")).alias("no_attr"),
                     F.max(F.col("forecast_sku").isNull().cast("int")).alias("no_fc"),
                     F.max("carton_count").alias("cartons")))
    return per_item.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("master_rows"),
        F.count("sku").alias("distinct_skus"),
        F.count(F.when((F.col("no_attr") == 1) & F.col("sku").isNotNull(), 1)).alias("skus_without_attributes"),
        F.count(F.when((F.col("no_fc") == 1) & F.col("sku").isNotNull(), 1)).alias("skus_without_forecast"),
        F.count(F.when((F.col("rows") > 1) & F.col("sku").isNotNull(), 1)).alias("fanned_out_skus"),
        (F.coalesce(F.sum("rows"), F.lit(0)) - F.count("sku")).cast("long").alias("extra_rows"),
        F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("cartons") * (F.col("rows") - 1))), F.lit(0))
        .cast("long").alias("cartons_double_counted"))


def top_demand_items(master: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the most cartons, numbered in order."""
    order = demand_order(master.columns)
    top = master.orderBy(*order).limit(n)
    # The window below runs over at most n rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "sku", "carton_count", "description", "unit_volume", "forecast_4wk")


def head_space_by_department(head: DataFrame) -> DataFrame:
    """Space, cartons and forecast of the head per department, with space shares."""
    per = (head.groupBy("dept_id", "dept_name")
           .agg(F.count_distinct("sku").alias("items"), F.count(F.lit(1)).alias("head_rows"),
                F.coalesce(F.sum("carton_count"), F.lit(0)).cast("long").alias("cartons"),
                F.coalesce(F.sum("total_space"), F.lit(0.0)).alias("total_space"),
                F.coalesce(F.sum("forecast_2wk"), F.lit(0.0)).alias("forecast_2wk")))
    # The share divides by a sum over the per-department rows only.
    everything = Window.partitionBy()
    return per.withColumn("space_pct", F.try_divide(F.col("total_space") * 100.0,
                                                     F.sum("total_space").over(everything)))


def head_vendor_summary(head: DataFrame) -> DataFrame:
    """Items, cartons, space and mean quoted lead time of the head per vendor."""
    return (head.groupBy("vendor_id", "vendor_name")
            .agg(F.count_distinct("sku").alias("items"),
                 F.coalesce(F.sum("carton_count"), F.lit(0)).cast("long").alias("cartons"),
                 F.coalesce(F.sum("total_space"), F.lit(0.0)).alias("total_space"),
                 F.avg("lead_time_quoted").alias("mean_lead_time_quoted")))


def vendor_lead_time_gap(head: DataFrame) -> DataFrame:
    """Per vendor of the head: items, space, mean quoted and forecast lead times and their mean gap.

    The gap averages forecast minus quoted over rows carrying both, so a
    vendor whose real lead times run past its terms shows a positive gap.
    """
    gap = F.col("lead_time_forecast") - F.col("lead_time_quoted")
    return (head.groupBy("vendor_id", "vendor_name")
            .agg(F.count_distinct("sku").alias("items"),
                 F.coalesce(F.sum("total_space"), F.lit(0.0)).alias("total_space"),
                 F.avg("lead_time_quoted").alias("mean_lead_time_quoted"),
                 F.avg("lead_time_forecast").alias("mean_lead_time_forecast"),
                 F.avg(gap).alias("mean_lead_time_gap")))


def days_of_cover(snapshot: DataFrame, demand: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Stock on hand over the daily forecast for every snapshot row of an item with demand.

    The daily forecast is the four-week forecast over 28 days; cover is NULL
    without stock or a positive forecast.  ``cover_flag`` compares cover with
    the horizon the slots are sized for: under, even or over.
    """
    daily = F.col("forecast_4wk") / 28.0
    cover = F.when(F.col("forecast_4wk") > 0, F.col("units_on_hand") / daily)
    flag = (F.when(F.col("days_of_cover") < horizon_days, F.lit("under"))
            .when(F.col("days_of_cover") > horizon_days, F.lit("over"))
            .when(F.col("days_of_cover").isNotNull(), F.lit("even")))
    items = snapshot.join(demand.select("sku"), "sku", "left_semi")
    return (items.select("sku", "units_on_hand", "forecast_4wk", daily.alias("daily_forecast"),
                         cover.alias("days_of_cover"))
            .withColumn("cover_flag", flag))


def cluster_department_mix(head: DataFrame, centres=DEFAULT_CENTRES) -> DataFrame:
    """Head rows and space per (given-centre cluster, department), each row labelled on its own point."""
    labelled = assign_nearest(standardize(head), Z_FEATURES, centres, distance=None)
    return (labelled.groupBy("cluster", "dept_name")
            .agg(F.count(F.lit(1)).alias("head_rows"),
                 F.coalesce(F.sum("total_space"), F.lit(0.0)).alias("total_space")))


def pick_type_summary_formatted(summary: DataFrame) -> DataFrame:
    return summary.select("pick_type", thousands(F.col("carton_count")).alias("carton_count_text"),
                          thousands(F.col("sku_count")).alias("sku_count_text"))


def cluster_profile_formatted(profile: DataFrame) -> DataFrame:
    return profile.select("*", percent_label(F.col("usage_pct")).alias("usage_label"),
                          percent_label(F.col("volume_pct")).alias("volume_label"))


def cluster_label_crosstab(both: DataFrame) -> DataFrame:
    """Rows per (head-fit cluster, all-items-fit cluster) pair."""
    return (both.groupBy("head_cluster", "all_cluster")
            .agg(F.count(F.lit(1)).alias("items")))


# Cross-check SQL (DuckDB dialect) over the source tables registered by name.
def _master() -> str:
    from slotwise.operators.master import ITEM_MASTER_SQL
    return ITEM_MASTER_SQL


def _head() -> str:
    from slotwise.operators.pareto import PARETO_HEAD_SQL
    return PARETO_HEAD_SQL


def _scaled_head() -> str:
    return f"""
WITH h AS ({_head()}),
s AS (SELECT AVG(total_space) AS ms, STDDEV_POP(total_space) AS ss,
             AVG(forecast_2wk) AS mf, STDDEV_POP(forecast_2wk) AS sf FROM h)
SELECT h.*,
       COALESCE((total_space - ms) / CASE WHEN ss IS NULL OR ss = 0 THEN 1.0 ELSE ss END, 0.0) AS zs,
       COALESCE((forecast_2wk - mf) / CASE WHEN sf IS NULL OR sf = 0 THEN 1.0 ELSE sf END, 0.0) AS zf
FROM h, s"""


def _nearest_default_centre() -> str:
    """Index of the nearest default centre to (zs, zf), lowest index on ties."""
    terms = [f"struct_pack(d := (zs - ({x}))*(zs - ({x})) + (zf - ({y}))*(zf - ({y})), i := {i})"
             for i, (x, y) in enumerate(DEFAULT_CENTRES)]
    return f"CAST(list_min([{', '.join(terms)}]).i AS INTEGER)"


CARTON_CONTROL_TOTAL_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS master_rows, CAST(COUNT(DISTINCT sku) AS BIGINT) AS distinct_skus,
       CAST(COALESCE(SUM(carton_count), 0) AS BIGINT) AS total_cartons,
       CAST(MAX(carton_count) AS BIGINT) AS max_cartons
FROM ({_master()}) m
"""

ITEM_MASTER_GAP_REPORT_SQL = f"""
WITH per AS (
  SELECT sku, COUNT(*) AS n, MAX(CASE WHEN dept_id IS NULL THEN 1 ELSE 0 END) AS no_attr,
         MAX(CASE WHEN forecast_sku IS NULL THEN 1 ELSE 0 END) AS no_fc, MAX(carton_count) AS cartons
  FROM ({_master()}) m GROUP BY sku)
SELECT CAST(SUM(n) AS BIGINT) AS master_rows, CAST(COUNT(sku) AS BIGINT) AS distinct_skus,
       CAST(COUNT(*) FILTER (WHERE no_attr = 1) AS BIGINT) AS skus_without_attributes,
       CAST(COUNT(*) FILTER (WHERE no_fc = 1) AS BIGINT) AS skus_without_forecast,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS fanned_out_skus,
       CAST(SUM(n) - COUNT(sku) AS BIGINT) AS extra_rows,
       CAST(COALESCE(SUM(CASE WHEN n > 1 THEN cartons * (n - 1) END), 0) AS BIGINT) AS cartons_double_counted
FROM per
"""

HEAD_SPACE_BY_DEPARTMENT_SQL = f"""
WITH g AS (
  SELECT dept_id, dept_name, CAST(COUNT(DISTINCT sku) AS BIGINT) AS items, CAST(COUNT(*) AS BIGINT) AS head_rows,
         CAST(COALESCE(SUM(carton_count), 0) AS BIGINT) AS cartons,
         COALESCE(SUM(total_space), 0.0) AS total_space, COALESCE(SUM(forecast_2wk), 0.0) AS forecast_2wk
  FROM ({_head()}) h GROUP BY dept_id, dept_name)
SELECT g.*, CASE WHEN SUM(total_space) OVER () = 0 THEN NULL
                 ELSE total_space * 100.0 / SUM(total_space) OVER () END AS space_pct
FROM g
"""

HEAD_VENDOR_SUMMARY_SQL = f"""
SELECT vendor_id, vendor_name, CAST(COUNT(DISTINCT sku) AS BIGINT) AS items,
       CAST(COALESCE(SUM(carton_count), 0) AS BIGINT) AS cartons,
       COALESCE(SUM(total_space), 0.0) AS total_space, AVG(lead_time_quoted) AS mean_lead_time_quoted
FROM ({_head()}) h GROUP BY vendor_id, vendor_name
"""

VENDOR_LEAD_TIME_GAP_SQL = f"""
SELECT vendor_id, vendor_name, CAST(COUNT(DISTINCT sku) AS BIGINT) AS items,
       COALESCE(SUM(total_space), 0.0) AS total_space, AVG(lead_time_quoted) AS mean_lead_time_quoted,
       AVG(lead_time_forecast) AS mean_lead_time_forecast,
       AVG(lead_time_forecast - lead_time_quoted) AS mean_lead_time_gap
FROM ({_head()}) h GROUP BY vendor_id, vendor_name
"""

DAYS_OF_COVER_SQL = f"""
WITH c AS (
  SELECT sku, units_on_hand, forecast_4wk, forecast_4wk / 28.0 AS daily_forecast,
         CASE WHEN forecast_4wk > 0 THEN units_on_hand / (forecast_4wk / 28.0) END AS days_of_cover
  FROM replenishment_forecasts
  WHERE site_number = '864' AND run_date = DATE '2023-05-02'
    AND sku IN (SELECT sku FROM ({_master()}) m))
SELECT c.*, CASE WHEN days_of_cover < 14 THEN 'under' WHEN days_of_cover > 14 THEN 'over'
                 WHEN days_of_cover IS NOT NULL THEN 'even' END AS cover_flag
FROM c
"""

ASSIGN_CLUSTERS_SQL = f"""
WITH z AS ({_scaled_head()}),
l AS (SELECT sku, zs, zf, {_nearest_default_centre()} AS cluster FROM z)
SELECT sku, zs AS total_space_z, zf AS forecast_2wk_z, cluster,
       sqrt([{', '.join(f'(zs - ({x}))*(zs - ({x})) + (zf - ({y}))*(zf - ({y}))' for x, y in DEFAULT_CENTRES)}][cluster + 1])
         AS distance
FROM l
"""

# Brute force over every ordered pair of labelled points: each point's mean
# squared distance to the rest of its cluster and to every other cluster.
SQUARED_SILHOUETTE_SQL = f"""
WITH p AS (SELECT ROW_NUMBER() OVER () AS id, total_space_z AS x, forecast_2wk_z AS y, cluster
           FROM ({ASSIGN_CLUSTERS_SQL}) WHERE cluster IS NOT NULL),
sizes AS (SELECT cluster, COUNT(*) AS n FROM p GROUP BY cluster),
d AS (SELECT a.id, b.cluster AS other, SUM((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS total
      FROM p a JOIN p b ON a.id <> b.id GROUP BY a.id, b.cluster),
ab AS (SELECT p.id, s.n,
              MAX(CASE WHEN d.other = p.cluster THEN d.total / (s.n - 1) END) AS a,
              MIN(CASE WHEN d.other <> p.cluster THEN d.total / o.n END) AS b
       FROM p JOIN sizes s ON s.cluster = p.cluster
       LEFT JOIN d ON d.id = p.id LEFT JOIN sizes o ON o.cluster = d.other
       GROUP BY p.id, s.n)
SELECT CAST(COUNT(*) AS BIGINT) AS points, CAST((SELECT COUNT(*) FROM sizes) AS INTEGER) AS clusters,
       CASE WHEN (SELECT COUNT(*) FROM sizes) < 2 THEN NULL
            ELSE AVG(CASE WHEN n = 1 OR a = b THEN 0.0 ELSE (b - a) / GREATEST(a, b) END) END AS silhouette
FROM ab
"""

CLUSTER_DEPARTMENT_MIX_SQL = f"""
WITH z AS ({_scaled_head()})
SELECT {_nearest_default_centre()} AS cluster, dept_name, CAST(COUNT(*) AS BIGINT) AS head_rows,
       COALESCE(SUM(total_space), 0.0) AS total_space
FROM z GROUP BY ALL
"""

LABEL_MERGE_SQL = f"""
WITH z AS ({_scaled_head()}),
r AS (SELECT sku, zs AS total_space, zf AS forecast_2wk, {_nearest_default_centre()} AS cluster FROM z),
l AS (SELECT sku, total_space, forecast_2wk FROM ({_head()}) h)
SELECT l.sku, l.total_space AS total_space_x, l.forecast_2wk AS forecast_2wk_x,
       r.total_space AS total_space_y, r.forecast_2wk AS forecast_2wk_y, r.cluster,
       CASE WHEN r.sku IS NULL AND l.sku IS NOT NULL THEN 'left_only' ELSE 'both' END AS merge_status
FROM l LEFT JOIN r ON l.sku IS NOT DISTINCT FROM r.sku
"""

def _top_demand_items_sql() -> str:
    from slotwise.operators.master import MASTER_COLUMNS
    rest = [c for c in MASTER_COLUMNS if c not in ("sku", "carton_count")]
    order = ", ".join(["carton_count DESC", "sku ASC"] + [f"{c} ASC NULLS FIRST" for c in rest])
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {order}) AS INTEGER) AS position, sku, carton_count, description,
       unit_volume, forecast_4wk
FROM ({_master()}) m
ORDER BY position LIMIT 5
"""


TOP_DEMAND_ITEMS_SQL = _top_demand_items_sql()
