"""Items picked into the same cartons, to be slotted side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.predicates import VALID_LINE_SQL
from slotwise.operators.demand import valid_pick_lines
from slotwise.params import PickScope

AFFINITY_SCOPE = PickScope(site=None, years=None, periods=None, hub=None, pick_type=None)


def item_affinity(picks: DataFrame, scope: PickScope = AFFINITY_SCOPE) -> DataFrame:
    """Every pair of items that share a carton at a site, with counts and lift.

    Lift is how much more often two items share a carton than they would by
    chance.  Repeats are dropped first, so the join by carton sees each item
    of a carton once, and pairs are counted in part before they are shuffled.
    """
    items = valid_pick_lines(picks, scope).select("site_code", "carton_id", "sku").distinct()
    shared = (items.withColumnRenamed("sku", "sku_a")
              .join(items.withColumnRenamed("sku", "sku_b"), ["site_code", "carton_id"])
              .where(F.col("sku_a") < F.col("sku_b"))
              .groupBy("site_code", "sku_a", "sku_b").agg(F.count(F.lit(1)).alias("shared_cartons")))
    held = items.groupBy("site_code", "sku").agg(F.count(F.lit(1)).alias("cartons"))
    every = items.groupBy("site_code").agg(F.count_distinct("carton_id").alias("all_cartons"))
    of = lambda side: held.select("site_code", F.col("sku").alias(f"sku_{side}"),
                                  F.col("cartons").alias(f"cartons_{side}"))
    lift = (F.col("shared_cartons").cast("double") * F.col("all_cartons")
            / (F.col("cartons_a").cast("double") * F.col("cartons_b")))
    return (shared.join(of("a"), ["site_code", "sku_a"]).join(of("b"), ["site_code", "sku_b"])
            .join(every, "site_code")
            .select("site_code", "sku_a", "sku_b", "shared_cartons", "cartons_a", "cartons_b", lift.alias("lift")))


ITEM_AFFINITY_SQL = f"""
WITH i AS (
  SELECT DISTINCT site_code, carton_id, sku FROM carton_picks
  WHERE {VALID_LINE_SQL} AND business_unit = 'CONTRACT'),
h AS (SELECT site_code, sku, COUNT(*) AS n FROM i GROUP BY ALL),
e AS (SELECT site_code, COUNT(DISTINCT carton_id) AS n FROM i GROUP BY ALL),
s AS (SELECT a.site_code, a.sku AS sku_a, b.sku AS sku_b, COUNT(*) AS shared_cartons
      FROM i a JOIN i b ON a.site_code = b.site_code AND a.carton_id = b.carton_id AND a.sku < b.sku GROUP BY ALL)
SELECT s.*, a.n AS cartons_a, b.n AS cartons_b,
       CAST(shared_cartons AS DOUBLE) * e.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM s JOIN h a ON a.site_code = s.site_code AND a.sku = s.sku_a
       JOIN h b ON b.site_code = s.site_code AND b.sku = s.sku_b
       JOIN e ON e.site_code = s.site_code
"""
