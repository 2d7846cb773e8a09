"""The items in most cartons of a whole network, without counting every item's cartons.

An item's lines are at least as many as its distinct cartons, and lines are
cheap to count: each task adds up its own, and no carton moves.  The items with
most lines give a carton count that a leader must reach, and only items whose
lines reach it have their cartons counted.  The result is exact.  With
demand led by a few items hardly any line is shuffled; with flat demand more
items stay in the race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.predicates import VALID_LINE_SQL, valid_in_scope
from slotwise.operators.ordered import join_small
from slotwise.params import PickScope

LEADERS = 20
NETWORK_SCOPE = PickScope(site=None, years=None, periods=None, hub=None)


def candidates(lines: DataFrame, n: int) -> DataFrame:
    """Items (``sku``) that can be among the ``n`` in most distinct cartons of ``lines``."""
    most = lines.groupBy("sku").agg(F.count(F.lit(1)).alias("line_count")).checkpoint()
    first = most.orderBy(F.desc("line_count"), "sku").limit(n)
    found, least = distinct_cartons(lines, first).agg(F.count(F.lit(1)), F.min("carton_count")).first()
    return most.where(F.col("line_count") >= (least if found == n else 0)).select("sku")


def distinct_cartons(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct cartons of each of the given ``items``."""
    return join_small(lines.select("sku", "carton_id"), items.select("sku"), "sku", "left_semi").groupBy("sku").agg(
        F.count_distinct("carton_id").alias("carton_count"))


def demand_leaders(picks: DataFrame, n: int = LEADERS, scope: PickScope = NETWORK_SCOPE) -> DataFrame:
    """``position``, ``sku`` and ``carton_count`` of the ``n`` items in most cartons; ties go to the smaller sku."""
    lines = picks.where(valid_in_scope(scope))
    best = distinct_cartons(lines, candidates(lines, n)).orderBy(F.desc("carton_count"), "sku").limit(n)
    place = F.row_number().over(Window.orderBy(F.desc("carton_count"), "sku"))
    return best.select(place.alias("position"), "sku", "carton_count")


NETWORK_DEMAND_LEADERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY carton_count DESC, sku) AS INTEGER) AS position, sku, carton_count
FROM (SELECT sku, CAST(COUNT(DISTINCT carton_id) AS BIGINT) AS carton_count FROM carton_picks
      WHERE {VALID_LINE_SQL} AND business_unit = 'CONTRACT' AND pick_type = 'FULL CASE' GROUP BY sku) d
ORDER BY position LIMIT {LEADERS}
"""
