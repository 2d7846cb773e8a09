"""Exact distinct counts for any union of sites, hubs and periods, from stored tables.

Distinct counts of single periods do not add up to those of a year: a carton
picked in two of them would count twice.  Nearly every carton stays in one
cell (one site, hub, year, period, business unit and pick type), though, and such
cartons do add up.  So a cell stores how many cartons it has to itself, and
names only those that it shares with other cells.

Items are the opposite: few of them, and most occur in every cell.  Each cell
stores its items as bitmaps over dense item numbers, and a union of cells is
the bitwise OR of theirs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.predicates import VALID_LINE_SQL, in_scope, valid_line
from slotwise.operators.ordered import running_sums
from slotwise.params import FULL_CASE, PickScope

CELL = ("site_code", "hub", "fiscal_year", "fiscal_period", "business_unit", "pick_type")
ANYWHERE = PickScope(site=None, years=None, business_unit=None, periods=None, hub=None, pick_type=None)


def carton_cells(lines: DataFrame, of: str) -> DataFrame:
    """Cartons of each cell and value of ``of``, an item or pick type column, over all valid lines.

    ``cartons`` counts those that have the value in no other cell, with NULL as
    ``carton_id``; a carton that has it in several cells gets a row in each.
    """
    place = [c for c in CELL if c != of]
    held = lines.where(valid_line()).groupBy("carton_id", of).agg(F.collect_set(F.struct(*place)).alias("cells"))
    shared = F.when(F.size("cells") > 1, F.col("carton_id")).alias("carton_id")
    return held.select(shared, of, F.explode("cells").alias("cell")).groupBy("cell", of, "carton_id").agg(
        F.count(F.lit(1)).alias("cartons")).select("cell.*", of, "carton_id", "cartons")


def carton_counts(cells: DataFrame, by: Sequence[str], scope: PickScope = ANYWHERE) -> DataFrame:
    """Distinct cartons in ``scope`` for each value of the columns ``by``, from ``carton_cells``."""
    own = F.sum(F.when(F.col("carton_id").isNull(), F.col("cartons")).otherwise(0))
    return cells.where(in_scope(scope)).groupBy(*by).agg((own + F.count_distinct("carton_id")).alias("carton_count"))


def item_bitmaps(cells: DataFrame) -> DataFrame:
    """The items of each cell as bitmaps, from ``carton_cells`` by ``sku``; ``bucket`` tells which numbers one covers."""
    listed = cells.select(*CELL, "sku").distinct()
    numbers = running_sums(listed.select("sku").distinct(), [F.col("sku").asc()], {"number": F.lit(1).cast("long")})
    return listed.join(numbers.select("sku", "number"), "sku").groupBy(
        *CELL, F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("items"))


def item_counts(bitmaps: DataFrame, by: Sequence[str], scope: PickScope = ANYWHERE) -> DataFrame:
    """Distinct items in ``scope`` for each value of the columns ``by``, from ``item_bitmaps``."""
    united = bitmaps.where(in_scope(scope)).groupBy(*by, "bucket").agg(F.bitmap_or_agg("items").alias("items"))
    return united.groupBy(*by).agg(F.sum(F.bitmap_count("items")).alias("sku_count"))


def store_counts(lines: DataFrame, folder: str) -> None:
    """Write ``item_cartons``, ``type_cartons`` and ``items``, which answer for any scope, under ``folder``."""
    carton_cells(lines, "sku").write.mode("overwrite").parquet(f"{folder}/item_cartons")
    carton_cells(lines, "pick_type").write.mode("overwrite").parquet(f"{folder}/type_cartons")
    stored = lines.sparkSession.read.parquet(f"{folder}/item_cartons")
    item_bitmaps(stored).write.mode("overwrite").parquet(f"{folder}/items")


def pick_type_summary(spark: SparkSession, folder: str, scope: PickScope = ANYWHERE, by: Sequence[str] = ()) -> DataFrame:
    """Distinct cartons and items per pick type and value of ``by``, answered from the stored tables."""
    keys = [*by, "pick_type"]
    cartons = carton_counts(spark.read.parquet(f"{folder}/type_cartons"), keys, scope)
    items = item_counts(spark.read.parquet(f"{folder}/items"), keys, scope).withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return cartons.join(items, same).select(*keys, "carton_count", "sku_count")


def sku_demand(spark: SparkSession, folder: str, scope: PickScope = ANYWHERE, by: Sequence[str] = ()) -> DataFrame:
    """Distinct cartons per item and value of ``by``, answered from the stored tables."""
    return carton_counts(spark.read.parquet(f"{folder}/item_cartons"), [*by, "sku"], scope)


PICK_TYPE_MIX_BY_YEAR_SQL = f"""
SELECT site_code, fiscal_year, pick_type, CAST(COUNT(DISTINCT carton_id) AS BIGINT) AS carton_count,
       CAST(COUNT(DISTINCT sku) AS BIGINT) AS sku_count
FROM carton_picks WHERE {VALID_LINE_SQL} AND business_unit = 'CONTRACT'
GROUP BY site_code, fiscal_year, pick_type
"""
SKU_DEMAND_BY_YEAR_SQL = f"""
SELECT site_code, fiscal_year, sku, CAST(COUNT(DISTINCT carton_id) AS BIGINT) AS carton_count
FROM carton_picks WHERE {VALID_LINE_SQL} AND business_unit = 'CONTRACT' AND pick_type = '{FULL_CASE}'
GROUP BY site_code, fiscal_year, sku
"""
