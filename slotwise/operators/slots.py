"""Placing items into storage slots.

An item may stand in slots of one zone and one type, so every (site, zone,
slot type) is a pool of its own.  Within a pool items choose one after
another, largest first, and each takes the smallest free slot that it fits.

A pool of any size is worked through in blocks.  Items and slots stand in one
order, largest first, and are cut into blocks of equal length.  Larger items
do not fit the slots of a later block, and items prefer the slots of their own
block to the larger ones before it.  So all blocks settle at once; then the
items left over try the block before theirs, again all at once, and so on.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators import clustering, features, ordered, pareto

# Slot type for each segment, in the order of the default centres.
SLOT_TYPES = ("SHELF", "CARTON FLOW", "HALF PALLET", "PALLET", "DOUBLE PALLET", "BULK FLOOR")
FAST_SHARE = 0.80
POOL = ("site_number", "zone", "slot_type")
# Items and slots of a pool that one task compares.
BLOCK_ROWS = 20_000
SIZES = ["size", "width", "height"]


def items_to_place(master_by_site: DataFrame) -> DataFrame:
    """One row per site and item of the demand head, with its velocity class and segment."""
    head = pareto.head_rows(master_by_site, groups=["site_number"])
    fast = F.col("cum_cartons").cast("double") <= FAST_SHARE * F.col("site_cartons").cast("double")
    head = head.select("site_number", "sku", "total_space", "forecast_2wk", "unit_width", "unit_height",
                       "cum_cartons", F.when(fast, "A").otherwise("B").alias("velocity_class")).checkpoint()
    labelled = clustering.assign_nearest(features.standardize(head, groups=["site_number"]), clustering.Z_FEATURES,
                                         clustering.DEFAULT_CENTRES, cluster="segment", distance=None)
    largest = Window.partitionBy("site_number", "sku").orderBy(F.col("total_space").desc_nulls_last(), "cum_cartons")
    return labelled.withColumn("_n", F.row_number().over(largest)).where(F.col("_n") == 1).select(
        "site_number", "sku", "velocity_class", "segment", "total_space", "unit_width", "unit_height")


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Let the items of one block choose among the slots of one block.

    Returns the items with what they got, the free slots, and of the taken
    ones those by which later items can tell that some slot would have fitted.
    """
    items = rows[rows["is_item"]].sort_values(["size", "id"], ascending=[False, True])
    slots = rows[~rows["is_item"]].sort_values(["size", "id"])
    room, free = slots[SIZES].to_numpy(), (slots["status"] == "free").to_numpy(bool)
    ids, statuses = [], []
    for size, status in zip(items[SIZES].to_numpy(), items["status"], strict=True):
        fits = (size <= room).all(axis=1)
        at = int((fits & free).argmax()) if (fits & free).any() else None
        ids.append(None if at is None else int(slots["id"].iat[at]))
        statuses.append("placed" if at is not None else "taken" if fits.any() else status)
        if at is not None:
            free[at] = False
    by_width = slots.sort_values(["width", "height"], ascending=False)
    higher = by_width["height"] > by_width["height"].cummax().shift(fill_value=-np.inf)
    slots = slots.assign(status=np.where(free, "free", "used"))[free | higher.reindex(slots.index).to_numpy(bool)]
    settled = pd.concat([items.assign(slot_id=pd.array(ids, "Int64"), status=statuses),
                         slots.assign(slot_id=pd.array([None] * len(slots), "Int64"))])
    # Joined text columns come in several chunks, which Spark does not take.
    return settled.astype(dict.fromkeys([*POOL, "status"], object))


def chosen_slots(items: DataFrame, slots: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id``, ``slot_id`` and ``status`` of every item, within its pool.

    Both tables need the pool's columns, ``id`` and the three ``SIZES``, none
    of them NULL.  There are as many passes as the largest pool has blocks, at
    most; each one moves only items without a slot and slots they may still get.
    """
    # Of equal sizes slots stand first, as the item fits, and the preferred slot last.
    both = items.withColumns({"is_item": F.lit(True), "status": F.lit("no_fit")}).unionByName(
        slots.withColumns({"is_item": F.lit(False), "status": F.lit("free")}))
    order = [F.desc("size"), F.asc("is_item"), F.when(F.col("is_item"), F.col("id")).otherwise(-F.col("id"))]
    numbered = ordered.running_sums(both, order, {"position": F.lit(1)}, groups=POOL)
    block = lambda position: F.floor((F.col(position) - 1) / block_rows)
    rows = numbered.select(*POOL, "id", *SIZES, "is_item", "status", block("position").alias("block"),
                           block("_total_position").alias("last_block"), F.lit(None).cast("long").alias("slot_id"))
    settled, back = [], 0
    while True:
        met = F.col("block") - F.when(F.col("is_item"), back).otherwise(0)
        rows = rows.groupBy(*POOL, met.alias("met")).applyInPandas(settle, rows.schema).checkpoint()
        looking = F.col("is_item") & F.col("slot_id").isNull() & (F.col("block") > back)
        settled.append(rows.where(F.col("is_item") & ~looking).select(*POOL, "id", "slot_id", "status"))
        rows = rows.where(looking | ~F.col("is_item") & (F.col("block") + back < F.col("last_block")))
        if rows.where("is_item").isEmpty():
            return reduce(DataFrame.unionAll, settled)
        back += 1


def slot_assignment(items: DataFrame, slots: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The slot of every item of ``items_to_place``, or why it has none.

    Items and slots with a missing size fit nothing.
    """
    pooled = items.withColumns({"zone": F.col("velocity_class"),
                                "slot_type": F.get(F.lit(list(SLOT_TYPES)), F.col("segment"))}).checkpoint()
    usable = slots.where(F.col("zone").isNotNull() & F.col("slot_type").isin(*SLOT_TYPES))

    def sized(rows: DataFrame, key: str, *sizes: str) -> DataFrame:
        known = [F.nanvl(F.col(name).cast("double"), F.lit(None)).alias(size) for name, size in zip(sizes, SIZES, strict=True)]
        return rows.select(*POOL, F.col(key).alias("id"), *known).dropna()

    chosen = chosen_slots(sized(pooled, "sku", "total_space", "unit_width", "unit_height"),
                          sized(usable, "slot_id", "usable_cube", "face_width", "face_height"), block_rows)
    return pooled.join(chosen.withColumnRenamed("id", "sku"), [*POOL, "sku"], "left").select(
        "site_number", "sku", "velocity_class", "segment", "total_space", "slot_id",
        F.coalesce("status", F.lit("no_fit")).alias("status"))
