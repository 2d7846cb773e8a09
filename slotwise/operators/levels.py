"""Demand levels: what the order of all items by demand tells without sorting them.

Many items have the same carton count.  One row per distinct count, with the
rows and cartons before it, fixes where each count starts in the order of all
items: enough to rank items, to size a demand head, and to find the count at
which a head ends.  N cartons in all have at most about the root of 2 N
distinct counts, so this table stays small however many items there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators.ordered import join_small, running_sums


def demand_levels(rows: DataFrame, groups: Sequence[str] = (), measure: str = "carton_count") -> DataFrame:
    """One row per group and distinct ``measure``: ``rows`` with it, ``rows_before``, ``sum_before`` and ``total``.

    Larger measures come first.  Rows without a measure count for nothing.
    """
    larger = Window.partitionBy(*groups).orderBy(F.desc(measure)).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(larger), F.lit(0)).cast("long")
    held = F.col(measure).cast("long") * F.col("rows")
    levels = rows.where(F.col(measure).isNotNull()).groupBy(*groups, measure).agg(F.count(F.lit(1)).alias("rows"))
    return levels.select(*groups, measure, "rows", before("rows").alias("rows_before"), before(held).alias("sum_before"),
                         F.sum(held).over(Window.partitionBy(*groups)).cast("long").alias("total"))


def cut_off(threshold: float) -> Column:
    """Largest whole running sum that is at most ``threshold`` times ``total``."""
    return F.floor(F.lit(float(threshold)) * F.col("total").cast("double"))


def rows_within(threshold: float, measure: str = "carton_count") -> Column:
    """How many rows of a level, whose measure is 1 or more, have a running sum within ``threshold`` of the total."""
    room = F.greatest(cut_off(threshold) - F.col("sum_before"), F.lit(0))
    return F.least(F.col("rows"), ((room - room % F.col(measure)) / F.col(measure)).cast("long"))


def match(rows: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a table of cuts on ``keys``, NULLs matching each other."""
    named = small.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    on = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return join_small(rows, named, on, "inner").drop(*[f"_of_{k}" for k in keys])


def level_ranks(rows: DataFrame, measure: str = "carton_count", out: str = "avg_rank") -> DataFrame:
    """``rows`` with the descending rank of ``measure``, ties sharing the mean of their positions; NULL without one."""
    ranks = demand_levels(rows, measure=measure).select(
        F.col(measure).alias("_level"), (F.col("rows_before") + (F.col("rows") + 1) / 2).alias(out))
    return join_small(rows, ranks, F.col(measure) == F.col("_level"), "left").drop("_level")


def head_curve(rows: DataFrame, order: Sequence[Column], threshold: float, groups: Sequence[str] = (),
               measure: str = "carton_count") -> DataFrame:
    """Rows whose running sum of ``measure``, largest first, stays within ``threshold`` of their group's total.

    Adds ``position``, ``cum_cartons`` and ``total``.  The levels give the
    smallest measure that a head reaches; only rows from there on are put in
    order, so a long tail of slow items is never sorted.
    """
    stored = rows.checkpoint()
    reached = demand_levels(stored, groups, measure).where(F.col("sum_before") + F.col(measure) <= cut_off(threshold))
    cuts = reached.groupBy(*groups).agg(F.min(measure).alias("_least"), F.first("total").alias("total")).checkpoint()
    if groups:
        limited = match(stored, cuts, groups)
    else:
        limited = stored.withColumns({c: F.lit(v) for c, v in cuts.first().asDict().items()})
    near = limited.where(F.col(measure) >= F.col("_least")).drop("_least")
    placed = running_sums(near, order, {"position": F.lit(1).cast("long"), "cum_cartons": F.col(measure).cast("long")},
                          groups, total_prefix="_near_")
    return placed.drop("_near_position", "_near_cum_cartons").where(F.col("cum_cartons") <= cut_off(threshold))
