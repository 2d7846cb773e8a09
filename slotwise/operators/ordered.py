"""Whole-table order statistics without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` runs in one task.  Here the
rows are range-partitioned and sorted by the order key instead (a global
``orderBy``), the partition index is stamped on each row and the result is
cut from its lineage with a reliable checkpoint, so every later pass sees
the same buckets even after an executor is lost.  Each bucket's sum is
computed, those few sums are prefix-summed, and a window partitioned by
bucket finishes the running total inside each bucket.  Range bounds come
from the full order key, so a heavily tied measure still splits evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import ensure_checkpoint_dir

# Largest lookup table broadcast to every task: offsets per bucket, values
# of a measure.  Anything larger is shuffle-joined instead.
BROADCAST_ROW_LIMIT = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               row_limit: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """Join, broadcasting ``small`` only after its row count is checked.

    Past the limit it falls back to a shuffle join, where adaptive execution
    splits skewed partitions of ``big``.
    """
    rows = known_rows if known_rows is not None else small.count()
    right = F.broadcast(small) if rows <= row_limit else small
    return big.join(right, on, how)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def running_sums(df: DataFrame, order: Sequence[Column], values: dict[str, Column],
                 groups: Sequence[str] = (), total_prefix: str = "_total_") -> DataFrame:
    """Add running sums (rows from the first up to the current one) per group.

    ``values`` maps output names to the expressions summed.  A NULL value
    leaves the running sum NULL on its own row and is skipped by later rows.
    Each output also gets ``{total_prefix}{name}``, the group's full sum.
    """
    ensure_checkpoint_dir(df.sparkSession)
    vals = {f"_val_{name}": expr for name, expr in values.items()}
    key_order = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    staged = (df.withColumns(vals)
              .orderBy(*key_order)
              .withColumn("_bucket", F.spark_partition_id())
              .checkpoint(eager=True))
    buckets = staged.rdd.getNumPartitions()

    parts = staged.groupBy("_bucket", *groups).agg(
        *[F.sum(f"_val_{name}").alias(f"_part_{name}") for name in values])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = parts.select(
        F.col("_bucket").alias("_ob"), *[F.col(g).alias(f"_og_{g}") for g in groups],
        *[F.coalesce(F.sum(f"_part_{name}").over(before), F.lit(0)).alias(f"_off_{name}")
          for name in values],
        *[F.coalesce(F.sum(f"_part_{name}").over(whole), F.lit(0)).alias(f"{total_prefix}{name}")
          for name in values])

    cond = F.col("_bucket") == F.col("_ob")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_og_{g}"))
    known = buckets if not groups else None
    joined = join_small(staged, offsets, cond, "inner", known_rows=known)

    within = (Window.partitionBy("_bucket", *groups).orderBy(*key_order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.withColumns({
        name: F.when(F.col(f"_val_{name}").isNull(), F.lit(None)).otherwise(
            F.col(f"_off_{name}") + F.sum(f"_val_{name}").over(within))
        for name in values})
    drop = (["_bucket", "_ob"] + [f"_og_{g}" for g in groups]
            + [f"_val_{n}" for n in values] + [f"_off_{n}" for n in values])
    return out.drop(*drop)


def average_ranks(df: DataFrame, measure: str, position: str = "position", out: str = "avg_rank",
                  groups: Sequence[str] = ()) -> DataFrame:
    """Descending rank with ties sharing the mean of their positions.

    ``df`` holds a prefix of rows ordered by ``measure`` descending with
    their 1-based ``position`` in that order (as ``running_sums`` gives).
    rank = 1 + rows with a larger measure + (other rows with an equal one) / 2
    = first position of the tie + (rows of the tie present - 1) / 2.  One
    row per distinct measure value is aggregated and joined back, so a tie
    holding a third of all rows is never gathered into one task.  A NULL
    measure gets a NULL rank.
    """
    ties = (df.where(F.col(measure).isNotNull())
            .groupBy(*groups, measure)
            .agg(F.min(position).alias("_first"), F.count(F.lit(1)).alias("_ties")))
    ranked = ties.select(
        *[F.col(g).alias(f"_rg_{g}") for g in groups], F.col(measure).alias("_rm"),
        (F.col("_first") + (F.col("_ties") - 1) / F.lit(2.0)).cast("double").alias(out))
    cond = F.col(measure) == F.col("_rm")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_rg_{g}"))
    return join_small(df, ranked, cond, "left").drop("_rm", *[f"_rg_{g}" for g in groups])
