"""Connected components of an undirected graph kept in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable, of every id in ``edges`` that is not a root.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; NULL ends,
    loops and repeated edges count for nothing.  Large-star and small-star
    steps take turns until each component is a star around its smallest id.  A step only takes minima and joins them
    back: no task gathers the neighbours of a busy id.
    """
    stars = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    while True:
        both = stars.select(F.col("high").alias("id"), F.col("low").alias("other")).unionByName(
            stars.select(F.col("low").alias("id"), F.col("high").alias("other")))
        least = both.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("root"))
        large = both.filter(F.col("other") > F.col("id")).join(least, "id").select(
            F.col("other").alias("high"), F.col("root").alias("low"))
        least = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(least, "high").filter(F.col("low") != F.col("root")).select(
            F.col("low").alias("high"), F.col("root").alias("low"))
        stars = small.unionByName(least.withColumnRenamed("root", "low")).distinct().checkpoint()
        centres = stars.select(F.col("low").alias("high"))
        if stars.join(centres, "high", "left_semi").isEmpty():
            return stars.select(F.col("high").alias("id"), F.col("low").alias("root"))
