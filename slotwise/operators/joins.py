"""Label merge: join labels back to source rows with suffixes and an indicator.

Keys match NULL to NULL (``eqNullSafe``, still planned as an equi-join),
each left row pairs with every right row of its key, clashing non-key
columns get ``_x`` (left) and ``_y`` (right), and ``merge_status`` says
whether the row found a partner ('both') or not ('left_only').
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_with_indicator(left: DataFrame, right: DataFrame, on: str, suffixes: tuple[str, str] = ("_x", "_y"),
                         indicator: str = "merge_status") -> DataFrame:
    clash = [c for c in left.columns if c in set(right.columns) and c != on]
    lx = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    ry = (right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
          .withColumnRenamed(on, "_right_key")
          .withColumn("_matched", F.lit(True)))
    joined = lx.join(ry, lx[on].eqNullSafe(ry["_right_key"]), "left")
    status = F.when(F.col("_matched").isNull(), F.lit("left_only")).otherwise(F.lit("both"))
    return joined.withColumn(indicator, status).drop("_right_key", "_matched")
