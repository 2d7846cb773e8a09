"""Clustering features: two-week space and forecast, scaled to z-scores.

Scaling uses the population standard deviation over non-NULL values and
centres on the mean; a constant feature divides by 1.  Missing values are
filled *after* scaling with the mean of the z column, which is 0, so a
missing value never shrinks the deviation.  Statistics are one aggregate
row (or one row per group) attached by a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.ordered import join_small
from slotwise.functions.space import forecast_horizon, space_requirement_columns
from slotwise.params import HORIZON_WEEKS

FEATURES = ("total_space", "forecast_2wk")


def space_requirement(master: DataFrame, weeks: int = HORIZON_WEEKS) -> DataFrame:
    return (master.withColumns(space_requirement_columns(weeks))
            .select("sku", "unit_volume", "forecast_4wk", "forecast_horizon", "total_space"))


def with_space(df: DataFrame, weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Add ``forecast_2wk`` and ``total_space`` to item master rows."""
    return df.withColumns(space_requirement_columns(weeks, "forecast_2wk"))


def standardize(df: DataFrame, features: Sequence[str] = FEATURES, groups: Sequence[str] = (),
                suffix: str = "_z") -> DataFrame:
    """Add ``{feature}{suffix}`` z-scores, population deviation, NULL filled with 0 after scaling."""
    moments = [*[F.avg(f).alias(f"_mean_{f}") for f in features],
               *[F.stddev_pop(f).alias(f"_sd_{f}") for f in features]]
    if groups:
        stats = df.groupBy(*groups).agg(*moments).withColumnsRenamed({g: f"_sg_{g}" for g in groups})
        cond = F.lit(True)
        for g in groups:
            cond = cond & F.col(g).eqNullSafe(F.col(f"_sg_{g}"))
        joined = join_small(df, stats, cond, "left")
    else:
        # One scalar subquery yields all moments of the whole frame.
        stats = df.agg(F.struct(*moments).alias("_stats")).scalar()
        joined = df.withColumns({m: stats[m] for m in [f"_{kind}_{f}" for kind in ("mean", "sd") for f in features]})
    z = {}
    for f in features:
        sd = F.col(f"_sd_{f}")
        divisor = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        z[f"{f}{suffix}"] = F.coalesce((F.col(f) - F.col(f"_mean_{f}")) / divisor, F.lit(0.0))
    helper = [f"_mean_{f}" for f in features] + [f"_sd_{f}" for f in features] + [f"_sg_{g}" for g in groups]
    return joined.withColumns(z).drop(*helper)


def feature_stats(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Non-NULL count, mean and population deviation of each feature, one row per feature."""
    wide = df.agg(*[F.struct(F.lit(f).alias("feature"), F.count(f).alias("non_null"),
                             F.avg(f).alias("mean"), F.stddev_pop(f).alias("sd")).alias(f"_s{i}")
                    for i, f in enumerate(features)])
    return wide.select(F.inline(F.array(*[F.col(f"_s{i}") for i in range(len(features))])))


def scaled_features(head: DataFrame, key: str = "sku") -> DataFrame:
    return standardize(head).select(key, "total_space_z", "forecast_2wk_z")


def _head_sql() -> str:
    from slotwise.operators.pareto import PARETO_HEAD_SQL
    return PARETO_HEAD_SQL


SPACE_REQUIREMENT_SQL = """
SELECT sku, unit_volume, forecast_4wk, forecast_4wk * 2.0 / 4.0 AS forecast_horizon,
       unit_volume * (forecast_4wk * 2.0 / 4.0) AS total_space
FROM ({master}) m
"""

FEATURE_STATS_SQL = """
SELECT 'total_space' AS feature, CAST(COUNT(total_space) AS BIGINT) AS non_null, AVG(total_space) AS mean,
       STDDEV_POP(total_space) AS sd FROM ({head}) h
UNION ALL
SELECT 'forecast_2wk', CAST(COUNT(forecast_2wk) AS BIGINT), AVG(forecast_2wk), STDDEV_POP(forecast_2wk)
FROM ({head}) h
"""

SCALED_FEATURES_SQL = """
WITH h AS ({head}),
s AS (SELECT AVG(total_space) AS ms, STDDEV_POP(total_space) AS ss,
             AVG(forecast_2wk) AS mf, STDDEV_POP(forecast_2wk) AS sf FROM h)
SELECT sku,
       COALESCE((total_space - ms) / CASE WHEN ss IS NULL OR ss = 0 THEN 1.0 ELSE ss END, 0.0) AS total_space_z,
       COALESCE((forecast_2wk - mf) / CASE WHEN sf IS NULL OR sf = 0 THEN 1.0 ELSE sf END, 0.0) AS forecast_2wk_z
FROM h, s
"""


def _fill(template: str) -> str:
    from slotwise.operators.master import ITEM_MASTER_SQL
    return template.replace("{master}", ITEM_MASTER_SQL).replace("{head}", _head_sql())


SPACE_REQUIREMENT_SQL = _fill(SPACE_REQUIREMENT_SQL)
FEATURE_STATS_SQL = _fill(FEATURE_STATS_SQL)
SCALED_FEATURES_SQL = _fill(SCALED_FEATURES_SQL)
