"""Pareto analysis of the item master: shares, running totals, the demand head.

Rows are ordered by cartons descending, then item ascending, then the other
master columns ascending with NULLs first, so fanned-out rows of one item
have a fixed place.  The running total advances row by row even inside ties.
The head keeps rows whose running total is at most ``threshold`` times the
grand total; the row that crosses the line is dropped, so the head may be
empty.  Running totals and ranks come from ``operators.ordered`` and never
run an item-sized window in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.predicates import VALID_LINE_SQL
from slotwise.functions.numeric import percent_half_even, safe_share
from slotwise.operators.demand import valid_pick_lines
from slotwise.functions.space import forecast_horizon, space_requirement_columns
from slotwise.operators.levels import demand_levels, head_curve, level_ranks, rows_within
from slotwise.operators.ordered import average_ranks, running_sums
from slotwise.params import HORIZON_WEEKS, PARETO_THRESHOLD, PickScope

HEAD_COLUMNS = ("forecast_2wk", "usage_pct", "cum_cartons", "cum_pct", "avg_rank", "total_space")
# Thresholds of the sweep: 0.50 to 1.00 in steps of 0.05.
SWEEP_THRESHOLDS = tuple(round(0.50 + 0.05 * i, 2) for i in range(11))


def demand_order(columns: Sequence[str], measure: str = "carton_count", key: str = "sku") -> list[Column]:
    """Largest measure first, then the key, then every other column, NULLs first."""
    rest = [c for c in columns if c not in (measure, key)]
    return ([F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_first()]
            + [F.col(c).asc_nulls_first() for c in rest])


def with_grand_total(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Attach an aggregate of all of ``df`` to every row, as a scalar subquery."""
    return df.withColumn(name, df.agg(expr.alias(name)).scalar())


def usage_share(master: DataFrame) -> DataFrame:
    """Each row's percentage of all cartons, unrounded; fan-out rows count again."""
    with_t = with_grand_total(master, "_t", F.sum("carton_count"))
    return with_t.select("sku", "carton_count",
                         safe_share(F.col("carton_count"), F.col("_t")).alias("usage_pct"))


def cumulative_curve(master: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Position, running cartons, grand total and rounded cumulative percent per row."""
    order = demand_order([c for c in master.columns if c not in groups])
    cum = running_sums(master, order, {"position": F.lit(1).cast("long"),
                                       "cum_cartons": F.col("carton_count").cast("long")}, groups)
    return cum.withColumn("cum_pct", percent_half_even(F.col("cum_cartons"), F.col("_total_cum_cartons")))


def cumulative_demand_curve(master: DataFrame) -> DataFrame:
    curve = cumulative_curve(master)
    return curve.select("position", "sku", "carton_count", "cum_cartons", "cum_pct")


def average_rank(master: DataFrame) -> DataFrame:
    return level_ranks(master.select("sku", "carton_count").checkpoint())


def head_rows(master: DataFrame, threshold: float = PARETO_THRESHOLD, weeks: int = HORIZON_WEEKS,
              groups: Sequence[str] = ()) -> DataFrame:
    """Master rows making up ``threshold`` of all cartons, with shares, space and ``site_cartons``, the total."""
    order = demand_order([c for c in master.columns if c not in groups])
    head = head_curve(master, order, threshold, groups).withColumnRenamed("total", "site_cartons")
    total = F.col("site_cartons")
    head = head.withColumns({"usage_pct": safe_share(F.col("carton_count"), total),
                             "cum_pct": percent_half_even(F.col("cum_cartons"), total)})
    return head.withColumns(space_requirement_columns(weeks, "forecast_2wk"))


def pareto_head(master: DataFrame, threshold: float = PARETO_THRESHOLD, weeks: int = HORIZON_WEEKS,
                groups: Sequence[str] = ()) -> DataFrame:
    """The rows making up ``threshold`` of all cartons, with shares, ranks and space."""
    head = average_ranks(head_rows(master, threshold, weeks, groups), "carton_count", groups=groups)
    return head.select(*master.columns, *HEAD_COLUMNS)


def pareto_threshold_sweep(master: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Head size and carton share for several cut-offs, from one row per distinct carton count."""
    levels = demand_levels(master.select("carton_count"))
    aggs = []
    for i, t in enumerate(thresholds):
        aggs.append(F.coalesce(F.sum(rows_within(t)), F.lit(0)).alias(f"rows_{i}"))
        aggs.append(F.coalesce(F.sum(rows_within(t) * F.col("carton_count")), F.lit(0)).cast("long").alias(f"cartons_{i}"))
    aggs.append(F.coalesce(F.first("total"), F.lit(0)).cast("long").alias("grand"))
    wide = levels.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"rows_{i}").alias("head_rows"),
                              F.col(f"cartons_{i}").alias("head_cartons"))
                     for i, t in enumerate(thresholds)])
    return (wide.select(F.inline(rows), "grand")
            .select("threshold", "head_rows", "head_cartons",
                    safe_share(F.col("head_cartons"), F.col("grand")).alias("head_pct")))


def pareto_head_by_site(master_by_site: DataFrame, threshold: float = PARETO_THRESHOLD,
                        weeks: int = HORIZON_WEEKS) -> DataFrame:
    """The demand head of every site at once; sites share nothing."""
    head = pareto_head(master_by_site, threshold, weeks, groups=["site_number"])
    return head.select("site_number", "sku", "carton_count", "usage_pct", "cum_cartons", "cum_pct",
                       "avg_rank", "forecast_2wk", "total_space")


def _period_demand(picks: DataFrame, scope: PickScope) -> DataFrame:
    """Distinct cartons per period and item over every period of the scope's year, any hub."""
    return (valid_pick_lines(picks, scope.with_(periods=None, hub=None))
            .groupBy("fiscal_period", "sku")
            .agg(F.count_distinct("carton_id").alias("carton_count")))


def pareto_head_by_period(picks: DataFrame, scope: PickScope, threshold: float = PARETO_THRESHOLD) -> DataFrame:
    """The demand head of one site for each period of the scope's year."""
    return _head_of_periods(_period_demand(picks, scope), threshold)


def _head_of_periods(demand: DataFrame, threshold: float) -> DataFrame:
    head = head_curve(demand, demand_order(["sku", "carton_count"]), threshold, ["fiscal_period"]).withColumn(
        "cum_pct", percent_half_even(F.col("cum_cartons"), F.col("total")))
    head = average_ranks(head, "carton_count", groups=["fiscal_period"])
    return head.select("fiscal_period", "sku", "carton_count", "cum_cartons", "cum_pct", "avg_rank")


def _period_number(period: Column) -> Column:
    """Number of a period code such as '7_CTS'; NULL when the code has none."""
    return F.split(period, "_").getItem(0).try_cast("int")


def head_churn_by_period(picks: DataFrame, scope: PickScope, threshold: float = PARETO_THRESHOLD) -> DataFrame:
    """How the head changes from each period to the next within the scope's year.

    Per period with demand: head_items, and against the period numbered one
    lower: entered (in this head only), exited (in that head only) and stayed
    (in both).  The first period, or one whose code carries no number, has
    no previous period and gets NULL moves.  Items are matched by an
    equi-join on (period number, item), never by pairing rows.
    """
    demand = _period_demand(picks, scope)
    head = _head_of_periods(demand, threshold).select("fiscal_period", "sku")
    number = _period_number(F.col("fiscal_period"))
    now = head.select(number.alias("_n"), "sku").where(F.col("_n").isNotNull())
    before = now.select((F.col("_n") + 1).alias("_n"), "sku")
    stayed = now.join(before, ["_n", "sku"], "inner").groupBy("_n").agg(F.count(F.lit(1)).alias("_stayed"))
    previous = before.groupBy("_n").agg(F.count(F.lit(1)).alias("_previous"))
    sizes = head.groupBy("fiscal_period").agg(F.count(F.lit(1)).alias("_items")).withColumnRenamed(
        "fiscal_period", "_p")
    periods = demand.select("fiscal_period").distinct().withColumn("_n", number)
    out = (periods.join(sizes, periods["fiscal_period"].eqNullSafe(sizes["_p"]), "left")
           .join(stayed, "_n", "left").join(previous, "_n", "left"))
    items = F.coalesce(F.col("_items"), F.lit(0)).cast("long")
    kept = F.coalesce(F.col("_stayed"), F.lit(0)).cast("long")
    had = F.coalesce(F.col("_previous"), F.lit(0)).cast("long")
    comparable = F.col("_n") > 1
    return out.select("fiscal_period", items.alias("head_items"),
                      F.when(comparable, items - kept).alias("entered"),
                      F.when(comparable, had - kept).alias("exited"),
                      F.when(comparable, kept).alias("stayed"))


# Cumulative carton shares closing velocity classes A and B; rows past the
# last cut are class C.
VELOCITY_CUTS = (("A", 0.80), ("B", 0.95))


def velocity_classes(master_by_site: DataFrame, cuts: Sequence[tuple[str, float]] = VELOCITY_CUTS,
                     groups: Sequence[str] = ("site_number",)) -> DataFrame:
    """ABC velocity class of every item master row within its site.

    Rows are taken largest demand first; a row belongs to the first class
    whose cut its running cartons stay within (inclusive, like the head),
    so class A of 0.85 would be exactly the Pareto head.
    """
    curve = cumulative_curve(master_by_site, list(groups))
    cum = F.col("cum_cartons").cast("double")
    total = F.col("_total_cum_cartons").cast("double")
    label = F.lit("C")
    for name, cut in reversed(list(cuts)):
        label = F.when(cum <= F.lit(float(cut)) * total, F.lit(name)).otherwise(label)
    return curve.select(*groups, "sku", "carton_count", "cum_cartons", "cum_pct", label.alias("velocity_class"))


def velocity_class_changes(picks: DataFrame, scope: PickScope, cuts: Sequence[tuple[str, float]] = VELOCITY_CUTS
                           ) -> DataFrame:
    """Items whose ABC class moved between consecutive periods, for every site.

    Classes come from each (site, period)'s own full-case demand.  For a
    period numbered n > 1 with demand at a site, every item whose class
    differs from its class in period n - 1 is reported; an item without
    demand in one of the two periods has a NULL class there.  Periods are
    matched by an equi-join on (site, period number, item).
    """
    from slotwise.operators.master import site_number_of
    lines = valid_pick_lines(picks, scope.with_(site=None, hub=None, periods=None))
    demand = (lines.withColumn("site_number", site_number_of())
              .groupBy("site_number", "fiscal_period", "sku")
              .agg(F.count_distinct("carton_id").alias("carton_count")))
    classes = velocity_classes(demand, cuts, groups=("site_number", "fiscal_period"))
    number = _period_number(F.col("fiscal_period"))
    now = (classes.select("site_number", number.alias("_n"), "sku", "velocity_class")
           .where(F.col("_n").isNotNull()))
    before = now.select("site_number", (F.col("_n") + 1).alias("_n"), "sku",
                        F.col("velocity_class").alias("previous_class"))
    periods = (demand.select("site_number", "fiscal_period").distinct()
               .withColumn("_n", number).where(F.col("_n") > 1))
    moves = now.join(before, ["site_number", "_n", "sku"], "full")
    return (moves.join(periods, ["site_number", "_n"], "inner")
            .where(~F.col("velocity_class").eqNullSafe(F.col("previous_class")))
            .select("site_number", "fiscal_period", "sku", "previous_class", "velocity_class"))


__all__ = ["forecast_horizon", "pareto_head", "usage_share", "cumulative_demand_curve", "average_rank",
           "pareto_threshold_sweep", "pareto_head_by_site", "pareto_head_by_period", "demand_order",
           "velocity_classes", "head_churn_by_period", "velocity_class_changes"]


# Cross-check SQL (DuckDB dialect) over the source tables registered by name.
def _curve_sql(master_sql: str, partition: str = "") -> str:
    from slotwise.operators.master import MASTER_COLUMNS
    part = f"PARTITION BY {partition} " if partition else ""
    rest = [c for c in MASTER_COLUMNS if c not in ("sku", "carton_count")]
    order = ", ".join(["carton_count DESC", "sku ASC"] + [f"{c} ASC NULLS FIRST" for c in rest])
    return f"""
WITH m AS ({master_sql}),
c AS (
  SELECT m.*,
         CAST(ROW_NUMBER() OVER ({part}ORDER BY {order}) AS BIGINT) AS position,
         CAST(SUM(carton_count) OVER ({part}ORDER BY {order}
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_cartons,
         CAST(SUM(carton_count) OVER ({part.strip()}) AS BIGINT) AS t
  FROM m),
r AS (
  SELECT c.*, (cum_cartons * 10000) // t AS q, (cum_cartons * 10000) % t AS rem FROM c)
SELECT r.*,
       (CASE WHEN 2 * rem > t THEN q + 1 WHEN 2 * rem < t THEN q ELSE q + q % 2 END) / 100.0 AS cum_pct
FROM r
"""


def _master_sql() -> str:
    from slotwise.operators.master import ITEM_MASTER_SQL
    return ITEM_MASTER_SQL


def _head_sql(curve_sql: str, partition: str = "") -> str:
    part = f"PARTITION BY {partition} " if partition else ""
    tie_part = f"PARTITION BY {partition + ', ' if partition else ''}carton_count"
    return f"""
WITH curve AS ({curve_sql}),
h AS (SELECT * FROM curve WHERE CAST(cum_cartons AS DOUBLE) <= CAST(0.85 AS DOUBLE) * CAST(t AS DOUBLE))
SELECT h.*, forecast_4wk * 2.0 / 4.0 AS forecast_2wk,
       CAST(carton_count AS DOUBLE) * 100.0 / CAST(t AS DOUBLE) AS usage_pct,
       CAST(RANK() OVER ({part}ORDER BY carton_count DESC) AS DOUBLE)
         + (COUNT(*) OVER ({tie_part}) - 1) / 2.0 AS avg_rank,
       unit_volume * (forecast_4wk * 2.0 / 4.0) AS total_space
FROM h
"""


def _pareto_head_sql() -> str:
    from slotwise.operators.master import MASTER_COLUMNS
    cols = ", ".join(MASTER_COLUMNS)
    return f"SELECT {cols}, {', '.join(HEAD_COLUMNS)} FROM ({_head_sql(_curve_sql(_master_sql()))}) x"


PARETO_HEAD_SQL = _pareto_head_sql()
CUMULATIVE_DEMAND_CURVE_SQL = (
    f"SELECT position, sku, carton_count, cum_cartons, cum_pct FROM ({_curve_sql(_master_sql())}) x")
AVERAGE_RANK_SQL = f"""
SELECT sku, carton_count,
       CAST(RANK() OVER (ORDER BY carton_count DESC) AS DOUBLE)
         + (COUNT(*) OVER (PARTITION BY carton_count) - 1) / 2.0 AS avg_rank
FROM ({_master_sql()}) m
"""
USAGE_SHARE_SQL = f"""
SELECT sku, carton_count,
       CAST(carton_count AS DOUBLE) * 100.0 / CAST(SUM(carton_count) OVER () AS DOUBLE) AS usage_pct
FROM ({_master_sql()}) m
"""
PARETO_THRESHOLD_SWEEP_SQL = f"""
WITH c AS ({_curve_sql(_master_sql())}),
th AS (SELECT CAST(x AS DOUBLE) AS threshold FROM (VALUES (0.5), (0.55), (0.6), (0.65), (0.7), (0.75),
        (0.8), (0.85), (0.9), (0.95), (1.0)) v(x))
SELECT th.threshold,
       CAST(COUNT(c.sku) AS BIGINT) AS head_rows,
       CAST(COALESCE(SUM(c.carton_count), 0) AS BIGINT) AS head_cartons,
       CAST(COALESCE(SUM(c.carton_count), 0) AS DOUBLE) * 100.0
         / CAST((SELECT SUM(carton_count) FROM c) AS DOUBLE) AS head_pct
FROM th LEFT JOIN c ON CAST(c.cum_cartons AS DOUBLE) <= th.threshold * CAST(c.t AS DOUBLE)
GROUP BY th.threshold
"""


def _by_site_master_sql() -> str:
    from slotwise.operators.master import ITEM_MASTER_BY_SITE_SQL
    return ITEM_MASTER_BY_SITE_SQL


def _by_site_curve_sql() -> str:
    from slotwise.operators.master import MASTER_COLUMNS
    rest = [c for c in MASTER_COLUMNS if c not in ("sku", "carton_count")]
    order = ", ".join(["carton_count DESC", "sku ASC"] + [f"{c} ASC NULLS FIRST" for c in rest])
    part = "PARTITION BY site_number "
    return f"""
WITH m AS ({_by_site_master_sql()}),
c AS (
  SELECT m.*,
         CAST(SUM(carton_count) OVER ({part}ORDER BY {order}
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_cartons,
         CAST(SUM(carton_count) OVER ({part}) AS BIGINT) AS t
  FROM m),
r AS (SELECT c.*, (cum_cartons * 10000) // t AS q, (cum_cartons * 10000) % t AS rem FROM c)
SELECT r.*, (CASE WHEN 2 * rem > t THEN q + 1 WHEN 2 * rem < t THEN q ELSE q + q % 2 END) / 100.0 AS cum_pct
FROM r
"""


PARETO_HEAD_BY_SITE_SQL = f"""
SELECT site_number, sku, carton_count, usage_pct, cum_cartons, cum_pct, avg_rank, forecast_2wk, total_space
FROM ({_head_sql(_by_site_curve_sql(), "site_number")}) x
"""

PARETO_HEAD_BY_PERIOD_SQL = f"""
WITH d AS (
  SELECT fiscal_period, sku, CAST(COUNT(DISTINCT carton_id) AS BIGINT) AS carton_count
  FROM carton_picks
  WHERE {VALID_LINE_SQL} AND site_code = '00864' AND fiscal_year = '2023'
    AND business_unit = 'CONTRACT' AND pick_type = 'FULL CASE'
  GROUP BY fiscal_period, sku),
c AS (
  SELECT d.*,
         CAST(SUM(carton_count) OVER (PARTITION BY fiscal_period ORDER BY carton_count DESC, sku
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_cartons,
         CAST(SUM(carton_count) OVER (PARTITION BY fiscal_period) AS BIGINT) AS t
  FROM d),
h AS (SELECT *, (cum_cartons * 10000) // t AS q, (cum_cartons * 10000) % t AS rem FROM c
      WHERE CAST(cum_cartons AS DOUBLE) <= CAST(0.85 AS DOUBLE) * CAST(t AS DOUBLE))
SELECT fiscal_period, sku, carton_count, cum_cartons,
       (CASE WHEN 2 * rem > t THEN q + 1 WHEN 2 * rem < t THEN q ELSE q + q % 2 END) / 100.0 AS cum_pct,
       CAST(RANK() OVER (PARTITION BY fiscal_period ORDER BY carton_count DESC) AS DOUBLE)
         + (COUNT(*) OVER (PARTITION BY fiscal_period, carton_count) - 1) / 2.0 AS avg_rank
FROM h
"""

VELOCITY_CLASSES_SQL = f"""
SELECT site_number, sku, carton_count, cum_cartons, cum_pct,
       CASE WHEN CAST(cum_cartons AS DOUBLE) <= CAST(0.80 AS DOUBLE) * CAST(t AS DOUBLE) THEN 'A'
            WHEN CAST(cum_cartons AS DOUBLE) <= CAST(0.95 AS DOUBLE) * CAST(t AS DOUBLE) THEN 'B'
            ELSE 'C' END AS velocity_class
FROM ({_by_site_curve_sql()}) x
"""

HEAD_CHURN_BY_PERIOD_SQL = f"""
WITH h AS (SELECT fiscal_period, sku, TRY_CAST(split_part(fiscal_period, '_', 1) AS INTEGER) AS n
           FROM ({PARETO_HEAD_BY_PERIOD_SQL}) x),
p AS (SELECT DISTINCT fiscal_period, TRY_CAST(split_part(fiscal_period, '_', 1) AS INTEGER) AS n
      FROM carton_picks
      WHERE {VALID_LINE_SQL} AND site_code = '00864' AND fiscal_year = '2023'
        AND business_unit = 'CONTRACT' AND pick_type = 'FULL CASE')
SELECT p.fiscal_period,
       CAST((SELECT COUNT(*) FROM h WHERE h.fiscal_period IS NOT DISTINCT FROM p.fiscal_period) AS BIGINT)
         AS head_items,
       CASE WHEN p.n > 1 THEN CAST((SELECT COUNT(*) FROM h a WHERE a.n = p.n AND NOT EXISTS
         (SELECT 1 FROM h b WHERE b.n = a.n - 1 AND b.sku = a.sku)) AS BIGINT) END AS entered,
       CASE WHEN p.n > 1 THEN CAST((SELECT COUNT(*) FROM h b WHERE b.n = p.n - 1 AND NOT EXISTS
         (SELECT 1 FROM h a WHERE a.n = p.n AND a.sku = b.sku)) AS BIGINT) END AS exited,
       CASE WHEN p.n > 1 THEN CAST((SELECT COUNT(*) FROM h a JOIN h b ON b.sku = a.sku AND b.n = a.n - 1
         WHERE a.n = p.n) AS BIGINT) END AS stayed
FROM p
"""

VELOCITY_CLASS_CHANGES_SQL = f"""
WITH d AS (
  SELECT CASE WHEN ltrim(site_code, '0') = '' THEN '0' ELSE ltrim(site_code, '0') END AS site_number,
         fiscal_period, sku, CAST(COUNT(DISTINCT carton_id) AS BIGINT) AS carton_count
  FROM carton_picks
  WHERE {VALID_LINE_SQL} AND fiscal_year = '2023' AND business_unit = 'CONTRACT' AND pick_type = 'FULL CASE'
  GROUP BY 1, 2, 3),
c AS (
  SELECT d.*, TRY_CAST(split_part(fiscal_period, '_', 1) AS INTEGER) AS n,
         SUM(carton_count) OVER (PARTITION BY site_number, fiscal_period ORDER BY carton_count DESC, sku ASC
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         SUM(carton_count) OVER (PARTITION BY site_number, fiscal_period) AS t
  FROM d),
k AS (
  SELECT site_number, n, sku,
         CASE WHEN CAST(cum AS DOUBLE) <= CAST(0.80 AS DOUBLE) * CAST(t AS DOUBLE) THEN 'A'
              WHEN CAST(cum AS DOUBLE) <= CAST(0.95 AS DOUBLE) * CAST(t AS DOUBLE) THEN 'B' ELSE 'C' END AS cls
  FROM c WHERE n IS NOT NULL),
moves AS (
  SELECT COALESCE(a.site_number, b.site_number) AS site_number, COALESCE(a.n, b.n + 1) AS n,
         COALESCE(a.sku, b.sku) AS sku, b.cls AS previous_class, a.cls AS velocity_class
  FROM k a FULL OUTER JOIN k b ON a.site_number = b.site_number AND a.n = b.n + 1 AND a.sku = b.sku),
p AS (SELECT DISTINCT site_number, fiscal_period, TRY_CAST(split_part(fiscal_period, '_', 1) AS INTEGER) AS n FROM d)
SELECT m.site_number, p.fiscal_period, m.sku, m.previous_class, m.velocity_class
FROM moves m JOIN p ON p.site_number = m.site_number AND p.n = m.n
WHERE p.n > 1 AND m.previous_class IS DISTINCT FROM m.velocity_class
"""
