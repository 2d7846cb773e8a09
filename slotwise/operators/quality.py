"""Data-quality reports over the raw sources.

Each report is one or two aggregations; none needs a sort or a join of the
fact table with itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.predicates import rule_failures
from slotwise.operators.master import site_number_of
from slotwise.sources.tables import ATTRIBUTE_COLUMNS, CARTON_PICKS

PICK_COLUMNS = tuple(f.name for f in CARTON_PICKS.fields)
MICROS_PER_HOUR = 3_600_000_000


def valid_line_rule_breakdown(picks: DataFrame) -> DataFrame:
    """Lines failing each part of the valid-line rule, and lines passing all of it."""
    fails = rule_failures()
    any_fail = None
    for flag in fails.values():
        any_fail = flag if any_fail is None else any_fail | flag
    counts = [F.struct(F.lit(name).alias("rule"), F.count(F.when(flag, 1)).alias("line_count"))
              for name, flag in fails.items()]
    counts.append(F.struct(F.lit("valid").alias("rule"), F.count(F.when(~any_fail, 1)).alias("line_count")))
    return picks.agg(F.array(*counts).alias("_rows")).select(F.inline("_rows"))


def repeated_pick_lines(picks: DataFrame) -> DataFrame:
    """Lines identical in all 15 columns that occur more than once, with their copies.

    Few lines repeat, so counting them before the shuffle would only hold
    nearly every line of a file part in memory; they are dealt out first.
    """
    return (picks.repartition(*PICK_COLUMNS).groupBy(*PICK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_pick_lines(picks: DataFrame, lateness_hours: float = 24.0) -> DataFrame:
    """Lines per site, year and period that reached the archive long after picking."""
    delay = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("picked_at"))
    late = F.coalesce(delay > F.lit(int(lateness_hours * MICROS_PER_HOUR)), F.lit(False))
    return (picks.groupBy("site_code", "fiscal_year", "fiscal_period")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(late, 1)).alias("late_lines"),
                 F.count_distinct(F.when(late, F.col("carton_id"))).alias("late_cartons"),
                 F.max(delay / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours")))


def site_code_alignment(picks: DataFrame, assortment: DataFrame, attributes: DataFrame,
                        forecasts: DataFrame) -> DataFrame:
    """Whether padded pick-archive codes and unpadded site numbers name the same sites."""
    lines = (picks.where(F.col("site_code").isNotNull())
             .groupBy(site_number_of().alias("site_number"))
             .agg(F.count(F.lit(1)).alias("pick_lines")))

    def present(df: DataFrame, flag: str) -> DataFrame:
        return (df.where(F.col("site_number").isNotNull()).select("site_number").distinct()
                .withColumn(flag, F.lit(True)))

    joined = (lines.join(present(assortment, "in_assortment"), "site_number", "full")
              .join(present(attributes, "in_attributes"), "site_number", "full")
              .join(present(forecasts, "in_forecasts"), "site_number", "full"))
    return joined.select(
        "site_number", F.coalesce("pick_lines", F.lit(0)).cast("long").alias("pick_lines"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("in_assortment", "in_attributes", "in_forecasts")])


def attribute_fanout_items(attributes: DataFrame) -> DataFrame:
    """(item, site) pairs with several distinct attribute rows and the columns that differ.

    A column differs when its minimum and maximum differ, or when it holds
    both NULL and a value; this needs no per-group collection of values.
    """
    rows = attributes.select("sku", "site_number", *ATTRIBUTE_COLUMNS).distinct()
    aggs = [F.count(F.lit(1)).alias("distinct_rows")]
    for c in ATTRIBUTE_COLUMNS:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"),
                 F.count(c).alias(f"_n_{c}")]
    grouped = rows.groupBy("sku", "site_number").agg(*aggs).where(F.col("distinct_rows") > 1)
    flags = []
    for c in ATTRIBUTE_COLUMNS:
        mixed_null = (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("distinct_rows"))
        differs = (F.col(f"_lo_{c}") != F.col(f"_hi_{c}")) | mixed_null
        flags.append(F.when(F.coalesce(differs, F.lit(False)), F.lit(c)))
    return grouped.select("sku", "site_number", "distinct_rows",
                          F.concat_ws(",", *flags).alias("differing_columns"))


def forecast_snapshot_changes(forecasts: DataFrame, site: str = "864",
                              before: dt.date = dt.date(2023, 3, 7),
                              after: dt.date = dt.date(2023, 5, 2)) -> DataFrame:
    """Each item's four-week forecast at one site on two run dates, and the change."""
    is_before = F.col("run_date") == F.lit(before)
    is_after = F.col("run_date") == F.lit(after)
    per_item = (forecasts.where((F.col("site_number") == site) & (is_before | is_after))
                .groupBy("sku")
                .agg(F.max(F.when(is_before, F.col("forecast_4wk"))).alias("forecast_before"),
                     F.max(F.when(is_after, F.col("forecast_4wk"))).alias("forecast_after"),
                     F.max(is_before.cast("int")).alias("_has_before"),
                     F.max(is_after.cast("int")).alias("_has_after")))
    status = (F.when(F.col("_has_before") == 0, F.lit("new"))
              .when(F.col("_has_after") == 0, F.lit("dropped")).otherwise(F.lit("both")))
    return per_item.select("sku", "forecast_before", "forecast_after",
                           (F.col("forecast_after") - F.col("forecast_before")).alias("change"),
                           status.alias("status"))


# Sketch size (2^14 registers: about 0.8% relative error, far inside a 5%
# bound), the number of salted partial sketches merged before the final
# union, and the estimate below which a column is counted exactly instead.
PROFILE_LG_K = 14
PROFILE_SALTS = 64
EXACT_BELOW = 1000


def approx_distinct_profile(df: DataFrame, exact_below: int = EXACT_BELOW, lg_k: int = PROFILE_LG_K,
                            salts: int = PROFILE_SALTS) -> DataFrame:
    """Estimated distinct non-NULL values of every column of ``df``.

    Every row is unpivoted into (column index, 64-bit hash of the value), so
    one grouped aggregation keeps a mergeable HLL sketch per column in each
    task.  Partial sketches are first unioned per (column, task salt) and
    only then per column, so no reducer merges one sketch per map task.
    Columns whose estimate is at most ``exact_below`` are then counted
    exactly; that grouping reduces map-side to a handful of rows.
    """
    columns = df.columns
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias("h"))
                      for i, c in enumerate(columns)])
    stacked = df.select((F.spark_partition_id() % salts).alias("salt"), F.inline(cells))
    estimates = {columns[r["i"]]: int(r["n"]) for r in (
        stacked.groupBy("i", "salt").agg(F.hll_sketch_agg("h", lg_k).alias("sketch"))
        .groupBy("i").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
        .collect())}
    small = [c for c in columns if estimates.get(c, 0) <= exact_below]
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in small]).first() if small else None
    rows = [(c, int(exact[c]) if c in small else estimates[c]) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column_name string, distinct_count bigint")


VALID_LINE_RULE_BREAKDOWN_SQL = """
SELECT 'status_99' AS rule, CAST(COUNT(*) FILTER (WHERE status_code = '99' OR status_code IS NULL) AS BIGINT) AS line_count FROM carton_picks
UNION ALL SELECT 'control_char', CAST(COUNT(*) FILTER (WHERE control_char IN ('#', 'T') OR control_char IS NULL) AS BIGINT) FROM carton_picks
UNION ALL SELECT 'excluded_pick_type', CAST(COUNT(*) FILTER (WHERE pick_type IN ('DUMMY WRAP AND LABEL', 'RSI', 'DNR') OR pick_type IS NULL) AS BIGINT) FROM carton_picks
UNION ALL SELECT 'zero_units', CAST(COUNT(*) FILTER (WHERE zero_unit_flag IS NOT NULL) AS BIGINT) FROM carton_picks
UNION ALL SELECT 'invalid_period', CAST(COUNT(*) FILTER (WHERE valid_period <> 'Y' OR valid_period IS NULL) AS BIGINT) FROM carton_picks
UNION ALL SELECT 'valid', CAST(COUNT(*) FILTER (WHERE status_code <> '99' AND control_char NOT IN ('#', 'T')
  AND pick_type NOT IN ('DUMMY WRAP AND LABEL', 'RSI', 'DNR') AND zero_unit_flag IS NULL
  AND valid_period = 'Y') AS BIGINT) FROM carton_picks
"""

REPEATED_PICK_LINES_SQL = f"""
SELECT {', '.join(PICK_COLUMNS)}, CAST(COUNT(*) AS BIGINT) AS copies
FROM carton_picks GROUP BY ALL HAVING COUNT(*) > 1
"""

LATE_PICK_LINES_SQL = """
SELECT site_code, fiscal_year, fiscal_period, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(picked_at) > 86400000000) AS BIGINT) AS late_lines,
       CAST(COUNT(DISTINCT CASE WHEN epoch_us(loaded_at) - epoch_us(picked_at) > 86400000000 THEN carton_id END)
            AS BIGINT) AS late_cartons,
       MAX((epoch_us(loaded_at) - epoch_us(picked_at)) / 3600000000.0) AS max_delay_hours
FROM carton_picks GROUP BY site_code, fiscal_year, fiscal_period
"""

FORECAST_SNAPSHOT_CHANGES_SQL = """
SELECT sku,
       MAX(forecast_4wk) FILTER (WHERE run_date = DATE '2023-03-07') AS forecast_before,
       MAX(forecast_4wk) FILTER (WHERE run_date = DATE '2023-05-02') AS forecast_after,
       forecast_after - forecast_before AS change,
       CASE WHEN COUNT(*) FILTER (WHERE run_date = DATE '2023-03-07') = 0 THEN 'new'
            WHEN COUNT(*) FILTER (WHERE run_date = DATE '2023-05-02') = 0 THEN 'dropped'
            ELSE 'both' END AS status
FROM replenishment_forecasts
WHERE site_number = '864' AND run_date IN (DATE '2023-03-07', DATE '2023-05-02')
GROUP BY sku
"""

SITE_CODE_ALIGNMENT_SQL = """
WITH p AS (SELECT COALESCE(NULLIF(ltrim(site_code, '0'), ''), '0') AS site_number, COUNT(*) AS n
           FROM carton_picks WHERE site_code IS NOT NULL GROUP BY 1),
s AS (SELECT site_number FROM p UNION SELECT site_number FROM site_assortment
      UNION SELECT site_number FROM item_attributes UNION SELECT site_number FROM replenishment_forecasts)
SELECT s.site_number, CAST(COALESCE(n, 0) AS BIGINT) AS pick_lines,
       EXISTS (SELECT 1 FROM site_assortment x WHERE x.site_number = s.site_number) AS in_assortment,
       EXISTS (SELECT 1 FROM item_attributes x WHERE x.site_number = s.site_number) AS in_attributes,
       EXISTS (SELECT 1 FROM replenishment_forecasts x WHERE x.site_number = s.site_number) AS in_forecasts
FROM s LEFT JOIN p ON p.site_number = s.site_number
WHERE s.site_number IS NOT NULL
"""
