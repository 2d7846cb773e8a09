"""Replenishment planning: what to order, and how far forecasts can be trusted.

Orders follow each vendor's lead time and order cycle.  Forecasts are held
against the units picked in the weeks they speak of, and next period's
cartons are predicted from the periods before it by a linear model whose fit
is one aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.predicates import VALID_LINE_SQL, valid_line
from slotwise.operators.demand import valid_pick_lines
from slotwise.operators.master import site_number_of
from slotwise.params import ACTIVE_STATUS, DEFAULT_MASTER, FULL_CASE, PickScope

FORECAST_DAYS = 28
MICROS_PER_DAY = 86_400_000_000
PERIODS_PER_YEAR = 13
# Periods before the predicted one that the demand model is fitted on.
FITTED_PERIODS = 3
DEMAND_FEATURES = ("last", "last_3", "last_year", "same_last_year")


def reorder_plan(forecasts: DataFrame, assortment: DataFrame,
                 run_date: dt.date = DEFAULT_MASTER.run_date) -> DataFrame:
    """Units to order per site, item and vendor so that stock lasts through lead time and order cycle.

    Only items that the site lists as active count.  Of repeated or
    conflicting rows the largest value counts.  What depends on an unknown
    value is NULL: unknown stock is not zero stock.
    """
    active = assortment.where(F.col("purchase_status") == ACTIVE_STATUS).select("site_number", "sku").distinct()
    values = ("units_on_hand", "forecast_4wk", "lead_time_forecast", "lead_time_quoted", "order_cycle_weeks")
    terms = (forecasts.where(F.col("run_date") == F.lit(run_date))
             .join(active, ["site_number", "sku"], "left_semi")
             .groupBy("site_number", "sku", "vendor_id").agg(*[F.max(v).alias(v) for v in values]))
    lead = F.coalesce("lead_time_forecast", "lead_time_quoted")
    needed = F.col("forecast_4wk") / FORECAST_DAYS * (F.col("lead_time_days") + 7 * F.col("order_cycle_weeks"))
    short = F.col("needed_units") - F.col("units_on_hand")
    return (terms.withColumn("lead_time_days", lead).withColumn("needed_units", needed)
            .select("site_number", "sku", "vendor_id", "units_on_hand", "lead_time_days", "needed_units",
                    F.when(short < 0, 0.0).otherwise(short).alias("order_units")))


def forecast_accuracy(picks: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Forecast against picked units, per site and item, over all snapshots the archive covers.

    A snapshot counts if the archive holds all of the four weeks after it.
    Each run's days are listed once, so lines meet their runs by an equi-join
    on the day, and only lines of such days are checked for repeats.
    """
    span = picks.agg(F.struct(F.min(F.unix_micros("picked_at")).alias("first"),
                              F.max(F.unix_micros("picked_at")).alias("last"))).scalar()
    begin = F.unix_date("run_date").cast("long") * MICROS_PER_DAY
    snapshots = (forecasts.where(F.col("forecast_4wk").isNotNull())
                 .where((begin >= span["first"]) & (begin + FORECAST_DAYS * MICROS_PER_DAY <= span["last"]))
                 .groupBy("site_number", "sku", "run_date").agg(F.max("forecast_4wk").alias("forecast")))
    run_days = snapshots.select("run_date").distinct().select(
        "run_date", F.explode(F.sequence(F.unix_date("run_date"), F.unix_date("run_date") + FORECAST_DAYS - 1))
        .alias("day"))
    day = F.floor(F.unix_micros("picked_at") / F.lit(MICROS_PER_DAY)).cast("int")
    picked = (picks.where(valid_line()).withColumn("day", day)
              .join(run_days.select("day").distinct(), "day", "left_semi").distinct()
              .groupBy(site_number_of().alias("site_number"), "sku", "day").agg(F.sum("units").alias("units"))
              .join(run_days, "day")
              .groupBy("site_number", "sku", "run_date").agg(F.sum("units").alias("picked")))
    error = F.col("forecast") - F.col("picked")
    return (snapshots.join(picked, ["site_number", "sku", "run_date"], "left").fillna(0, ["picked"])
            .groupBy("site_number", "sku")
            .agg(F.count(F.lit(1)).alias("snapshots"), F.sum("forecast").alias("forecast_units"),
                 F.sum("picked").alias("picked_units"), F.avg(error).alias("mean_error"),
                 F.avg(F.abs(error)).alias("mean_abs_error")))


def _cartons(age: int) -> Column:
    return F.col(f"cartons_{age}")


def _features(age: int) -> dict[str, Column]:
    """What was known ``age`` periods before the predicted one, about the demand that followed."""
    mean = lambda count: sum(_cartons(age + k) for k in range(1, count + 1)) / F.lit(float(count))
    return dict(zip(DEMAND_FEATURES, (_cartons(age + 1).cast("double"), mean(3), mean(PERIODS_PER_YEAR),
                                      _cartons(age + PERIODS_PER_YEAR).cast("double"))))


def demand_forecast(picks: DataFrame, year: int = 2023, period: int = 4) -> DataFrame:
    """Predicted full-case cartons of every site and item with demand before the given period.

    A linear model learns from the last periods before it how demand follows
    from the period, the quarter and the year before.  Later lines are used
    for ``actual_cartons`` only.
    """
    scope = PickScope(site=None, years=None, periods=None, hub=None, pick_type=FULL_CASE)
    number = (F.col("fiscal_year").cast("int") * PERIODS_PER_YEAR
              + F.split("fiscal_period", "_").getItem(0).cast("int"))
    age = F.lit(year * PERIODS_PER_YEAR + period) - number
    ages = range(FITTED_PERIODS + PERIODS_PER_YEAR + 1)
    history = (valid_pick_lines(picks, scope).withColumn("age", age).where(F.col("age") >= 0)
               .groupBy("site_code", "sku", "age").agg(F.count_distinct("carton_id").alias("cartons"))
               .groupBy("site_code", "sku")
               .agg(F.max("age").alias("oldest"), *[
                   F.sum(F.when(F.col("age") == a, F.col("cartons")).otherwise(0)).alias(f"cartons_{a}") for a in ages])
               .where(F.col("oldest") > 0).checkpoint())
    examples = history.select(F.inline(F.array(*[
        F.struct(_cartons(a).cast("double").alias("label"), *[c.alias(n) for n, c in _features(a).items()])
        for a in range(1, FITTED_PERIODS + 1)])))
    predicted = F.lit(0.0)
    if not history.isEmpty():
        vectors = VectorAssembler(inputCols=list(DEMAND_FEATURES), outputCol="features").transform(examples)
        model = LinearRegression(regParam=0.01, solver="normal").fit(vectors)
        predicted = F.lit(float(model.intercept))
        for weight, value in zip(model.coefficients, _features(0).values()):
            predicted = predicted + F.lit(float(weight)) * value
    return history.select("site_code", "sku", _cartons(0).alias("actual_cartons"),
                          _cartons(1).alias("previous_cartons"),
                          F.greatest(predicted, F.lit(0.0)).alias("predicted_cartons"))


REORDER_PLAN_SQL = """
WITH t AS (
  SELECT site_number, sku, vendor_id, MAX(units_on_hand) AS units_on_hand, MAX(forecast_4wk) AS forecast_4wk,
         COALESCE(MAX(lead_time_forecast), MAX(lead_time_quoted)) AS lead_time_days, MAX(order_cycle_weeks) AS weeks
  FROM replenishment_forecasts f
  WHERE run_date = DATE '2023-05-02' AND EXISTS (
    SELECT 1 FROM site_assortment a
    WHERE a.site_number = f.site_number AND a.sku = f.sku AND a.purchase_status = 'A')
  GROUP BY ALL),
n AS (SELECT *, forecast_4wk / 28 * (lead_time_days + 7 * weeks) AS needed_units FROM t)
SELECT site_number, sku, vendor_id, units_on_hand, lead_time_days, needed_units,
       CASE WHEN needed_units < units_on_hand THEN 0 ELSE needed_units - units_on_hand END AS order_units
FROM n
"""

FORECAST_ACCURACY_SQL = f"""
WITH s AS (
  SELECT site_number, sku, run_date, MAX(forecast_4wk) AS forecast
  FROM replenishment_forecasts
  WHERE forecast_4wk IS NOT NULL
    AND CAST(run_date AS TIMESTAMP) >= (SELECT MIN(CAST(picked_at AS TIMESTAMP)) FROM carton_picks)
    AND CAST(run_date + 28 AS TIMESTAMP) <= (SELECT MAX(CAST(picked_at AS TIMESTAMP)) FROM carton_picks)
  GROUP BY ALL),
l AS (
  SELECT DISTINCT * FROM carton_picks
  WHERE {VALID_LINE_SQL}),
p AS (
  SELECT s.site_number, s.sku, s.run_date, s.forecast, CAST(COALESCE(SUM(l.units), 0) AS BIGINT) AS picked
  FROM s LEFT JOIN l ON ltrim(l.site_code, '0') = s.site_number AND l.sku = s.sku
    AND CAST(l.picked_at AS TIMESTAMP) >= CAST(s.run_date AS TIMESTAMP)
    AND CAST(l.picked_at AS TIMESTAMP) < CAST(s.run_date + 28 AS TIMESTAMP)
  GROUP BY ALL)
SELECT site_number, sku, COUNT(*) AS snapshots, SUM(forecast) AS forecast_units,
       CAST(SUM(picked) AS BIGINT) AS picked_units, AVG(forecast - picked) AS mean_error,
       AVG(ABS(forecast - picked)) AS mean_abs_error
FROM p GROUP BY site_number, sku
"""
