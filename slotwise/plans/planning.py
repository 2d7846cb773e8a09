"""Planning jobs: orders, forecast checks, demand prediction, item affinity and slotting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import affinity, planning, slots
from slotwise.plans.jobs import item_master_by_site_frame
from slotwise.sources.tables import Tables


def reorder_plan(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return planning.reorder_plan(t.replenishment_forecasts, t.site_assortment)


def forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return planning.forecast_accuracy(t.carton_picks, t.replenishment_forecasts)


def demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    return planning.demand_forecast(Tables(spark, base).carton_picks)


def item_affinity(spark: SparkSession, base: str) -> DataFrame:
    return affinity.item_affinity(Tables(spark, base).carton_picks)


def slot_assignment(spark: SparkSession, base: str) -> DataFrame:
    items = slots.items_to_place(item_master_by_site_frame(spark, base))
    return slots.slot_assignment(items, Tables(spark, base).slot_locations)
