"""Storage space columns: forecast over a horizon, and the space it needs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.params import HORIZON_WEEKS


def forecast_horizon(weeks: int = HORIZON_WEEKS, source: str = "forecast_4wk") -> Column:
    """Four-week forecast scaled to ``weeks`` by true division; NULL stays NULL."""
    return F.col(source) * F.lit(float(weeks)) / F.lit(4.0)


def space_requirement_columns(weeks: int = HORIZON_WEEKS, horizon_name: str = "forecast_horizon") -> dict:
    """Columns for the horizon forecast and the space it needs (unit volume times it)."""
    return {horizon_name: forecast_horizon(weeks),
            "total_space": F.col("unit_volume") * forecast_horizon(weeks)}
