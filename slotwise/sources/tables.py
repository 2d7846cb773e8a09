"""Declared schemas of the five sources and their parquet readers.

Every reader passes its schema explicitly, so no file is opened to infer one
and column selection and filters reach the parquet scan (``ReadSchema`` and
``PushedFilters`` in the plan).  Doubles read as NaN are turned into NULL at
the source, so sums and means skip them the way the analysis expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CARTON_PICKS = _schema(
    ("carton_id", LongType()), ("sku", LongType()), ("status_code", StringType()),
    ("control_char", StringType()), ("pick_type", StringType()), ("zero_unit_flag", StringType()),
    ("valid_period", StringType()), ("fiscal_year", StringType()), ("fiscal_period", StringType()),
    ("business_unit", StringType()), ("site_code", StringType()), ("hub", StringType()),
    ("units", IntegerType()), ("picked_at", TimestampType()), ("loaded_at", TimestampType()),
)

SITE_ASSORTMENT = _schema(
    ("site_number", StringType()), ("site_name", StringType()), ("sku", LongType()),
    ("purchase_status", StringType()),
)

ATTRIBUTE_COLUMNS = ("dept_id", "class_id", "dept_name", "class_name", "description", "unit_length",
                     "unit_width", "unit_height", "unit_weight_lbs", "unit_volume")

ITEM_ATTRIBUTES = _schema(
    ("sku", LongType()), ("site_number", StringType()), ("dept_id", IntegerType()),
    ("class_id", IntegerType()), ("dept_name", StringType()), ("class_name", StringType()),
    ("description", StringType()), ("unit_length", DoubleType()), ("unit_width", DoubleType()),
    ("unit_height", DoubleType()), ("unit_weight_lbs", DoubleType()), ("unit_volume", DoubleType()),
)

REPLENISHMENT_FORECASTS = _schema(
    ("sku", LongType()), ("site_number", StringType()), ("run_date", DateType()),
    ("units_on_hand", LongType()), ("forecast_4wk", DoubleType()), ("vendor_name", StringType()),
    ("vendor_id", LongType()), ("lead_time_quoted", DoubleType()), ("lead_time_forecast", DoubleType()),
    ("order_cycle_weeks", IntegerType()),
)

SLOT_LOCATIONS = _schema(
    ("slot_id", LongType()), ("site_number", StringType()), ("zone", StringType()), ("slot_type", StringType()),
    ("usable_cube", DoubleType()), ("face_width", DoubleType()), ("face_height", DoubleType()),
)

SCHEMAS = {
    "carton_picks": CARTON_PICKS,
    "site_assortment": SITE_ASSORTMENT,
    "item_attributes": ITEM_ATTRIBUTES,
    "replenishment_forecasts": REPLENISHMENT_FORECASTS,
    "slot_locations": SLOT_LOCATIONS,
}

__all__ = ["BooleanType", "CARTON_PICKS", "SITE_ASSORTMENT", "ITEM_ATTRIBUTES", "REPLENISHMENT_FORECASTS", "SLOT_LOCATIONS",
           "SCHEMAS", "ATTRIBUTE_COLUMNS", "table_path", "read_table", "Tables"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _nan_to_null(df: DataFrame) -> DataFrame:
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles})


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table ``{base}/{name}.parquet`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    return _nan_to_null(df)


class Tables:
    """The five sources under one folder, read lazily."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    @property
    def carton_picks(self) -> DataFrame:
        return read_table(self.spark, self.base, "carton_picks")

    @property
    def site_assortment(self) -> DataFrame:
        return read_table(self.spark, self.base, "site_assortment")

    @property
    def item_attributes(self) -> DataFrame:
        return read_table(self.spark, self.base, "item_attributes")

    @property
    def replenishment_forecasts(self) -> DataFrame:
        return read_table(self.spark, self.base, "replenishment_forecasts")

    @property
    def slot_locations(self) -> DataFrame:
        return read_table(self.spark, self.base, "slot_locations")
