"""Attributes and forecasts laid out by item, so that item masters join them where they lie.

The study joins the same two tables to new demand again and again: per site,
period and forecast run.  Stored in buckets by item, they need no shuffle for
that; only the demand moves, and its own count by item leaves it in place.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.demand import sku_demand
from slotwise.operators.master import MASTER_COLUMNS, SNAPSHOT_COLUMNS, forecast_snapshot, item_master_from
from slotwise.params import DEFAULT_MASTER, MasterScope
from slotwise.session import run_folder
from slotwise.sources.tables import ATTRIBUTE_COLUMNS, Tables


def write_by_item(rows: DataFrame, path: str, buckets: int) -> DataFrame:
    """Store ``rows`` in the new folder ``path`` in so many buckets by ``sku``; the stored table."""
    spark, name = rows.sparkSession, f"by_item_{uuid.uuid4().hex}"
    rows.repartition(buckets, "sku").write.bucketBy(buckets, "sku").sortBy("sku").option("path", path).saveAsTable(name)
    return spark.table(name)


def open_by_item(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """A table that ``write_by_item`` stored, possibly in an earlier session."""
    columns, name = spark.read.parquet(path).schema, f"by_item_{uuid.uuid4().hex}"
    fields = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns)
    place = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet CLUSTERED BY (sku) SORTED BY (sku) INTO {buckets} BUCKETS "
              f"LOCATION '{place}'")
    return spark.table(name)


@dataclass(frozen=True)
class ItemTables:
    """Distinct attribute rows of every site, and all forecast rows, both in buckets by item."""

    details: DataFrame
    forecasts: DataFrame

    @classmethod
    def write(cls, attributes: DataFrame, forecasts: DataFrame, folder: str, buckets: int | None = None) -> ItemTables:
        """Store both tables under ``folder``.

        Joins stay in place while ``buckets`` is the session's number of
        shuffle partitions, which it is by default.
        """
        buckets = buckets or int(attributes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        details = attributes.select("site_number", "sku", *ATTRIBUTE_COLUMNS).distinct()
        return cls(write_by_item(details, f"{folder}/details", buckets),
                   write_by_item(forecasts.select("run_date", *SNAPSHOT_COLUMNS), f"{folder}/forecasts", buckets))

    def details_of(self, site: str) -> DataFrame:
        return self.details.where(F.col("site_number") == site).select("sku", *ATTRIBUTE_COLUMNS)

    def item_master(self, picks: DataFrame, scope: MasterScope = DEFAULT_MASTER) -> DataFrame:
        """The item master of one site, with demand from ``picks``."""
        return item_master_from(sku_demand(picks, scope.demand), self.details_of(scope.detail_site),
                                forecast_snapshot(self.forecasts, scope.forecast_site, scope.run_date), scope.distinct)

    def item_master_by_run(self, picks: DataFrame, scope: MasterScope = DEFAULT_MASTER) -> DataFrame:
        """The item master against every forecast run in the year of ``scope.run_date``.

        Items without a forecast in the whole year have one row, without a run date.
        """
        runs = self.forecasts.where((F.col("site_number") == scope.forecast_site)
                                    & (F.year("run_date") == scope.run_date.year)).withColumnsRenamed(
            {"sku": "forecast_sku", "site_number": "forecast_site"})
        joined = sku_demand(picks, scope.demand).join(self.details_of(scope.detail_site), "sku", "left").join(
            runs, F.col("sku") == F.col("forecast_sku"), "left")
        return joined.select("run_date", *MASTER_COLUMNS).distinct()


def item_master_by_run(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """How forecasts and vendor terms of the item master's items change from run to run within the year."""
    t = Tables(spark, base)
    tables = ItemTables.write(t.item_attributes, t.replenishment_forecasts, output or run_folder(spark, "by_item"))
    return tables.item_master_by_run(t.carton_picks)
